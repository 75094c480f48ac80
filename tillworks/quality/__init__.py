"""Data quality checks. The warehouse does not enforce constraints; these checks report violations."""
