"""Generic relational operators with no business logic.

Each operator is designed for skewed inputs, where one key may account for a large share of rows.
"""
