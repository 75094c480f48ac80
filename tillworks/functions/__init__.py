"""Column expressions shared across tables, using only built-in Spark functions."""
