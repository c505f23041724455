"""Column expressions and helpers for column names, keys and data types."""
