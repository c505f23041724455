"""Data sources outside the Spark catalog: CSV files, uploads and relational databases."""
