"""Maintenance jobs for an accounting warehouse, built on the rest of the library.

Every job takes ``(spark, data_dir)``, where ``data_dir`` contains the warehouse tables as
``<name>.parquet``. Jobs never modify those files: each run writes to its own workspace and returns
the data it wrote. Each module has a companion ``<module>_sql`` module with DuckDB reference
queries that independently verify the results.
"""
