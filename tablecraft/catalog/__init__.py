"""Inspect tables and views in the Spark catalog and replace them without data loss."""
