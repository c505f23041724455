"""Materializations for a relation: table, view, incremental table, snapshot and seed."""
