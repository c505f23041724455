"""Persist catalog entries alongside table data so that they outlive an in-memory catalog.

A managed table's record is stored in the table directory, so it is renamed and dropped together
with the table. Records for other relations are stored under ``_relations``. Records are immutable:
a newer record supersedes an older one, and an empty record is a tombstone for a dropped relation.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession

from tablecraft.session import resolve_hadoop_path, list_file_names, read_text

_RECORD_PREFIX = "_record_"
_UNMANAGED_RELATIONS_DIR = "_relations"

# The last record this process wrote in each directory. It only ever deletes its own records.
_written_records: dict[str, str] = {}


def is_catalog_ephemeral(spark: SparkSession) -> bool:
    """Return whether the session uses an in-memory catalog, which is lost on process exit."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def get_unmanaged_record_dir(schema_location: str, relation_name: str) -> str:
    """Return the record directory for a view or external table."""
    return f"{schema_location}/{_UNMANAGED_RELATIONS_DIR}/{relation_name}"


def write(spark: SparkSession, folder: str, record: Mapping[str, Any]) -> None:
    """Atomically write a new record to ``folder``."""
    latest = _find_latest_record(spark, folder)
    sequence_number = int(latest.removeprefix(_RECORD_PREFIX)) + 1 if latest else 0
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/_draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    path = f"{folder}/{_RECORD_PREFIX}{sequence_number:012}"
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not write {path}")
    if _written_records.get(folder) == f"{folder}/{latest}":
        fs.delete(resolve_hadoop_path(spark, _written_records[folder])[1], False)
    _written_records[folder] = path


def read_latest_records(
    spark: SparkSession, schema_location: str
) -> Iterator[tuple[str, dict[str, Any]]]:
    """Yield the name and latest record of each relation in a schema, skipping tombstones."""
    for parent in (schema_location, f"{schema_location}/{_UNMANAGED_RELATIONS_DIR}"):
        for name in list_file_names(spark, parent):
            latest = _find_latest_record(spark, f"{parent}/{name}")
            if latest and (
                record := json.loads(read_text(spark, f"{parent}/{name}/{latest}"))
            ):
                yield name, record


def _find_latest_record(spark: SparkSession, folder: str) -> str | None:
    return max(list_file_names(spark, folder, f"{_RECORD_PREFIX}*"), default=None)
