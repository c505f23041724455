"""Build and maintain analytics tables with PySpark."""

from tablecraft.catalog.docs import Description, Docs, live_catalog_report
from tablecraft.catalog.publish import recover
from tablecraft.catalog.relations import Buckets
from tablecraft.catalog.target import Hooks, Target, Workspace
from tablecraft.errors import TablecraftError
from tablecraft.operators.quality import DataTest
from tablecraft.operators.snapshot import SnapshotRule
from tablecraft.plans.compaction import compact_partitions
from tablecraft.plans.data_tests import run_tests
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.loads import quarantine_of
from tablecraft.plans.project import Project
from tablecraft.plans.run import LoadMark
from tablecraft.plans.seed import load_seed
from tablecraft.plans.snapshot import insert_late_extract, take_snapshot
from tablecraft.plans.table import (
    adopt_files,
    alter_column_types,
    build_table,
    create_table,
    insert_by_position,
    publish_view,
)
from tablecraft.session import build_session
from tablecraft.sources.csv import CsvFiles

__all__ = [
    "Buckets",
    "CsvFiles",
    "DataTest",
    "Description",
    "Docs",
    "Hooks",
    "Incremental",
    "LoadMark",
    "Project",
    "SnapshotRule",
    "TablecraftError",
    "Target",
    "Workspace",
    "adopt_files",
    "alter_column_types",
    "build_session",
    "build_table",
    "compact_partitions",
    "create_table",
    "insert_by_position",
    "insert_late_extract",
    "live_catalog_report",
    "load_seed",
    "publish_view",
    "quarantine_of",
    "recover",
    "run_tests",
    "take_snapshot",
]
