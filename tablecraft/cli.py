"""Command-line interface to list and run jobs, build a project, or recover a table."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft import jobs
from tablecraft.catalog.publish import list_leftover_tables, recover
from tablecraft.catalog.target import Target
from tablecraft.errors import SettingError, TablecraftError
from tablecraft.plans.project import COMPLETED_STATUSES, Project
from tablecraft.session import build_session


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in :mod:`tablecraft.jobs` by ``module.name``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                jobs_by_name[f"{module_info.name}.{name}"] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if any node failed, and 2 on a ``TablecraftError``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    try:
        return options.command(options)
    except TablecraftError as error:
        print(f"tablecraft: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    spark_args.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )

    parser = argparse.ArgumentParser(prog="tablecraft", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_cmd = subparsers.add_parser(
        "run", parents=[spark_args, data_args], help="run one job"
    )
    run_cmd.add_argument("job", help="a name from 'tablecraft jobs'")
    run_cmd.add_argument(
        "--output", help="a new folder for the result; by default it is previewed"
    )
    run_cmd.set_defaults(command=_run_job)

    build_cmd = subparsers.add_parser(
        "build", parents=[spark_args, data_args], help="build a project"
    )
    build_cmd.add_argument("--schema", required=True, help="the schema to build in")
    build_cmd.add_argument(
        "--project",
        default="tablecraft.jobs.project:declare_nodes",
        help="module:function that takes a project and the data folder and declares the nodes",
    )
    build_cmd.add_argument(
        "--select", nargs="+", default=[], help="nodes, as name, +name or name+"
    )
    build_cmd.add_argument(
        "--full-refresh", action="store_true", help="rebuild from scratch"
    )
    build_cmd.add_argument(
        "--resume", action="store_true", help="finish an unfinished build"
    )
    build_cmd.add_argument(
        "--threads", type=int, default=4, help="nodes to run side by side"
    )
    build_cmd.set_defaults(command=_build_project)

    recover_cmd = subparsers.add_parser(
        "recover", parents=[spark_args], help="recover after a stopped run"
    )
    recover_cmd.add_argument("name", help="schema.name")
    recover_cmd.set_defaults(command=_recover)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _list_jobs(_: argparse.Namespace) -> int:
    summaries = {
        name: job.__doc__.splitlines()[0] for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name}\n    {summary}\n" for name, summary in summaries.items())
    )
    return 0


def _run_job(options: argparse.Namespace) -> int:
    if not (job := discover_jobs().get(options.job)):
        raise SettingError(f"There is no job {options.job!r}; see 'tablecraft jobs'")
    result_df = job(_create_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _build_project(options: argparse.Namespace) -> int:
    project = Project(_create_session(options), options.schema)
    pkgutil.resolve_name(options.project)(project, options.data)
    report_df = project.build(
        options.select,
        full_refresh=options.full_refresh,
        resume=options.resume,
        threads=options.threads,
    )
    report_df.show(report_df.count(), truncate=80)
    return (
        0
        if report_df.filter(~report_df["status"].isin(*COMPLETED_STATUSES)).isEmpty()
        else 1
    )


def _recover(options: argparse.Namespace) -> int:
    target = Target(_create_session(options), options.name)
    leftover_tables = list_leftover_tables(target)
    relation = recover(target)
    state = f"is a {relation.kind}" if relation else "does not exist"
    print(f"{target.name} {state}; work tables dealt with: {len(leftover_tables)}")
    return 0
