"""Run jobs in a separate process, then simulate a crash partway through a project build."""

import os
import sys

from tablecraft import build_session
from tablecraft.cli import discover_jobs
from tablecraft.jobs import project
from tablecraft.jobs.warehouse import WORKSPACE_SETTING

KILLED_EXIT_CODE = 9


def get_workspace_name(job_name):
    return f"resumed_{job_name.replace('.', '_')}"


def main(checkpoint_dir, full_data_dir, *job_args):
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": "4",
    }
    spark = build_session(
        "local[4]", settings | {"spark.sql.warehouse.dir": checkpoint_dir}
    )
    for job_name, data_dir in zip(job_args[::2], job_args[1::2]):
        spark.conf.set(WORKSPACE_SETTING, get_workspace_name(job_name))
        discover_jobs()[job_name](spark, data_dir)

    spark.conf.set(WORKSPACE_SETTING, get_workspace_name("project.build_warehouse"))
    project.orphans = lambda *_: os._exit(KILLED_EXIT_CODE)
    project.build_warehouse(spark, full_data_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
