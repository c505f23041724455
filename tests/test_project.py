from contextlib import contextmanager

import pytest

from tablecraft import DataTest, Incremental, Project, SnapshotRule
from tablecraft.cli import main
from tablecraft.errors import SettingError
from tests.helpers import assert_rows_equal


class SimulatedKill(BaseException):
    pass


@pytest.fixture
def project(spark, workspace):
    return Project(spark, workspace.schema, workspace.schema_location)


def get_statuses(report_df):
    return {row.node: row.status for row in report_df.collect()}


def add_view_chain(project, root_query="SELECT 1 AS id"):
    """Views a, b and c that read each other in turn, and one on its own."""
    project.view("c", f"SELECT * FROM {project.schema}.b", reads=["b"])
    project.view("b", f"SELECT * FROM {project.schema}.a", reads=["a"])
    project.view("a", root_query)
    project.view("alone", "SELECT 1 AS id")


def test_selection_follows_dependencies(project):
    add_view_chain(project)
    assert get_statuses(project.build(["+b"])) == {"a": "success", "b": "success"}
    assert get_statuses(project.build(["b+", "alone"])).keys() == {"b", "c", "alone"}
    with pytest.raises(SettingError, match="typo"):
        project.build(["typo"])


def test_failed_node_skips_downstream_nodes_until_resumed(spark, project):
    add_view_chain(project, f"SELECT * FROM {project.schema}.late")
    expected = {"a": "error", "b": "skipped", "c": "skipped", "alone": "success"}
    assert get_statuses(project.build()) == expected
    spark.sql(f"CREATE VIEW {project.schema}.late AS SELECT 1 AS id")
    assert set(get_statuses(project.build(resume=True)).values()) == {"success"}
    assert (
        project.read("build_log")
        .filter("node = 'alone' AND status = 'success'")
        .count()
        == 1
    )


def test_killed_build_resumes_without_duplicate_loads(spark, workspace, frame):
    @contextmanager
    def kill_after_publish(stage):
        if stage == "cleanup":
            raise SimulatedKill
        yield

    def create_project(**options):
        def build_events(existing_df):
            return frame("id int", (0 if existing_df is None else existing_df.count(),))

        project = Project(spark, workspace.schema, workspace.schema_location)
        project.incremental("events", build_events, Incremental(), **options)
        project.snapshot(
            "seen", lambda: project.read("events"), SnapshotRule("id"), ["events"]
        )
        return project

    create_project().build()
    with pytest.raises(SimulatedKill):
        create_project(monitor=kill_after_publish).build()
    columns = ("node", "row_count")
    assert_rows_equal(
        create_project().build(resume=True).select(*columns),
        [("events", 2), ("seen", 2)],
    )
    assert_rows_equal(
        create_project().build(resume=True).select(*columns),
        [("events", 3), ("seen", 3)],
    )
    assert_rows_equal(
        create_project().build(full_refresh=True).select(*columns),
        [("events", 1), ("seen", 3)],
    )


def test_data_tests_report_pass_warn_or_fail(project):
    project.table("t", "SELECT id FROM range(5)")
    for name, failure_condition in (
        ("none", "id < 0"),
        ("few", "id < 2"),
        ("many", "id < 4"),
    ):
        project.test(DataTest(name, failure_condition, error_if="> 2"), of="t")
    assert_rows_equal(
        project.build().select("node", "status", "row_count"),
        [
            ("t", "success", 5),
            ("none", "pass", 0),
            ("few", "warn", 2),
            ("many", "fail", 4),
        ],
    )


def test_rejects_duplicate_nodes_missing_dependencies_and_cycles(project):
    project.view("a", "SELECT 1", reads=["b"])
    with pytest.raises(SettingError, match="already has"):
        project.view("a", "SELECT 2")
    with pytest.raises(SettingError, match="no nodes b"):
        project.build()
    project.view("b", "SELECT 1", reads=["a"])
    with pytest.raises(SettingError, match="read each other"):
        project.build()


def test_cli_commands(spark, data_root, tmp_path, capsys, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    data_args = ["--data", str(data_root / "sf0.001")]
    output_path = str(tmp_path / "result")
    assert main(["jobs"]) == 0
    assert "quality.unknown_codes" in capsys.readouterr().out
    assert (
        main(
            ["run", "quality.judge_missing_memos", *data_args, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 4
    assert main(["run", "no.such_job", *data_args]) == 2

    build_args = ["build", *data_args, "--schema", "built_by_command"]
    assert main([*build_args, "--select", "balances"]) == 1
    assert main([*build_args, "--select", "+overdrawn"]) == 0
    assert main(["recover", "built_by_command.overdrawn"]) == 0
    assert "overdrawn is a view" in capsys.readouterr().out
