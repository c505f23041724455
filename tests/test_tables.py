from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tablecraft import (
    Description,
    Docs,
    Hooks,
    Incremental,
    Target,
    adopt_files,
    alter_column_types,
    build_table,
    create_table,
    insert_by_position,
    live_catalog_report,
    publish_view,
)
from tablecraft.catalog.publish import list_leftover_tables
from tablecraft.errors import RelationError, SchemaMismatchError, SettingError
from tests.helpers import assert_rows_equal, failing


@pytest.mark.parametrize("name", ["plain", "a.b.c", "a.b; DROP TABLE c", "a.é"])
def test_rejects_malformed_table_names(spark, name):
    with pytest.raises(SettingError):
        Target(spark, name)


def test_create_table_fails_if_table_exists(workspace):
    target = workspace.target("t")
    create_table(target, "SELECT 1 AS a")
    with pytest.raises(RelationError, match="already exists"):
        create_table(target, "SELECT 2 AS a")
    assert_rows_equal(target.read(), [(1,)])


def test_tables_and_views_replace_each_other(workspace):
    target = workspace.target("t")
    for index, publish in enumerate(
        [publish_view, publish_view, build_table, build_table] * 2
    ):
        assert_rows_equal(
            publish(target, f"SELECT {index} AS c{index} -- remark"), [(index,)]
        )
        assert target.read().columns == [f"c{index}"]
        assert target.describe().is_view == (publish is publish_view)
        assert list_leftover_tables(target) == []


def test_table_can_be_rebuilt_from_itself(workspace):
    target = workspace.target("t")
    build_table(target, "SELECT 1 AS a")
    assert_rows_equal(build_table(target, "SELECT a + 1 AS a FROM {this}"), [(2,)])


@pytest.mark.parametrize("partition_by", [{}, {"odd": "a % 2"}])
def test_failed_build_preserves_existing_table(workspace, frame, partition_by):
    target = workspace.target("t", partition_by=partition_by)
    original_rows = build_table(target, frame("a int", (1,), (2,), (None,))).collect()
    with pytest.raises(Exception, match="broken model"):
        build_table(target, failing(frame("a int", (3,))))
    assert_rows_equal(target.read(), original_rows)
    assert list_leftover_tables(target) == []


@pytest.mark.parametrize("publish", [build_table, publish_view])
@pytest.mark.parametrize(
    "query", ["SELECT unknown", "SELECT * FROM {name}", "DROP TABLE {name}"]
)
def test_invalid_view_preserves_existing_relation(workspace, publish, query):
    target = workspace.target("t")
    publish(target, "SELECT 1 AS a")
    with pytest.raises(AnalysisException):
        publish_view(target, query.format(name=target.name))
    assert_rows_equal(target.read(), [(1,)])
    assert list_leftover_tables(target) == []


def test_cleanup_does_not_drop_similarly_named_tables(workspace):
    similar_targets = [
        workspace.target(name) for name in ("t__backup", "t__tmp", "t__tmp_2024")
    ]
    for target in (*similar_targets, workspace.target("t")):
        build_table(target, "SELECT 1 AS a")
    assert all(target.describe() for target in similar_targets)


def test_failing_pre_hook_aborts_build(workspace):
    target = workspace.target(
        "t", hooks=Hooks(pre=["SELECT assert_true(id > 0) FROM range(1)"])
    )
    with pytest.raises(Exception, match="is not true"):
        build_table(target, "SELECT 1 AS a")
    assert target.describe() is None


def test_failed_build_skips_post_hook(workspace, frame):
    log_table = workspace.target("log")
    create_table(log_table, frame("hook string"))
    insert_template = f"INSERT INTO {log_table.name} VALUES ('{{}}')"
    pre, header, post = map(insert_template.format, ("pre", "header", "post"))
    target = workspace.target("t", hooks=Hooks([pre], header, [post]))
    with pytest.raises(Exception, match="broken model"):
        build_table(target, failing(frame("a int", (1,))))
    assert_rows_equal(log_table.read(), [("pre",), ("header",)])


@pytest.mark.parametrize("publish", [build_table, publish_view])
def test_descriptions_with_special_characters_round_trip(spark, workspace, publish):
    description = Description("It's \\ ${x} 100%\n'é'", "token url")
    target = workspace.target(
        "t", docs=Docs(description, {"URL.a": description, "gone": description})
    )
    publish(target, "SELECT 1 AS `url.a`, 2 AS b")
    report_df = live_catalog_report(
        spark, [workspace.schema.upper(), "no_such_schema"]
    ).select(
        "table_comment", "table_label", "column_name", "column_comment", "column_label"
    )
    texts = (description.long, description.short)
    assert_rows_equal(report_df, [(*texts, "url.a", *texts), (*texts, "b", None, None)])


@pytest.mark.parametrize("loader", [Incremental(), Incremental(key="a")])
def test_loads_preserve_existing_descriptions_and_add_new_ones(
    spark, workspace, loader
):
    initial_docs = Docs(
        Description("long", "short"), {"a": Description("first", "1st")}
    )
    target = workspace.target("t", docs=initial_docs)
    build_table(target, "SELECT 1 AS a, 1 AS b")
    spark.sql(f"ALTER TABLE {target.name} SET TBLPROPERTIES ('team' = 'finance')")
    new_docs = Docs(columns={"b": Description("second", "2nd")})
    loader.load(target.using(docs=new_docs), "SELECT 2 AS a, 2 AS b")
    report_df = live_catalog_report(spark, [workspace.schema])
    assert_rows_equal(
        report_df.select(
            "table_comment", "table_label", "column_comment", "column_label"
        ),
        [("long", "short", "first", "1st"), ("long", "short", "second", "2nd")],
    )
    assert target.describe().definition.properties == {"team": "finance"}


def test_catalog_report_lists_partitioned_table_as_one_logical_table(spark, workspace):
    docs = Docs(Description("long"), {"a": Description("first")})
    build_table(
        workspace.target("t", partition_by={"odd": "a % 2"}, docs=docs), "SELECT 1 AS a"
    )
    report_df = live_catalog_report(spark, [workspace.schema]).select(
        "table_name", "table_type", "table_comment", "column_name", "column_comment"
    )
    assert_rows_equal(
        report_df,
        [("t", "table", "long", "a", "first"), ("t", "table", "long", "odd", None)],
    )


def test_insert_by_position(workspace):
    target = workspace.target("t")
    create_table(target, "SELECT 1 AS a, 2 AS b")
    insert_by_position(target, "SELECT 3 AS b, 4 AS a")
    with pytest.raises(SchemaMismatchError, match="2 columns"):
        insert_by_position(target, "SELECT 5")
    assert_rows_equal(target.read(), [(1, 2), (3, 4)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_alter_column_types_is_atomic(workspace, frame, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    target = workspace.target("t")
    create_table(
        target, frame("a string, b string", ("2024-01-01", "1"), (None, "many"))
    )
    with pytest.raises(Exception, match="Cannot convert b to int: many"):
        alter_column_types(target, {"a": "date", "b": "int"})
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        alter_column_types(target, {"b": "varchar(2)"})
    with pytest.raises(SchemaMismatchError):
        alter_column_types(target, {"c": "int"})
    alter_column_types(target, {"A": "date"})
    assert target.read().dtypes == [("a", "date"), ("b", "string")]
    assert_rows_equal(target.read(), [(date(2024, 1, 1), "1"), (None, "many")])


@pytest.mark.parametrize("loader", [Incremental(), Incremental(key="a")])
def test_load_does_not_modify_adopted_files(workspace, frame, tmp_path, loader):
    external_dir = tmp_path / "given"
    frame("a int", (1,)).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    target = adopt_files(workspace.target("t"), str(external_dir))
    loader.load(target, frame("a int", (2,)))
    assert_rows_equal(target.read(), [(1,), (2,)])
    assert sorted(external_dir.iterdir()) == original_files


def test_empty_string_is_not_silently_stored_as_null_partition(workspace, frame):
    target = workspace.target("t", partition_by={"code": "code"})
    with pytest.raises(Exception, match="would become null"):
        build_table(target, frame("a int, code string", (1, "")))
