"""Test query plan properties that affect performance on large, skewed tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, format_string, spark_partition_id

from tablecraft import Buckets, Incremental, SnapshotRule, create_table, take_snapshot
from tablecraft.errors import SettingError
from tablecraft.operators.feeds import get_latest_per_key
from tablecraft.operators.hot_keys import HOT_KEY_ROWS_SETTING, HotKeys
from tablecraft.operators.joins import lookup
from tablecraft.operators.quality import count_duplicate_keys_by_scope
from tablecraft.operators.strategies import DeleteInsert, Merge
from tablecraft.operators.timeline import Timeline
from tablecraft.plans.snapshot import PARTITION_BY_CLOSE_DAY
from tablecraft.session import IntermediateTables, truncate_lineage, get_checkpoint_dir
from tests.helpers import assert_rows_equal, day, get_executed_plan, rows_moved

NUM_ROWS = 120_000


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling broadcast joins and using many shuffle partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["_salt", "skew=true"])
def remedy(request, settings):
    """Enable either salting or AQE skew joins, and return the marker expected in the plan."""
    if request.param == "_salt":
        settings(
            {
                HOT_KEY_ROWS_SETTING: "500",
                "spark.sql.adaptive.skewJoin.enabled": "false",
            }
        )
    else:
        settings(
            {
                HOT_KEY_ROWS_SETTING: str(NUM_ROWS),
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            }
        )
    return request.param


def make_skewed_df(spark, hot_key="0"):
    """Return a DataFrame in which a third of the rows have the key ``hot_key``."""
    df = spark.range(NUM_ROWS, numPartitions=64)
    return df.selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS k", "xxhash64(id) AS v")


def largest_task_share(df):
    sizes = [
        row[1]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot", ["0", "NULL"])
@pytest.mark.parametrize(
    "combine",
    [
        Merge("k").apply,
        Merge("k", ["source.v > target.v"]).apply,
        DeleteInsert(["k", "k + 1"]).apply,
        lambda df, source: lookup(df, source.withColumnRenamed("v", "w"), ["k"]),
    ],
    ids=["merge", "merge with predicates", "delete and insert", "lookup"],
)
def test_hot_key_join_is_distributed_across_tasks(spark, combine, hot, remedy):
    source = get_latest_per_key(
        spark.range(5000).selectExpr("id AS k", "id AS v"), "k", "v"
    )
    result = combine(make_skewed_df(spark, hot), source)
    plan = get_executed_plan(result)
    assert remedy in plan
    assert not any(
        node in plan for node in ("Cartesian", "Broadcast", "Python", "SinglePartition")
    )
    assert largest_task_share(result) < 0.06


@pytest.mark.usefixtures("as_if_large")
def test_merge_does_not_shuffle_table_bucketed_by_merge_key(spark, workspace):
    def make_df(start, end):
        return spark.range(start, end).selectExpr("id AS k", f"{start} AS v")

    target = workspace.target("t")
    create_table(target.using(buckets=Buckets(4, ["K"])), make_df(0, 100))
    Incremental(key="k").load(target, make_df(90, 110))
    assert_rows_equal(target.read(), make_df(0, 90).union(make_df(90, 110)).collect())
    assert len(target.read().inputFiles()) == 4

    merged = Merge("k").apply(target.read(), make_df(5, 7))
    scans = [
        line for line in get_executed_plan(merged).splitlines() if "FileScan" in line
    ]
    assert scans and all("Bucketed: true" in line for line in scans)


@pytest.mark.usefixtures("as_if_large")
def test_null_key_rows_are_distributed_across_tasks(spark):
    assert (
        largest_task_share(get_latest_per_key(make_skewed_df(spark, "NULL"), "k", "v"))
        < 0.06
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_timeline_is_distributed_across_tasks(spark, settings):
    time_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * (v % 1e8)"
    df = make_skewed_df(spark).withColumn("at", expr(time_expr))

    def measure_skew(slice_rows):
        settings({HOT_KEY_ROWS_SETTING: str(slice_rows)})
        return largest_task_share(Timeline(df, ["k"], "at").with_next_time(df, "next"))

    assert measure_skew(NUM_ROWS) > 1 / 3
    assert measure_skew(500) < 0.06


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_salted_when_join_key_types_differ(spark, settings):
    settings(
        {HOT_KEY_ROWS_SETTING: "500", "spark.sql.adaptive.skewJoin.enabled": "false"}
    )
    df = make_skewed_df(spark).withColumn("k", format_string("%06d", "k"))
    joined = lookup(
        df, spark.range(NUM_ROWS).selectExpr("int(id) AS k"), ["k"], "inner"
    )
    assert joined.count() == NUM_ROWS
    assert largest_task_share(joined) < 0.06


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("predicates", [[], ["source.v > target.v"]])
def test_merge_samples_each_side_once(spark, predicates):
    source = spark.range(NUM_ROWS).selectExpr(
        "id AS k", "id AS v", "0 AS only_in_source"
    )
    with patch("tablecraft.operators.joins.HotKeys", wraps=HotKeys) as hot_keys_spy:
        Merge("k", predicates).apply(make_skewed_df(spark), source)
    sampled_dfs = [call.args[0] for call in hot_keys_spy.call_args_list]
    assert ["only_in_source" in df.columns for df in sampled_dfs] == [False, True]


def test_many_small_partitions_are_written_by_several_tasks(spark, workspace, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionNum": "4"})
    target = workspace.target("t", partition_by={"day": "id % 24"})
    files = create_table(target, spark.range(24_000)).inputFiles()
    assert len(files) == 24
    assert len({Path(uri).name.split("-")[1] for uri in files}) > 1


def test_merge_prunes_partitions_excluded_by_predicates(workspace, frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = workspace.target("t", partition_by={"month": "month"})
    create_table(
        target, frame("id int, v int, month int", (1, 0, 1), (2, 0, 2), (3, None, 2))
    )
    [pruned_file] = (
        Path(urlparse(uri).path)
        for uri in target.read().inputFiles()
        if "month=1" in uri
    )
    original_bytes = pruned_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    pruned_file.write_bytes(bytes(len(original_bytes)))
    loader = Incremental(key="id", predicates=["target.month >= 2", "target.v = 0"])
    loader.load(
        target, frame("id int, v int, month int", (1, 9, 1), (2, 9, 2), (3, 9, 2))
    )
    pruned_file.write_bytes(original_bytes)
    assert_rows_equal(
        target.read(), [(1, 0, 1), (1, 9, 1), (2, 9, 2), (3, None, 2), (3, 9, 2)]
    )


def test_large_increment_with_few_keys_does_not_shuffle_target(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    with IntermediateTables() as intermediates:
        change = DeleteInsert("k DIV 1000").change(
            make_skewed_df(spark).filter("k < 6000"), (), intermediates
        )
        plan = get_executed_plan(change.apply(make_skewed_df(spark)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "strategy", [Merge("k"), DeleteInsert("k")], ids=["merge", "replace"]
)
def test_key_lookup_parallelism_scales_with_table_size(spark, settings, strategy):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )

    def estimate_max_task_rows(size):
        target = spark.range(size).selectExpr(
            "id AS k", "id % 3 AS month", "string(id) AS memo"
        )
        with IntermediateTables() as intermediates:
            touched = strategy.change(
                target.filter("k % 50 = 0"), ["month"], intermediates
            ).touched(target)
            assert touched.count() == size / 50
            return largest_task_share(touched) * size

    assert estimate_max_task_rows(2_000_000) < 1.5 * estimate_max_task_rows(500_000)


def test_merge_too_large_to_broadcast_shuffles_few_unmatched_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    target = spark.range(NUM_ROWS).selectExpr("id AS k", "0 AS v")
    source = spark.range(0, NUM_ROWS + 1000, 100).selectExpr("id AS k", "1 AS v")
    with IntermediateTables() as intermediates:
        counts = (
            Merge("k")
            .change(source, (), intermediates)
            .apply(target)
            .groupBy("v")
            .count()
        )
        assert_rows_equal(counts, [(0, NUM_ROWS - 1200), (1, 1210)])
    assert (
        0
        < count_shuffled_rows(counts._jdf.queryExecution().executedPlan())
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize(
    ("merge", "stored_key", "sent_key"),
    [
        (Merge("k"), "lpad(string(n), 6, '0')", "int(n)"),
        (
            Merge("k"),
            "concat('A', n) COLLATE UTF8_LCASE",
            "concat('a', n) COLLATE UTF8_LCASE",
        ),
        (Merge(["k", "month + 1"], update_if="source.v < 900"), "-double(n)", "-n"),
        (
            Merge("k", ["target.month > 0", "source.v < target.v"]),
            "CAST(n AS DECIMAL(9,2))",
            "n",
        ),
    ],
    ids=["other type", "collated", "composite", "predicates"],
)
def test_key_prefilter_preserves_merge_result(
    spark, settings, merge, stored_key, sent_key
):
    def make_df(ids_df, number_expr, key_expr):
        numbered_df = ids_df.selectExpr(f"nullif({number_expr}, 70) AS n", "id")
        return numbered_df.selectExpr(f"{key_expr} AS k", "n % 3 AS month", "id AS v")

    target = make_df(spark.range(60_000), "id DIV 2", stored_key)
    source = make_df(spark.range(0, 40_000, 7), "id", sent_key)
    expected = merge.apply(target, source).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with IntermediateTables() as intermediates:
        assert_rows_equal(
            merge.change(source, (), intermediates).apply(target), expected
        )


def test_snapshot_shuffles_history_only_for_comparison_and_write(
    spark, workspace, settings
):
    def make_source(start, end, value):
        return spark.range(start, end).selectExpr(
            "id DIV 4 AS a", "id % 4 AS b", f"{value} AS v"
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    target = workspace.target("h", partition_by=PARTITION_BY_CLOSE_DAY)
    rule = SnapshotRule("a || '-' || b")
    take_snapshot(target, make_source(0, NUM_ROWS, 0), rule, run_at=day(1))
    with rows_moved(spark) as metrics:
        take_snapshot(
            target,
            make_source(NUM_ROWS - 1000, NUM_ROWS + 1000, 1),
            rule,
            run_at=day(2),
        )
    counts = target.read().groupBy("v", "scd_valid_to").count()
    assert_rows_equal(
        counts, [(0, None, NUM_ROWS - 1000), (0, day(2), 1000), (1, None, 2000)]
    )
    assert 0 < metrics["shuffled"] < 2.5 * NUM_ROWS


def test_uniqueness_check_scopes_share_one_scan_and_one_key_shuffle(frame):
    df = truncate_lineage(
        frame("k int, v int", (1, 1), (1, 2), (None, 1), (None, 1), (2, None))
    )
    counts = count_duplicate_keys_by_scope(
        df, ["k"], {"all": "", "low": "v < 2", "high": "v > 2"}
    )
    plan = get_executed_plan(counts)
    assert (plan.count("FileScan"), plan.count("hashpartitioning")) == (1, 1)
    assert_rows_equal(counts, [("all", 5, 1), ("low", 3, 0), ("high", 0, 0)])


def test_intermediate_tables_are_deleted_on_release_or_exit(spark):
    with IntermediateTables() as intermediates:
        first, second = (intermediates.store(spark.range(1)) for _ in range(2))
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (first, second)]
        intermediates.release(first, spark.range(1))
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].parent.exists()


def test_truncate_lineage_writes_to_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert get_checkpoint_dir(spark) in truncate_lineage(spark.range(1)).inputFiles()[0]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
