from itertools import pairwise

import pyarrow as pa

from tablecraft.llm.batches import map_groups
from tablecraft.llm.components import connected_components
from tablecraft.session import IntermediateTables
from tests.helpers import assert_rows_equal


def test_connected_components_handles_long_chain_star_and_self_loop(frame):
    edges = [
        *pairwise(range(200)),
        *((500, leaf) for leaf in range(501, 700)),
        (900, 900),
        (1, 0),
    ]
    with IntermediateTables() as intermediates:
        components = dict(
            connected_components(frame("a int, b int", *edges), intermediates).collect()
        )
    assert components.keys() == {*range(200), *range(500, 700)}
    assert (
        {components[node] for node in range(200)}
        == {components[0]}
        != {components[500]}
    )
    assert {components[node] for node in range(500, 700)} == {components[500]}


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})

    def compute_group_sizes(table, offsets):
        keys = table["k"].to_numpy()[offsets[:-1]]
        return pa.record_batch({"k": keys, "n": offsets[1:] - offsets[:-1]})

    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS k")
    actual_df = map_groups(df, ["k"], compute_group_sizes, "k bigint, n bigint")
    assert_rows_equal(actual_df, [(k, 2 * k + 1) for k in range(10)])
