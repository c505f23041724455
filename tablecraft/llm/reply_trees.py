"""Select the best root-to-leaf paths in reply trees using pointer-jumping self-joins.

The first phase computes each message's depth and cumulative score from the root, which are used to
rank the leaves. The second phase applies the jump tables in reverse to reconstruct the paths of the
selected leaves only. A tree of depth n takes about 2 log2(n) joins, none of which produces more
rows than there are messages or output turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
)

from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return one row per turn of each conversation's top ``max_branches`` branches (all if None).

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch`` (1-based), ``score``, ``turn`` (0-based), ``role`` and
    ``text``.

    A branch's score is the mean of its message scores, ignoring null and NaN. Branches with no
    valid scores rank last. Ties are broken by longest branch, then by smallest leaf id. A message
    with a null or unknown parent is a root. Messages in a cycle and their descendants are excluded.
    Rows with a null ``conv_id`` form one conversation, and a null ``message_id`` is treated as a
    single message with no replies. Rows with the same ids are deduplicated, keeping the maximum by
    score, role and text.
    """

    def node_key(id_column: str):
        return struct("conv_id", col(id_column).alias("message_id"))

    score = nanvl(col("score").cast("double"), lit(None).cast("double")).alias("score")
    parent = when(col("parent_id").isNotNull(), node_key("parent_id")).alias("above")
    unique_messages = truncate_lineage(
        messages.groupBy(node_key("message_id").alias("node"))
        .agg(F.max(struct(score, "role", "text", parent)).alias("message"))
        .select("node", "message.*")
    )
    with IntermediateTables() as intermediates:
        jump_tables = _build_jump_tables(unique_messages, intermediates)
        parent_nodes = unique_messages.selectExpr("above AS node").distinct()
        leaves = (
            jump_tables[-1]
            .filter("above IS NULL")
            .join(parent_nodes, "node", "left_anti")
        )
        rank_window = Window.partitionBy("node.conv_id").orderBy(
            desc("score"), desc("turns"), "node"
        )
        ranked_leaves = leaves.withColumn("score", try_divide("total", "scored"))
        ranked_leaves = ranked_leaves.withColumn(
            "branch", row_number().over(rank_window)
        )
        selected_leaves = (
            ranked_leaves
            if max_branches is None
            else ranked_leaves.filter(col("branch") <= max_branches)
        )

        paths = selected_leaves.selectExpr(
            "node", "branch", "score", "turns - 1 AS turn"
        )
        for level in reversed(range(len(jump_tables) - 1)):
            paths = _with_ancestors(
                intermediates.store(paths), jump_tables[level], 2**level
            )
        paths = truncate_lineage(paths)
    turns = lookup(
        paths, unique_messages.select("node", "role", "text"), ["node"], "inner"
    )
    return turns.select("node.conv_id", "branch", "score", "turn", "role", "text")


def _build_jump_tables(
    messages: DataFrame, intermediates: IntermediateTables
) -> list[DataFrame]:
    """Build one jump table per pointer-jumping iteration.

    Table n holds each node's 2^n-th ancestor in ``above``, along with sums over up to 2^n messages
    on the path from the node towards the root.
    """
    base_table = messages.selectExpr(
        "node",
        "above",
        "1L AS turns",
        "coalesce(score, 0) AS total",
        "bigint(score IS NOT NULL) AS scored",
    )
    # Each iteration resolves at least one node to its root, until only nodes in a cycle and their
    # descendants remain unresolved.
    jump_tables, previous_count = [base_table], None
    while (
        unresolved_count := jump_tables[-1].filter("above IS NOT NULL").count()
    ) not in (0, previous_count):
        current_table = jump_tables[-1]
        previous_count = unresolved_count
        ancestors = current_table.selectExpr(
            "node AS above", "struct(above, turns, total, scored) AS upper"
        )
        joined = lookup(
            current_table.filter("above IS NOT NULL"), ancestors, ["above"]
        ).selectExpr(
            "node",
            "upper.above",
            *(
                f"{name} + coalesce(upper.{name}, 0) AS {name}"
                for name in base_table.columns[2:]
            ),
        )
        jump_tables.append(
            intermediates.store(
                current_table.filter("above IS NULL").union(joined).hint("rebalance")
            )
        )
    return jump_tables


def _with_ancestors(paths: DataFrame, jump_table: DataFrame, stride: int) -> DataFrame:
    """Append the ancestor ``stride`` turns before each turn in ``paths``, where one exists."""
    eligible_turns = paths.filter(col("turn") >= stride)
    ancestors = lookup(
        eligible_turns,
        jump_table.filter("above IS NOT NULL").select("node", "above"),
        ["node"],
    )
    return paths.union(
        ancestors.selectExpr("above", "branch", "score", f"turn - {stride}")
    )
