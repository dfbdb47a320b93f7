"""Find and rank the root-to-leaf paths of reply trees using self-joins on ids only.

Each join doubles the number of ancestors aggregated per message (pointer jumping), so a path of n messages takes
log n joins. Paths are ranked by those aggregates, and only the selected ones are expanded to one row per message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.llm.workspace import Workspace
from tripmesh.operators.columns import explode_cases

MESSAGE_KEY = ["tree", "message_id"]
PATH = ["tree", "leaf_id", "branch_rank", "score", "n_messages"]

# Sum scores in fixed point (billionths) so that equal means tie regardless of summation order.
_SCORE_SCALE = 1e9
_SUM_COLUMN_TYPES = {
    "n_messages": "long",
    "n_scored": "long",
    "points": "decimal(37, 0)",
}


def select_best_paths(
    nodes: DataFrame, max_branches: int | None, workspace: Workspace
) -> DataFrame:
    """Return one row per message on each tree's best paths: ``PATH``, ``message_id`` and ``position`` (root is 0).

    ``nodes`` has one row per ``MESSAGE_KEY``, with its ``parent_id`` and ``score``.
    """
    levels = _build_ancestor_levels(nodes, workspace)
    parents = levels[0].select("tree", F.col("above").alias("message_id")).distinct()
    mean_score = F.try_divide("points", "n_scored").cast("double") / _SCORE_SCALE
    leaves = (
        _select_rooted_paths(levels)
        .join(parents, MESSAGE_KEY, "anti")
        .withColumns({"leaf_id": F.col("message_id"), "score": mean_score})
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.col("score").desc_nulls_last(), "leaf_id"
    )
    ranked = leaves.withColumn("branch_rank", F.row_number().over(rank_window))
    # Spark also applies this limit before the shuffle, so the leaves of a very wide tree do not all land in one task.
    return _expand_paths(
        (
            ranked
            if max_branches is None
            else ranked.where(F.col("branch_rank") <= max_branches)
        ),
        levels,
    )


def _build_ancestor_levels(nodes: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Build the levels, where level k sums the ``_SUM_COLUMN_TYPES`` columns over up to 2**k messages towards the root.

    ``above`` is the next ancestor beyond that path segment. It is null once the segment is known to include its root,
    and the message is then excluded from later levels.
    """
    scaled_score = (F.col("score") * _SCORE_SCALE).try_cast("decimal(28, 0)")
    initial_values = {
        "n_messages": F.lit(1),
        "n_scored": scaled_score.isNotNull(),
        "points": F.coalesce(scaled_score, F.lit(0)),
    }
    sums = (
        initial_values[name].cast(dtype).alias(name)
        for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    levels = [
        workspace.store(
            nodes.select(*MESSAGE_KEY, F.col("parent_id").alias("above"), *sums)
        )
    ]
    while True:
        levels.append(workspace.store(_build_next_level(levels)))
        n_rooted, n_unresolved = (
            levels[-1].agg(F.count_if(F.isnull("above")), F.count("above")).first()
        )
        # If no segment reached a root in this iteration, all unresolved segments lead into cycles.
        if not (n_rooted and n_unresolved):
            return levels


def _build_next_level(levels: list[DataFrame]) -> DataFrame:
    """Extend each unresolved segment of the last level with the longest segment of its next ancestor."""
    unresolved = levels[-1].where(F.col("above").isNotNull())
    next_segment = F.struct("above", *_SUM_COLUMN_TYPES).alias("onward")
    ancestors = unresolved.union(_select_rooted_paths(levels)).select(
        "tree", F.col("message_id").alias("above"), next_segment
    )
    sums = (
        (F.col(name) + F.zeroifnull(f"onward.{name}")).cast(dtype).alias(name)
        for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    return unresolved.join(ancestors, ["tree", "above"], "left").select(
        *MESSAGE_KEY, "onward.above", *sums
    )


def _select_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).where(F.col("above").isNull())


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path by binary lifting, taking the longest jumps first."""
    position = F.col("position")
    path_nodes = leaves.select(
        *PATH, "message_id", (F.col("n_messages") - 1).alias("position")
    )
    for power, level in reversed(list(enumerate(levels[:-1]))):
        current = {"message_id": F.col("message_id"), "position": position}
        ancestor = {"message_id": F.col("above"), "position": position - 2**power}
        joined = path_nodes.join(
            level.select(*MESSAGE_KEY, "above"), MESSAGE_KEY, "left"
        )
        path_nodes = joined.select(*PATH, explode_cases([current, ancestor])).where(
            position >= 0
        )
    return path_nodes
