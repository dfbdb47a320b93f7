"""Link group members that satisfy a pairwise predicate, without materializing all pairs in a group.

Each task runs a breadth-first search over a group and emits at most one link per member. A group too large for one
task is split into tiles, and its hub, a random member, is replicated to every tile. Members reachable from the hub are
already connected, so a large group of near-duplicates is resolved in one pass. Only the members not connected to the
hub (flagged as ``stray``) are then compared against every tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm import arrays
from tripmesh.llm.workspace import Workspace

# Takes pairs of row indices and returns a mask of matches. Pairs with the same first index are adjacent.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TestMaker = Callable[[list[bytes]], PairPredicate]

# With up to this many tiles of stray members, comparing them all is cheaper than prefiltering.
_FEW_TILES = 8


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: TestMaker,
    filter_linkable: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Return links (``node``, ``parent``) with the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a tile that the node occupies. ``payloads`` has
    each node's binary ``payload``, and ``make_predicate`` builds the pair predicate for a batch of payloads. If members
    not connected to their hub fill many tiles, ``filter_linkable`` first narrows the nodes of the tiled groups to
    those that could link to one another.
    """
    node = F.col("node")
    hub = F.col("hub")
    load = F.col("load")

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_key(batches, "cell"):
            roots = _breadth_first_roots(
                table["cell"].to_numpy(), make_predicate(table["payload"].to_pylist())
            )
            yield from table.drop_columns("payload").append_column(
                "parent", table["node"].take(roots)
            ).to_batches()

    def run_search(assignments: DataFrame) -> DataFrame:
        df = (
            assignments.join(payloads, "node")
            .repartition("cell")
            .sortWithinPartitions("cell", node != hub, node)
        )
        return workspace.store(
            df.mapInArrow(
                search_cells, df.drop("payload").withColumn("parent", node).schema
            )
        )

    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum(load)).alias("tiles"),
        F.min_by(node, F.xxhash64(node)).alias("hub"),
    )
    candidates = members.join(groups.where(F.col("size") > 1).drop("size"), "group")
    tiles = F.when(node == hub, _index_range(F.col("tiles"))).otherwise(
        F.array(_tile_index(F.col("tiles")))
    )
    cells = F.transform(tiles, lambda tile: F.xxhash64("group", tile))
    first_pass = run_search(candidates.withColumn("cell", F.explode(cells)))
    links = first_pass.select("node", "parent")
    tiled = first_pass.where((F.col("tiles") > 1) & (node != hub)).withColumn(
        "stray", F.col("parent") != hub
    )
    max_stray_tiles = (
        tiled.where("stray")
        .groupBy("group")
        .agg(F.sum(load).alias("load"))
        .agg(F.max(load))
        .first()[0]
    )
    if max_stray_tiles:
        if max_stray_tiles > _FEW_TILES:
            tiled = tiled.join(
                filter_linkable(tiled.select("node").distinct()), "node", "semi"
            )
        links = links.union(
            run_search(_strays_with_every_tile(tiled)).select("node", "parent")
        )
    return links.where(node != F.col("parent"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _tile_index(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node", "group"), n_tiles)


def _strays_with_every_tile(tiled: DataFrame) -> DataFrame:
    """Re-tile each group, ``stray`` members first, and assign members to one cell per tile pair with a stray tile."""
    is_stray = F.col("stray")
    stray_tiles = F.col("stray_tiles")
    other_tiles = F.col("other_tiles")
    tile_counts = tiled.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_stray, F.col("load")).otherwise(0))).alias(
            "stray_tiles"
        ),
        F.ceil(F.sum(F.when(is_stray, 0).otherwise(F.col("load")))).alias(
            "other_tiles"
        ),
    )
    tile = F.when(is_stray, _tile_index(stray_tiles)).otherwise(
        stray_tiles + _tile_index(other_tiles)
    )
    paired_tiles = _index_range(
        F.when(is_stray, stray_tiles + other_tiles).otherwise(stray_tiles)
    )
    cells = F.transform(
        paired_tiles,
        lambda other: F.xxhash64(
            "group", F.least(tile, other), F.greatest(tile, other)
        ),
    )
    return tiled.join(tile_counts.where(stray_tiles > 0), "group").select(
        "node", "hub", F.explode(cells).alias("cell")
    )


def _breadth_first_roots(cell: np.ndarray, predicate: PairPredicate) -> np.ndarray:
    """Map each row to the first row of its connected component within its cell, using a BFS vectorized over cells."""
    roots = np.arange(len(cell))
    visited = np.zeros(len(cell), dtype=bool)
    pending = np.arange(len(cell))
    while len(pending):
        is_cell_start = arrays.is_run_start(cell[pending])
        cell_index = np.cumsum(is_cell_start) - 1
        # Probe with each cell's first visited row still pending. If none, its first pending row starts a new component.
        priority = pending + len(cell) * ~visited[pending]
        probe = np.minimum.reduceat(priority, np.flatnonzero(is_cell_start))[
            cell_index
        ] % len(cell)
        is_candidate = ~visited[pending] & (pending != probe)
        probes = probe[is_candidate]
        candidates = pending[is_candidate]
        is_match = predicate(probes, candidates)
        roots[candidates[is_match]], visited[candidates[is_match]] = (
            roots[probes[is_match]],
            True,
        )
        has_unvisited = (
            np.bincount(
                cell_index[is_candidate][~is_match], minlength=cell_index[-1] + 1
            )
            > 0
        )
        pending = pending[has_unvisited[cell_index] & (pending != probe)]
    return roots
