"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each block of queries searches
every shard, the candidates are rescored exactly, and the top results are merged across shards. Each block needs its
own copy of the index, so blocks run in waves just large enough to keep all tasks busy, and each wave's shuffle data is
released before the next wave starts.

Only valid rows are used as candidates or queries: those with a ``vec_id`` and an ``embedding`` that is not null, empty
or zero and has only finite components. Rows that share an id, including duplicate rows, are deduplicated by keeping
the smallest vector. Vectors are only compared with vectors of the same dimension. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.llm import arrays
from tripmesh.llm.neighbour_graph import (
    BATCH_SIZE,
    GraphSettings,
    prepare_queries,
    beam_search,
    build_graph,
    prepare_search_points,
)
from tripmesh.llm.workspace import (
    Workspace,
    compute_num_groups,
    materialize,
    materialize_sequentially,
)

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8192

_NODES_SCHEMA = "dimension int, shard long, node int, is_entry boolean, vec_ids array<long>, vector array<double>, edges array<int>"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A graph index stored as a plain table that can be saved and reloaded, one row per distinct vector per shard."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_size: int = SHARD_VECTORS,
    ) -> GraphIndex:
        """Index all valid rows in shards of about ``shard_size`` vectors."""
        sharded = _select_valid_vectors(embeddings).withColumn(
            "shard", _hash_bucket(math.ceil(embeddings.count() / shard_size))
        )
        return cls(
            materialize(
                sharded.groupBy("dimension", "shard").applyInArrow(
                    lambda rows: _build_shard_nodes(rows, settings), _NODES_SCHEMA
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        width: int = 200,
        block_size: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the original
        vectors in double precision. Ties are broken by ascending id. A larger beam ``width`` improves recall.
        An empty index or query set produces an empty result.
        """
        if k < 1:
            raise ValueError("k must be positive")
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        blocks_per_wave = math.ceil(
            compute_num_groups(queries.sparkSession, n_shards, 1) / n_shards
        )
        with Workspace() as workspace:
            valid_queries = workspace.store(_select_valid_vectors(queries))
            blocks = range(max(math.ceil(valid_queries.count() / block_size), 1))
            bucketed = valid_queries.withColumn("block", _hash_bucket(len(blocks)))
            waves = (
                blocks[start : start + blocks_per_wave]
                for start in blocks[::blocks_per_wave]
            )
            return materialize_sequentially(
                self._answers(bucketed, wave, range(n_shards), k, width)
                for wave in waves
            )

    def _answers(
        self, queries: DataFrame, blocks: range, shards: range, k: int, width: int
    ) -> DataFrame:
        """Return the top ``k`` results across shards for each query in the given blocks."""
        shard_queries = queries.where(
            F.col("block").between(blocks[0], blocks[-1])
        ).withColumn("shard", _explode_range(shards))
        group_keys = ["dimension", "shard", "block"]
        cogrouped = (
            self.nodes.withColumn("block", _explode_range(blocks))
            .groupBy(*group_keys)
            .cogroup(shard_queries.groupBy(*group_keys))
        )
        hits = cogrouped.applyInArrow(
            lambda nodes, block: _search_shard(nodes, block, k, max(width, k + 1)),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_rows = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )
    return deduplicated.withColumn("dimension", F.size("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_buckets, 1)))


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1])))


def _to_matrix(lists: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_shard_nodes(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors, row_to_node = np.unique(
        _to_matrix(rows["vector"], np.float64), axis=0, return_inverse=True
    )
    edges, entry = build_graph(vectors, settings)
    node_ids = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "dimension": rows["dimension"][: len(vectors)],
            "shard": rows["shard"][: len(vectors)],
            "node": node_ids,
            "is_entry": node_ids == entry,
            "vec_ids": pa.ListArray.from_arrays(
                arrays.offsets(np.bincount(row_to_node)),
                ids[np.lexsort((ids, row_to_node))],
            ),
            "vector": _to_list_array(vectors),
            "edges": _to_list_array(edges[:-1]),
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    if not nodes.num_rows or not queries.num_rows:
        return _HITS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"], np.float64)
    entry = int(nodes["is_entry"].to_numpy().argmax())
    edges = np.pad(
        _to_matrix(nodes["edges"], np.int32),
        [(0, 1), (0, 0)],
        constant_values=len(vectors),
    )
    points = prepare_search_points(vectors)
    components = np.ascontiguousarray(vectors.T)
    ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_offsets = arrays.offsets(pc.list_value_length(nodes["vec_ids"]).to_numpy())
    hits = []
    for start in range(0, queries.num_rows, BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        query_vectors = _to_matrix(batch["vector"], np.float64)
        beam, _ = beam_search(
            points, edges, entry, prepare_queries(query_vectors), width
        )
        query, slot = np.nonzero(beam < len(vectors))
        node = beam[query, slot]
        # Sum one component at a time so that identical vectors get identical scores in every shard.
        score = sum(
            query_values[query] * node_values[node]
            for query_values, node_values in zip(
                query_vectors.T, components, strict=True
            )
        )
        # Only a node's first k + 1 ids can be in the top k once the query's own id is excluded.
        id_counts = np.minimum(np.diff(id_offsets)[node], k + 1)
        query_id = np.repeat(batch["vec_id"].to_numpy()[query], id_counts)
        score = np.repeat(score, id_counts)
        hits.append(
            _top_k_hits(
                query_id,
                ids[arrays.concat_ranges(id_offsets[node], id_counts)],
                score,
                k,
            )
        )
    return pa.concat_tables(hits)


def _top_k_hits(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_id, -score, query_id))
    order = order[(query_id != vec_id)[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return pa.table([query_id[top_k], vec_id[top_k], score[top_k]], schema=_HITS_SCHEMA)
