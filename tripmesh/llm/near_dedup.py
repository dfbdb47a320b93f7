"""Near-duplicate document detection using b-bit MinHash, verified against full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so duplicates add no further work.
2. Nodes that share an LSH band are candidates. Their packed signatures are compared by popcount, and pairs that may
   meet the similarity threshold are connected into clusters.
3. Text is fetched only for clustered nodes, once per node. Edges within a cluster are verified on the full sets.

Boilerplate shared by many documents creates oversized band buckets of dissimilar documents. An exact filter prunes
these without pairwise comparison: too many of their shingles appear in no other document of the oversized buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.llm import arrays
from tripmesh.llm.bloom import with_might_contain
from tripmesh.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_findings,
    to_keyed_bytes,
    total,
    unique_column_name,
)
from tripmesh.llm.expressions import covered_length
from tripmesh.llm.linking import TestMaker, spanning_links
from tripmesh.llm.minhash import SKETCH_SCHEMA, MinHash
from tripmesh.llm.repeats import (
    BLOCK_BYTES,
    PositionedFingerprints,
    covered_spans,
    find_repeats,
)
from tripmesh.llm.workspace import Workspace, materialize
from tripmesh.operators.graph import connected_components

TILE_DOCUMENTS = 1024

_TILE_BYTES = 1 << 23
_SKETCH_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and ``kept`` is true when
    that is the row's own id. Each task compares at most about ``2 * tile_size`` documents from a group.

    Text that is null or has no words has no shingles and never matches. Long text is not truncated. Duplicate rows get
    identical results, and rows that share only an id are evaluated independently. Null ids sort last, so
    ``component_id`` is null only when the group has no other id. Empty input produces an empty result.
    """
    return _assign_groups(docs, minhash, tile_size).select(
        F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        F.nullif("leader.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
        (F.col("id") == F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_DOCUMENTS
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of ``near_duplicate_groups``, preserving all columns."""
    leaders = (
        _assign_groups(docs, minhash, tile_size)
        .where(F.struct(*DOC_KEY) == F.col("leader"))
        .groupBy(*DOC_KEY)
        .count()
    )
    count_col = unique_column_name(docs, "rows")
    counted = join_findings(
        docs, materialize(leaders), lambda leader: {count_col: leader["count"]}
    )
    deduplicated = counted.where(F.col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return counted.where(F.col(count_col) == 1).union(deduplicated).drop(count_col)


def _assign_groups(docs: DataFrame, minhash: MinHash, tile_size: int) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``n_shingles`` and ``leader`` (the smallest key in its group)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, _SKETCH_BYTES):
            yield from minhash.sketch(batch).to_batches()

    texts = to_keyed_bytes(docs)
    with Workspace() as workspace:
        sketches = workspace.store(texts.mapInArrow(sketch_batches, SKETCH_SCHEMA))
        nodes = workspace.store(_deduplicate_sketches(sketches))
        search = _ComponentSearch(texts, nodes, minhash, tile_size, workspace)
        groups = search.confirmed_groups(search.candidate_clusters())
        node_groups = nodes.join(groups, "node", "left").select(
            "digest", *DOC_KEY, F.coalesce("component", "node").alias("group")
        )
        leaders = workspace.store(
            node_groups.groupBy("group").agg(F.min(F.struct(*DOC_KEY)).alias("leader"))
        )
        with_leaders = sketches.join(
            node_groups.join(leaders, "group").select("digest", "leader"),
            "digest",
            "left",
        )
        return materialize(
            with_leaders.select(
                *DOC_KEY,
                "n_shingles",
                F.coalesce("leader", F.struct(*DOC_KEY)).alias("leader"),
            )
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, keeping its first document's key and sketch."""
    first_doc = F.min(F.struct(*DOC_KEY, "n_shingles", "signature", "bands")).alias(
        "first"
    )
    distinct_sets = (
        sketches.where(F.col("n_shingles") > 0).groupBy("digest").agg(first_doc)
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


@dataclass(frozen=True)
class _ComponentSearch:
    """Groups sketched nodes into components. Each stage returns ``node`` and ``component`` for the linked nodes."""

    texts: DataFrame
    nodes: DataFrame
    method: MinHash
    tile_size: int
    space: Workspace

    def candidate_clusters(self) -> DataFrame:
        """Cluster nodes that share an LSH band and have sufficiently similar signatures."""
        members = self.nodes.select(
            F.explode("bands").alias("group"),
            "node",
            F.lit(1 / self.tile_size).alias("load"),
        )
        return self._connect(
            members, self.nodes.select("node", "signature"), self.method.signature_test
        )

    def confirmed_groups(self, clusters: DataFrame) -> DataFrame:
        """Within each cluster, connect nodes whose full shingle sets meet the similarity threshold."""
        node_texts = self.space.store(self._with_texts(clusters))
        load = F.least(
            F.greatest(F.length("text") / _TILE_BYTES, F.lit(1 / self.tile_size)),
            F.lit(1.0),
        )
        members = node_texts.select(
            F.col("component").alias("group"), "node", load.alias("load")
        )
        return self._connect(
            members, node_texts.select("node", "text"), self.method.exact_test
        )

    def _connect(
        self, members: DataFrame, payloads: DataFrame, predicate_factory: TestMaker
    ) -> DataFrame:
        edges = spanning_links(
            members,
            payloads.toDF("node", "payload"),
            predicate_factory,
            self._linkable,
            self.space,
        )
        return connected_components(edges, self.space.store)

    def _linkable(self, candidates: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other candidates to possibly meet the threshold."""
        minhash = self.method

        def fingerprint_shingles(
            texts: list[bytes],
        ) -> tuple[PositionedFingerprints, np.ndarray]:
            shingle_sets = [minhash.shingle_fingerprints(text) for text in texts]
            offsets = arrays.offsets(
                [len(fingerprints) for fingerprints in shingle_sets]
            )
            return (
                PositionedFingerprints(
                    np.arange(offsets[-1]), np.concatenate(shingle_sets)
                ),
                offsets,
            )

        node_texts = self.space.store(self._with_texts(candidates))
        repeats = covered_spans(
            find_repeats(
                node_texts,
                fingerprint_shingles,
                total(node_texts, "n_shingles"),
                BLOCK_BYTES,
            ),
            0,
            1,
        )
        has_min_overlap = 100 * covered_length(
            F.col("spans")
        ) >= minhash.percent * F.col("n_shingles")
        return self.space.replace(
            node_texts,
            node_texts.join(repeats, DOC_KEY).where(has_min_overlap).select("node"),
        )

    def _with_texts(self, node_subset: DataFrame) -> DataFrame:
        """Add each node's ``text``. A Bloom filter keeps nearly all other texts out of the shuffle."""
        node_keys = self.space.store(
            node_subset.join(self.nodes.select("node", *DOC_KEY, "n_shingles"), "node")
        )
        flagged = with_might_contain(
            self.texts,
            F.struct(*DOC_KEY),
            node_keys.select(F.struct(*DOC_KEY)),
            "possible",
        )
        matched = flagged.where("possible").join(
            node_keys.hint("shuffle_hash"), DOC_KEY
        )
        return matched.drop("possible").dropDuplicates(["node"])
