"""Find duplicate fingerprints across a corpus, shuffling about ten bytes per fingerprint.

Documents are read in blocks. Each block partitions its fingerprints into buckets by value and emits one row, a packed
batch, per bucket. Each bucket drops the fingerprints it received only once, and the batches are regrouped by block.

Fingerprints are deduplicated within each block to limit skew: even one that makes up a third of the corpus reaches
its bucket only once per block. All occurrences of these local duplicates are stored in the block's metadata batch,
which passes through the bucket stage unchanged and also holds the block's document index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripmesh.llm import arrays
from tripmesh.llm.documents import DOC_KEY
from tripmesh.llm.workspace import compute_num_groups

BLOCK_BYTES = 1 << 23
BUCKET_FINGERPRINTS = 1 << 21

_PACKED_BATCH_SCHEMA = "block long, bucket int, n_fingerprints long, fingerprints binary, low binary, high binary, listing binary"
_SPANS_SCHEMA = (
    "id long, text_hash long, spans array<struct<start: int, end: int, least: long>>"
)
_DOC_INDEX_DTYPE = np.dtype(
    [("id", "<i8"), ("text_hash", "<i8"), ("start", "<i8"), ("end", "<i8")]
)


class PositionedFingerprints(NamedTuple):
    """Fingerprints sorted by position. Positions are word or byte offsets into a block's concatenated documents."""

    positions: np.ndarray
    fingerprints: np.ndarray


def find_repeats(
    texts: DataFrame,
    fingerprint_fn: Callable[[list[bytes]], tuple[PositionedFingerprints, np.ndarray]],
    estimated_count: int,
    block_bytes: int,
) -> DataFrame:
    """Return packed batches of the fingerprints that occur more than once in the keyed ``texts``.

    ``fingerprint_fn`` returns a block's positioned fingerprints and document offsets. ``estimated_count`` is the
    approximate total number of fingerprints.
    """
    buckets = compute_num_groups(
        texts.sparkSession, estimated_count, BUCKET_FINGERPRINTS
    )

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, rows in enumerate(
            arrays.rebatch_by_size(batches, block_bytes), first_block_id
        ):
            entries, offsets = fingerprint_fn(rows["text"].to_pylist())
            columns = [
                rows["id"].to_numpy(),
                rows["text_hash"].to_numpy(),
                offsets[:-1],
                offsets[1:],
            ]
            yield from _partition_into_buckets(
                block_id,
                np.rec.fromarrays(columns, dtype=_DOC_INDEX_DTYPE),
                entries,
                buckets,
            ).to_batches()

    # Sort the input so that a retried task builds the same blocks as the attempt whose output was lost.
    return _drop_unique_fingerprints(
        texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
            partition_blocks, _PACKED_BATCH_SCHEMA
        ),
        buckets,
    )


def refine_repeats(
    packed_batches: DataFrame,
    refine_fn: Callable[[PositionedFingerprints, np.ndarray], PositionedFingerprints],
    estimated_count: int,
) -> DataFrame:
    """Find repeats among the new fingerprints that ``refine_fn`` derives from each block's repeats and document ends."""
    buckets = compute_num_groups(
        packed_batches.sparkSession, estimated_count, BUCKET_FINGERPRINTS
    )

    def refine_block(block_batches: pa.Table) -> pa.Table:
        doc_index, entries = _reassemble_block(block_batches)
        return _partition_into_buckets(
            block_batches["block"][0].as_py(),
            doc_index,
            refine_fn(entries, doc_index["end"]),
            buckets,
        )

    return _drop_unique_fingerprints(
        packed_batches.groupBy("block").applyInArrow(
            refine_block, _PACKED_BATCH_SCHEMA
        ),
        buckets,
    )


def covered_spans(
    packed_batches: DataFrame, before: int, after: int, between_rows: bool = False
) -> DataFrame:
    """Merge the intervals ``[position - before, position + after)`` into ``spans`` for each document with repeats.

    Each span has a ``start`` and an exclusive ``end`` within its document, and its minimum fingerprint as ``least``.
    With ``between_rows``, fingerprints that repeat only within a single row are ignored.
    """

    def merge_block_spans(block_batches: pa.Table) -> pa.Table:
        doc_index, (positions, fingerprints) = _reassemble_block(
            block_batches, between_rows
        )
        doc_rows = np.searchsorted(doc_index["end"], positions, side="right")
        doc_starts = doc_index["start"][doc_rows]
        starts = np.maximum(positions - before - doc_starts, 0).astype(np.int32)
        ends = (
            np.minimum(positions + after, doc_index["end"][doc_rows]) - doc_starts
        ).astype(np.int32)
        is_span_start = arrays.is_run_start(doc_rows) | (starts > np.roll(ends, 1))
        min_fingerprints = np.minimum.reduceat(
            fingerprints, np.flatnonzero(is_span_start)
        ).view(np.int64)
        fields = [
            starts[is_span_start],
            ends[arrays.is_run_end(is_span_start)],
            min_fingerprints,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "least"])
        matched_rows, span_counts = np.unique(
            doc_rows[is_span_start], return_counts=True
        )
        spans_per_doc = pa.ListArray.from_arrays(arrays.offsets(span_counts), spans)
        return pa.table(
            {
                "id": doc_index["id"][matched_rows],
                "text_hash": doc_index["text_hash"][matched_rows],
                "spans": spans_per_doc,
            }
        )

    return (
        packed_batches.groupBy("block")
        .applyInArrow(merge_block_spans, _SPANS_SCHEMA)
        .dropDuplicates(DOC_KEY)
    )


def _partition_into_buckets(
    block_id: int, doc_index: np.ndarray, entries: PositionedFingerprints, buckets: int
) -> pa.Table:
    """Return a block's per-bucket batches, then its metadata batch. Metadata is spread over negative bucket ids."""
    is_representative, is_repeated = _occurrence_masks(entries.fingerprints)
    distinct_indices = np.flatnonzero(is_representative)
    repeated_indices = np.flatnonzero(is_repeated)
    bucket_ids = (entries.fingerprints[distinct_indices] % buckets).astype(
        np.min_scalar_type(buckets)
    )
    used_buckets, counts = np.unique(bucket_ids, return_counts=True)
    output_indices = np.concatenate(
        [distinct_indices[np.argsort(bucket_ids, kind="stable")], repeated_indices]
    )
    return _pack_batches(
        np.full(len(used_buckets) + 1, block_id),
        np.append(used_buckets, -1 - hash((block_id,)) % buckets).astype(np.int32),
        PositionedFingerprints(
            entries.positions[output_indices], entries.fingerprints[output_indices]
        ),
        arrays.offsets(np.append(counts, len(repeated_indices))),
        pa.array([b""] * len(used_buckets) + [doc_index.tobytes()]),
    )


def _drop_unique_fingerprints(packed_batches: DataFrame, buckets: int) -> DataFrame:
    """Drop fingerprints that occur only once in their bucket, leaving metadata batches unchanged.

    Each bucket runs in its own task, so parallelism scales with the data rather than a session setting.
    """

    def filter_bucket(bucket_batches: pa.Table) -> pa.Table:
        if bucket_batches["bucket"][0].as_py() < 0:
            return bucket_batches
        entries, offsets = _unpack_batches(bucket_batches)
        repeated_indices = np.flatnonzero(_occurrence_masks(entries.fingerprints)[1])
        repeats = PositionedFingerprints(
            entries.positions[repeated_indices], entries.fingerprints[repeated_indices]
        )
        offsets = np.searchsorted(repeated_indices, offsets)
        repeat_batches = _pack_batches(
            bucket_batches["block"],
            bucket_batches["bucket"],
            repeats,
            offsets,
            bucket_batches["listing"],
        )
        return repeat_batches.filter(np.diff(offsets) > 0)

    return (
        packed_batches.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, _PACKED_BATCH_SCHEMA)
    )


def _reassemble_block(
    block_batches: pa.Table, between_rows: bool = False
) -> tuple[np.ndarray, PositionedFingerprints]:
    """Rebuild a block's document index and repeated fingerprints from its packed batches."""
    doc_index, _ = arrays.unpack(block_batches["listing"], _DOC_INDEX_DTYPE)
    (positions, fingerprints), offsets = _unpack_batches(block_batches)
    if between_rows:
        _, first_indices, group_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        doc_rows = np.searchsorted(doc_index["end"], positions, side="right")
        in_other_block = np.repeat(
            block_batches["bucket"].to_numpy() >= 0, np.diff(offsets)
        )
        is_shared = (
            np.bincount(
                group_ids,
                in_other_block | (doc_rows != doc_rows[first_indices][group_ids]),
            )[group_ids]
            > 0
        )
        positions = positions[is_shared]
        fingerprints = fingerprints[is_shared]
    positions, distinct_indices = np.unique(positions, return_index=True)
    return doc_index, PositionedFingerprints(positions, fingerprints[distinct_indices])


def _occurrence_masks(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of repeated values."""
    order = np.argsort(fingerprints)
    is_group_start = arrays.is_run_start(fingerprints[order])
    is_representative = np.ones_like(is_group_start)
    is_repeated = np.zeros_like(is_group_start)
    is_representative[order[~is_group_start]] = False
    is_repeated[order[~(is_group_start & arrays.is_run_end(is_group_start))]] = True
    return is_representative, is_repeated


def _pack_batches(
    block_ids,
    bucket_ids,
    entries: PositionedFingerprints,
    offsets: np.ndarray,
    doc_index,
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids,
            "bucket": bucket_ids,
            "n_fingerprints": np.diff(offsets),
            "fingerprints": arrays.pack(entries.fingerprints, offsets),
            **arrays.pack_positions(entries.positions, offsets),
            "listing": doc_index,
        }
    )


def _unpack_batches(
    packed_batches: pa.Table,
) -> tuple[PositionedFingerprints, np.ndarray]:
    positions, offsets = arrays.unpack_positions(packed_batches)
    return (
        PositionedFingerprints(
            positions, arrays.unpack(packed_batches["fingerprints"], np.uint64)[0]
        ),
        offsets,
    )
