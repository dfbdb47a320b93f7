"""Exact substring deduplication: use suffix arrays to remove byte n-grams that occur in an earlier document.

1. Prefilter. Every n-gram has a minimizer, the smallest fingerprint among its shorter substrings. An n-gram whose
   minimizer occurs in no other document cannot be a duplicate, so only passages around shared minimizers are candidates.
2. Shard. Passages are sorted to colocate similar ones, then split into shards. Each shard is deduplicated with its
   suffix array and LCP array, leaving one sorted run with each n-gram's occurrences in its earliest document.
3. Merge. Runs are partitioned into buckets by a shorter minimizer. Equal n-grams share it, as do most adjacent ones,
   which are therefore shuffled as one segment. Each bucket merges the runs of all shards by binary search.

Fingerprints are used only for prefiltering and partitioning. Equality is always decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.llm import arrays
from tripmesh.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_findings,
    to_keyed_bytes,
    total,
    text_or_empty,
)
from tripmesh.llm.expressions import gaps_between, bind_once
from tripmesh.llm.fingerprints import reduce_windows
from tripmesh.llm.repeats import (
    BLOCK_BYTES,
    PositionedFingerprints,
    covered_spans,
    find_repeats,
)
from tripmesh.llm.suffix_array import (
    MAX_TEXT_BYTES,
    common_prefix_lengths,
    merge_runs,
    suffix_array,
)
from tripmesh.llm.workspace import Workspace, compute_num_groups, materialize

SHARD_BYTES = 1 << 19

# Minimizer length as a fraction of n-gram length. Long ones rarely repeat by chance; short ones cover more n-grams each.
_SCREENING_SHARE, _ROUTING_SHARE = 0.64, 0.4
_CACHE_BYTES = 1 << 15
_SHARDS_PER_TASK = 16
_ORIGINS_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("key", "<u4"),
    ]
)
_SPANS_SCHEMA = "id long, text_hash long, start int, end int"
_RUNS_SCHEMA = (
    "bucket long, n_strings long, text binary, origins binary, low binary, high binary"
)


def remove_earlier_strings(
    docs: DataFrame, width: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte n-gram that also occurs in a document with a smaller ``doc_id``.

    N-grams are matched against the original input and never cross documents, so first occurrences are preserved.

    Returns every input row with ``n_bytes`` (original size), ``removed_spans`` (maximal, zero-based byte offsets, end
    exclusive), the remaining ``kept_bytes``, and their decoded ``text``, where a truncated character becomes U+FFFD.
    Null, empty and short texts are unchanged, and long texts are processed in full. Rows with equal ids, such as
    duplicate rows, are not deduplicated against each other. Null ids sort last. Empty input returns no rows.
    """
    if not 1 <= width <= shard_bytes // 4 or shard_bytes * 3 // 2 > MAX_TEXT_BYTES:
        raise ValueError(
            f"width must be positive, and shard_bytes from four times that to {MAX_TEXT_BYTES * 2 // 3}"
        )
    texts = to_keyed_bytes(docs)
    with Workspace() as workspace:
        candidates = workspace.store(_find_candidate_spans(texts, width))
        passages = workspace.replace(
            candidates,
            _extract_passages(texts, candidates, width, stride=shard_bytes // 8),
        )
        spark = docs.sparkSession
        total_bytes = total(passages, F.length("text"))
        buckets = compute_num_groups(spark, total_bytes, shard_bytes)
        # AQE would size partitions by compressed bytes, which badly underestimates duplicated text.
        num_tasks = compute_num_groups(
            spark, total_bytes, _SHARDS_PER_TASK * shard_bytes
        )
        sorted_passages = passages.repartitionByRange(
            num_tasks, "likeness", "spread"
        ).sortWithinPartitions("likeness")
        deduplicate = partial(
            _deduplicate_within_shards,
            width=width,
            shard_bytes=shard_bytes,
            buckets=buckets,
        )
        shard_results = workspace.replace(
            passages,
            sorted_passages.mapInArrow(
                deduplicate, f"span struct<{_SPANS_SCHEMA}>, run struct<{_RUNS_SCHEMA}>"
            ),
        )
        within_shard_spans, runs = (
            shard_results.where(F.col(name).isNotNull()).select(f"{name}.*")
            for name in ("span", "run")
        )
        grouped_runs = _split_skewed_buckets(
            runs, width, shard_bytes, workspace
        ).groupBy("bucket")
        cross_shard_spans = grouped_runs.applyInArrow(
            lambda bucket: _find_cross_shard_duplicates(bucket, width), _SPANS_SCHEMA
        )
        spans = materialize(
            _merge_overlapping_spans(within_shard_spans.unionByName(cross_shard_spans))
        )
    return join_findings(
        docs, spans, lambda findings: _span_removal_columns(findings["spans"])
    )


class _Excerpts:
    """Concatenated document segments, each with its source document and offset."""

    def __init__(self, text: np.ndarray, origins: np.ndarray, width: int) -> None:
        self.text = text
        self.origins = origins
        self.width = width
        self.bounds = arrays.offsets(origins["length"])
        self.excerpt_at = np.repeat(
            np.arange(len(origins), dtype=np.int32), origins["length"]
        )

    def holds_string(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a full n-gram fits before the segment ends."""
        return positions + self.width <= self.bounds[1:][self.excerpt_at[positions]]

    def document_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each position."""
        return self.origins["id"][self.excerpt_at[positions]]

    def spans(self, positions: np.ndarray) -> pa.Table:
        """Return the document spans covered by the n-grams at the given positions."""
        origins, _ = self._covering(np.sort(positions), False)
        columns = {name: origins[name] for name in ("id", "text_hash", "start")}
        return pa.table(columns | {"end": origins["start"] + origins["length"]})

    def runs(self, suffixes: np.ndarray, keys: np.ndarray, buckets: int) -> pa.Table:
        """Partition sorted suffixes by key into one row per bucket, with its segments. Equal n-grams must share a key."""
        bucket_ids = (keys % buckets).astype(np.int64)
        sort_order = np.argsort(bucket_ids * len(self.text) + suffixes)
        positions = suffixes[sort_order]
        is_run_start = arrays.is_run_start(bucket_ids[sort_order])
        origins, is_span_start = self._covering(
            positions, arrays.is_run_start(keys[sort_order])
        )
        origins["key"] = keys[sort_order[is_span_start]] // buckets
        segment_ids = np.cumsum(is_span_start) - 1
        text_offsets = arrays.offsets(origins["length"])
        segment_offsets = np.append(segment_ids[is_run_start], len(origins))
        rebased_suffixes = np.empty_like(suffixes)
        run_start = text_offsets[segment_offsets][np.cumsum(is_run_start) - 1]
        rebased_suffixes[sort_order] = (
            positions
            - positions[is_span_start][segment_ids]
            + text_offsets[segment_ids]
            - run_start
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(suffixes))
        text = self.text[
            arrays.concat_ranges(positions[is_span_start], origins["length"])
        ]
        return pa.table(
            {
                "bucket": bucket_ids[sort_order[is_run_start]],
                "n_strings": np.diff(run_offsets),
                "text": arrays.pack(text, text_offsets[segment_offsets]),
                "origins": arrays.pack(origins, segment_offsets),
                **arrays.pack_positions(
                    rebased_suffixes[np.argsort(bucket_ids, kind="stable")], run_offsets
                ),
            }
        )

    def _covering(
        self, positions: np.ndarray, force_new_span: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the origins of the spans covering the n-grams at ascending positions, and a mask of span starts."""
        segment_ids = self.excerpt_at[positions]
        is_span_start = (
            force_new_span
            | arrays.is_run_start(segment_ids)
            | (positions > np.roll(positions, 1) + self.width)
        )
        origins = self.origins[segment_ids[is_span_start]]
        origins["start"] += (
            positions[is_span_start] - self.bounds[segment_ids[is_span_start]]
        )
        origins["length"] = (
            positions[arrays.is_run_end(is_span_start)]
            - positions[is_span_start]
            + self.width
        )
        return origins, is_span_start


def _count_anchor_candidates(width: int, length_fraction: float) -> int:
    """Return the number of substrings of an n-gram that are candidates for its minimizer."""
    return width - math.ceil(length_fraction * width) + 1


def _iter_anchors(
    text: np.ndarray, width: int, window_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, substring fingerprints and n-gram minimizers of each CPU-cache-sized slice."""
    for start in range(0, len(text) - width + 1, _CACHE_BYTES):
        byte_values = text[start : start + _CACHE_BYTES + width - 1].astype(np.uint64)
        fingerprints = reduce_windows(byte_values, width - window_size + 1)
        yield start, fingerprints, reduce_windows(fingerprints, window_size, np.minimum)


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    window_size = _count_anchor_candidates(width, _SCREENING_SHARE)

    def select_minimizers(
        block: list[bytes],
    ) -> tuple[PositionedFingerprints, np.ndarray]:
        position_chunks = [np.empty(0, dtype=np.int64)]
        hash_chunks = [np.empty(0, dtype=np.uint64)]
        for start, fingerprints, minimizers in _iter_anchors(
            np.frombuffer(b"".join(block), np.uint8), width, window_size
        ):
            # A substring is a minimizer if it equals the largest minimizer of the n-grams that contain it.
            selected = np.flatnonzero(
                fingerprints
                == reduce_windows(
                    np.pad(minimizers, window_size - 1), window_size, np.maximum
                )
            )
            position_chunks.append(start + selected)
            hash_chunks.append(fingerprints[selected])
        positions, unique_indices = np.unique(
            np.concatenate(position_chunks), return_index=True
        )
        return PositionedFingerprints(
            positions, np.concatenate(hash_chunks)[unique_indices]
        ), arrays.offsets([len(text) for text in block])

    expected_minimizers = 2 * total(texts, F.length("text")) // (window_size + 1)
    repeats = find_repeats(texts, select_minimizers, expected_minimizers, BLOCK_BYTES)
    return covered_spans(
        repeats, before=window_size - 1, after=width, between_rows=True
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, width: int, stride: int
) -> DataFrame:
    """Extract the text of the candidate spans. Long spans become overlapping chunks so each n-gram is intact in one."""
    spans = texts.join(candidates, DOC_KEY).select(*DOC_KEY, "text", F.inline("spans"))
    starts = F.sequence(F.col("start"), F.col("end") - width, F.lit(stride))
    chunks = spans.where(F.col("end") - F.col("start") >= width).withColumn(
        "start", F.explode(starts)
    )
    length = F.least(F.col("end") - F.col("start"), F.lit(stride + width - 1))
    text = F.substring("text", F.col("start") + 1, length)
    # Similar passages share their smallest minimizer. Rehash it, or sorting would cluster all long passages together.
    similarity_key = F.xxhash64("least").alias("likeness")
    # The salt lets range partitioning split duplicates of one passage across tasks.
    salt = F.hash("id", F.spark_partition_id()).alias("spread")
    return chunks.select(*DOC_KEY, "start", similarity_key, salt, text.alias("text"))


def _deduplicate_within_shards(
    passages: Iterator[pa.RecordBatch], width: int, shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield the spans that duplicate an earlier document in it, and sorted runs of the other n-grams."""
    window_size = _count_anchor_candidates(width, _ROUTING_SHARE)
    for table in map(
        _deduplicate_passages, arrays.rebatch_by_size(passages, shard_bytes)
    ):
        text, offsets = arrays.unpack(table["text"], np.uint8)
        columns = [
            *(table[name].to_numpy() for name in (*DOC_KEY, "start")),
            np.diff(offsets),
            np.zeros(table.num_rows),
        ]
        shard = _Excerpts(text, np.rec.fromarrays(columns, dtype=_ORIGINS_DTYPE), width)
        suffixes = suffix_array(text, width)
        is_full_ngram = shard.holds_string(suffixes)
        ngram_ids = np.cumsum(common_prefix_lengths(text, suffixes, width) < width)[
            is_full_ngram
        ]
        suffixes = suffixes[is_full_ngram]
        is_duplicate = _occurs_in_earlier_document(
            shard.document_ids(suffixes), ngram_ids
        )
        first_occurrences = suffixes[~is_duplicate]
        minimizers = np.concatenate(
            [
                slice_minimizers
                for _, _, slice_minimizers in _iter_anchors(text, width, window_size)
            ]
        )
        spans = shard.spans(suffixes[is_duplicate])
        runs = shard.runs(first_occurrences, minimizers[first_occurrences], buckets)
        outputs = [_as_struct(spans, "span"), _as_struct(runs, "run")]
        yield from pa.concat_tables(outputs, promote_options="default").to_batches()


def _deduplicate_passages(passages: pa.Table) -> pa.Table:
    """Keep one passage per document key and start. Duplicate rows share an id, so all copies would otherwise reach the merge."""
    origins = np.column_stack(
        [passages[name].to_numpy() for name in (*DOC_KEY, "start")]
    )
    return passages.take(np.sort(np.unique(origins, axis=0, return_index=True)[1]))


def _as_struct(table: pa.Table, name: str) -> pa.Table:
    fields = [column.combine_chunks() for column in table.columns]
    return pa.table({name: pa.StructArray.from_arrays(fields, table.column_names)})


def _occurs_in_earlier_document(
    doc_ids: np.ndarray, ngram_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences whose n-gram also appears in a document with a smaller id."""
    min_doc_ids = np.full(ngram_ids.max(initial=0) + 1, NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, ngram_ids, doc_ids)
    return doc_ids > min_doc_ids[ngram_ids]


def _split_skewed_buckets(
    runs: DataFrame, width: int, ngrams_per_bucket: int, workspace: Workspace
) -> DataFrame:
    """Split oversized buckets by full n-gram hash. Skew arises when one phrase occurs in many different contexts."""

    def rebucket_by_ngram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (bucket, num_splits) in enumerate(
                zip(batch["bucket"].to_pylist(), batch["parts"].to_pylist())
            ):
                segments, suffixes, _ = _unpack_runs(batch[index : index + 1], width)
                split_runs = segments.runs(
                    suffixes,
                    reduce_windows(segments.text.astype(np.uint64), width)[suffixes],
                    num_splits,
                )
                bucket_ids = pa.array(split_runs["bucket"].to_numpy() << 32 | bucket)
                yield from split_runs.set_column(0, "bucket", bucket_ids).to_batches()

    split_counts = runs.groupBy("bucket").agg(
        F.round(F.sum("n_strings") / ngrams_per_bucket).cast("long").alias("parts")
    )
    skewed_buckets = workspace.store(split_counts.where(F.col("parts") > 1))
    rebucketed_runs = runs.join(skewed_buckets, "bucket").mapInArrow(
        rebucket_by_ngram, _RUNS_SCHEMA
    )
    return runs.join(skewed_buckets, "bucket", "anti").unionByName(rebucketed_runs)


def _unpack_runs(
    runs: pa.Table | pa.RecordBatch, width: int
) -> tuple[_Excerpts, np.ndarray, np.ndarray]:
    """Return the runs' segments, the suffix positions within them, and the run offsets into the suffixes."""
    text, text_offsets = arrays.unpack(runs["text"], np.uint8)
    suffixes, run_offsets = arrays.unpack_positions(runs)
    segments = _Excerpts(text, arrays.unpack(runs["origins"], _ORIGINS_DTYPE)[0], width)
    return (
        segments,
        suffixes + np.repeat(text_offsets[:-1], np.diff(run_offsets)),
        run_offsets,
    )


def _find_cross_shard_duplicates(runs: pa.Table, width: int) -> pa.Table:
    """Return the spans of a bucket's n-grams that also occur in an earlier document in another shard."""
    segments, suffixes, run_offsets = _unpack_runs(runs, width)
    # Most segments come from duplicate groups already resolved within one shard, so their key is unique in the bucket.
    _, key_indices, counts = np.unique(
        segments.origins["key"], return_inverse=True, return_counts=True
    )
    candidate_indices = np.flatnonzero(
        (counts[key_indices] > 1)[segments.excerpt_at[suffixes]]
    )
    suffixes = suffixes[candidate_indices]
    run_offsets = np.unique(np.searchsorted(candidate_indices, run_offsets))
    ngram_ids = merge_runs(
        sliding_window_view(segments.text, width)[suffixes], run_offsets
    )
    return segments.spans(
        suffixes[
            _occurs_in_earlier_document(segments.document_ids(suffixes), ngram_ids)
        ]
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_spans = spans.withColumn(
        "opens", F.col("start") > previous_max_end
    ).withColumn("n", F.count_if("opens").over(doc_window))
    merged_spans = numbered_spans.groupBy(*DOC_KEY, "n").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    def remove_spans(text: Column) -> Column:
        segments = gaps_between(
            spans,
            F.length(text),
            lambda start, length: F.substring(text, start, length).cast("string"),
        )
        return F.array_join(segments, "")

    remaining_text = F.when(spans.isNull(), F.col("text")).otherwise(
        bind_once(F.col("text").cast("binary"), remove_spans)
    )
    return {
        "text": F.make_valid_utf8(remaining_text),
        "kept_bytes": F.coalesce(remaining_text, F.lit("")).cast("binary"),
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "removed_spans": F.coalesce(spans, F.array()),
    }
