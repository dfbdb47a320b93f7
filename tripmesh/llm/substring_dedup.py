"""Substring deduplication: remove long repeated word sequences, found by iteratively doubling the window length.

A window can only repeat if both its halves do. So all windows of a short length are compared once, and only those
that repeat are extended to twice the length, until the target length is reached or no candidates remain. A longer
window's fingerprint is derived from those of its halves, so the texts are not rescanned between iterations.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm import arrays
from tripmesh.llm.documents import join_findings, to_keyed_bytes, total, text_or_empty
from tripmesh.llm.expressions import (
    SPACE,
    WORD,
    covered_length,
    gaps_between,
    bind_once,
    words,
)
from tripmesh.llm.fingerprints import (
    combine,
    doubling_steps,
    reduce_windows,
    word_fingerprints,
)
from tripmesh.llm.repeats import (
    BLOCK_BYTES,
    PositionedFingerprints,
    covered_spans,
    find_repeats,
    refine_repeats,
)
from tripmesh.llm.workspace import Workspace, materialize

# A deliberately low estimate, which errs towards more and smaller buckets.
_BYTES_PER_WORD = 4


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    doublings: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences are removed, and all are matched against the original input. The search starts at the length that
    reaches ``window`` in ``doublings`` steps: 9, 18 and 35 words by default. Windows are compared by 64-bit fingerprints.

    Every input row is returned, with ``text`` deduplicated and with ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive). Remaining words keep their trailing whitespace.
    Null, empty and short texts are unchanged, and long texts are processed in full. A duplicate row counts as another
    occurrence of its text. Ids only label rows, so they may be null or duplicated. Empty input returns no rows.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings not negative")
    texts = to_keyed_bytes(docs)
    length = math.ceil(window / 2**doublings)
    estimated_count = total(texts, F.length("text")) // _BYTES_PER_WORD
    with Workspace() as workspace:
        repeats = workspace.store(
            find_repeats(
                texts,
                partial(_fingerprint_windows, length=length),
                estimated_count,
                block_bytes,
            )
        )
        for step in doubling_steps(length, window):
            n_candidates = total(repeats, "n_fingerprints")
            if not n_candidates:
                break
            repeats = workspace.replace(
                repeats,
                refine_repeats(
                    repeats, partial(_extend_windows, step=step), n_candidates
                ),
            )
        spans = materialize(covered_spans(repeats, before=0, after=window))
    return join_findings(
        docs, spans, lambda findings: _word_removal_columns(findings["spans"])
    )


def _fingerprint_windows(
    texts: list[bytes], length: int
) -> tuple[PositionedFingerprints, np.ndarray]:
    doc_fingerprints = [word_fingerprints(text) for text in texts]
    offsets = arrays.offsets([len(fingerprints) for fingerprints in doc_fingerprints])
    positions = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    return (
        PositionedFingerprints(
            positions,
            reduce_windows(np.concatenate(doc_fingerprints), length)[positions],
        ),
        offsets,
    )


def _extend_windows(
    repeats: PositionedFingerprints, doc_ends: np.ndarray, step: int
) -> PositionedFingerprints:
    """Extend windows by ``step`` words by combining repeated windows that start ``step`` apart in the same document."""
    positions, fingerprints = repeats
    right_indices = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    doc_rows = np.searchsorted(doc_ends, positions, side="right")
    can_extend = (positions[right_indices] == positions + step) & (
        doc_rows[right_indices] == doc_rows
    )
    return PositionedFingerprints(
        positions[can_extend],
        combine(fingerprints[can_extend], fingerprints[right_indices[can_extend]]),
    )


def _word_removal_columns(repeat_spans: Column) -> dict[str, Column]:
    def join_remaining_words(tokens: Column) -> Column:
        segments = gaps_between(
            repeat_spans, F.size(tokens), lambda start, n: F.slice(tokens, start, n)
        )
        return F.array_join(F.flatten(segments), "")

    cleaned_text = bind_once(
        F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0), join_remaining_words
    )
    removed_spans = F.coalesce(
        F.transform(repeat_spans, lambda span: span.dropFields("least")), F.array()
    )
    return {
        "text": F.when(repeat_spans.isNull(), F.col("text")).otherwise(cleaned_text),
        "n_words": F.size(words(text_or_empty())).cast("long"),
        "n_removed": covered_length(removed_spans),
        "removed_spans": removed_spans,
    }
