"""Packing of document pieces into fixed-length sequences using the Sum-of-Squares bin packing algorithm.

The algorithm counts open sequences by remaining capacity, and places each piece to minimize the sum of the squared
counts. This keeps gaps of all sizes available, so most sequences end up exactly full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.documents import unique_column_name
from tripmesh.llm.workspace import materialize

GROUP_PIECES = 1 << 15


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, group_size: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    A piece whose ``length`` equals ``capacity`` gets its own sequence. The rest are hash-partitioned into groups of
    about ``group_size``, each packed independently by length alone. Duplicate rows are separate pieces and are
    distributed across groups like any others. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``. Empty input produces an empty result.
    """
    id_col = unique_column_name(pieces, "number")
    placement_col = unique_column_name(pieces, "placed")
    length = F.col("length")
    numbered = materialize(pieces.withColumn(id_col, F.monotonically_increasing_id()))
    is_invalid = ~length.between(1, capacity).eqNullSafe(True)
    n_short, n_invalid = numbered.agg(
        F.count_if(length < capacity), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("number")
        bin_ids, offsets = pack_lengths(ordered["length"].to_numpy(), capacity)
        return pa.table(
            {
                "number": ordered["number"],
                "sequence_id": ordered["number"].take(bin_ids),
                "offset": offsets,
            }
        )

    short_pieces = numbered.where(length < capacity).select(
        F.col(id_col).alias("number"), length.alias("length")
    )
    groups = short_pieces.withColumn(
        "group",
        F.pmod(F.xxhash64("number"), F.lit(max(math.ceil(n_short / group_size), 1))),
    )
    placements = groups.groupBy("group").applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    placement = F.col(placement_col)
    joined = numbered.join(
        placements.select(F.struct("*").alias(placement_col)),
        F.col(id_col) == placement["number"],
        "left",
    )
    outputs = {
        "sequence_id": F.coalesce(placement["sequence_id"], id_col),
        "offset": F.coalesce(placement["offset"], F.lit(0)),
    }
    return joined.withColumns(outputs).drop(id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    parts = F.col("parts")
    ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    output_cols = (
        ids.alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["length"].alias("lengths"),
    )
    return sequences.select("sequence_id", *output_cols)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items shorter than ``capacity``, returning each one's bin id (the bin's first item index) and offset.

    Sum-of-Squares assumes an unbounded stream, so finite input leaves some bins partially filled. The items in those
    bins are repacked longest first, opening a new bin only when necessary. If packing all items that way needs fewer
    bins, as happens when many items are short, that packing is used instead.
    """

    def repack(
        items: np.ndarray, bin_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        items = items[np.argsort(-lengths[items], kind="stable")]
        local_bin_ids, offsets[items] = pack_by_sum_of_squares(
            lengths[items].tolist(), capacity, open_freely=False
        )
        bin_ids[items] = items[local_bin_ids]
        return bin_ids, offsets

    bin_ids, offsets = pack_by_sum_of_squares(lengths.tolist(), capacity)
    in_open_bins = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    packings = (
        repack(items, bin_ids.copy(), offsets.copy())
        for items in (in_open_bins, np.arange(len(lengths)))
    )
    return min(packings, key=lambda packing: np.count_nonzero(packing[1] == 0))


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int, open_freely: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order. If ``open_freely`` is false, open a new bin only when no open bin fits the item.

    Ties prefer an open bin over a new one, and a smaller gap over a larger one.
    """
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), dtype=np.int64)
    gap_counts = np.zeros(capacity)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    for item, length in enumerate(lengths):
        # Using a gap decrements its count and increments the count of the remaining gap, unless the bin is now full.
        feasible_counts = gap_counts[length:]
        cost_delta = np.where(
            feasible_counts > 0,
            2 * (gap_counts[:-length] - feasible_counts + 1),
            np.inf,
        )
        cost_delta[0] -= 1
        remaining = int(cost_delta.argmin())
        if feasible_counts[remaining] and not (
            open_freely
            and 2 * gap_counts[capacity - length] + 1 < cost_delta[remaining]
        ):
            bin_ids[item], offsets[item] = (
                bins_by_gap[remaining + length].pop(),
                capacity - remaining - length,
            )
            gap_counts[remaining + length] -= 1
        else:
            remaining = capacity - length
        if remaining:
            bins_by_gap[remaining].append(bin_ids[item])
            gap_counts[remaining] += 1
    return bin_ids, offsets
