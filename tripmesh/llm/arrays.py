"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), dtype=bool)
    start_mask[1:] = values[1:] != values[:-1]
    return start_mask


def is_run_end(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the last element of each run, given the mask of run starts."""
    return np.roll(start_mask, -1)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``target_bytes`` of ``text``. Only a table's first row can push it over."""
    pending, bytes_seen = [], 0
    for batch in batches:
        # Count one extra byte per row so that the number of empty texts per table is also bounded.
        ends = bytes_seen + offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_points = np.flatnonzero(np.diff(ends // target_bytes)).tolist()
        for start, end in pairwise([0, *split_points]):
            table, pending = pa.Table.from_batches([*pending, batch[start:end]]), []
            if table.num_rows:
                yield table
        pending.append(batch[split_points[-1] :] if split_points else batch)
        bytes_seen = ends[-1]
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of one or more groups, never splitting a group across tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = table[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between bounds into one binary value, so Spark shuffles one row instead of thousands."""
    byte_bounds = pa.array(np.asarray(bounds) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, byte_bounds, pa.py_buffer(values.tobytes())],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` back into values and bounds."""
    bounds = offsets(pc.binary_length(column).to_numpy()) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), bounds


def pack_positions(positions: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack 32-bit positions into ``low`` and ``high`` 16-bit columns. The high halves compress very well."""
    return {
        "low": pack(positions.astype(np.uint16), bounds),
        "high": pack((positions >> 16).astype(np.uint16), bounds),
    }


def unpack_positions(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_positions`` back into positions and bounds."""
    (low, bounds), (high, _) = unpack(table["low"], np.uint16), unpack(
        table["high"], np.uint16
    )
    return high.astype(np.int64) << 16 | low, bounds
