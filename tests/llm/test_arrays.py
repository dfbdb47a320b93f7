"""Property-based tests comparing the NumPy primitives with pure Python equivalents."""

from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmesh.llm import arrays
from tripmesh.llm.packing import pack_by_sum_of_squares
from tripmesh.llm.suffix_array import common_prefix_lengths, merge_runs, suffix_array

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
SMALL_ALPHABET = st.sampled_from(b"\x00a\xff")
PERIODIC_TEXTS = st.lists(
    st.builds(
        lambda pattern, repeats: bytes(pattern) * repeats,
        st.lists(SMALL_ALPHABET),
        st.integers(1, 9),
    )
)


@HYPOTHESIS_SETTINGS
@given(PERIODIC_TEXTS.map(b"".join), st.integers(1, 60))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    text_bytes = np.frombuffer(text, np.uint8)
    order = suffix_array(text_bytes, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert (sorted(order), prefixes) == (list(range(len(text))), sorted(prefixes))
    expected_lcp = [
        len(commonprefix(neighbours)) for neighbours in pairwise([b"", *prefixes])
    ]
    assert common_prefix_lengths(text_bytes, order, depth).tolist() == expected_lcp


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.tuples(SMALL_ALPHABET, SMALL_ALPHABET, SMALL_ALPHABET), min_size=1),
        min_size=1,
    )
)
def test_merge_runs_returns_first_occurrence_of_each_string(runs):
    strings = [string for run in runs for string in sorted(run)]
    first_indices = merge_runs(
        np.array(strings, np.uint8), arrays.offsets([len(run) for run in runs])
    )
    assert first_indices.tolist() == [strings.index(string) for string in strings]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.binary(max_size=30)), st.integers(1, 40), st.integers(1, 5))
def test_rebatch_by_size_is_bounded_and_independent_of_input_batching(
    texts, block_size, batch_rows
):
    table = pa.table({"text": pa.array(texts, pa.binary())})
    from_small_batches, from_single_batch = (
        [
            block["text"].to_pylist()
            for block in arrays.rebatch_by_size(table.to_batches(n), block_size)
        ]
        for n in (batch_rows, None)
    )
    assert (
        from_small_batches == from_single_batch and sum(from_small_batches, []) == texts
    )
    assert all(sum(map(len, block[1:])) < block_size for block in from_small_batches)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    key_batches = [
        table["key"].to_pylist() for table in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(key_batches, []) == keys and all(
        batch[-1] < next_batch[0] for batch, next_batch in pairwise(key_batches)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 11)))
def test_each_placement_minimises_sum_of_squared_gap_counts(lengths):
    def sum_of_squares(bin_loads):
        return sum(list(bin_loads.values()).count(load) ** 2 for load in range(1, 12))

    bin_loads = {}
    for item, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(lengths, 12))
    ):
        candidates = [
            bin_loads | {bin_id: load + length}
            for bin_id, load in (bin_loads | {item: 0}).items()
            if load + length <= 12
        ]
        assert offset == bin_loads.get(assigned_bin, 0)
        bin_loads[assigned_bin] = offset + length
        assert bin_loads in candidates and sum_of_squares(bin_loads) == min(
            map(sum_of_squares, candidates)
        )


def test_pack_positions_round_trip():
    positions = np.array([0, 65_535, 65_536, 2**32 - 1])
    bounds = np.array([0, *accumulate([1, 0, 3])])
    packed = pa.table(arrays.pack_positions(positions, bounds))
    np.testing.assert_equal(arrays.unpack_positions(packed), (positions, bounds))
