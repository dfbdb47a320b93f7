"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tripmesh.llm import linking
from tripmesh.llm.minhash import MinHash
from tripmesh.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tripmesh.llm.queries import near_duplicates


def assert_matches_brute_force(spark, pairs, **kwargs):
    actual = collect_tuples(
        near_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, pairs)), **kwargs
        )
    )
    assert Counter(actual) == Counter(brute_force.near_duplicate_groups(pairs))
    return actual


@pytest.mark.parametrize(
    "pairs", [EDGE_CASE_DOCUMENTS, [], [(1, None)]], ids=["odd", "empty", "null"]
)
def test_edge_case_documents(spark, pairs):
    assert_matches_brute_force(spark, pairs)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    at_threshold, below_threshold, chain_words = (
        generate_text(seed, 600).split() for seed in range(3)
    )
    texts = [
        at_threshold[:104],
        at_threshold[:79],
        below_threshold[:104],
        below_threshold[:78],
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 500, 10)]
    actual = assert_matches_brute_force(spark, list(enumerate(map(" ".join, texts))))
    assert [component for _, _, component, _ in actual] == [0, 0, 2, 3] + [4] * 50


def test_groups_larger_than_tile_size_stay_connected(spark):
    original = generate_text(1, 120)
    variants = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(70)
    ]
    outlier_near_duplicates = [f"{text} more" for text in variants[5::6]]
    shared_passage_texts = [
        f"{PASSAGE} {generate_text(seed, 4 + seed % 25)}" for seed in range(2, 60)
    ]
    texts = [
        *variants,
        *outlier_near_duplicates,
        *shared_passage_texts,
        *[original] * 40,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), tile_size=8)


def test_documents_sharing_only_a_passage_skip_pairwise_comparison(spark, monkeypatch):
    compared_nodes = set()
    original_fn = linking._strays_with_every_tile

    def record_compared_nodes(tiled_df):
        compared_nodes.update(collect_tuples(tiled_df, "node"))
        return original_fn(tiled_df)

    monkeypatch.setattr(linking, "_strays_with_every_tile", record_compared_nodes)
    texts = [f"{PASSAGE} {generate_text(seed, 25)}" for seed in range(300)]
    assert_matches_brute_force(
        spark,
        list(enumerate([*texts, *(f"{text} more" for text in texts[:5])])),
        tile_size=4,
    )
    assert len(compared_nodes) == 10


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    word_lists = [generate_text(seed, 204).encode().split() for seed in range(200)]
    texts = [b" ".join(words[:length]) for length in (204, 104) for words in word_lists]
    sketches = minhash.sketch(
        pa.table({"id": range(400), "text_hash": range(400), "text": texts})
    )
    full_signatures, half_signatures = np.frombuffer(
        b"".join(sketches["signature"].to_pylist()), np.uint64
    ).reshape(2, 200, 4 * bits)
    assert minhash.estimate(full_signatures, half_signatures).mean() == pytest.approx(
        0.5, abs=0.015
    )
    assert minhash.estimate(
        full_signatures, half_signatures[::-1]
    ).mean() == pytest.approx(0, abs=0.015)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 100)
    pairs = [
        (3, text),
        *[(2, replace_random_words(text, 1, 1))] * 2,
        (2, text),
        (4, generate_text(2, 50)),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, pairs))
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [(2,), (4,), (5,), (6,)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    expected = brute_force.near_duplicate_groups(
        load_sample_documents(spark, medium_data)
    )
    assert collect_tuples(near_duplicates(spark, medium_data)) == list(expected)
