"""Tests that deduplication with sharded suffix arrays matches a brute-force lookup of all substrings."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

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
from tripmesh.llm.queries import earlier_string_removal
from tripmesh.llm.suffix_dedup import SHARD_BYTES, remove_earlier_strings


def assert_matches_brute_force(spark, documents, width, shard_bytes):
    deduped_df = remove_earlier_strings(
        with_conflicting_columns(make_documents_df(spark, documents)),
        width,
        shard_bytes,
    )
    actual = collect_tuples(
        deduped_df, "doc_id", "n_bytes", F.size("removed_spans"), "kept_bytes"
    )
    assert Counter(actual) == Counter(
        brute_force.without_earlier_strings(documents, width)
    )
    assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_edge_case_documents_match_brute_force(spark, shard_bytes):
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS, 50, shard_bytes)


def test_long_near_duplicates_and_frequent_substring_across_shards(spark):
    texts = [replace_random_words(generate_text(0, 3000), seed, 5) for seed in range(3)]
    texts += [
        f"{generate_text(seed, 9)} {PASSAGE[:60]} {generate_text(-seed - 0.5, 9)}"
        for seed in range(1, 300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, 1000)


def test_heavily_duplicated_rows(spark):
    first_doc = (1, f"{generate_text(1, 20)} {PASSAGE}")
    second_doc = (2, f"{PASSAGE} {generate_text(2, 20)} {PASSAGE}")
    assert_matches_brute_force(
        spark, [first_doc, second_doc] * 300 + [(3, PASSAGE)], 50, 20_000
    )


@pytest.mark.parametrize("width", [1, 12])
def test_random_texts_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    documents = [
        (rng.randrange(50), "".join(rng.choices("a\0", k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, documents, width, 256)


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    deduped_df = remove_earlier_strings(
        make_documents_df(spark, [(1, "abcdé"), (2, "abcdè!")]), width=5
    )
    assert collect_tuples(deduped_df, "doc_id", "text", "kept_bytes")[1] == (
        2,
        "�!",
        b"\xa8!",
    )


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, generate_text(1, 50))]])
def test_input_without_duplicates_is_unchanged(spark, pairs):
    assert (
        collect_tuples(
            remove_earlier_strings(make_documents_df(spark, pairs)), "doc_id", "text"
        )
        == pairs
    )


def test_query_on_sample_corpus(spark, small_data):
    expected = brute_force.without_earlier_strings(
        load_sample_documents(spark, small_data), 50
    )
    digests = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in expected
    ]
    assert collect_tuples(earlier_string_removal(spark, small_data)) == digests
