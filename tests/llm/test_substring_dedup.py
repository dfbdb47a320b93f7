"""Tests that substring deduplication by window doubling matches a brute-force count of all windows."""

from collections import Counter
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tripmesh.llm.queries import repeated_window_removal
from tripmesh.llm.substring_dedup import remove_repeated_windows


@pytest.mark.parametrize(
    ("window", "doublings", "block_bytes"),
    [(35, 2, 1 << 23), (35, 2, 300), (6, 3, 300)],
)
def test_edge_case_documents_match_brute_force(spark, window, doublings, block_bytes):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    deduped_df = remove_repeated_windows(docs_df, window, doublings, block_bytes)
    actual = [
        (doc_id, n_words, tuple(brute_force.words(text)))
        for doc_id, n_words, text in collect_tuples(
            deduped_df, "doc_id", "n_words", "text"
        )
    ]
    assert Counter(actual) == Counter(
        brute_force.without_repeated_windows(EDGE_CASE_DOCUMENTS, window)
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_removes_only_full_windows_and_preserves_line_breaks(spark):
    full_window = generate_text(1, 35)
    partial_window = generate_text(2, 34)
    words = generate_text(3, 40).split()
    texts = [
        f"a\nb {full_window} c\nd",
        f"{full_window} {partial_window}",
        partial_window,
        *map(" ".join, (words, words[:25], words[15:])),
    ]
    actual = collect_tuples(
        remove_repeated_windows(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert [text for _, text, _ in actual] == ["a\nb c\nd", partial_window, *texts[2:]]
    assert [spans for *_, spans in actual[:3]] == [
        [{"start": 2, "end": 37}],
        [{"start": 0, "end": 35}],
        [],
    ]


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, generate_text(1, 50))]])
def test_input_without_duplicates_is_unchanged(spark, pairs):
    assert (
        collect_tuples(
            remove_repeated_windows(make_documents_df(spark, pairs)), "doc_id", "text"
        )
        == pairs
    )


def test_query_on_sample_corpus(spark, small_data):
    expected = brute_force.without_repeated_windows(
        load_sample_documents(spark, small_data), 35
    )
    digests = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in expected
    ]
    assert collect_tuples(repeated_window_removal(spark, small_data)) == digests
