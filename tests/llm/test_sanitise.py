"""Tests for PII detection against Python regexes and redaction of correlated terms. All data is synthetic."""

import random
from collections import Counter
from hashlib import sha256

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
from tripmesh.llm.queries import personal_data_spans
from tripmesh.llm.sanitise import DisclosurePolicy, sanitise

CARD = "4111 1111 1111 1111"
FINDINGS_ONLY = DisclosurePolicy(generalise_from=2, remove_from=2)
FRAGMENTS = [
    "a@b.example",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "😀",
    "é",
    "1",
    "25",
    "256",
    "000",
    "10.0.0.1",
    "(",
    CARD,
    CARD.replace(" ", ""),
    "+1 (202) 555-0100",
    "\n",
]


def collect_findings(df):
    return Counter(
        (
            doc_id,
            *(
                tuple(span.values())
                for span in spans
                if span["kind"] in brute_force.PII_DETECTORS
            ),
        )
        for doc_id, spans in (
            row.values() for row in df.select("doc_id", "spans").toArrow().to_pylist()
        )
    )


def test_edge_cases_and_random_near_misses_match_brute_force(spark):
    rng = random.Random(1)
    documents = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(400)
    ]
    documents += [(None, "x@y.example_z@y.example"), *[(30, f"+{CARD[:-3]}6")] * 2]
    sanitised_df = sanitise(
        with_conflicting_columns(make_documents_df(spark, documents))
    )
    assert collect_findings(sanitised_df) == Counter(
        (doc_id, *brute_force.personal_data(text)) for doc_id, text in documents
    )
    expected_unchanged = Counter(
        doc for doc in documents if not brute_force.personal_data(doc[1])
    )
    assert (
        Counter(collect_tuples(sanitised_df.where("size(spans) = 0"), "doc_id", "text"))
        == expected_unchanged
    )
    assert_conflicting_columns_preserved(sanitised_df)


def test_handles_very_long_tokens_and_many_pii_matches(spark):
    addresses = " ".join(f"host 10.0.{n // 256}.{n % 256}" for n in range(3000))
    documents = [
        (1, "a" * 300_000 + " @"),
        (2, "1" * 300_000 + ".1"),
        (3, "a@" + "b." * 100_000),
        (4, addresses),
    ]
    expected = [*documents[:2], (3, "[EMAIL]."), (4, " ".join(["host [IP]"] * 3000))]
    assert (
        collect_tuples(
            sanitise(make_documents_df(spark, documents), FINDINGS_ONLY),
            "doc_id",
            "text",
        )
        == expected
    )


def test_redacts_pii_including_overlapping_spans(spark):
    texts = [f"😀 me@10.0.0.1.example paid {CARD}, call +1 (202) 555-0100.", "1.2.3.4"]
    sanitised_df = sanitise(make_documents_df(spark, enumerate(texts)), FINDINGS_ONLY)
    assert collect_tuples(sanitised_df, "text") == [
        ("[IP]",),
        ("😀 [EMAIL] paid [CARD], call [PHONE].",),
    ]


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    # 3 of 200 documents contain the email. "Quillon" appears only in those, "Harbour" in 2 more, and "the" in all.
    email_texts = [
        f"Quillon of the Harbour, visit {n}: Pat@mail.example, quillon"
        for n in range(3)
    ]
    duplicate_texts = ["the lonely Zephyrine 10.0.0.1"] * 4
    other_texts = ["the Harbour"] * 2 + [
        f"visit of the {generate_text(seed, 5)}" for seed in range(191)
    ]
    docs_df = make_documents_df(
        spark, enumerate(email_texts + duplicate_texts + other_texts)
    )
    actual = collect_tuples(
        sanitise(docs_df, DisclosurePolicy(min_texts=2)), "doc_id", "text", "spans.kind"
    )
    assert actual[0][1:] == (
        " of the [NAME], visit 0: [EMAIL], ",
        ["removed", "generalised", "email", "removed"],
    )
    assert [text for _, text, _ in actual[3:]] == [
        "the lonely Zephyrine [IP]"
    ] * 4 + other_texts

    lenient_df = sanitise(
        docs_df, DisclosurePolicy(generalise_from=0.9, remove_from=2, min_texts=2)
    )
    assert collect_tuples(lenient_df, "doc_id", "text")[0] == (
        0,
        "[NAME] of the Harbour, visit 0: [EMAIL], [WORD]",
    )


def test_rare_term_near_entity_is_removed_on_single_occurrence(spark):
    filler = " the" * 10
    texts = [f"Zephyrine 10.0.0.1{filler} Faraway", *[filler] * 30]
    actual = collect_tuples(
        sanitise(make_documents_df(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [f" [IP]{filler} Faraway", *texts[1:]]


def test_empty_input(spark):
    assert collect_tuples(sanitise(make_documents_df(spark, []))) == []


def test_query_on_sample_corpus(spark, medium_data):
    expected = []
    for doc_id, text in load_sample_documents(spark, medium_data):
        spans = brute_force.personal_data(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_DETECTORS
        )
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert (
        collect_tuples(personal_data_spans(spark, medium_data).drop("spans"))
        == expected
    )
