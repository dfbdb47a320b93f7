"""Tests for quality metrics against a Python reference, rule ordering, and filter accuracy against labels."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan, collect_tuples
from tripmesh.llm.quality import (
    QualityRule,
    rank_by_rejection_per_cost,
    first_failed_rule,
    apply_quality_filter,
    order_rules,
    quality_report,
)
from tripmesh.llm.queries import quality_verdicts
from tripmesh.sources.tables import read_table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic texts keyed by the rule they are designed to fail (None passes every rule).
TEXT_BY_FAILED_RULE = {
    None: generate_text(1, 20),
    "base": generate_text(1, 19),
    "symbols": generate_text(2, 40).replace(" ", " | "),
    "shouting": generate_text(3, 40).upper(),
    "stutter": " ".join(word for word in generate_text(4, 9).split() for _ in range(4)),
    "word_length": " ".join(word * 12 for word in generate_text(5, 30).split()),
    "repeated_lines": "".join(
        f"{word}\nRead more\nShare\n" for word in generate_text(6, 12).split()
    ),
}


def test_edge_case_documents_match_brute_force(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a\n \n \na\na\r\n<#>"),
        (21, "x " * 8),
        (22, "x " * 9),
        (23, f"{generate_text(1, 8)} " * 2),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, documents))
    report_df = quality_report(docs_df.withColumn("kept", F.lit("replaced")))
    expected = [
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in documents
    ]
    assert Counter(collect_tuples(report_df, "doc_id", *METRIC_COLUMNS)) == Counter(
        expected
    )
    assert collect_tuples(
        apply_quality_filter(docs_df), "doc_id", "text"
    ) == collect_tuples(report_df.where("kept"), "doc_id", "text")
    assert_conflicting_columns_preserved(report_df)


def test_empty_input(spark):
    assert (
        collect_tuples(quality_report(make_documents_df(spark, [])))
        == collect_tuples(apply_quality_filter(make_documents_df(spark, [])))
        == []
    )


def test_each_rule_rejects_matching_text(spark):
    report_df = quality_report(
        make_documents_df(spark, enumerate(TEXT_BY_FAILED_RULE.values()))
    )
    assert dict(collect_tuples(report_df, "rejected_by", "text")) == TEXT_BY_FAILED_RULE


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert rank_by_rejection_per_cost(outcomes, [2.0, 1.0, 1.0]) == [1, 2, 0]
    assert rank_by_rejection_per_cost(outcomes, [20.0, 10.0, 1.0]) == [2, 1, 0]


def test_order_rules_puts_cheap_rule_first_and_non_rejecting_rule_last(spark):
    def slow_digest(text):
        return F.sha2(F.repeat(text, 30_000), 512)

    rules = [
        QualityRule("useless", lambda text, words: F.size(words) < 0),
        QualityRule("costly", lambda text, words: slow_digest(text) < "8"),
        QualityRule("cheap", lambda text, words: F.size(words) % 2 == 0),
    ]
    docs_df = make_documents_df(
        spark, ((seed, generate_text(seed, 30 + seed)) for seed in range(60))
    )
    assert [rule.name for rule in order_rules(docs_df, rules)] == [
        "cheap",
        "costly",
        "useless",
    ]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = [
        QualityRule("first", lambda text, words: text == "bad"),
        QualityRule("never", lambda text, words: F.raise_error(text).isNull()),
    ]
    failed_rule = first_failed_rule(rules, F.col("text"), F.array())
    assert collect_tuples(make_documents_df(spark, [(1, "bad")]), failed_rule) == [
        ("first",)
    ]


def test_query_matches_labels_without_shuffle_or_python_udf(spark, medium_data):
    report_df = quality_verdicts(spark, medium_data)
    assert not any(
        operator in get_physical_plan(report_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    expected = [
        (doc_id, *brute_force.quality_metrics(text))
        for doc_id, text in load_sample_documents(spark, medium_data)
    ]
    assert collect_tuples(report_df, "doc_id", *METRIC_COLUMNS) == expected
    labelled_df = report_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    outcomes = collect_tuples(labelled_df.where("NOT base_failed"), "quality", "kept")
    assert sum(label != prediction for label, prediction in outcomes) <= 0.01 * len(
        outcomes
    )
