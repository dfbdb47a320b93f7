"""Quality rules, run as a cascade that short-circuits at the first rule a document fails.

Each rule's cost and rejections are measured on a sample, and the rules with the most rejections per second run first.
The order affects performance and which failed rule is reported, but never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.documents import with_derived_columns, text_or_empty
from tripmesh.llm.expressions import WORD, bind_once, words
from tripmesh.sources.scratch import cached

SAMPLE_DOCUMENTS = 1000

_MIN_ELAPSED_SECONDS = 0.001


class QualityRule(NamedTuple):
    """A named rule. ``rejects(text, tokens)`` is true if a document fails. The text is never null; a null result passes."""

    name: str
    rejects: Callable[[Column, Column], Column]


def count(items: Column) -> Column:
    """Return the array length as a long, to avoid overflow when it is multiplied."""
    return F.size(items).cast("long")


def word_chars(tokens: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.array_join(tokens, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Count the characters typical of markup, tables and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def duplicate_count(items: Column) -> Column:
    """Count the elements that duplicate an earlier one."""
    return bind_once(
        items, lambda values: count(values) - count(F.array_distinct(values))
    )


def consecutive_repeat_count(tokens: Column) -> Column:
    """Count the words that equal the previous word."""
    return count(F.filter(tokens, lambda word, index: word == F.get(tokens, index - 1)))


def repeated_word_count(tokens: Column, window: int = 8) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, including their first occurrences."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(window)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(window)]

    starts = F.sequence(F.lit(0), F.size(tokens) - window)
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    # Fast path: most texts have no repeats, which hashes can confirm without building and sorting the n-grams.
    all_distinct = (
        duplicate_count(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
        == 0
    )
    exact_count = bind_once(
        bind_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
    )
    return (
        F.when(F.size(tokens) <= window, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
        .cast("long")
    )


def too_short(n_words: Column) -> Column:
    """Check whether there are fewer than 20 words."""
    return n_words < 20


def too_repetitive(n_repeats: Column, n_items: Column) -> Column:
    """Check whether more than 30% of the items are repeats."""
    return 100 * n_repeats > 30 * n_items


def mostly_repeats(items: Column) -> Column:
    """Check whether more than half of the elements duplicate an earlier one."""
    return 2 * duplicate_count(items) > count(items)


BASE_RULES = (
    QualityRule("too_short", lambda text, tokens: too_short(count(tokens))),
    QualityRule(
        "repeated_passages",
        lambda text, tokens: too_repetitive(repeated_word_count(tokens), count(tokens)),
    ),
)

STYLE_RULES = (
    QualityRule(
        "symbols", lambda text, tokens: 10 * symbol_count(text) > count(tokens)
    ),
    QualityRule(
        "shouting",
        lambda text, tokens: F.regexp_count(text, F.lit(r"\p{Lu}{2,}"))
        > 0.4 * count(tokens),
    ),
    QualityRule(
        "stutter",
        lambda text, tokens: too_repetitive(
            consecutive_repeat_count(tokens), count(tokens)
        ),
    ),
    QualityRule(
        "word_length",
        lambda text, tokens: ~F.try_divide(word_chars(tokens), count(tokens)).between(
            2, 20
        ),
    ),
    QualityRule(
        "repeated_lines",
        lambda text, tokens: bind_once(non_blank_lines(text), mostly_repeats),
    ),
)

DEFAULT_RULES = BASE_RULES + STYLE_RULES


def order_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int = SAMPLE_DOCUMENTS
) -> list[QualityRule]:
    """Return the rules in cascade order, profiled on at most ``sample_size`` documents sampled from the whole table."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = (
        docs.select(text_or_empty().alias("text"))
        .sample(fraction=fraction, seed=42)
        .limit(sample_size)
    )
    with cached(texts.withColumn("tokens", words(F.col("text")))) as sample:
        text, tokens = sample["text"], sample["tokens"]

        def time_predicate(predicate: Column) -> float:
            rejections = sample.agg(F.count_if(predicate))
            start_time = time.perf_counter()
            rejections.collect()
            return time.perf_counter() - start_time

        # This first job also populates the cache and acts as a warm-up for the timings.
        outcomes = (
            sample.groupBy(F.array(*(rule.rejects(text, tokens) for rule in rules)))
            .count()
            .collect()
        )
        baseline = time_predicate(F.octet_length(text) < F.size(tokens))
        costs = [
            max(
                time_predicate(rule.rejects(text, tokens)) - baseline,
                _MIN_ELAPSED_SECONDS,
            )
            for rule in rules
        ]
    return [
        rules[index]
        for index in rank_by_rejection_per_cost(
            {tuple(failed): n for failed, n in outcomes}, costs
        )
    ]


def rank_by_rejection_per_cost(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Greedily order rule indices by rejections per unit cost among the documents that pass the earlier rules.

    ``outcomes`` maps each tuple of per-rule failure flags to its document count. Ties go to the cheaper rule.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        gain = {
            rule: sum(n for failed, n in outcomes.items() if failed[rule]) / costs[rule]
            for rule in remaining
        }
        best = max(remaining, key=lambda rule: (gain[rule], -costs[rule]))
        outcomes = {failed: n for failed, n in outcomes.items() if not failed[best]}
        order.append(best)
        remaining.remove(best)
    return order


def first_failed_rule(
    rules: Sequence[QualityRule], text: Column, tokens: Column
) -> Column:
    """Return the name of the first rule that rejects a document, or null. Later rules are not evaluated for it."""
    return F.coalesce(
        *(F.when(rule.rejects(text, tokens), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )


def apply_quality_filter(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass all rules, unchanged and without a shuffle.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null text is treated
    as empty, which the default rules reject as too short. Empty input returns no rows.
    """
    cascade = order_rules(docs, rules, sample_size)
    return docs.where(
        bind_once(
            words(text_or_empty()),
            lambda tokens: first_failed_rule(cascade, text_or_empty(), tokens),
        ).isNull()
    )


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STYLE_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add quality metrics and the filter result to every row. Edge cases are handled as in ``apply_quality_filter``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, and
    ``base_failed`` flags rows that fail ``BASE_RULES``. Only the remaining rows are checked against ``rules``.
    ``rejected_by`` is ``base``, the name of the first failed rule, or null for a row that is ``kept``.
    """
    cascade = order_rules(docs, rules, sample_size)
    text = text_or_empty()

    def compute_token_stats(tokens: Column) -> Column:
        return F.struct(
            tokens.alias("tokens"), repeated_word_count(tokens).alias("repeats")
        )

    def build_report_columns(stats: Column) -> dict[str, Column]:
        tokens = stats["tokens"]
        n_repeats = stats["repeats"]
        base_failed = too_short(count(tokens)) | too_repetitive(
            n_repeats, count(tokens)
        )
        return {
            "n_words": count(tokens),
            "word_chars": word_chars(tokens),
            "n_symbols": symbol_count(text),
            "n_dup_lines": duplicate_count(non_blank_lines(text)),
            "n_repeat_words": n_repeats,
            "base_failed": base_failed,
            "rejected_by": F.when(base_failed, "base").otherwise(
                first_failed_rule(cascade, text, tokens)
            ),
        }

    return with_derived_columns(
        docs, bind_once(words(text), compute_token_stats), build_report_columns
    ).withColumn("kept", F.col("rejected_by").isNull())
