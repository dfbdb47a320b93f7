"""Weighted source mixing using hash-based sampling, which filters documents without sorting them.

Each document gets a deterministic hash. A source is repeated in full as many times as fit in its target, and the
remainder is sampled with a hash threshold. The threshold comes from a histogram of word counts by source and hash
prefix, in which only the bucket containing the target is refined with further bits. A larger budget only raises
thresholds, so smaller mixes are subsets of larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.llm.documents import total, unique_column_name, text_or_empty
from tripmesh.llm.expressions import WORD, words
from tripmesh.llm.workspace import Workspace, materialize
from tripmesh.operators.columns import explode_cases
from tripmesh.operators.ordering import number_rows

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (word count) and ``draw`` (sampling hash) for each row.

    Null text has size 0, and long text is not truncated. The hash depends only on the id and text, so sampling is
    reproducible and duplicate rows are included or excluded together.
    """
    size = F.size(words(text_or_empty())).cast("long")
    return materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _sample_hash().alias("draw")
        )
    )


def assign_cyclic_weights(
    df: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    numbered, _ = number_rows(
        df.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    cycle_index = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mixes(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_copies: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``passes`` and ``threshold`` for each ``budget`` and ``source``.

    A budget is a multiple of the corpus size, allocated by weight. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources. The sampled word count differs from the target
    by at most half the size of the rows at the boundary hash. Null is treated as a regular source, sources without a
    weight get no allocation, and empty input produces an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_copies < 1:
        raise ValueError(
            "give budgets that are not negative, and let max_copies be at least 1"
        )
    with Workspace() as workspace:
        sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        sources = _join_on_source(
            sizes, weights.select("source", "weight"), "left"
        ).withColumn("weight", weight)
        targets = workspace.store(
            _compute_targets(
                workspace.store(sources), sorted(set(map(float, budgets))), max_copies
            )
        )
        thresholds = _compute_sampling_thresholds(
            doc_stats.where(F.col("size") > 0), targets, workspace
        )
        plan = targets.join(thresholds, "share", "left").fillna(
            0, ["passes", "threshold"]
        )
        return materialize(
            plan.select(
                "budget", "source", "source_size", "target", "passes", "threshold"
            )
        )


def with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan for every budget, and add its number of ``copies`` in that mix."""
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
    return _join_on_source(doc_stats, plan).withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(0)
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Sample and repeat documents, unmodified, as planned for ``budget``. Documents with no words are dropped."""
    plan_col = unique_column_name(docs, "plan")
    source_plan = F.col(plan_col)
    budget_plan = plan.where(F.col("budget") == budget).select(
        F.struct("*").alias(plan_col)
    )
    joined = docs.where(F.col("text").rlike(WORD)).join(
        budget_plan, F.col("source").eqNullSafe(source_plan["source"])
    )
    copies = source_plan["passes"] + (_sample_hash() < source_plan["threshold"]).cast(
        "int"
    )
    return joined.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(True), copies))
    ).drop(plan_col)


def _sample_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - _SAMPLE_HASH_BITS
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    right = per_source.withColumnRenamed("source", "same_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("same_source")), how).drop(
        "same_source"
    )


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Return a ``share`` id, full ``passes`` and remaining word count (``wanted``) for each budget and source."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = max_copies * size

    def solve_words_per_weight(word_budget: float) -> float:
        rate = 0.0
        while True:
            is_capped = cap <= rate * weight
            capped_words, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
            ).first()
            next_rate = (
                (word_budget - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else rate
            )
            if next_rate <= rate:
                return rate
            rate = next_rate

    corpus_size = total(sources, size)
    cases = [
        {
            "budget": F.lit(b),
            "target": F.least(cap, solve_words_per_weight(b * corpus_size) * weight),
        }
        for b in budgets
    ]
    target_words = F.round("target").cast("long")
    remainder = F.try_mod(target_words, size)
    passes = F.try_divide(target_words - remainder, size).cast("int")
    allocations = sources.select("source", size, explode_cases(cases))
    return allocations.withColumns(
        {
            "share": F.monotonically_increasing_id(),
            "passes": passes,
            "wanted": remainder,
        }
    )


def _compute_sampling_thresholds(
    doc_stats: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the hash threshold that best matches the remaining word count of each ``share`` with a partial pass."""
    low = F.col("low")
    high = F.col("high")
    remainder = F.col("wanted")
    bucket_words = F.col("held")
    full_range = {
        "low": F.lit(0).cast("long"),
        "high": F.lit(1 << _SAMPLE_HASH_BITS),
        "held": F.col("source_size"),
    }
    boundaries = (
        targets.where(remainder > 0)
        .withColumns(full_range)
        .select("share", "source", remainder, low, high, bucket_words)
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        unresolved = boundaries.where(low < high)
        if unresolved.isEmpty():
            break
        in_range = _join_on_source(doc_stats, unresolved).where(
            F.col("draw").between(low, high)
        )
        histogram = in_range.groupBy(
            "share", "source", remainder, F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
            F.sum("size").alias("held"),
        )
        preceding_words = (
            F.sum(bucket_words).over(Window.partitionBy("share").orderBy("bucket"))
            - bucket_words
        )
        refined = histogram.withColumn("wanted", remainder - preceding_words).where(
            (remainder >= 0) & (remainder < bucket_words)
        )
        boundaries = workspace.store(
            boundaries.where(low == high).unionByName(refined.drop("bucket"))
        )
    return boundaries.select(
        "share", (low + (2 * remainder >= bucket_words).cast("long")).alias("threshold")
    )
