"""Test that mixes meet their capped targets, sample in ``draw`` order and are nested across budgets."""

from collections import Counter, defaultdict

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.rows import records, collect_tuples
from tripmesh.llm import mixing
from tripmesh.llm.queries import source_mix
from tripmesh.sources.literals import create_local_df

SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
ROWS = [
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCUMENTS),
    *((100 + n, "word " * (1 + n % 17), "hot") for n in range(6000)),
    *(
        (7000 + n, "word " * 20, source)
        for n, source in enumerate([None] * 900 + ["Tiny", "😀", "￿"])
    ),
    (9000, None, "wordless"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(create_local_df(spark, SCHEMA, ROWS))


@pytest.fixture(scope="module")
def measured(docs):
    return mixing.measure_documents(docs)


@pytest.fixture(scope="module")
def plan(measured):
    return mixing.plan_mixes(
        measured, mixing.assign_cyclic_weights(measured), budgets=(0.3, 1.0, 5.0)
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(measured):
    sorted_sources = ["Tiny", "hot", "odd", "wordless", "￿", "😀", None]
    assert dict(collect_tuples(mixing.assign_cyclic_weights(measured))) == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1])
    )


@pytest.mark.parametrize("budget", [0.3, 1.0, 5.0])
def test_each_source_is_sampled_in_draw_order_to_its_target_size(
    measured, plan, budget
):
    rows_by_source = defaultdict(list)
    for row in records(
        mixing.with_copy_counts(measured, plan)
        .where(f"budget = {budget}")
        .orderBy("draw")
    ):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = dict(collect_tuples(mixing.assign_cyclic_weights(measured)))
    for source, target in brute_force.capped_targets(
        sizes, weights, budget * sum(sizes.values())
    ).items():
        assert rows_by_source[source][0]["target"] == pytest.approx(target)
        rows = [row for row in rows_by_source[source] if row["size"]]
        copies = [row["copies"] for row in rows]
        assert (
            copies == sorted(copies, reverse=True)
            and len(set(copies)) <= 2
            and max(copies, default=0) <= 3
        )
        tolerance = max((row["size"] for row in rows), default=0) / 2 + 0.5
        assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
            target, abs=tolerance
        )


def test_mixes_are_nested_and_match_plan_regardless_of_partitioning(
    docs, measured, plan
):
    small_mix, large_mix = (
        Counter(
            collect_tuples(
                mixing.apply_mix(docs.repartition(5), plan, budget), "doc_id"
            )
        )
        for budget in (0.3, 1.0)
    )
    planned_df = (
        mixing.with_copy_counts(measured, plan)
        .where("budget = 1")
        .groupBy("doc_id")
        .sum("copies")
    )
    assert (
        small_mix
        < large_mix
        == Counter({(doc_id,): copies for doc_id, copies in collect_tuples(planned_df)})
    )
    assert_conflicting_columns_preserved(mixing.apply_mix(docs, plan))


def test_source_without_weight_is_excluded(spark, docs, measured):
    weights_df = create_local_df(
        spark,
        {"source": "string", "weight": "double"},
        [("hot", 1), ("gone", 1), ("odd", None)],
    )
    assert set(
        collect_tuples(
            mixing.apply_mix(docs, mixing.plan_mixes(measured, weights_df)), "source"
        )
    ) == {("hot",)}


def test_empty_input(spark):
    measured_df = mixing.measure_documents(create_local_df(spark, SCHEMA))
    assert (
        collect_tuples(
            mixing.with_copy_counts(
                measured_df,
                mixing.plan_mixes(
                    measured_df, mixing.assign_cyclic_weights(measured_df)
                ),
            )
        )
        == []
    )


def test_query_preserves_total_corpus_size_and_is_deterministic(spark, medium_data):
    mixed_df = source_mix(spark, medium_data)
    corpus_size, sampled_size = mixed_df.groupBy().sum("size", "taken").first()
    assert sampled_size == pytest.approx(corpus_size, rel=0.01)
    assert collect_tuples(mixed_df) == collect_tuples(source_mix(spark, medium_data))
