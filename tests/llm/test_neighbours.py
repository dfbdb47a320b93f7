"""Test graph-based nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_tuples
from tripmesh.llm.neighbour_graph import GraphSettings, invert_points, robust_prune
from tripmesh.llm.neighbours import GraphIndex
from tripmesh.llm.queries import nearest_neighbours
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table


def make_embeddings_df(spark, pairs):
    return with_conflicting_columns(
        create_local_df(
            spark, {"vec_id": "bigint", "embedding": "array<double>"}, pairs
        )
    )


def exact_neighbours(pairs, query_ids, k):
    vectors = {vec_id: np.array(vector) for vec_id, vector in pairs}
    for query_id in query_ids:
        scored = sorted(
            (-float(vectors[query_id] @ vectors[other_id]), other_id)
            for other_id in vectors
            if other_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, pytest.approx(-score))
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def recall(actual, ground_truth):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ground_truth}
    assert len(actual) == len(scores)
    return sum(
        scores.get((query_id, vec_id)) == score for query_id, _, vec_id, score in actual
    ) / len(scores)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_pairs = [
        (-1, [1, 0]),
        (2, [3e30, 1]),
        (3, [0, -1e-30]),
        (4, [1, 0]),
        (5, [1, 0]),
        (6, [-2, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = make_embeddings_df(
        spark,
        [
            *valid_pairs,
            valid_pairs[0],
            (6, [9.0, 9.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert collect_tuples(GraphIndex.build(df).search(df)) == list(
        exact_neighbours(valid_pairs, dict(valid_pairs), 20)
    )


@pytest.mark.parametrize("shape", ["even", "lengths", "clusters", "copies"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    if shape == "lengths":
        vectors *= rng.lognormal(0, 1, (6000, 1))
    if shape == "clusters":
        vectors += 8 * rng.normal(size=(12, 32))[rng.integers(12, size=6000)]
    if shape == "copies":
        vectors[::3] = vectors[0]
    pairs = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, pairs)
    neighbours_df = GraphIndex.build(df, shard_size=2000).search(
        df.where("vec_id % 100 = 0"), block_size=25
    )
    assert (
        recall(
            collect_tuples(neighbours_df),
            exact_neighbours(pairs, range(0, 6000, 100), 20),
        )
        >= 0.95
    )


def test_multi_batch_search_answers_each_query_once(spark):
    pairs = list(enumerate(np.random.default_rng(2).normal(size=(60, 4)).tolist()))
    df = make_embeddings_df(spark, pairs)
    neighbours_df = GraphIndex.build(df, shard_size=15).search(df, k=3, block_size=12)
    assert collect_tuples(neighbours_df) == list(exact_neighbours(pairs, range(60), 3))


def test_relaxed_pruning_keeps_a_long_edge_that_strict_pruning_drops():
    angles = np.radians([0, 5, 10, 90, -8])
    points = invert_points(np.column_stack([np.cos(angles), np.sin(angles)]))
    candidates = np.array([[1, 2, 3, 4]])
    retained_edges = [
        robust_prune(
            points, np.array([0]), candidates, GraphSettings(3, relaxation=factor)
        )
        for factor in (1, 1.2)
    ]
    assert [edges.tolist() for edges in retained_edges] == [[[1, 4, 5]], [[1, 4, 3]]]


def test_empty_index_or_query_set_returns_no_rows(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        collect_tuples(GraphIndex.build(empty_df).search(non_empty_df))
        == collect_tuples(GraphIndex.build(non_empty_df).search(empty_df))
        == []
    )


def test_query_recall_on_sample_embeddings(spark, medium_data):
    pairs = collect_tuples(
        read_table(spark, medium_data, "embeddings"), "vec_id", "embedding"
    )
    ground_truth = exact_neighbours(
        pairs, [vec_id for vec_id, _ in pairs if vec_id % 20 == 0], 20
    )
    assert (
        recall(collect_tuples(nearest_neighbours(spark, medium_data)), ground_truth)
        >= 0.99
    )
