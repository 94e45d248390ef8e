"""Tests that compare vantage-point tree search with brute-force k-nearest-neighbour search."""

import math

import numpy as np
import pytest

from coldtrail.llm.vantage_trees import VantageTrees
from tests.compare import assert_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        candidate_ids = (
            n
            for n in unit_vectors
            if n != query_id and len(unit_vectors[n]) == len(unit_vectors[query_id])
        )
        ranked = sorted(
            (-round(float(unit_vectors[query_id] @ unit_vectors[vec_id]), 12), vec_id)
            for vec_id in candidate_ids
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_search_without_relaxation_is_exact_with_ties_and_invalid_vectors(documents):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.standard_normal((400, 3)).tolist()))
    vectors |= dict.fromkeys(range(400, 600), vectors[20])
    vectors |= {
        600: [1e200, 2e200, 0.0],
        601: [1e-200, 0.0, 3e-200],
        620: [1.0, 2.0],
        621: [2.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    rows = [*vectors.items(), (40, vectors[40]), (None, [1.0, 1.0, 1.0])]
    vectors_df = documents(
        [*rows, *((700 + 20 * i, vector) for i, vector in enumerate(invalid_vectors))],
        VECTORS_SCHEMA,
    )
    trees = VantageTrees.build(vectors_df, shard_rows=250, leaf_size=2)
    neighbours_df = trees.search(vectors_df.where("vec_id % 20 = 0"), 5, block_rows=15)
    assert_rows(neighbours_df, brute_force_knn(vectors, range(0, 640, 20), 5))


def test_higher_relaxation_lowers_recall_within_approximation_bound(frame):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((2000, 24)).tolist())
    )
    vectors_df = frame(VECTORS_SCHEMA, vectors.items())
    trees = VantageTrees.build(vectors_df, leaf_size=16)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    exact = {
        row[:2]: row[2:] for row in brute_force_knn(vectors, range(0, 2000, 20), 5)
    }
    recalls = []
    for factor in (3, 30):
        neighbours = trees.search(queries_df, 5, relaxation=factor).collect()
        assert all(
            1 - score <= factor**2 * (1 - exact[query_id, rank][1])
            for query_id, rank, _, score in neighbours
        )
        expected_pairs = {
            (query_id, vec_id) for (query_id, _), (vec_id, _) in exact.items()
        }
        recalls.append(
            len(
                expected_pairs
                & {(row.query_id, row.neighbour_id) for row in neighbours}
            )
            / len(expected_pairs)
        )
    assert recalls[0] >= 0.9 > recalls[1]


def test_empty_inputs_return_no_neighbours(frame):
    empty_df = frame(VECTORS_SCHEMA, [])
    single_df = frame(VECTORS_SCHEMA, [(1, [1.0])])
    assert VantageTrees.build(empty_df).search(single_df, 3).isEmpty()
    trees = VantageTrees.build(single_df)
    assert trees.search(empty_df, 3).isEmpty() and trees.search(single_df, 3).isEmpty()
    assert_rows(trees.search(single_df, 3, exclude_own_id=False), [(1, 1, 1, 1.0)])
    with pytest.raises(ValueError):
        trees.search(single_df, 3, relaxation=0.5)
