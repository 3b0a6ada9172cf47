import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courseloom.llm import neighbours
from courseloom.llm.forest import RandomProjectionForest
from courseloom.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.corpus import collect_sorted_tuples
from tests.support import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def search(spark, rows, k: int, every: int = 1, **settings) -> dict[int, list[tuple]]:
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["score", "leaves", "rank"], F.lit("extra"))
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where(F.col("vec_id") % every == 0),
        k,
        SearchSettings(**settings),
    )
    matches_by_query = {}
    for query_id, rank, vec_id, score in sorted(collect_sorted_tuples(result_df, "*")):
        matches_by_query.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(matches_by_query[query_id])
    return matches_by_query


def brute_force_knn(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
    return [
        (vec_id, scores[vec_id])
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize("kind", ["uniform", "clustered", "of any length"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(40, 32))[rng.integers(40, size=6000)]
    if kind == "of any length":
        vectors *= rng.lognormal(size=(6000, 1))
    vectors = vectors.astype(np.float32)

    actual = search(
        spark,
        enumerate(vectors.tolist()),
        k=10,
        every=10,
        leaf_size=64,
        trial_queries=100,
    )
    assert sorted(actual) == list(range(0, 6000, 10)) and all(
        len(matches) == 10 for matches in actual.values()
    )
    assert (
        sum(
            len(set(matches) & set(brute_force_knn(vectors, query_id, 10)))
            for query_id, matches in actual.items()
        )
        > 5520
    )


def test_tiles_skewed_vectors_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    vectors = np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = 2.7
    actual = search(
        spark, enumerate(vectors.tolist()), k=5, every=6, leaf_size=64, trees=2
    )
    assert actual == {
        query_id: brute_force_knn(vectors, query_id, 5) for query_id in range(0, 900, 6)
    }


def test_returns_all_neighbours_when_k_exceeds_row_count(spark):
    vectors = np.random.default_rng(2).normal(size=(15, 4)).astype(np.float32)
    actual = search(
        spark, enumerate(vectors.tolist()), k=20, leaf_size=2, trees=2, recall=0.3
    )
    assert actual == {
        query_id: brute_force_knn(vectors, query_id, 20) for query_id in range(15)
    }


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        (1, [1.0, 2.0]),
        (2, [3.0, -4.0]),
        (2, [3.0, -4.0]),
    ]
    assert search(spark, rows, k=3) == {1: [(2, -5.0)], 2: [(1, -5.0)]}


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_rows(spark, rows):
    assert search(spark, rows, k=3) == {}


def test_forest_search_visits_all_leaves_starting_with_query_leaves():
    sample = np.random.default_rng(3).normal(size=(500, 6))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = RandomProjectionForest.fit(sample, radius=1.0, trees=3, depth=4, seed=0)
    visited = list(forest.search(sample[0]))
    assert visited[:3] == forest.leaves_of(sample[:1])[0].tolist() and sorted(
        visited
    ) == list(range(48))
    assert np.bincount(forest.leaves_of(sample).ravel()).max() <= 33
