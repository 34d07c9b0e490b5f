import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coldshelf.llm import neighbours
from coldshelf.llm.batches import map_groups
from coldshelf.llm.forest import Forest
from coldshelf.llm.neighbours import SearchSettings, nearest_neighbours
from coldshelf.session import create_literal_df
from tests.llm import brute_force


def _create_vectors_df(spark, vectors):
    return create_literal_df(spark, vectors, "vec_id long, embedding array<double>")


def _collect_neighbour_scores(vectors_df, queries, k, **settings):
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter(queries), k, SearchSettings(**settings)
    ).collect()
    return {tuple(row[:3]): row.score for row in rows}


def _make_clustered_vectors(count, spread):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    points = centres[rng.integers(30, size=count)] + spread * rng.standard_normal(
        (count, 16)
    )
    return dict(enumerate(points.tolist()))


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    points = np.array(list(_make_clustered_vectors(512, 0.3).values()))
    forest = Forest.fit(points, trees=3, depth=4, seed=0)
    query = points[:2].mean(axis=0)
    visit_order = list(forest.search(query))
    assert visit_order[:3] == forest.leaves_of(query[None])[0].tolist()
    assert sorted(visit_order) == list(range(3 * 16))
    assert set(np.bincount(forest.leaves_of(points).ravel())) == {32}


def test_leaves_stay_small_when_deep_trees_are_fit_on_small_sample():
    points = np.array(list(_make_clustered_vectors(20_000, 1).values()))
    forest = Forest.fit(points[:64], trees=2, depth=9, seed=0)
    assert forest.normals.shape[1] == 4
    assert np.bincount(forest.leaves_of(points).ravel()).max() < len(points) / 20
    assert sorted(forest.search(points[0])) == list(range(2 * 512))


@pytest.mark.parametrize(
    ("spread", "sample_values"),
    [(0.3, 10**6), (30, 10**6), (0.3, 999)],
    ids=["clustered", "even", "small sample"],
)
def test_recall_is_high_and_scores_are_exact(spark, spread, sample_values):
    vectors = _make_clustered_vectors(3000, spread)
    settings = {"leaf_size": 32, "trial_queries": 100}
    scores = _collect_neighbour_scores(
        _create_vectors_df(spark, vectors.items()),
        "vec_id % 5 = 0",
        5,
        sample_values=sample_values,
        **settings,
    )
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in brute_force.exact_knn(
            vectors, range(0, 3000, 5), 5
        )
    }
    assert len(scores) == len(expected_pairs)
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id in scores}
        & expected_pairs
    ) >= 0.9 * len(expected_pairs)
    for (query_id, _, neighbour_id), score in scores.items():
        a, b = vectors[query_id], vectors[neighbour_id]
        assert score == pytest.approx(
            math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b), abs=1e-14
        )


def test_skewed_vectors_split_across_tasks_and_ties_prefer_smaller_id(spark, large):
    vectors = _make_clustered_vectors(600, 0.3)
    vectors |= dict.fromkeys(range(0, 600, 3), vectors[0])
    vectors_df = _create_vectors_df(spark, vectors.items())
    scores = _collect_neighbour_scores(
        vectors_df, "vec_id % 2 = 0", 3, leaf_size=16, task_rows=20
    )
    assert scores == _collect_neighbour_scores(
        vectors_df, "vec_id % 2 = 0", 3, leaf_size=16
    )
    assert {key[1:] for key in scores if key[0] == 6} == {(1, 0), (2, 3), (3, 9)}


def test_vector_deduplication_preserves_exact_results(spark, monkeypatch):
    vectors = dict.fromkeys(range(200), [3.0, 4.0]) | {
        200: [4.0, 3.0],
        201: [0.0, -2.0],
    }
    candidate_counts = []

    def spy_map_groups(cells_df, *args):
        candidate_counts.append(cells_df.filter("NOT asks").count())
        return map_groups(cells_df, *args)

    monkeypatch.setattr(neighbours, "map_groups", spy_map_groups)
    scores = _collect_neighbour_scores(
        _create_vectors_df(spark, [*vectors.items()] * 2), "true", 3, trees=1
    )
    assert scores == pytest.approx(brute_force.exact_knn(vectors, vectors, 3))
    assert candidate_counts == [4 + 2]


def test_splits_large_leaf_across_tasks_without_losing_neighbours(spark):
    vectors = _make_clustered_vectors(100, 0.3)
    scores = _collect_neighbour_scores(
        _create_vectors_df(spark, vectors.items()), "true", 3, trees=1, task_rows=16
    )
    assert scores == pytest.approx(brute_force.exact_knn(vectors, vectors, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [1.0, 1.0], 3: [-1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = _create_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 4),
            (None, [1.0, 2.0]),
        ],
    )
    conflicting_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "leaves", "leaf"], lit("x"))
    )
    assert _collect_neighbour_scores(conflicting_df, "true", 5) == pytest.approx(
        brute_force.exact_knn(valid_vectors, valid_vectors, 5)
    )


def test_extreme_components_do_not_overflow_or_underflow(spark):
    vectors_df = _create_vectors_df(spark, [(1, [1e300, 1e300]), (2, [1e-300, 0.0])])
    assert _collect_neighbour_scores(vectors_df, "vec_id = 1", 1) == pytest.approx(
        {(1, 1, 2): math.sqrt(0.5)}
    )


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert (
        _collect_neighbour_scores(_create_vectors_df(spark, vectors), queries, 5) == {}
    )
