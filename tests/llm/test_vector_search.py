"""Test exact and approximate inner-product search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from rollbook.llm import queries, vectors
from rollbook.llm.cover_trees import CoverTree, dual_tree_search, exact_top_k
from rollbook.llm.multiprobe import (
    HashFamily,
    LSHConfig,
    approximate_top_k,
    build_tables,
    probe_tables,
)
from rollbook.llm.vectors import TopK, SearchMetrics
from tests.comparing import assert_plan_scales, assert_rows, collect_rows
from tests.llm.samples import make_df, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf, 0.0]),
    (None, [1.0, 1.0]),
]


def make_clustered_vectors(count: int, dim: int = 16, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dim)) * rng.uniform(0.7, 1.3, size=(30, 1))
    return centres[rng.integers(30, size=count)] + 0.05 * rng.normal(size=(count, dim))


def brute_force_knn(query_rows: list, rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in rows
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def recall(actual: list, expected: list) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("components", [2**20, 800, 100])
def test_exact_search_handles_ties_duplicates_and_invalid_rows(spark, components):
    points = make_clustered_vectors(600).tolist()
    points[::3] = [points[1]] * 200
    rows = [
        *enumerate(points),
        (600, []),
        (610, [0.0] * 16),
        (620, [9.0, -9.0]),
        (630, [1e15]),
    ]
    vectors_df = make_df(
        spark, rows + rows[:5] + INVALID_ROWS, VECTORS_SCHEMA
    ).selectExpr("*", "1 AS score")
    actual = exact_top_k(
        vectors_df.filter("vec_id % 10 <= 0"),
        vectors_df,
        5,
        scale=4,
        components=components,
    )
    assert_plan_scales(actual)

    quantized = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert_rows(
        actual,
        brute_force_knn([row for row in quantized if row[0] % 10 == 0], quantized, 5),
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(0, [2.0**30, 1.0]), (1, [2.0**30, 1.0]), (2, [2.0**30, 2.0])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 1, scale=1),
        [(0, 1, 2, 2**60 + 2)],
    )


def test_large_norm_vectors_are_ranked_and_only_returned_scores_overflow(spark):
    vectors_df = make_df(
        spark,
        [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [3.0, 1e38]), (3, [-1e38, 0.0])],
        VECTORS_SCHEMA,
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert_rows(
        exact_top_k(query_df, vectors_df, 2, scale=256),
        [(0, 1, 1, 2 * 10**7 * 256**2), (0, 2, 2, 3 * 256**2)],
    )
    with pytest.raises(PySparkException, match="vector 3 does not fit a long"):
        exact_top_k(query_df, vectors_df, 3, scale=256).collect()


@pytest.mark.parametrize(
    "search, least_recall", [(exact_top_k, 1.0), (approximate_top_k, 0.9)]
)
def test_clustered_vectors_need_few_shard_visits_and_dot_products(
    spark, search, least_recall
):
    points = make_clustered_vectors(6000)
    n_shards = 60
    n_blocks = 20
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    metrics = SearchMetrics(spark)
    actual = collect_rows(
        search(
            vectors_df.filter("vec_id % 3 = 0"),
            vectors_df,
            5,
            components=1600,
            effort=metrics,
        )
    )

    scores = points[::3] @ points.T
    scores[np.arange(2000), np.arange(0, 6000, 3)] = -np.inf
    expected = [
        (3 * row, 0, vec_id, 0)
        for row, top_ids in enumerate(np.argsort(-scores)[:, :5].tolist())
        for vec_id in top_ids
    ]
    assert len(actual) == len(expected) and recall(actual, expected) >= least_recall
    assert 0 < metrics.visits.value < 0.15 * n_shards * n_blocks
    assert 0 < metrics.products.value < 0.1 * 2000 * 6000


def test_splitting_queries_across_batches_and_tasks_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "WAVE_BYTES", 40_000)
    monkeypatch.setattr(vectors, "TASK_BYTES", 10_000)
    rows = list(
        enumerate(
            np.random.default_rng(0)
            .integers(-9, 9, size=(150, 8))
            .astype(float)
            .tolist()
        )
    )
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        exact_top_k(vectors_df, vectors_df, 3, components=400),
        brute_force_knn(rows, rows, 3),
    )


def test_exact_query_matches_reference_sql(spark, medium):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.TOP_INTEGER_PRODUCTS_SQL).to_arrow_table()
    assert_rows(queries.top_integer_products(spark, medium), expected)


def test_cover_trees_cover_their_points_and_prune_most_pairs_of_clustered_data():
    points = make_clustered_vectors(6000)
    data_tree = CoverTree.build(np.arange(4000), points[:4000])
    query_tree = CoverTree.build(np.arange(4000, 6000), points[4000:])
    for node in np.arange(len(data_tree.start))[:, None]:
        distances = np.linalg.norm(
            data_tree.points[data_tree.members(node)] - data_tree.centres(node), axis=1
        )
        assert distances.max() <= data_tree.radius[node] + 1e-12
        assert (
            data_tree.radius[data_tree.children(node)] < data_tree.radius[node]
        ).all()

    top_k = TopK(query_tree.ids, query_tree.points, 3)
    dual_tree_search(query_tree, data_tree, top_k)
    assert (top_k.ids == np.argsort(-query_tree.points @ points[:4000].T)[:, :3]).all()
    assert top_k.n_scored < 0.25 * 2000 * 4000


def test_top_k_scores_from_one_shard_prune_the_next():
    points = make_clustered_vectors(3000)
    ids = np.arange(3000)
    points[2000:] /= 100
    query_tree, large_norm_tree, small_norm_tree = map(
        CoverTree.build, np.split(ids, 3), np.split(points, 3)
    )
    top_k = TopK(query_tree.ids, query_tree.points, 3)
    dual_tree_search(query_tree, large_norm_tree, top_k)
    n_scored_before = top_k.n_scored
    dual_tree_search(query_tree, small_norm_tree, top_k)
    assert top_k.n_scored - n_scored_before == len(query_tree.ids)
    assert (
        top_k.ids == 1000 + np.argsort(-query_tree.points @ points[1000:].T)[:, :3]
    ).all()


def test_recall_on_sample_embeddings(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = read_rows(input_dir, "embeddings", "vec_id", "embedding")
    actual = collect_rows(queries.nearest_embeddings(spark, input_dir))
    by_id = dict(rows)
    expected = brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        math.isclose(score, np.dot(by_id[a], by_id[b]), rel_tol=1e-12)
        for a, _, b, score in actual
    )


def test_recall_holds_for_non_pilot_queries_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(1200, 12)) * rng.uniform(0.2, 3, size=(1200, 1))).tolist()
        )
    )
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    actual = approximate_top_k(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        10,
        pilot_queries=40,
        components=3000,
    )
    assert recall(collect_rows(actual), brute_force_knn(rows[::3], rows, 10)) >= 0.9


def test_more_probes_find_more_candidates_without_full_scan():
    points = make_clustered_vectors(3000)
    ids = np.arange(3000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    scored_counts = []
    for probes in (4, 200):
        family = HashFamily(LSHConfig(tables=4, probes=probes), 16, 1.0, slot=0.3)
        top_k = TopK(ids[:100], points[:100], 5)
        probe_tables(family, build_tables(family, ids, points), top_k)
        scored_counts.append(top_k.n_scored)
    assert 2 * scored_counts[0] < scored_counts[1] < 0.05 * 100 * 3000


@pytest.mark.parametrize("size", [1e-100, 1.0, 1e100])
def test_candidates_tied_in_single_precision_are_ranked_exactly(size):
    rng = np.random.default_rng(2)
    ids = np.arange(400)
    points = size * (rng.normal(size=24) + 1e-9 * rng.normal(size=(400, 24)))
    per_query, batched = (TopK(ids[:30], points[:30], 5) for _ in range(2))
    per_query.offer_each([ids[::2]] * 30, ids, points)
    batched.offer(np.arange(30), ids[::2], points[::2])
    assert per_query.table().equals(batched.table()) and per_query.held.all()


def test_table_smaller_than_k_returns_all_valid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.5, 0.5]),
        (3, [0.5, 0.5]),
        (4, [2.0]),
    ]
    vectors_df = make_df(
        spark,
        rows + rows[:1] + INVALID_ROWS + [(5, [0.0, 0.0]), (6, [])],
        VECTORS_SCHEMA,
    ).selectExpr("*", "1 AS rank")
    assert_rows(
        approximate_top_k(vectors_df, vectors_df, 20), brute_force_knn(rows, rows, 20)
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert [
        search(*inputs, 3).count()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]
