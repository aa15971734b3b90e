"""Test residue dot products against Python integers and hard negative mining against brute force, on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from rollbook.llm import negatives
from rollbook.llm.negatives import mine_hard_negatives
from rollbook.llm.residues import ResidueMatrix, exact_products
from rollbook.llm.vectors import OVERFLOW, visit
from tests.comparing import assert_plan_scales, assert_rows
from tests.llm.samples import make_df

LABELLED_VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_ROWS = [
    (-1, None, 1),
    (-2, [1.0, None], 1),
    (-3, [math.nan], 1),
    (-4, [9.0], None),
    (None, [9.0], 1),
]


def products(left: np.ndarray, right: np.ndarray) -> list:
    return exact_products(
        ResidueMatrix(left),
        np.arange(len(left)),
        ResidueMatrix(right),
        np.arange(len(right)),
    ).tolist()


def reference_dot_products(left: np.ndarray, right: np.ndarray) -> list:
    scores = [
        [
            sum(int(a) * int(b) for a, b in zip(left_vec, right_vec))
            for right_vec in right
        ]
        for left_vec in left
    ]
    return [[max(-OVERFLOW, min(score, OVERFLOW)) for score in row] for row in scores]


@pytest.mark.parametrize(
    "width, bits", [(1, 2), (64, 8), (3000, 12), (16, 29), (4, 32), (8, 135)]
)
def test_dot_products_are_exact_and_saturate_on_long_overflow(width, bits):
    rng = np.random.default_rng(bits)
    left, right = np.floor(rng.uniform(-1, 1, (2, 12, width)) * 2.0**bits)
    right[::2] = np.floor(right[::2] / 2.0 ** rng.integers(bits, size=(6, 1)))
    assert products(left, right) == reference_dot_products(left, right)


def test_dot_products_handle_max_residues_and_large_term_cancellation():
    worst_case = np.full((1, 5000), 125.0)
    assert products(worst_case, np.vstack([worst_case, -worst_case])) == [
        [125**2 * 5000, -(125**2) * 5000]
    ]
    assert products(
        np.array([[2.0**100, 2.0**100, 3]]), np.array([[2.0**90, -(2.0**90), -5]])
    ) == [[-15]]


def brute_force_negatives(
    anchors: list, rows: list, scale: int, window: tuple, k: int
) -> list[tuple]:
    results = []
    for anchor_id, anchor, anchor_label in anchors:
        scored = sorted(
            (
                -sum(
                    math.floor(scale * a) * math.floor(scale * b)
                    for a, b in zip(anchor, vector)
                ),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in scored if same_label
        ][:k]:
            low, high = (percent * positive_score for percent in window)
            in_window = [
                (vec_id, -score)
                for score, vec_id, same_label in scored
                if not same_label and low <= -100 * score <= high
            ]
            results += [
                (anchor_id, positive_id, rank, hit[0], positive_score, hit[1])
                for rank, hit in enumerate(in_window[:k], 1)
            ]
    return results


@pytest.mark.parametrize("components, window", [(2**20, (80, 100)), (300, (50, 120))])
def test_handles_ties_duplicates_rare_labels_and_invalid_rows(
    spark, components, window
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 6)).tolist()
    vectors[::3] = [vectors[1]] * len(vectors[::3])
    rows = [(n, vector, int(rng.integers(3))) for n, vector in enumerate(vectors)]
    rows += [
        (400, [], 0),
        (405, [1.0, 2.0], 7),
        (410, [-1.0, -2.0], 7),
        (415, [1.0], 8),
        (421, [1e12], 1),
    ]
    vectors_df = make_df(
        spark, rows + rows[:9] + INVALID_ROWS, LABELLED_VECTORS_SCHEMA
    ).selectExpr("*", "1 AS score", "2 AS block")
    result_df = mine_hard_negatives(
        vectors_df.filter("vec_id % 5 <= 0"),
        vectors_df,
        3,
        3,
        window,
        2,
        components=components,
    )
    assert_plan_scales(result_df)
    expected = brute_force_negatives(
        [row for row in rows if row[0] % 5 == 0], rows, 2, window, 3
    )
    assert len(expected) > 400
    assert_rows(result_df, expected)


def test_prunes_shards_by_block_labels(spark, monkeypatch):
    shard_counts = []

    def visit_spy(blocks_df, *args):
        shard_counts.append(
            [len(row.shards) for row in blocks_df.select("shards").collect()]
        )
        return visit(blocks_df, *args)

    monkeypatch.setattr(negatives, "visit", visit_spy)
    rng = np.random.default_rng(1)
    rows = [
        (n, rng.normal(size=4).tolist(), int(rng.integers(40)) if n % 3 else 17)
        for n in range(600)
    ]
    anchors = [*rows[::2], (600, [1.0], 99)]
    result_df = mine_hard_negatives(
        *(make_df(spark, data, LABELLED_VECTORS_SCHEMA) for data in (anchors, rows)),
        3,
        3,
        components=4 * 30
    )
    assert_rows(result_df, brute_force_negatives(anchors, rows, 256, (80, 100), 3))

    (positive_shard_counts, negative_shard_counts), n_shards = (
        shard_counts,
        len(rows) // 30,
    )
    assert sum(positive_shard_counts) < len(positive_shard_counts) * n_shards / 3
    assert min(negative_shard_counts) < n_shards


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    vectors_df = make_df(
        spark,
        [(0, [1.0], 0), *((n, [float(x)], int(n > 1)) for n, x in scores.items())],
        LABELLED_VECTORS_SCHEMA,
    )
    result_df = mine_hard_negatives(
        vectors_df.filter("vec_id = 0"), vectors_df, scale=1
    )
    assert_rows(result_df, [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)])


def test_raises_when_positive_score_overflows_long(spark):
    vectors_df = make_df(
        spark, [(0, [1e20], 0), (1, [1e20], 0)], LABELLED_VECTORS_SCHEMA
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        mine_hard_negatives(vectors_df, vectors_df).collect()


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = make_df(spark, [], LABELLED_VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0], 1)], LABELLED_VECTORS_SCHEMA)
    assert [
        mine_hard_negatives(*inputs).count()
        for inputs in [(empty_df, single_row_df), (single_row_df, empty_df)]
    ] == [0, 0]
