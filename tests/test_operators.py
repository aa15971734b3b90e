"""Tests that compare the generic operators with brute-force results, using a skewed key that spans partitions."""

import statistics
from collections import defaultdict
from random import Random

import pytest

from rollbook.operators import columns
from rollbook.operators.components import connected_components
from rollbook.operators.joins import broadcast_if_small, lookup_join, prefilter_by_keys
from rollbook.operators.ordering import (
    descending_ranks,
    exact_medians,
    with_position,
    with_previous,
)
from rollbook.operators.spelling import (
    SHORT_NAME_LENGTH,
    candidate_pairs,
    fuzzy_match_names,
)
from tests.brute_force import edit_distance
from tests.comparing import assert_rows, get_executed_plan, session_settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Yield grouped values with one hot key, ties and nulls, as both a dict and a DataFrame."""
    rng = Random(1)
    groups = {
        key: [
            rng.choice([None, 0.0, rng.random(), rng.random(), rng.gauss(0, 9)])
            for _ in range(size)
        ]
        for key, size in enumerate([3001, 200, 41, 9, 6])
    }
    rows = [
        (key, value, number)
        for key, values in groups.items()
        for number, value in enumerate(values)
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield groups, spark.createDataFrame(rows, "key int, value double, number int")


def test_positions_are_consecutive_across_partitions(skewed):
    groups, df = skewed
    expected = [
        (key, value, number, len(values), position)
        for key, values in groups.items()
        for position, (number, value) in enumerate(
            sorted(enumerate(values), key=lambda v: (v[1] is None, v[1] or 0)), 1
        )
    ]
    actual_df = with_position(df, ["value", "number"], ["key"])
    assert_rows(
        actual_df.select("key", "value", "number", "group_size", "position"), expected
    )


def test_finds_previous_row_across_partitions(skewed):
    groups, df = skewed
    expected = [
        (key, n, n - 1 if n else None)
        for key, values in groups.items()
        for n in range(len(values))
    ]
    assert_rows(
        with_previous(df, ["key"], ["number"], "number").drop("value"), expected
    )


def test_ties_share_a_rank(skewed):
    groups, df = skewed
    non_null = {
        key: sorted((v for v in values if v is not None), reverse=True)
        for key, values in groups.items()
    }
    expected = [
        (key, value, values.index(value) + 1)
        for key, values in non_null.items()
        for value in set(values)
    ]
    assert_rows(descending_ranks(df, ["key"], "value", identity="number"), expected)


@pytest.mark.parametrize("accuracy", [5, 20, 100, 50_000])
def test_medians_are_exact_at_any_approximation_accuracy(skewed, accuracy):
    groups, df = skewed
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in non_null.items()
    ]
    assert_rows(
        exact_medians(df, ["key"], "value", "median", accuracy),
        expected,
        tolerance=1e-15,
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "rand(1) AS value"
    )
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 40,
    }
    with session_settings(spark, CLUSTER_LIKE_CONF | small_partition_conf):
        means_df = columns.aggregate(df.groupBy("key"), mean="avg(value)")
        spreads_df = columns.aggregate(
            lookup_join(df, means_df, ["key"]).groupBy("key"),
            spread="max(value - mean)",
        )
        assert spreads_df.toArrow().num_rows == 60_001
        assert "skew=true" in get_executed_plan(spreads_df)


def test_join_keys_match_across_integer_types(spark):
    long_df = spark.sql("SELECT explode(array(1L, 2L, 9999999999L)) AS key")
    int_df = spark.sql("SELECT 2 AS key")
    for left_df, right_df in [(long_df, int_df), (int_df, long_df)]:
        assert_rows(lookup_join(left_df, right_df, ["key"]), [(2,)])
        assert_rows(prefilter_by_keys(left_df, right_df, ["key"]), [(2,)])


@pytest.mark.parametrize(
    ("max_broadcast", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, max_broadcast, join):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = lookup_join(
            spark.range(10),
            broadcast_if_small(spark.range(8, 11), max_broadcast),
            ["id"],
        )
        assert_rows(joined_df, [(8,), (9,)])
        assert join in get_executed_plan(joined_df)


def test_connected_components_handle_long_chains_and_star_graphs_per_scope(spark):
    rng = Random(2)
    chain_nodes = rng.sample(range(60), 60)
    edges = [
        *((1, a, b) for a, b in zip(chain_nodes, chain_nodes[1:])),
        *((2, n, n + 1) for n in range(40)),
        *((3, 99, n) for n in range(50)),
        *((4, rng.randrange(80), rng.randrange(80)) for _ in range(45)),
    ]
    components = defaultdict(set)
    for scope, a, b in edges:
        merged = components[scope, a] | components[scope, b] | {a, b}
        components.update({(scope, node): merged for node in merged})
    expected = [
        (scope, node, min(nodes))
        for (scope, node), nodes in components.items()
        if node != min(nodes)
    ]
    assert_rows(
        connected_components(
            spark.createDataFrame(edges, "scope int, node int, neighbour int"),
            ["scope"],
        ),
        expected,
    )


def test_fuzzy_match_finds_all_matches_at_any_name_length(spark):
    rng = Random(3)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "🌲"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lengths = [*range(8), *range(SHORT_NAME_LENGTH - 3, SHORT_NAME_LENGTH + 4), 120] * 3
    known_names = {
        (rng.randint(1, 2), "".join(rng.choices("abé🌲", k=length)))
        for length in lengths
    }
    queries = {
        (scope, add_typos(name))
        for scope, name in sorted(known_names)
        for _ in range(5)
    }
    expected = [
        (scope, query, name, distance)
        for scope, query in queries
        for known_scope, name in known_names
        if scope == known_scope
        and abs(len(query) - len(name)) <= 2
        and (distance := edit_distance(query, name)) <= 2
    ]
    actual_df = fuzzy_match_names(
        spark.createDataFrame(sorted(queries), "scope int, query string"),
        spark.createDataFrame(sorted(known_names), "scope int, known string"),
        ["scope"],
    )
    assert_rows(actual_df, expected)


def test_unknown_columns_raise_value_error(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="absent"):
        columns.drop_columns(df, "id", "absent")
    with pytest.raises(ValueError, match="absent"):
        columns.rename_columns(df, {"absent": "other"})
    with pytest.raises(ValueError, match="absent"):
        columns.column_range(df, "id", "absent")


def test_filter_does_not_duplicate_parse_expression(spark):
    parsed_df = columns.parse_numbers(
        spark.range(5).selectExpr("string(id) AS cell"), {"figure": "cell"}
    )
    assert (
        get_executed_plan(parsed_df.filter("figure > 1 AND figure < 4")).count("RLIKE")
        == 1
    )


def test_candidate_pairs_stay_bounded_for_names_with_shared_boilerplate(spark):
    rng = Random(4)
    template = "the consolidated {} authority for education and related purposes"
    known_names = [
        template.format("".join(rng.choices("abcdefghijklmnop", k=10)))
        for _ in range(600)
    ]

    def add_typos(name: str) -> str:
        i, j = sorted(rng.sample(range(len(name)), 2))
        return name[:i] + rng.choice(["", "?"]) + name[i + 1 : j] + "?" + name[j:]

    queries = list(map(add_typos, known_names))
    pairs_df = spark.createDataFrame(
        [(1, *pair) for pair in zip(queries, known_names)], ["scope", "query", "known"]
    )
    input_dfs = pairs_df.drop("known"), pairs_df.drop("query")
    assert candidate_pairs(*input_dfs, ["scope"]).count() < 100 * len(known_names)
    assert_rows(
        fuzzy_match_names(*input_dfs, ["scope"]).select("query", "known"),
        zip(queries, known_names),
    )
