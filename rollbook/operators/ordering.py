"""Row numbers, ranks and medians within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.functions.text import comma_separated
from rollbook.functions.windows import PRECEDING_ROWS_FRAME, over
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.session import materialize

# Accuracy of the approximate percentiles that bracket the exact median. The relative rank error is 1 / accuracy.
BRACKET_ACCURACY = 50_000


def with_position(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the row number from 1 to ``group_size``, sorted ascending by ``order_by`` (nulls last).

    Keys must be non-null, and ``order_by`` must be unique within a group. Without ``keys`` the whole table is one
    group, and the output partitions are ordered by position.

    Rows are range-partitioned evenly and sorted. Each partition is numbered independently, and a group that
    spans several gets one offset per partition. The partitions are materialized because their boundaries come
    from a sample, and both consumers, as well as any retried task, must see the same ones.
    """
    sort_keys = [expr(column).asc_nulls_last() for column in (*keys, *order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = materialize(
        project(
            sorted_df,
            "*",
            _table="0",
            _slice="spark_partition_id()",
            position="monotonically_increasing_id()",
        )
    )
    group_keys = list(keys) or ["_table"]
    offsets = project(
        aggregate(
            partitioned.groupBy(*group_keys, "_slice"),
            size="count(*)",
            first="min(position)",
        ),
        *group_keys,
        "_slice",
        _offset=f"coalesce(sum(size) {over(group_keys, '_slice', PRECEDING_ROWS_FRAME)}, 0) - first + 1",
        group_size=f"sum(size) {over(group_keys)}",
    )
    # A single group has one offset per shuffle partition regardless of row count, so it is safe to broadcast.
    joined = lookup_join(
        partitioned, offsets if keys else broadcast(offsets), [*group_keys, "_slice"]
    )
    return assign(joined, position="position + _offset").drop(
        "_table", "_slice", "_offset"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``: the ``value`` of the group's prior row. Like ``lag``, but a group can span many tasks."""
    numbered = with_position(df, order_by, keys)
    lagged = project(numbered, *keys, position="position + 1", previous=value)
    return numbered.join(lagged, [*keys, "position"], "left").drop(
        "position", "group_size"
    )


def with_preceding(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str, value: str
) -> DataFrame:
    """Add ``preceding``: the 'sum', 'min' or 'max' of ``value`` over the group's earlier rows (null for the first).

    ``order_by`` must be unique within a group. Each window covers a single range partition and is seeded with
    the aggregate of the earlier partitions.
    """
    partitioned = materialize(
        project(
            df.repartitionByRange(*keys, order_by), "*", _slice="spark_partition_id()"
        )
    )
    part_keys = [*keys, "_slice"]
    totals = aggregate(partitioned.groupBy(*part_keys), _total=f"{agg_func}({value})")
    seeds = project(
        totals,
        *part_keys,
        _value=f"{agg_func}(_total) {over(keys, '_slice', PRECEDING_ROWS_FRAME)}",
        _own="false",
    )
    seeded = project(partitioned, "*", _value=value, _own="true").unionByName(
        seeds, allowMissingColumns=True
    )
    window = over(part_keys, f"_own, {order_by}", PRECEDING_ROWS_FRAME)
    running = project(
        seeded.repartitionByRange("_slice"),
        "*",
        preceding=f"{agg_func}(_value) {window}",
    )
    return running.filter("_own").drop("_slice", "_value", "_own")


def descending_ranks(
    df: DataFrame, keys: Sequence[str], value: str, identity: str
) -> DataFrame:
    """Return the ``rank`` of each distinct non-null ``value`` per group: one plus the number of rows that exceed it.

    ``identity`` is a unique tie-breaker column, which spreads even a heavily skewed value across tasks.
    """
    numbered = with_position(
        df.filter(f"{value} IS NOT NULL"), [f"-{value}", identity], keys
    )
    return aggregate(numbered.groupBy(*keys, value), rank="min(position)")


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Compute the exact median of ``value`` per group as ``output_col``, along with the count ``n_values``.

    Spark's ``median`` collects a group's distinct values in a single task. To limit them, a mergeable sketch
    first brackets the median, and values are clamped to those bounds. The median is unchanged, and only a
    small fraction of the values remain distinct. ``df`` is read twice.
    """
    margin = 4 / accuracy
    quantiles = f"array({max(0.5 - margin, 0)}D, {min(0.5 + margin, 1)}D)"
    brackets = aggregate(
        df.groupBy(*keys),
        _size=f"count({value})",
        _ends=f"percentile_approx({value}, {quantiles}, {accuracy})",
    ).filter(f"_size > {accuracy}")
    bracketed = lookup_join(
        df.filter(f"{value} IS NOT NULL"),
        broadcast_if_small(materialize(brackets)),
        keys,
        "left",
    )
    clamped = f"least(greatest({value}, _ends[0]), _ends[1])"
    return aggregate(
        bracketed.groupBy(*keys),
        n_values="count(*)",
        **{output_col: f"median({clamped})"},
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Return the ``order_by`` and ``values`` columns of each group's first row, plus any extra ``aggregates``.

    Unlike a ``row_number`` window, this partially aggregates each group before the shuffle.
    """
    result = aggregate(
        df.groupBy(*keys),
        _first=f"min(struct({comma_separated([*order_by, *values])}))",
        **aggregates,
    )
    return result.selectExpr(*keys, "_first.*", *aggregates)
