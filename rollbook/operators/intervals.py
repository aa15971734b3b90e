"""Operators on half-open validity intervals [``since``, ``until``), where both bounds are long integers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.windows import PRECEDING_ROWS_FRAME, over, run_number
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_preceding

INTERVAL = ("since", "until")
OPEN_END = 2**63 - 1


def merge_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Rows with the same end are combined before the shuffle."""
    deduped = aggregate(df.groupBy(*keys, "until"), since="min(since)")
    flagged = project(
        deduped,
        "*",
        after_gap=f"since > max(until) {over(keys, 'since', PRECEDING_ROWS_FRAME)}",
    )
    numbered = project(flagged, "*", run=run_number("after_gap", keys, "since"))
    return aggregate(
        numbered.groupBy(*keys, "run"), since="min(since)", until="max(until)"
    ).drop("run")


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], as_of: str
) -> DataFrame:
    """Join each row to the ``versions`` of its key that are valid at ``as_of`` (a point-in-time join)."""
    return (
        lookup_join(df, versions, keys)
        .filter(f"since <= {as_of} AND {as_of} < until")
        .drop(*INTERVAL)
    )


def join_overlapping(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join overlapping intervals by key and return their intersections. ``lookup_df`` should have few rows per key."""
    joined = lookup_join(
        df, lookup_df.withColumnsRenamed({"since": "_since", "until": "_until"}), keys
    )
    intersections = assign(
        joined, since="greatest(since, _since)", until="least(until, _until)"
    )
    return intersections.filter("since < until").drop("_since", "_until")


def pair_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], is_left: str, name_col: str
) -> DataFrame:
    """Return ``left_name``, ``right_name`` and ``length`` for each overlap between a key's left and right intervals.

    Intervals on the same side must not overlap. An interval can then only start inside the other side's most recent
    one, so a sweep line finds all overlaps regardless of how many rows a key has on each side.
    """
    events = project(
        df, *keys, is_left=is_left, own=f"struct(since, until, {name_col} AS name)"
    )
    events = project(events, "*", turn="struct(own.since, is_left)")
    for last_col, condition in (
        ("last_left", "is_left"),
        ("last_right", "NOT is_left"),
    ):
        events = with_preceding(
            events, keys, "turn", "max", f"IF({condition}, own, NULL)"
        )
        events = events.withColumnRenamed("preceding", last_col)
    candidates = project(
        events, *keys, a="IF(is_left, own, last_left)", b="IF(is_left, last_right, own)"
    )
    overlapping = candidates.filter("a.since < b.until AND b.since < a.until")
    length = "least(a.until, b.until) - greatest(a.since, b.since)"
    return project(
        overlapping, *keys, left_name="a.name", right_name="b.name", length=length
    )
