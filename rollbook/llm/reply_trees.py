"""Enumerate and rank the root-to-leaf paths of reply trees using self-joins on ids only.

Uses pointer jumping (Wyllie, 1979): each pass replaces a message's ancestor pointer with that ancestor's own pointer.
After about log2(depth) passes, every message has its depth and path score, and the leaves can be ranked. The selected
paths are then reconstructed from each pass's pointers, longest jump first. Paths are never copied to internal nodes
and trees are never collected, so this scales to both very deep and very wide threads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    row_number,
    when,
    xxhash64,
)

from rollbook.llm.corpus import MAX_BROADCAST_VERDICTS
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.ordering import with_position, with_preceding
from rollbook.session import materialize, materialize_to_parquet

MESSAGE_KEY = ["conv_id", "message_id"]
PATH_KEY = ["conv_id", "branch"]

# Sentinel that makes null turn numbers sort last.
MAX_TURN = 2**63 - 1

# Largest rank limit for which Spark prunes each window group before the shuffle.
MAX_PRUNED_RANK = 1000

PASSES_PER_REWRITE = 6

# Trees with at most this many rows can be processed in a single task, which saves shuffles.
SMALL_TREE_ROWS = 2000


class TreeSizeSplitter:
    """Separate large trees, those with more than ``max_rows`` rows in ``rows``, from small ones."""

    def __init__(self, rows: DataFrame, max_rows: int):
        large_trees = materialize(
            rows.groupBy(self._tree().alias("tree"))
            .count()
            .filter(col("count") > max_rows)
        )
        self.exist = not large_trees.isEmpty()
        self._listed = broadcast_if_small(large_trees) if self.exist else large_trees

    def inside(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._listed, self._tree() == col("tree"), "semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self._listed, self._tree() == col("tree"), "anti")
            if self.exist
            else rows
        )

    @staticmethod
    def _tree() -> Column:
        return xxhash64(col("conv_id").cast("string"))


def from_turns(
    turns: DataFrame, *, small_tree_rows: int = SMALL_TREE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Convert conversations (conv_id, turn, role, text) to messages and replies, linking each turn to the previous one.

    Turn numbers may have gaps, and nulls sort last. Rows with the same turn belong to one message. Conversations
    with more than ``small_tree_rows`` rows are sorted across multiple tasks, which does not affect the result.
    """
    message_id = coalesce(col("turn").cast("long"), lit(MAX_TURN)).alias("message_id")
    messages = turns.select("conv_id", message_id, "role", "text")
    ids = messages.select(MESSAGE_KEY).dropna()
    large_trees = TreeSizeSplitter(ids, small_tree_rows)

    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    replies = (
        large_trees.outside(ids)
        .withColumn("parent_id", previous_id)
        .filter("NOT parent_id <=> message_id")
    )
    if large_trees.exist:
        large_tree_replies = with_preceding(
            large_trees.inside(ids).distinct(),
            ["conv_id"],
            "message_id",
            "max",
            "message_id",
        )
        replies = replies.unionByName(
            large_tree_replies.withColumnRenamed("preceding", "parent_id")
        )
    return messages, replies.withColumn("score", lit(0.0))


def best_paths(replies: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return the ``message_id`` at each 0-based ``depth`` of each tree's top ``n_branches`` paths (all if None).

    ``replies`` must have ``conv_id``, ``message_id``, ``parent_id`` and ``score`` columns. ``path_score`` is the mean
    message score along a path, counting null and non-finite scores as 0. ``branch`` is the path's 1-based rank within
    its tree, with ties broken by the smaller leaf id.

    A message with a null or missing parent is a root. Messages in a cycle and their descendants are excluded from
    all paths. Duplicate messages are merged, keeping the smallest parent id and the highest score.
    Rows with a null ``conv_id`` or ``message_id`` are ignored, as are extra columns.
    """
    score = col("score").cast("double")
    edges = replies.select(
        *MESSAGE_KEY,
        "parent_id",
        when(F.abs(score) < float("inf"), score).alias("score"),
    )
    by_message = edges.dropna(subset=MESSAGE_KEY).groupBy(MESSAGE_KEY)
    segments = by_message.agg(
        F.min("parent_id").alias("above"),
        coalesce(F.max("score"), lit(0.0)).alias("total"),
    )
    edges = materialize(segments.withColumn("length", lit(1).cast("long")))

    resolved, jumps = _build_ancestor_jumps(edges)
    # Find leaves by union and aggregation, since an anti-join would be repeated for each pass's messages.
    parents = edges.selectExpr(
        "conv_id", "above AS message_id", "true AS answered"
    ).dropna()
    grouped = resolved.unionByName(parents, allowMissingColumns=True).groupBy(
        MESSAGE_KEY
    )
    by_message = grouped.agg(
        *(F.max(name).alias(name) for name in ("answered", "total", "length"))
    )
    leaves = by_message.filter("answered IS NULL").selectExpr(
        "*", "total / length AS path_score", "length - 1 AS depth"
    )
    return _expand_paths(materialize(_rank_leaves(leaves, n_branches)), jumps)


def _build_ancestor_jumps(segments: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root and, for each pass k, a table of the ancestors 2**k levels ``above``.

    A message's segment is the path of ``length`` messages from it towards the root, whose scores sum to ``total``.
    """
    resolved_by_pass = []
    jumps = []
    prev_n_pending = None
    while True:
        resolved_by_pass.append(segments.filter(col("above").isNull()))
        pending = segments.filter(col("above").isNotNull())
        resolved = reduce(DataFrame.unionByName, resolved_by_pass)
        n_pending = pending.count()
        # Each pass resolves the shallowest resolvable message, so no progress means the rest all lead to cycles.
        if n_pending in (0, prev_n_pending):
            return resolved, jumps
        jumps.append(pending.select(*MESSAGE_KEY, "above"))
        prev_n_pending = n_pending

        ancestors = resolved.unionByName(pending).selectExpr(
            "conv_id",
            "message_id AS above",
            "above AS beyond",
            "length AS more",
            "total AS gain",
        )
        if n_pending <= MAX_BROADCAST_VERDICTS:
            key_hashes = broadcast(
                pending.select(
                    xxhash64("conv_id", col("above").cast("string")).alias("wanted")
                )
            )
            ancestors = ancestors.join(
                key_hashes,
                xxhash64("conv_id", col("above").cast("string")) == col("wanted"),
                "semi",
            )
        joined = lookup_join(pending, ancestors, ["conv_id", "above"], "left").fillna(
            0, ["more", "gain"]
        )
        segments = joined.selectExpr(
            *MESSAGE_KEY,
            "beyond AS above",
            "total + gain AS total",
            "length + more AS length",
        )
        segments = (
            materialize(segments)
            if len(jumps) % PASSES_PER_REWRITE
            else materialize_to_parquet(segments)
        )


def _rank_leaves(leaves: DataFrame, n_branches: int | None) -> DataFrame:
    if n_branches is not None and n_branches <= MAX_PRUNED_RANK:
        rank_window = Window.partitionBy("conv_id").orderBy(
            desc("path_score"), "message_id"
        )
        ranked = leaves.withColumn("position", row_number().over(rank_window))
    else:
        ranked = with_position(leaves, ["-path_score", "message_id"], ["conv_id"])
    top_leaves = (
        ranked if n_branches is None else ranked.filter(col("position") <= n_branches)
    )
    return top_leaves.select(
        "conv_id",
        col("position").cast("long").alias("branch"),
        "path_score",
        "depth",
        "message_id",
    )


def _expand_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path.

    A message's distance from its leaf is a unique sum of distinct powers of two, so each is emitted exactly once.
    """
    path_nodes = leaves
    for level, jump in reversed(list(enumerate(jumps))):
        ancestors = lookup_join(
            path_nodes.filter(col("depth") >= 2**level), jump, MESSAGE_KEY
        )
        ancestors = ancestors.withColumns(
            {"depth": col("depth") - 2**level, "message_id": col("above")}
        )
        path_nodes = path_nodes.union(materialize(ancestors.select(path_nodes.columns)))
    return path_nodes
