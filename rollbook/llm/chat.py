"""Format selected reply tree paths as training text with a loss mask, using only DataFrame operations.

A turn is written as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every special token
starts with ``<|``. Roles and texts are escaped by inserting a backslash after each ``<`` that precedes ``|`` or another
backslash. This prevents a message from injecting a turn, leaves ordinary text unchanged, and is always reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    max_by,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from rollbook.llm.corpus import text_or_empty
from rollbook.llm.reply_trees import (
    MESSAGE_KEY,
    PATH_KEY,
    SMALL_TREE_ROWS,
    TreeSizeSplitter,
    best_paths,
)
from rollbook.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Placeholder for a newline inside a role, where a literal newline would mark the start of the text.
ROLE_SEPARATOR = "<|newline|>"

STEP_COLUMNS = ["branch", "path_score", "depth", "part"]
PART_KEY = [*PATH_KEY, "part"]


def format_conversations(
    messages: DataFrame,
    replies: DataFrame | None = None,
    n_branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
    *,
    messages_per_part: int | None = None,
    small_tree_rows: int = SMALL_TREE_ROWS,
) -> DataFrame:
    """Format each selected conversation path as one row of training text.

    The output has ``conv_id``, ``branch``, ``part``, ``path_score``, ``leaf_id``, ``text`` and ``loss_spans``.

    ``messages`` must have ``conv_id``, ``message_id``, ``role`` and ``text``. Paths are selected by ``best_paths`` from
    ``replies``, which defaults to ``messages``. The spans (UTF-8 byte offsets, end exclusive) cover exactly the escaped
    text of each turn whose role is in ``loss_roles``, in order.

    Each output row must fit in a task, but the whole tree need not. With ``messages_per_part``, longer paths are split
    into multiple rows that separate tasks can format. Concatenating their texts by ``part``, starting at 0, gives the
    text of the full path. Each part has its own spans and uses its last message as ``leaf_id``.

    Null roles and texts are treated as empty. Rows with duplicate ids, including exact duplicates, all become turns,
    ordered by role and text. Messages are never split or truncated. Other columns are ignored, and empty input returns
    no rows. ``small_tree_rows`` does not affect the result.
    """
    if messages_per_part is not None and messages_per_part < 1:
        raise ValueError("a part must hold at least one message")
    part = expr(
        "0L" if messages_per_part is None else f"depth div {int(messages_per_part)}"
    )
    steps = best_paths(messages if replies is None else replies, n_branches).withColumn(
        "part", part
    )
    turns = messages.select(
        *MESSAGE_KEY, text_or_empty("role").alias("role"), text_or_empty().alias("text")
    ).dropna(subset=MESSAGE_KEY)
    large_trees = TreeSizeSplitter(turns, small_tree_rows)
    formatted = _format_parts(
        _attach_path_steps(large_trees.outside(turns), large_trees.outside(steps)),
        loss_roles,
    )
    if not large_trees.exist:
        return formatted
    return formatted.union(
        _format_parts(
            lookup_join(
                large_trees.inside(steps), large_trees.inside(turns), MESSAGE_KEY
            ),
            loss_roles,
        )
    )


def escape(text: Column) -> Column:
    return _replace_literal(_replace_literal(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    return _replace_literal(text, "<\\", "<")


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

    def parse_turn(segment: Column) -> Column:
        lines = split(substring_index(segment, TURN_END, 1), "\n", 2)
        role = unescape(_replace_literal(lines[0], ROLE_SEPARATOR, "\n"))
        return struct(role.alias("role"), unescape(lines[1]).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(
                    text_bytes, span["start"] + 1, span["end"] - span["start"]
                ).cast("string")
            )

        return transform(spans, extract_span)

    # Bind the bytes to a lambda variable so the text is cast once rather than once per span.
    return transform(array(formatted).cast("array<binary>"), extract_spans)[0]


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _attach_path_steps(turns: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per turn and matching path step. A join would need a shuffle that grouping by path cannot reuse."""
    combined = turns.unionByName(
        steps.select(*MESSAGE_KEY, struct(*STEP_COLUMNS).alias("step")),
        allowMissingColumns=True,
    )
    with_steps = combined.repartition("conv_id").withColumn(
        "steps", collect_list("step").over(Window.partitionBy(MESSAGE_KEY))
    )
    return with_steps.filter(col("step").isNull()).select(
        *turns.columns, inline("steps")
    )


def _format_parts(path_turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    header = concat(
        lit(TURN_START),
        _replace_literal(escape(col("role")), "\n", ROLE_SEPARATOR),
        lit("\n"),
    )
    body = escape(col("text"))
    with_lengths = path_turns.withColumn(
        "n_bytes", octet_length(header) + octet_length(body) + len(TURN_END)
    )
    cumulative_window = (
        Window.partitionBy(PART_KEY)
        .orderBy("depth", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_lengths.withColumn(
        "end", (F.sum("n_bytes").over(cumulative_window) - len(TURN_END)).cast("int")
    )

    segment = struct("end", concat(header, body, lit(TURN_END)).alias("piece"))
    span = struct((col("end") - octet_length(body)).alias("start"), "end")
    return with_offsets.groupBy(*PART_KEY, "path_score").agg(
        max_by("message_id", "depth").alias("leaf_id"),
        array_join(sort_array(collect_list(segment))["piece"], "").alias("text"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
    )
