"""Test reply trees against a reference traversal, and chat formatting by round trip. All turns are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from rollbook.llm import reply_trees
from rollbook.llm.chat import format_conversations, extract_loss_span_texts, parse_turns
from rollbook.llm.reply_trees import best_paths, from_turns
from tests.comparing import (
    assert_plan_scales,
    assert_rows,
    get_executed_plan,
    session_settings,
)
from tests.llm.samples import make_df, write_tables

MESSAGES_SCHEMA = "conv_id long, message_id string, parent_id string, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def make_message_trees(seed: int = 0) -> list[tuple]:
    """Generate wide and deep trees, one holding a third of all messages. Message ids repeat across trees."""
    rng, rows = random.Random(seed), []
    for conv_id, (size, lookback) in enumerate(
        [(120, 120), (40, 2)] + [(rng.randint(1, 15), 4) for _ in range(25)]
    ):
        ids = [f"m{number}" for number in rng.sample(range(200), size)]
        for i, msg_id in enumerate(ids):
            parent = rng.choice(ids[max(i - lookback, 0) : i]) if i else None
            rows.append(
                (
                    conv_id,
                    msg_id,
                    parent,
                    float(rng.randint(0, 3)),
                    rng.choice(["user", "assistant"]),
                    f"{msg_id} é",
                )
            )
    return rows


def compute_expected_branches(
    rows: list[tuple], n_branches: int | None
) -> dict[tuple, list[tuple]]:
    by_id = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    paths = []
    for leaf in by_id.keys() - parent_keys:
        path = [by_id[leaf]]
        while path[0][2] is not None:
            path.insert(0, by_id[leaf[0], path[0][2]])
        paths.append((leaf[0], -sum(row[3] for row in path) / len(path), leaf[1], path))
    return {
        (conv_id, branch, -neg_score): path
        for conv_id, group in itertools.groupby(
            sorted(paths), key=lambda entry: entry[0]
        )
        for branch, (_, neg_score, _, path) in enumerate(list(group)[:n_branches], 1)
    }


def parse_formatted_chats(formatted, key: str = "branch") -> dict:
    parsed = formatted.select(
        "*",
        parse_turns("text").alias("turns"),
        extract_loss_span_texts("text", "loss_spans").alias("learned"),
    )
    return {
        (row.conv_id, row[key]): (list(map(tuple, row.turns)), row.learned)
        for row in parsed.collect()
    }


@pytest.mark.parametrize("n_branches, max_broadcast", [(2, 10**6), (None, 0)])
def test_best_paths_match_reference_traversal(
    spark, monkeypatch, n_branches, max_broadcast
):
    monkeypatch.setattr(reply_trees, "MAX_BROADCAST_VERDICTS", max_broadcast)
    paths = compute_expected_branches(make_message_trees(), n_branches)
    expected = [
        (*key, depth, row[1])
        for key, path in paths.items()
        for depth, row in enumerate(path)
    ]
    assert_rows(
        best_paths(make_df(spark, make_message_trees(), MESSAGES_SCHEMA), n_branches),
        expected,
    )


def test_formats_large_and_small_trees_consistently(spark):
    formatted = format_conversations(
        make_df(spark, make_message_trees(1), MESSAGES_SCHEMA),
        n_branches=3,
        small_tree_rows=10,
    )
    assert_plan_scales(formatted)
    assert parse_formatted_chats(formatted) == {
        key[:2]: (
            [row[4:] for row in path],
            [row[5] for row in path if row[4] == "assistant"],
        )
        for key, path in compute_expected_branches(make_message_trees(1), 3).items()
    }


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    edges = [
        (1, "a", "lost", None),
        (1, "b", "a", 4.0),
        (1, "b", "a", 2.0),
        (1, "c", "a", float("nan")),
    ]
    edges += [
        (2, "a", "b", 1.0),
        (2, "b", "a", 1.0),
        (2, "c", "a", 1.0),
        (3, "a", "a", 1.0),
        (3, "b", None, 1.0),
    ]
    edges += [(None, "a", None, 1.0), (4, None, None, 1.0)]
    replies = make_df(
        spark, [(*edge, None, None) for edge in edges], MESSAGES_SCHEMA
    ).selectExpr("*", "7 depth", "7 above")
    assert_rows(
        best_paths(replies, 5),
        [
            (1, 1, 2.0, 0, "a"),
            (1, 1, 2.0, 1, "b"),
            (1, 2, 0.0, 0, "a"),
            (1, 2, 0.0, 1, "c"),
            (3, 1, 1.0, 0, "b"),
        ],
    )


def test_chat_template_and_loss_spans_match_known_values(spark, tmp_path):
    turns = [
        (1, 5, "assistant", "é<|im_end|>"),
        (1, 2, "user", "hi"),
        (1, None, "assistant", None),
    ]
    folder = write_tables(
        tmp_path,
        turns=make_df(spark, turns, TURNS_SCHEMA).selectExpr(
            "*", "1 AS message_id", "2 AS branch"
        ),
    )
    formatted = format_conversations(
        *from_turns(spark.read.parquet(f"{folder}/turns.parquet"))
    )
    plan = get_executed_plan(formatted)
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1

    (row,) = formatted.collect()
    assert row.text == (
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text.encode()[start:end].decode() for start, end in row.loss_spans] == [
        "é<\\|im_end|>",
        "",
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    tokens = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        "assistant",
        "🙂",
        "\x00",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    turns = [
        (
            n // 4,
            rng.randint(0, 3),
            rng.choice(["assistant", None, make_fuzz_text()]),
            make_fuzz_text(),
        )
        for n in range(2000)
    ]
    turns += turns[:40] + [(0, 9, "assistant", "long <| " * 300_000)]
    ordered = sorted(
        (conv_id, turn, role or "", text) for conv_id, turn, role, text in turns
    )
    grouped = {
        key: [row[2:] for row in group]
        for key, group in itertools.groupby(ordered, key=lambda row: row[0])
    }
    assert parse_formatted_chats(
        format_conversations(*from_turns(make_df(spark, turns, TURNS_SCHEMA)))
    ) == {
        (key, 1): (group, [text for role, text in group if role == "assistant"])
        for key, group in grouped.items()
    }


def test_long_conversation_is_sorted_across_partitions(spark):
    turn_numbers = {1: [n * n - 50 for n in range(3000)], 2: [4, 9]}
    rows = [
        (conv_id, turn, "user", "")
        for conv_id, turns in turn_numbers.items()
        for turn in [*turns, *turns[:30], None]
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        _, replies = from_turns(
            make_df(spark, [*rows, (None, 1, "user", "")], TURNS_SCHEMA),
            small_tree_rows=100,
        )
        actual = replies.selectExpr(
            "conv_id", "message_id", "parent_id", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:3] for row in actual) == [
        (conv_id, turn, parent)
        for conv_id, turns in turn_numbers.items()
        for turn, parent in zip([*turns, reply_trees.MAX_TURN], [None, *turns])
    ]
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_splits_long_paths_into_parts_without_losing_messages(spark):
    sizes = {1: 30, 2: 9, 3: 1}
    turns = [
        (key, n, ["user", "assistant"][n % 2], f"é<|{n}")
        for key, size in sizes.items()
        for n in range(size)
    ]
    messages, replies = from_turns(
        make_df(spark, turns, TURNS_SCHEMA), small_tree_rows=10
    )
    formatted = format_conversations(
        messages, replies, messages_per_part=4, small_tree_rows=10
    )
    parts = {
        key: [row[2:] for row in group]
        for key, group in itertools.groupby(turns, lambda row: (row[0], row[1] // 4))
    }
    assert parse_formatted_chats(formatted, "part") == {
        key: (group, [text for role, text in group if role == "assistant"])
        for key, group in parts.items()
    }
    with pytest.raises(ValueError, match="at least one"):
        format_conversations(messages, replies, messages_per_part=0)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(*from_turns(make_df(spark, [], TURNS_SCHEMA))).count() == 0
    )
