"""Test byte- and word-level substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import os
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.repeats import screening, suffix_array, suffix_tree
from rollbook.llm.repeats.blocks import DocumentBlocks
from rollbook.llm.repeats.parcels import PayloadCodec
from rollbook.llm.repeats.string_merge import front_code, merge_runs
from rollbook.llm.repeats.suffix_array import remove_repeated_bytes
from rollbook.llm.repeats.suffix_tree import (
    SuffixTree,
    find_heavy_prefixes,
    remove_repeated_words,
    subtree_prefix,
    deduplicate_passages,
)
from rollbook.llm.tasks import one_task_per_part
from tests.comparing import assert_rows
from tests.llm.samples import (
    apply_random_edits,
    make_df,
    make_overlapping_corpus,
    generate_text,
    read_rows,
)

SIZE_OPTIONS = [{}, {"block_bytes": 3000, "group_size": 40}]


def compute_duplicate_masks(
    sequences: list, window: int, within_documents: bool
) -> list[list[bool]]:
    def iter_windows(doc_id, units):
        for start in range(len(units) - window + 1):
            yield start, units[start : start + window], (
                doc_id,
                start if within_documents else 0,
            )

    first_positions = {}
    for sequence in sequences:
        for _, content, position in iter_windows(*sequence):
            first_positions[content] = min(
                first_positions.get(content, position), position
            )
    masks = [[False] * len(units) for _, units in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, content, position in iter_windows(*sequence):
            if first_positions[content] < position:
                mask[start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for is_duplicate, run in groupby(range(len(mask)), mask.__getitem__)
        if is_duplicate
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def expected_bytes(rows: list, window: int) -> list[tuple]:
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(data),
            mask_to_spans(mask),
            bytes(byte for byte, is_duplicate in zip(data, mask) if not is_duplicate),
        )
        for (doc_id, data), mask in zip(
            sequences,
            compute_duplicate_masks(sequences, window, within_documents=False),
        )
    ]


def expected_words(rows: list, window: int) -> list[tuple]:
    sequences = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            [word for word, is_duplicate in zip(words, mask) if not is_duplicate],
            len(words),
            mask_to_spans(mask),
        )
        for (doc_id, words), mask in zip(
            sequences, compute_duplicate_masks(sequences, window, within_documents=True)
        )
    ]


def collect_words(result_df) -> list[tuple]:
    rows = result_df.toArrow().to_pylist()
    return [
        (row["doc_id"], row["text"].encode().split(), row["n_words"], row["removed"])
        for row in rows
    ]


@pytest.mark.parametrize(
    "window, sizes",
    [
        (50, SIZE_OPTIONS[0]),
        (50, SIZE_OPTIONS[1]),
        (7, SIZE_OPTIONS[1]),
        (1, SIZE_OPTIONS[0]),
    ],
)
def test_repeated_bytes_match_brute_force(spark, window, sizes):
    rows = make_overlapping_corpus(window)
    assert_rows(
        remove_repeated_bytes(make_df(spark, rows), window, **sizes),
        expected_bytes(rows, window),
    )


@pytest.mark.parametrize(
    "window, sizes",
    [
        (20, SIZE_OPTIONS[0]),
        (20, SIZE_OPTIONS[1]),
        (4, SIZE_OPTIONS[1]),
        (1, SIZE_OPTIONS[0]),
    ],
)
def test_repeated_words_match_brute_force(spark, window, sizes):
    rows = make_overlapping_corpus(window)
    assert_rows(
        collect_words(remove_repeated_words(make_df(spark, rows), window, **sizes)),
        expected_words(rows, window),
    )


def test_splitting_beyond_max_planned_groups_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(screening, "MAX_PLANNED_GROUPS", 3)
    rows = make_overlapping_corpus()
    assert_rows(
        remove_repeated_bytes(make_df(spark, rows), **SIZE_OPTIONS[1]),
        expected_bytes(rows, 50),
    )
    assert_rows(
        collect_words(remove_repeated_words(make_df(spark, rows), **SIZE_OPTIONS[1])),
        expected_words(rows, 20),
    )


def test_handles_very_long_texts_and_duplicate_rows(spark):
    long_text = generate_text(1, 80_000)
    rows = [
        (2, long_text),
        (1, apply_random_edits(long_text, 2, 300)),
        (3, generate_text(3, 60)),
        (3, generate_text(3, 60)),
    ]
    assert_rows(remove_repeated_bytes(make_df(spark, rows)), expected_bytes(rows, 50))
    assert_rows(
        collect_words(remove_repeated_words(make_df(spark, rows))),
        expected_words(rows, 20),
    )


def test_periodic_text_emits_one_suffix_per_block(spark):
    rows = [(n, "-" * 20_000) for n in range(6)]
    blocks = DocumentBlocks(
        make_df(spark, rows), suffix_array.RESULT_SCHEMA, block_bytes=1000
    )
    candidates = screening.select_candidate_suffixes(
        blocks, suffix_array.byte_rule(50), group_size=100
    )
    assert_rows(candidates.rows.select("n_suffixes"), [(1,)] * 6)
    assert_rows(
        remove_repeated_bytes(make_df(spark, rows), block_bytes=1000, group_size=100),
        expected_bytes(rows, 50),
    )


@pytest.mark.parametrize("by_words", [False, True])
def test_task_fan_in_is_bounded_when_all_blocks_share_a_window(
    spark, monkeypatch, by_words
):
    max_partition_sizes = []

    def partition_spy(df, n_parts):
        max_partition_sizes.append(
            df.groupBy("part").count().agg({"count": "max"}).first()[0]
        )
        return one_task_per_part(df, n_parts)

    monkeypatch.setattr(
        suffix_tree if by_words else suffix_array, "one_task_per_part", partition_spy
    )
    rows = [(n * 37 % 300, "a b c") for n in range(300)]
    docs_df = make_df(spark, rows)
    sizes = {"block_bytes": 1, "group_size": 40}
    if by_words:
        assert_rows(
            collect_words(remove_repeated_words(docs_df, 3, **sizes)),
            expected_words(rows, 3),
        )
    else:
        assert_rows(remove_repeated_bytes(docs_df, 5, **sizes), expected_bytes(rows, 5))
    assert (
        len(max_partition_sizes) == 3
        and max(max_partition_sizes) <= 2 * sizes["group_size"]
    )


@pytest.mark.parametrize(
    "by_words, max_widespread", [(False, 1000), (True, 1000), (True, 1)]
)
def test_counting_avoids_skew_when_all_blocks_share_a_passage(
    spark, monkeypatch, by_words, max_widespread
):
    max_partition_sizes = []

    def partition_spy(df, n_parts):
        max_partition_sizes.append(
            df.groupBy("part").count().agg({"count": "max"}).first()[0]
        )
        return one_task_per_part(df, n_parts)

    monkeypatch.setattr(screening, "one_task_per_part", partition_spy)
    monkeypatch.setattr(screening, "MAX_WIDESPREAD", max_widespread)
    rows = [
        (n, "a b c d e" + (f" {n % 7} x {n}" if n % 20 == 0 else ""))
        for n in range(300)
    ]
    docs_df = make_df(spark, rows)
    sizes = {"block_bytes": 1, "group_size": 70}
    if by_words:
        assert_rows(
            collect_words(remove_repeated_words(docs_df, 3, **sizes)),
            expected_words(rows, 3),
        )
    else:
        assert_rows(remove_repeated_bytes(docs_df, 8, **sizes), expected_bytes(rows, 8))
    assert (
        max_partition_sizes[0] <= 15
        if max_widespread > 1
        else max_partition_sizes[0] == len(rows)
    )


def test_plans_reduction_levels_only_when_block_count_exceeds_limit():
    assert [
        screening.plan_reduction_levels(n_blocks, 10) for n_blocks in (0, 10, 11, 1001)
    ] == [[], [], [2], [101, 11, 2]]


def test_preserves_extra_columns_and_orders_null_ids_last(spark):
    rows = [
        (None, "x a  b c\ny", 1, "p", [1]),
        (5, "\ta b c ", 2, None, None),
        (6, "a b c", 3, "q", []),
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, block int, removed string, `a.b` array<int>",
    )
    assert remove_repeated_bytes(docs_df, 5).columns == [
        "doc_id",
        "block",
        "a.b",
        "n_bytes",
        "removed",
        "kept",
    ]
    assert_rows(deduplicate_passages(docs_df, 3), [(None, "x y", 1, "p", [1]), rows[1]])


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_bytes(make_df(spark, [])).count()
        == remove_repeated_words(make_df(spark, [])).count()
        == 0
    )


def test_reports_match_brute_force_on_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = read_rows(input_dir, "documents", "doc_id", "text")

    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    expected_byte_report = [
        (i, n, n - len(retained), len(spans), digest(retained))
        for i, n, spans, retained in expected_bytes(rows, 50)
    ]
    expected_word_report = [
        (i, n, n - len(retained), digest(b" ".join(retained)))
        for i, retained, n, _ in expected_words(rows, 20)
    ]
    assert any(row[2] for row in expected_word_report)
    assert_rows(queries.repeated_byte_report(spark, input_dir), expected_byte_report)
    assert_rows(queries.repeated_word_report(spark, input_dir), expected_word_report)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)
        ),
        min_size=1,
    )
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(unsorted_runs):
    strings, encoded_runs = [], []
    for run in map(sorted, unsorted_runs):
        prefix_lengths, suffixes = front_code(
            np.frombuffer(b"".join(run), np.uint8).reshape(-1, 4),
            np.arange(min(len(run), 1)),
        )
        encoded_runs.append(
            zip(
                prefix_lengths.tolist(),
                suffixes.to_pylist(),
                range(len(strings), len(strings) + len(run)),
            )
        )
        strings += run
    order, lcp_lengths = merge_runs(encoded_runs)
    merged = [strings[index] for index in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_suffix_tree_internal_nodes_are_branching_repeats():
    text = np.frombuffer(b"banana", np.uint8)
    tree = SuffixTree(text, np.arange(6), 6 - np.arange(6))
    labels = {
        node: text[leaf : leaf + tree.depth[node]].tobytes()
        for leaf, node in enumerate(tree.leaf_parent)
    }
    parents = {
        label: labels[tree.parent[node]] for node, label in labels.items() if node
    }
    assert parents == {b"a": b"", b"ana": b"a", b"na": b""}


def test_only_frequent_prefixes_are_extended():
    keys = [b"of the %d " % n for n in range(8)] + [
        b"of a kind ",
        b"rare words here ",
        b"x " * 3,
    ] * 2
    heavy_prefixes = find_heavy_prefixes(keys + [b"x " * 3], most=2)
    assert [subtree_prefix(key, heavy_prefixes) for key in keys[7:11]] == [
        b"of the 7 ",
        b"of a ",
        b"rare ",
        b"x x x ",
    ]


def test_payload_codec_round_trips_integers_and_bytes():
    schema = pa.schema(
        {"a": pa.binary(), "n": pa.int64(), "b": pa.binary(), "small": pa.int16()}
    )
    columns = [
        [b"", b"\0" * 70_000, b"x"],
        [-(2**63), 0, 2**63 - 1],
        [b""] * 3,
        [-1, 5, 300],
    ]
    batch = pa.record_batch(columns, schema=schema)
    codec = PayloadCodec.for_text(schema, [])
    unpacked, offsets = codec.unpack(codec.pack(batch, np.array([4, 9, 9]), block=1))
    assert unpacked.equals(batch) and offsets.tolist() == [0, 1, 3]


@pytest.mark.parametrize(
    "rule", [suffix_array.byte_rule(50), suffix_tree.word_rule(20)]
)
def test_shuffle_overhead_stays_low_with_many_partitions(spark, medium, rule):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    candidates = screening.select_candidate_suffixes(
        DocumentBlocks(docs_df.union(docs_df), suffix_array.RESULT_SCHEMA),
        rule,
        group_size=2000,
    )
    block = (
        candidates.rows.selectExpr("block", "0 AS heat", "suffixes")
        .limit(1)
        .toArrow()
        .to_batches()
    )

    def measure_shuffle_bytes(n_parts: int) -> int:
        if rule.within_documents:
            codec = PayloadCodec.for_text(screening.SUFFIX_SCHEMA, candidates.sample)
            (payloads,) = suffix_tree.build_subtree_payloads(
                block, {b""}, 1, n_parts, codec
            )
        else:
            splitters = np.array(candidates.sample, "S50")[
                len(candidates.sample) * np.arange(1, n_parts) // n_parts
            ]
            codec = PayloadCodec.for_text(suffix_array.RUN_SCHEMA, candidates.sample)
            (payloads,) = suffix_array.build_sorted_payloads(
                block, splitters, n_parts, 1, codec
            )
        assert len(payloads) > 0.8 * n_parts
        return payloads.nbytes

    assert measure_shuffle_bytes(10_000) < 1.25 * measure_shuffle_bytes(166)
