"""Remove byte strings that also occur in an earlier document, using a distributed merge sort of suffixes.

Each block sorts its suffixes and range-partitions them into runs using shared splitters. The runs are front-coded,
shuffled and merged with a loser tree, so each partition yields one range of the suffix array and its LCP array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import as_bytes, lengths_to_offsets, run_offsets
from rollbook.llm.repeats.anchors import RepeatRule, TextUnits
from rollbook.llm.repeats.blocks import BLOCK_BYTES, DocumentBlocks
from rollbook.llm.repeats.parcels import PayloadCodec
from rollbook.llm.repeats.screening import (
    GROUP_SIZE,
    SUFFIX_SCHEMA,
    hash_partition,
    read_suffixes,
    routing_keys,
    select_candidate_suffixes,
)
from rollbook.llm.repeats.spans import (
    REPLY_SCHEMA,
    SPAN_LIST_TYPE,
    repeated_spans,
    spans_by_row,
    without,
)
from rollbook.llm.repeats.string_merge import front_code, merge_runs
from rollbook.llm.tasks import one_task_per_part

RESULT_SCHEMA = pa.schema(
    {"n_bytes": pa.int64(), "removed": SPAN_LIST_TYPE, "kept": pa.binary()}
)

POSITION_COLUMNS = ("n_before", "n_after", "row", "doc_id", "start")
RUN_SCHEMA = pa.schema(
    [
        ("shared", pa.int16()),
        ("rest", pa.binary()),
        ("before", pa.binary()),
        *map(SUFFIX_SCHEMA.field, POSITION_COLUMNS),
    ]
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 text, so removing one passage never prevents another match. The ``text`` column
    is replaced by ``n_bytes``, the maximal ``removed`` spans (start and exclusive end) and the ``kept`` bytes,
    which may split a multi-byte character. Other columns pass through unless they share a name with a result
    column, in which case they are replaced. Empty input returns no rows.

    Returns one row per input row. Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated
    against each other, and null ids sort last. ``block_bytes`` and ``group_size`` bound task memory and do not
    affect the result; a single text needs dozens of times its size in memory, or hundreds if it is periodic.
    """
    rule = byte_rule(min_bytes)
    blocks = DocumentBlocks(docs, RESULT_SCHEMA, block_bytes)
    candidates = select_candidate_suffixes(blocks, rule, group_size)

    sample = candidates.sample
    n_ranges = candidates.planned
    n_buckets = candidates.lanes
    quantiles = [
        sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
    ]
    splitters = docs.sparkSession.sparkContext.broadcast(
        np.array(quantiles, f"S{min_bytes}")
    )
    codec = PayloadCodec.for_text(RUN_SCHEMA, sample)

    def match_suffixes(suffixes_df: DataFrame) -> DataFrame:
        sorted_runs_df = suffixes_df.mapInArrow(
            lambda batches: build_sorted_payloads(
                batches, splitters.value, n_ranges, n_buckets, codec
            ),
            PayloadCodec.COLUMNS,
        )
        partitions = one_task_per_part(sorted_runs_df, n_ranges * n_buckets)
        return partitions.applyInArrow(
            lambda partition: _merge(partition, rule, codec), REPLY_SCHEMA
        )

    return blocks.documents(candidates.repeats(match_suffixes), _finish)


def byte_rule(min_bytes: int) -> RepeatRule:
    """Build the byte-level repeat rule.

    Half-window anchors rarely repeat by chance, and select about one suffix in 14 for a 50-byte window.
    """
    return RepeatRule(
        _bytes_as_units,
        unit_bytes=1,
        window=min_bytes,
        anchor=(min_bytes + 1) // 2,
        within_documents=False,
    )


def _bytes_as_units(texts: Sequence[bytes]) -> TextUnits:
    data = b"".join(texts)
    offsets = np.arange(len(data) + 1, dtype=np.int32)
    return TextUnits(
        data,
        offsets,
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )


def _to_byte_matrix(strings: np.ndarray) -> np.ndarray:
    return strings.view(np.uint8).reshape(len(strings), -1)


def build_sorted_payloads(
    batches: Iterator[pa.RecordBatch],
    splitters: np.ndarray,
    n_ranges: int,
    n_buckets: int,
    codec: PayloadCodec,
) -> Iterator[pa.RecordBatch]:
    """Partition, sort and front-code each block's suffixes into shuffle payloads.

    Suffixes are compared up to the window length. Shorter ones are padded, and their true length is preserved.
    """
    for block, reduction_group, suffixes in read_suffixes(batches):
        keys = routing_keys(suffixes)
        partition_ids = np.searchsorted(
            splitters, np.array(keys, splitters.dtype)
        ) * n_buckets + hash_partition(keys, n_buckets)
        partition_ids = (partition_ids + reduction_group) % (n_ranges * n_buckets)
        segments, suffix_offsets = (
            as_bytes(suffixes["stretch"]),
            suffixes["lead"].to_numpy().tolist(),
        )
        strings = np.array(
            [text[offset:] for text, offset in zip(segments, suffix_offsets)],
            splitters.dtype,
        )
        left_context = pa.array(
            [text[:offset] for text, offset in zip(segments, suffix_offsets)],
            pa.binary(),
        )
        del keys, segments

        order = np.lexsort([strings, partition_ids])
        partition_ids = partition_ids[order]
        lcps, remainders = front_code(
            _to_byte_matrix(strings[order]), run_offsets(partition_ids)[:-1]
        )
        encoded = pa.record_batch(
            [
                lcps,
                remainders,
                left_context.take(order),
                *suffixes.select(POSITION_COLUMNS).take(order),
            ],
            schema=RUN_SCHEMA,
        )
        yield codec.pack(encoded, partition_ids, block)


def _merge(payloads: pa.Table, rule: RepeatRule, codec: PayloadCodec) -> pa.Table:
    encoded, offsets = codec.unpack(payloads)
    lcps = memoryview(encoded["shared"].to_numpy())
    remainders = as_bytes(encoded["rest"])
    labels = range(len(encoded))
    runs = [
        zip(lcps[run], remainders[run], labels[run])
        for run in map(slice, offsets[:-1], offsets[1:])
    ]
    order, lcp_array = map(np.array, merge_runs(runs))

    suffix_array = encoded.drop_columns(["shared", "rest"]).take(order)
    block_ids = np.repeat(payloads["block"].to_numpy(), np.diff(offsets))[order]
    left_context = _to_byte_matrix(
        as_bytes(pc.binary_reverse(suffix_array["before"])).astype(f"S{rule.window}")
    )
    lcp_intervals = (
        np.cumsum(lcp_array < depth)
        for depth in range(rule.window, rule.anchor - 1, -1)
    )
    return repeated_spans(suffix_array, block_ids, left_context, lcp_intervals, rule)


def _finish(texts: np.ndarray, replies: pa.Table) -> list:
    removed_spans = spans_by_row(replies, len(texts))
    return [
        list(map(len, texts)),
        removed_spans,
        list(map(without, texts, removed_spans)),
    ]
