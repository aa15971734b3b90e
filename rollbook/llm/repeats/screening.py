"""Select candidate suffixes for indexing: those that start at an anchor that occurs more than once.

Blocks send a four-byte fingerprint of each distinct anchor to be counted and get a one-byte status back, as in the
duplicate detection of Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). This avoids
shuffling the suffixes of unique text. Fingerprint collisions only add a few extra candidates.

Frequent text is pre-aggregated to prevent skew. Among identical segments in a block, only the earliest is emitted.
An anchor that is still too frequent (``CROWDED``) emits one suffix per distinct window, partitioned by the whole
window. Identical windows that tie for earliest, as in periodic text, are deduplicated: one representative is
emitted, and its result is propagated to the others through the ``twins`` column. A window that occurs in more
blocks than one task can handle is first matched within *reduction groups* of blocks (the ``heat`` column), and only
the earliest in each group reaches the next level. Its anchor is *hot*: a sample of the blocks identifies it as
``CROWDED``, so its fingerprint is never sent to the single task that would count it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, xxhash64

from rollbook.llm.arrays import (
    as_bytes,
    compress,
    decompress,
    factorize,
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
)
from rollbook.llm.repeats.anchors import RepeatRule, TextUnits, find_anchor_segments
from rollbook.llm.repeats.blocks import DocumentBlocks, unpack
from rollbook.llm.repeats.spans import (
    has_earlier,
    merge_spans,
    encode_positions,
    position_order,
)
from rollbook.llm.tasks import one_task_per_part, count_partitions
from rollbook.session import materialize

# Suffixes that one task indexes at a time, and the multiplier that gives the fingerprints per counting task.
GROUP_SIZE = 150_000
FINGERPRINTS_PER_SUFFIX = 4

# Groups are planned from a sample of at most MAX_PLANNED_GROUPS * SAMPLES_PER_GROUP keys. The plan only
# affects load balancing, never the results.
MAX_PLANNED_GROUPS = 2048
SAMPLES_PER_GROUP = 128
SAMPLE_BYTES = 256

# Expected number of sampled blocks containing an anchor that would exactly fill a counting task. Only the
# MAX_WIDESPREAD most frequent hot anchor hashes are sent to all tasks. Any others are counted as usual.
TARGET_SAMPLE_HITS = 64
MAX_WIDESPREAD = 2**20

ALONE, SHARED, CROWDED = range(3)

SUFFIX_SCHEMA = pa.schema(
    {
        "stretch": pa.binary(),  # segment text: the left context, then the suffix up to the end of its last window
        "lead": pa.int32(),  # length of the left context in bytes
        "key_bytes": pa.int32(),  # suffixes that share a prefix of this many bytes must be indexed together
        "n_before": pa.int16(),
        "n_after": pa.int16(),
        "row": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),  # unit offset of the suffix within its document
    }
)

# Candidates per block. Suffixes of CROWDED anchors are stored separately in ``windows``; ``n_suffixes`` counts both.
CANDIDATE_SCHEMA = "block long, n_suffixes long, suffixes binary, windows binary, spans binary, twins binary, sample array<binary>"


class CandidateSuffixes(NamedTuple):
    """Candidate suffixes and their partitioning plan: ``planned`` prefix groups, each with ``lanes`` hash buckets."""

    rows: DataFrame
    planned: int
    lanes: int
    sample: list[bytes]
    heats: list[
        int
    ]  # number of reduction groups at each level before the final pass over all blocks

    def repeats(self, match: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the spans found by ``match``, plus the spans and duplicate windows found locally in each block.

        ``match`` receives rows for ``read_suffixes`` and must co-locate equal keys within each reduction group.
        """

        def select_suffixes(column: str) -> DataFrame:
            return self.rows.select("block", col(column).alias("suffixes")).dropna()

        repeats_df = self.rows.select("block", "spans", "twins")
        windows_df = select_suffixes("windows")
        for n_groups in self.heats:
            spans_df = materialize(
                match(windows_df.withColumn("heat", pmod(xxhash64("block"), n_groups)))
            )
            repeats_df = repeats_df.unionByName(spans_df, allowMissingColumns=True)
            cogrouped = windows_df.groupBy("block").cogroup(spans_df.groupBy("block"))
            windows_df = materialize(
                cogrouped.applyInArrow(
                    _unmatched_windows, "block long, suffixes binary"
                ).dropna()
            )
        spans_df = match(
            select_suffixes("suffixes").union(windows_df).withColumn("heat", lit(0))
        )
        return repeats_df.unionByName(spans_df, allowMissingColumns=True)


def select_candidate_suffixes(
    blocks: DocumentBlocks, rule: RepeatRule, group_size: int = GROUP_SIZE
) -> CandidateSuffixes:
    if not 1 <= rule.anchor <= rule.window < 2**15:
        raise ValueError("a window must have between 1 and 32,767 units")
    n_anchors = blocks.n_bytes / rule.unit_bytes * 2 / (rule.window - rule.anchor + 2)
    n_partitions = count_partitions(n_anchors, group_size * FINGERPRINTS_PER_SUFFIX)
    sample_step = count_partitions(group_size, SAMPLES_PER_GROUP)
    skew_threshold = max(2, group_size // 4)

    hot_anchors = find_hot_anchors(blocks, rule, group_size * FINGERPRINTS_PER_SUFFIX)
    fingerprints_df = blocks.rows.mapInArrow(
        lambda batches: _emit_fingerprints(batches, rule, hot_anchors, n_partitions),
        "part int, block long, fingerprints binary, counts binary",
    )
    replies_df = one_task_per_part(fingerprints_df, n_partitions).applyInArrow(
        lambda partition: _classify_fingerprints(partition, skew_threshold),
        "part int, block long, verdicts binary",
    )
    candidates_df = materialize(
        blocks.with_replies(
            replies_df,
            lambda block, block_replies: _select_block_suffixes(
                block, block_replies, rule, hot_anchors, sample_step
            ),
            CANDIDATE_SCHEMA,
        )
    )

    n_suffixes, n_skewed_blocks = (
        total or 0
        for total in candidates_df.agg(F.sum("n_suffixes"), F.count("windows")).first()
    )
    n_buckets = count_partitions(n_suffixes, group_size * MAX_PLANNED_GROUPS)
    keys_df = candidates_df.select(explode("sample").alias("key")).sample(
        1 / n_buckets, seed=0
    )
    sample = (
        keys_df.limit(MAX_PLANNED_GROUPS * SAMPLES_PER_GROUP)
        .toArrow()["key"]
        .to_pylist()
    )
    return CandidateSuffixes(
        candidates_df,
        count_partitions(n_suffixes, group_size * n_buckets),
        n_buckets,
        sorted(sample),
        plan_reduction_levels(n_skewed_blocks, skew_threshold),
    )


def find_hot_anchors(
    blocks: DocumentBlocks, rule: RepeatRule, rows_per_task: int
) -> np.ndarray:
    """Return the hashes of anchors estimated by sampling to occur in more than ``rows_per_task / 2`` blocks."""

    def emit_anchor_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _anchor_counts(batches, rule):
            yield pa.record_batch({"anchor": hashes.view(np.int64)})

    if blocks.n_blocks <= rows_per_task:
        return np.zeros(0, np.uint64)
    expected_hits = min(TARGET_SAMPLE_HITS, rows_per_task)
    sampled_anchors_df = blocks.rows.sample(
        expected_hits / rows_per_task, seed=0
    ).mapInArrow(emit_anchor_hashes, "anchor long")
    frequent_df = (
        sampled_anchors_df.groupBy("anchor")
        .count()
        .filter(col("count") > expected_hits / 2)
    )
    top_anchors_df = frequent_df.orderBy(desc("count"), "anchor").limit(MAX_WIDESPREAD)
    return top_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def plan_reduction_levels(n_blocks: int, fan_in: int) -> list[int]:
    """Return the number of groups at each level of a tree reduction, until the output fits in one task."""
    n_groups = count_partitions(n_blocks, fan_in)
    return [n_groups, *plan_reduction_levels(n_groups, fan_in)] if n_groups > 1 else []


def read_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield each block's id, reduction group and decompressed suffixes."""
    for batch in batches:
        for block, reduction_group, compressed in zip(
            batch["block"], batch["heat"], batch["suffixes"]
        ):
            yield block.as_py(), reduction_group.as_py(), decompress(
                compressed.as_py(), SUFFIX_SCHEMA
            )


def routing_keys(suffixes: pa.RecordBatch) -> list[bytes]:
    starts = suffixes["lead"].to_numpy()
    ends = starts + suffixes["key_bytes"].to_numpy()
    return [
        text[start:end]
        for text, start, end in zip(
            as_bytes(suffixes["stretch"]), starts.tolist(), ends.tolist()
        )
    ]


def hash_partition(keys: Sequence[bytes], count: int) -> np.ndarray:
    if count == 1:
        return np.zeros(len(keys), np.int64)
    return np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) % count


def _anchor_counts(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[tuple[pa.Scalar, np.ndarray, np.ndarray]]:
    """Yield each block's id, its sorted distinct anchor hashes and their counts within the block."""
    for batch in batches:
        for block, content in zip(batch["block"], batch["content"]):
            _, texts, _ = unpack(content)
            yield block, *np.unique(
                find_anchor_segments(rule.units(texts), rule).hash, return_counts=True
            )


def _emit_fingerprints(
    batches: Iterator[pa.RecordBatch],
    rule: RepeatRule,
    hot_anchors: np.ndarray,
    n_partitions: int,
) -> Iterator[pa.RecordBatch]:
    """Emit the low 32 bits of each non-hot anchor hash. The high 32 bits select the partition, so are not sent."""
    for block, hashes, counts in _anchor_counts(batches, rule):
        should_emit = ~np.isin(hashes, hot_anchors)
        partition_ids = (
            ((hashes[should_emit] >> 32) * np.uint64(n_partitions)) >> 32
        ).astype(np.int32)
        offsets = run_offsets(partition_ids)
        yield pa.record_batch(
            {
                "part": partition_ids[offsets[:-1]],
                "block": pa.repeat(block, len(offsets) - 1),
                "fingerprints": to_binary(
                    hashes[should_emit].astype(np.uint32), offsets
                ),
                "counts": to_binary(counts[should_emit].astype(np.uint32), offsets),
            }
        )


def _classify_fingerprints(partition: pa.Table, skew_threshold: int) -> pa.Table:
    fingerprints, offsets = from_binary(partition["fingerprints"], np.uint32)
    counts, _ = from_binary(partition["counts"], np.uint32)
    anchor_ids = factorize(fingerprints)
    statuses = np.select(
        [np.bincount(anchor_ids, counts) > skew_threshold, np.bincount(anchor_ids) > 1],
        [CROWDED, SHARED],
        ALONE,
    )
    return partition.select(["part", "block"]).append_column(
        "verdicts", to_binary(np.uint8(statuses)[anchor_ids], offsets)
    )


def _select_block_suffixes(
    block: pa.Table,
    replies: pa.Table,
    rule: RepeatRule,
    hot_anchors: np.ndarray,
    sample_step: int,
) -> pa.Table:
    ids, texts, _ = unpack(block["content"][0])
    units = rule.units(texts)
    hashes, anchor, start, end = find_anchor_segments(units, rule)
    hashes, anchor_ids = np.unique(hashes, return_inverse=True)
    statuses = np.full(len(hashes), CROWDED, np.uint8)
    statuses[~np.isin(hashes, hot_anchors)] = from_binary(
        replies.sort_by("part")["verdicts"]
    )[0]
    positions = (
        anchor
        if rule.within_documents
        else np.searchsorted(units.documents, anchor, "right")
    )
    np.maximum.at(statuses, anchor_ids[has_earlier(anchor_ids, positions)], SHARED)
    statuses = statuses[anchor_ids]

    candidates = np.flatnonzero(statuses != ALONE)
    _, is_duplicate = _find_duplicate_segments(
        units, ids, start[candidates], end[candidates], rule
    )
    local_spans = [(start[candidates[is_duplicate]], end[candidates[is_duplicate]])]
    shared, skewed = (
        candidates[~is_duplicate & (statuses[candidates] == status)]
        for status in (SHARED, CROWDED)
    )

    windows = concat_ranges(
        start[skewed], end[skewed] - start[skewed] - rule.window + 1
    )
    content_ids, is_duplicate = _find_duplicate_segments(
        units, ids, windows, windows + rule.window, rule
    )
    local_spans.append((windows[is_duplicate], windows[is_duplicate] + rule.window))
    windows, duplicate_pairs = _deduplicate_windows(
        units, windows[~is_duplicate], content_ids[~is_duplicate]
    )

    anchor_suffixes = _build_suffix_batch(
        units, ids, start[shared], anchor[shared], end[shared], rule.anchor
    )
    window_suffixes = _build_suffix_batch(
        units, ids, windows, windows, windows + rule.window, rule.window
    )
    suffixes = pa.concat_batches([anchor_suffixes, window_suffixes])
    start, end = map(np.concatenate, zip(*local_spans))
    rows, positions = _to_document_offsets(units, start)
    is_sampled = (
        np.random.default_rng(block["block"][0].as_py()).random(len(suffixes))
        * sample_step
        < 1
    )
    sample = [key[:SAMPLE_BYTES] for key in routing_keys(suffixes.filter(is_sampled))]
    return pa.table(
        {
            "block": block["block"],
            "n_suffixes": [len(suffixes)],
            "suffixes": _compress_or_null(anchor_suffixes),
            "windows": _compress_or_null(window_suffixes),
            "spans": [
                merge_spans(
                    np.column_stack([rows, positions, positions + end - start])
                ).tobytes()
            ],
            "twins": [duplicate_pairs.tobytes()],
            "sample": pa.array([sample], pa.list_(pa.binary())),
        }
    )


def _compress_or_null(suffixes: pa.RecordBatch) -> pa.Array:
    return pa.array([compress(suffixes) if len(suffixes) else None], pa.binary())


def _unmatched_windows(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Return the block's windows that have no earlier occurrence in their reduction group."""
    windows = decompress(block["suffixes"][0].as_py(), SUFFIX_SCHEMA)
    spans = from_binary(replies["spans"], np.int32)[0].reshape(-1, 3)
    positions = encode_positions(np.column_stack([windows["row"], windows["start"]]))
    unmatched = windows.filter(~np.isin(positions, encode_positions(spans)))
    return pa.table({"block": block["block"], "suffixes": _compress_or_null(unmatched)})


def _to_document_offsets(
    units: TextUnits, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert block-relative positions to row indices and document-relative offsets."""
    rows = np.searchsorted(units.documents, positions, "right") - 1
    return rows, positions - units.documents[rows]


def _slice_units(units: TextUnits, start: np.ndarray, end: np.ndarray) -> pa.Array:
    byte_slices = map(
        slice, memoryview(units.edges[start]), memoryview(units.edges[end])
    )
    return pa.array(
        map(units.data.__getitem__, byte_slices), pa.binary(), size=len(start)
    )


def _find_duplicate_segments(
    units: TextUnits,
    ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: RepeatRule,
) -> list[np.ndarray]:
    """Return a content id for each segment and a mask of those that duplicate an earlier segment in the input."""
    rows, positions = _to_document_offsets(units, start)
    content_ids = _slice_units(units, start, end).dictionary_encode().indices.to_numpy()
    return [
        content_ids,
        has_earlier(content_ids, position_order(ids[rows], positions, rule)),
    ]


def _deduplicate_windows(
    units: TextUnits, windows: np.ndarray, contents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window per content id, and (first row, first offset, row, offset) for each duplicate."""
    _, first_indices, inverse = np.unique(
        contents, return_index=True, return_inverse=True
    )
    representatives = windows[first_indices][inverse]
    is_duplicate = representatives != windows
    return windows[~is_duplicate], np.int32(
        np.column_stack(
            [
                *_to_document_offsets(units, representatives[is_duplicate]),
                *_to_document_offsets(units, windows[is_duplicate]),
            ]
        )
    )


def _build_suffix_batch(
    units: TextUnits,
    ids: np.ndarray,
    start: np.ndarray,
    suffix_start: np.ndarray,
    end: np.ndarray,
    key_units: int,
) -> pa.RecordBatch:
    rows, positions = _to_document_offsets(units, suffix_start)
    context_bytes = units.edges[suffix_start] - units.edges[start]
    key_bytes = units.edges[suffix_start + key_units] - units.edges[suffix_start]
    columns = [
        _slice_units(units, start, end),
        context_bytes,
        key_bytes,
        suffix_start - start,
        end - suffix_start,
        rows,
        ids[rows],
        positions,
    ]
    return pa.record_batch(columns, schema=SUFFIX_SCHEMA)
