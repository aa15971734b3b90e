"""Convert suffixes with common prefixes into spans of repeated text.

A span is three integers: the document's row index in its block, and the start and end offsets in units.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import factorize, from_binary, run_offsets, to_binary
from rollbook.llm.repeats.anchors import RepeatRule

REPLY_SCHEMA = "block long, spans binary"
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def position_order(
    doc_ids: np.ndarray, starts: np.ndarray, rule: RepeatRule
) -> np.ndarray:
    """Return a sort key per position: by document id, then by offset if ``rule.within_documents`` is set."""
    ranks = np.unique(doc_ids, return_inverse=True)[1]
    return (ranks << 32) + starts if rule.within_documents else ranks


def encode_positions(positions: np.ndarray) -> np.ndarray:
    """Pack the first two columns (row, start) into a single int64 key."""
    return (np.int64(positions[:, 0]) << 32) + positions[:, 1]


def has_earlier(group_ids: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of elements whose sort key exceeds their group's minimum. Group ids must be dense."""
    min_keys = np.full(len(group_ids), np.iinfo(sort_keys.dtype).max, sort_keys.dtype)
    np.minimum.at(min_keys, group_ids, sort_keys)
    return sort_keys > min_keys[group_ids]


def repeated_spans(
    suffixes: pa.Table,
    block_ids: np.ndarray,
    left_context: np.ndarray,
    prefix_groups: Iterable[np.ndarray],
    rule: RepeatRule,
) -> pa.Table:
    """Extend the matches between ``suffixes`` to the left and return the repeated spans grouped by block.

    ``left_context`` holds the units that precede each suffix, nearest first. ``prefix_groups`` yields a group id
    per suffix for each prefix length from a full window down to an anchor: suffixes in a group share a prefix of
    that length, and -1 means no group. Two windows that start ``lookback`` units before their suffixes are equal
    if the suffixes share the rest of the window and have the same ``lookback`` units of left context.
    """
    n_suffixes = len(suffixes)
    starts, n_before, n_after = (
        suffixes[name].to_numpy() for name in ("start", "n_before", "n_after")
    )
    sort_keys = position_order(suffixes["doc_id"].to_numpy(), starts, rule)
    context_ids = np.zeros(n_suffixes, np.int64)
    span_starts, span_ends = np.zeros((2, n_suffixes), np.int32)

    active = np.arange(n_suffixes)
    for lookback, group_ids in enumerate(prefix_groups):
        if lookback:
            active = active[n_before[active] >= lookback]
            context_ids[active] = factorize(
                np.int64(left_context[active, lookback - 1]) * n_suffixes
                + context_ids[active]
            )
        candidates = active[
            (n_after[active] >= rule.window - lookback) & (group_ids[active] >= 0)
        ]
        repeated = candidates[
            has_earlier(
                factorize(group_ids[candidates] * n_suffixes + context_ids[candidates]),
                sort_keys[candidates],
            )
        ]
        span_starts[repeated] = starts[repeated] - lookback
        span_ends[repeated] = np.maximum(
            span_ends[repeated], span_starts[repeated] + rule.window
        )

    matched = np.flatnonzero(span_ends)
    matched = matched[np.argsort(block_ids[matched])]
    spans = np.column_stack([suffixes["row"].to_numpy(), span_starts, span_ends])[
        matched
    ]
    offsets = run_offsets(block_ids[matched])
    return pa.table(
        {"block": block_ids[matched[offsets[:-1]]], "spans": to_binary(spans, offsets)}
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    row_keys = spans[:, 0].astype(np.int64) << 32
    starts = np.sort(row_keys + spans[:, 1])
    ends = np.sort(row_keys + spans[:, 2])
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return np.column_stack([starts >> 32, starts, ends]).astype(np.int32)


def spans_by_row(replies: pa.Table, n_rows: int) -> list[list[tuple[int, int]]]:
    """Return the merged repeated spans for each document in a block."""
    spans = from_binary(replies["spans"], np.int32)[0].reshape(-1, 3)
    duplicate_pairs = from_binary(replies["twins"].drop_null(), np.int32)[0].reshape(
        -1, 4
    )
    row_spans = [[] for _ in range(n_rows)]
    for row, start, end in merge_spans(
        np.concatenate([spans, _propagate_spans_to_duplicates(spans, duplicate_pairs)])
    ).tolist():
        row_spans[row].append((start, end))
    return row_spans


def _propagate_spans_to_duplicates(
    spans: np.ndarray, duplicate_pairs: np.ndarray
) -> np.ndarray:
    """Return a span for each duplicate window whose representative is at the start of a span.

    Each row of ``duplicate_pairs`` holds the representative's row and offset, followed by the duplicate's.
    """
    if not (len(spans) and len(duplicate_pairs)):
        return spans[:0]
    span_keys = encode_positions(spans)
    representative_keys = encode_positions(duplicate_pairs)
    order = np.argsort(span_keys)
    nearest = order.take(
        np.searchsorted(span_keys, representative_keys, sorter=order), mode="clip"
    )
    ends = duplicate_pairs[:, 3] + spans[nearest, 2] - spans[nearest, 1]
    return np.column_stack([duplicate_pairs[:, 2:], ends])[
        span_keys[nearest] == representative_keys
    ]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return ``text`` with the given sorted byte spans removed."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
