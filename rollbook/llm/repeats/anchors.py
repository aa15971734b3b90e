"""Select each window's anchor using the winnowing algorithm of Schleimer, Wilkerson and Aiken (2003)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import run_offsets, splitmix64_mix

# Windows hashed per chunk. Chunking keeps the arrays in the CPU cache regardless of text length.
CHUNK_SIZE = 2**16

# An odd multiplier for the rolling hash, and its inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)

LOW_32_MASK = np.uint64(2**32 - 1)


class TextUnits(NamedTuple):
    """The concatenated units of all texts in a block."""

    data: bytes
    edges: (
        np.ndarray
    )  # byte offset of each unit in data, followed by the end offset of the last
    codes: np.ndarray  # integer code per unit; identical units have the same code
    documents: (
        np.ndarray
    )  # index of each text's first unit, followed by the total unit count


class RepeatRule(NamedTuple):
    """Settings that define what counts as a repeated passage."""

    units: Callable[[Sequence[bytes]], TextUnits]
    unit_bytes: int  # a low estimate of bytes per unit, used to size tasks
    window: int
    anchor: int
    within_documents: (
        bool  # whether to also match earlier occurrences in the same document
    )


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are unit offsets from the start of the block."""

    hash: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_anchor_segments(units: TextUnits, rule: RepeatRule) -> AnchorSegments:
    """Group a block's windows into segments by anchor. Every window belongs to exactly one segment."""
    max_chunk_units = min(CHUNK_SIZE, len(units.codes)) + rule.window
    powers = np.cumprod(np.full(max_chunk_units, HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(max_chunk_units, HASH_BASE_INVERSE, np.uint64))
    is_window_start = np.ones(len(units.codes), bool)
    for doc_end in units.documents[1:].tolist():
        is_window_start[max(doc_end - rule.window + 1, 0) : doc_end] = False

    segments = [(np.empty(0, np.uint64), *np.empty((3, 0), np.int32))]
    for chunk_start in range(0, len(units.codes) - rule.window + 1, CHUNK_SIZE):
        codes = units.codes[chunk_start : chunk_start + CHUNK_SIZE + rule.window - 1]
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * inverse_powers[: len(codes)], out=prefix_sums[1:])
        hashes = (prefix_sums[rule.anchor :] - prefix_sums[: -rule.anchor]) * powers[
            rule.anchor : len(prefix_sums)
        ]

        indexed_hashes = (hashes & ~LOW_32_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, rule.window - rule.anchor + 1)
        windows = np.flatnonzero(
            is_window_start[chunk_start : chunk_start + len(minimizers)]
        ).astype(np.int32)
        anchors = minimizers[windows].astype(np.int32)
        offsets = run_offsets(anchors)
        anchors = anchors[offsets[:-1]]
        first_windows = windows[offsets[:-1]]
        last_windows = windows[offsets[1:] - 1]
        segments.append(
            (
                splitmix64_mix(hashes[anchors]),
                anchors + chunk_start,
                first_windows + chunk_start,
                last_windows + chunk_start + rule.window,
            )
        )
    return AnchorSegments(*map(np.concatenate, zip(*segments)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
