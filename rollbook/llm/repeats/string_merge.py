"""Front coding and a longest common prefix (LCP) aware k-way merge for sorted runs of fixed-length byte strings.

The merge is the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import lengths_to_offsets, to_binary

# Sentinel for an exhausted run. Its LCP of -1 makes it sort last without any byte comparisons.
EXHAUSTED = (-1, b"", -1)


def front_code(
    strings: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """For each row of a byte matrix, return its LCP length with the previous row in its run and its remaining bytes."""
    n_rows, width = strings.shape
    differs = np.ones((n_rows, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :width])
    lcps = differs.argmax(axis=1).astype(np.int16)
    lcps[run_starts] = 0
    return lcps, to_binary(
        strings[np.arange(width, dtype=np.int16) >= lcps[:, None]],
        lengths_to_offsets(width - lcps),
    )


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes, int]]],
) -> tuple[list[int], list[int]]:
    """Merge front-coded runs of (LCP length, remainder, label). Return the labels in merged order and the LCP array.

    Each tree node stores the losing run and the LCP of its string with the winner at that node. The next string
    from the winning run follows the same path to the root, with a known LCP against that same winner. The string
    with the longer LCP sorts first, so bytes are only compared on a tie, and only beyond the known prefix.
    """
    n_runs = len(runs)
    heads, labels = [b""] * n_runs, [0] * n_runs
    losers = [None] * n_runs
    loser_lcps = [None] * n_runs
    order, lcp_array = [], []

    # To initialize the tree, each run moves up until it fills an empty node. The last run reaches the root.
    pending_runs = list(range(1, n_runs))
    run = 0
    while True:
        lcp, remainder, labels[run] = next(runs[run], EXHAUSTED)
        heads[run] = heads[run][:lcp] + remainder
        node = (run + n_runs) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp is None:
                losers[node], loser_lcps[node] = run, lcp
                run = pending_runs.pop()
                break
            if other_lcp > lcp:
                losers[node], run = run, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp >= 0:
                current, other = heads[run], heads[losers[node]]
                if current.endswith(other[lcp:]):
                    loser_lcps[node] = len(current)
                else:
                    position = lcp
                    while current[position] == other[position]:
                        position += 1
                    loser_lcps[node] = position
                    if other[position] < current[position]:
                        losers[node], run = run, losers[node]
            node >>= 1
        else:
            if lcp < 0:
                return order, lcp_array
            order.append(labels[run])
            lcp_array.append(lcp)
