"""Link 64-bit fingerprints within a given Hamming distance using BK-trees (Burkhard and Keller, 1973).

If the bits are split into ``radius + m`` bands, two fingerprints within the radius match exactly in at least ``m``
bands. Each combination of ``m`` bands therefore assigns a fingerprint to one *bucket*, and only the trees of its own
buckets need to be searched. Each bucket is one tree, searched in the task that builds it. An oversized bucket is
split into shards, whose trees are then broadcast for cross-shard comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from rollbook.llm.tasks import count_partitions
from rollbook.operators.joins import broadcast_if_small
from rollbook.session import materialize

SHARD_SIZE = 4096
NODES_PER_TASK = 100_000
VISITS_PER_STEP = 2**16

# Broadcast shard trees up to this total node count (32 bytes per node). Above it, use a shuffle join.
MAX_BROADCAST_NODES = 1_000_000
MAX_BUCKETS_PER_FINGERPRINT = 128

LINK_SCHEMA = "node long, neighbour long"

# Entry n has its n lowest bits set.
LOW_BIT_MASKS = np.array([2**n - 1 for n in range(65)], np.uint64)


class BKForest(NamedTuple):
    """BK-trees over distinct fingerprints, stored as four uint64 arrays with one entry per node."""

    prints: np.ndarray
    distances: np.ndarray  # bit d - 1 is set if the node has a child at distance d
    first_child: np.ndarray  # offset of the node's first child in ``children``
    children: np.ndarray  # ordered by parent, then by distance

    @classmethod
    def grow(cls, fingerprints: np.ndarray, roots: np.ndarray) -> BKForest:
        """Insert each fingerprint under its root, building all trees together one level at a time."""
        parents = roots.copy()
        edges = np.full(len(fingerprints), 64 * len(fingerprints))
        pending = np.flatnonzero(parents != np.arange(len(fingerprints)))
        while len(pending):
            candidate_edges = (
                64 * parents[pending]
                + np.bitwise_count(
                    fingerprints[pending] ^ fingerprints[parents[pending]]
                )
                - 1
            )
            unique_edges, first_index, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_index]] = unique_edges
            parents[pending] = pending[first_index][inverse]
            pending = pending[parents[pending] != pending]
        distances = np.zeros(len(fingerprints) + 1, np.uint64)
        np.bitwise_or.at(distances, edges // 64, np.uint64(1) << np.uint64(edges % 64))
        first_child = lengths_to_offsets(np.bitwise_count(distances[:-2]))
        return cls(
            fingerprints,
            distances[:-1],
            np.uint64(first_child),
            np.uint64(np.argsort(edges)),
        )

    def search(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) index pairs within ``radius``.

        From a node at distance d, only edges between d - radius and d + radius are followed.
        """
        first_child = self.first_child.view(np.int64)
        children = self.children.view(np.int64)
        stack = [(np.arange(len(probes)), roots)]
        while stack:
            probe, node = stack.pop()
            if len(probe) > VISITS_PER_STEP:
                stack.append((probe[VISITS_PER_STEP:], node[VISITS_PER_STEP:]))
                probe = probe[:VISITS_PER_STEP]
                node = node[:VISITS_PER_STEP]
            distance = np.bitwise_count(probes[probe] ^ self.prints[node]).astype(
                np.int64
            )
            yield probe[distance <= radius], node[distance <= radius]

            edges = self.distances[node]
            n_skipped = np.bitwise_count(
                edges & LOW_BIT_MASKS.take(distance - radius - 1, mode="clip")
            )
            n_followed = (
                np.bitwise_count(
                    edges & LOW_BIT_MASKS.take(distance + radius, mode="clip")
                )
                - n_skipped
            )
            if n_followed.any():
                stack.append(
                    (
                        np.repeat(probe, n_followed),
                        children[
                            concat_ranges(first_child[node] + n_skipped, n_followed)
                        ],
                    )
                )


def build_bucket_schemes(
    n_fingerprints: int, radius: int, shard_size: int
) -> list[list[int]]:
    """Return increasingly fine bucketing schemes as bit mask lists, from the first that suits random fingerprints."""
    schemes = []
    for n_bands in range(radius + 1, 65):
        if comb(n_bands, radius) > MAX_BUCKETS_PER_FINGERPRINT:
            break
        bands = [
            sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
        ]
        schemes.append(
            [sum(selected) for selected in combinations(bands, n_bands - radius)]
        )
    selective_schemes = [
        masks
        for masks in schemes
        if 32 * n_fingerprints <= shard_size << min(map(int.bit_count, masks))
    ]
    return selective_schemes or schemes[-1:] or [[0]]


def assign_buckets(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the (fingerprint, bucket) entries, the ``count`` of each oversized bucket, and the number of entries.

    Text shared by many documents biases their fingerprint bits, so bucket sizes can be heavily skewed. While oversized
    buckets account for most of the work, try a finer scheme and accept it if it at least halves their pair count.
    """
    n_fingerprints = fingerprints.count()
    best = None
    min_pairs = inf
    for masks in build_bucket_schemes(n_fingerprints, radius, shard_size):
        signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
        buckets = array(
            [
                xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
                for mask in signed_masks
            ]
        )
        entries = fingerprints.select(
            "fingerprint", explode(array_distinct(buckets)).alias("bucket")
        )
        oversized_buckets = materialize(
            entries.groupBy("bucket").count().filter(col("count") > shard_size)
        )
        n_pairs = oversized_buckets.agg(F.sum(F.pow("count", 2))).first()[0] or 0
        if 2 * n_pairs > min_pairs:
            break
        best = (entries, oversized_buckets, n_fingerprints * len(masks))
        min_pairs = n_pairs
        if n_pairs <= shard_size * n_fingerprints * len(masks):
            break
    return best


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return (node, neighbour) links with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be materialized, with distinct values in a ``fingerprint`` column. Each task returns only a
    spanning forest of the pairs it finds, so the number of links in a dense cluster does not grow quadratically.
    """
    entries, oversized_buckets, n_entries = assign_buckets(
        fingerprints, radius, shard_size
    )
    n_shards = coalesce(ceil(col("count") / shard_size), lit(1))
    sharded = entries.join(
        broadcast_if_small(oversized_buckets), "bucket", "left"
    ).withColumn("shard", pmod(xxhash64("fingerprint"), n_shards))
    task = pmod(
        xxhash64("bucket", "shard"), count_partitions(n_entries, NODES_PER_TASK)
    )
    links = (
        sharded.select("bucket", "shard", "fingerprint", task.alias("task"))
        .groupBy("task")
        .applyInArrow(lambda shards: _link_within_shards(shards, radius), LINK_SCHEMA)
    )

    n_tree_nodes = oversized_buckets.agg(F.sum("count")).first()[0]
    if not n_tree_nodes:
        return links
    trees = materialize(
        sharded.filter(col("count").isNotNull())
        .groupBy("bucket", "shard")
        .applyInArrow(_build_shard_tree, "bucket long, shard long, tree binary")
    )
    earlier_shards = explode(sequence(lit(0), col("shard") - 1))
    probes = trees.filter("shard > 0").select(
        "bucket", earlier_shards.alias("shard"), col("tree").alias("visitor")
    )
    tree_pairs = probes.join(
        trees.hint("broadcast" if n_tree_nodes <= max_broadcast_nodes else "merge"),
        ["bucket", "shard"],
    )
    return links.unionByName(
        tree_pairs.select("visitor", "tree").mapInArrow(
            lambda batches: _link_across_shards(batches, radius), LINK_SCHEMA
        )
    )


def _link_within_shards(shards: pa.Table, radius: int) -> pa.Table:
    shards = shards.sort_by(
        [("bucket", "ascending"), ("shard", "ascending"), ("fingerprint", "ascending")]
    )
    offsets = np.union1d(
        run_offsets(shards["bucket"].to_numpy()),
        run_offsets(shards["shard"].to_numpy()),
    )
    fingerprints = shards["fingerprint"].to_numpy().view(np.uint64)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    return _build_spanning_links(
        fingerprints,
        BKForest.grow(fingerprints, roots).search(fingerprints, roots, radius),
    )


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    fingerprints = np.sort(shard["fingerprint"].to_numpy()).view(np.uint64)
    tree = np.stack(BKForest.grow(fingerprints, np.zeros(len(fingerprints), np.int64)))
    return shard.select(["bucket", "shard"])[:1].append_column(
        "tree", [[tree.tobytes()]]
    )


def _link_across_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["visitor"], batch["tree"]):
            probe_tree, tree = (
                BKForest(*np.frombuffer(payload.as_py(), np.uint64).reshape(4, -1))
                for payload in pair
            )
            matches = tree.search(
                probe_tree.prints, np.zeros(len(probe_tree.prints), np.int64), radius
            )
            pairs = ((probe, node + len(probe_tree.prints)) for probe, node in matches)
            yield from _build_spanning_links(
                np.concatenate([probe_tree.prints, tree.prints]), pairs
            ).to_batches()


def _build_spanning_links(
    fingerprints: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Link each fingerprint to the smallest in its connected component, using union-find over the index ``pairs``."""
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        left = node_indices[left]
        right = node_indices[right]
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_linked = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_linked], "neighbour": nodes[roots[is_linked]]})
