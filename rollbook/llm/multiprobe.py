"""Approximate maximum inner product search (MIPS) using multi-probe LSH with Gaussian projections.

An extra coordinate maps all vectors onto a sphere, reducing MIPS to nearest neighbour search (Neyshabur and Srebro,
2015). Each hash table quantizes a set of random projections into fixed-width slots (Datar et al., 2004). A query
probes its own buckets and the adjacent ones, in order of their probability of holding a match (Lv et al., 2007).

Vectors are stored once, sharded by proximity. A directory, partitioned by table and bucket, maps each bucket to the
shards that hold its members. Probes are joined to the directory so that queries are routed only to matching shards.
Within a shard, a query is scored only against the members of the buckets it probes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, sqrt, xxhash64

from rollbook.llm.arrays import concat_ranges, run_offsets
from rollbook.llm.regions import partition_by_region
from rollbook.llm.tasks import count_partitions
from rollbook.llm.vectors import (
    BLOCK_COMPONENTS,
    Arrays,
    TopK,
    SearchMetrics,
    VectorSet,
    finite_vectors,
    pack,
    squared_norm,
    to_matrix,
    top_k_per_group,
    unpack,
    visit,
)
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

QUERIES_PER_STEP = 32
RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Slot width bounds. On the unit sphere, the minimum separates any two points and the maximum separates none.
NARROWEST, WIDEST = 1e-4, 1e3
CALIBRATION_STEPS = 10


class LSHConfig(NamedTuple):
    """LSH index parameters. ``probes`` is the number of buckets probed per query across all tables."""

    tables: int = 24
    projections: int = 14
    probes: int = 1024
    seed: int = 0


class HashFamily:
    """LSH functions with slot width ``slot``, for vectors of dimension ``width`` and norm at most ``max_norm``."""

    def __init__(self, hashing: LSHConfig, width: int, max_norm: float, slot: float):
        rng = np.random.default_rng(hashing.seed)
        self.shape = (hashing.tables, hashing.projections)
        self.probes = hashing.probes
        self.max_norm = max_norm
        self.directions = (
            rng.standard_normal((width + 1, hashing.tables * hashing.projections))
            / slot
        )
        self.shifts = rng.random(self.shape)
        self.multipliers = rng.integers(2**63, size=self.shape)
        self.table_keys = rng.integers(2**63, size=hashing.tables)
        self.crossings = perturbation_sets(
            hashing.projections, 2 * hashing.probes // hashing.tables + 1
        )

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each data vector in each hash table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return self._keys(self._positions(np.column_stack([scaled, extra_coord])))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query, ordered by total squared distance to the boundaries crossed."""
        normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        positions = self._positions(
            np.column_stack([normalized, np.zeros(len(queries))])
        )
        distances = np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]

        nearest = np.argsort(distances, axis=2)
        costs = np.take_along_axis(
            distances, nearest, 2
        ) ** 2 @ self.crossings.T.astype(np.float64)
        keys = (
            np.take_along_axis(key_deltas, nearest, 2) @ self.crossings.T
            + self._keys(positions)[:, :, None]
        )
        probe_order = np.argsort(costs.reshape(len(queries), -1), axis=1)[
            :, : self.probes
        ]
        return np.take_along_axis(keys.reshape(len(queries), -1), probe_order, 1)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).reshape(-1, *self.shape) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Hash slot indices linearly, modulo 2**64, so that crossing a boundary adds or subtracts one multiplier."""
        return (
            np.einsum(
                "itp,tp->it", np.floor(positions).astype(np.int64), self.multipliers
            )
            + self.table_keys
        )


def perturbation_sets(n_projections: int, n_sets: int) -> np.ndarray:
    """Return the ``n_sets`` lowest-cost perturbation sets as 0/1 rows over the slot boundaries, nearest first."""
    rank = np.arange(1, n_projections + 1)
    near_costs = rank * (rank + 1) / (4 * (n_projections + 1) * (n_projections + 2))
    expected_costs = [*near_costs, *(1 - rank / (n_projections + 1) + near_costs)[::-1]]
    last = len(expected_costs) - 1

    sets, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(sets) < n_sets:
        _, crossed = heapq.heappop(heap)
        if not any(last - boundary in crossed for boundary in crossed):
            sets.append(crossed)
        if crossed[-1] < last:
            for successor in (
                crossed[:-1] + (crossed[-1] + 1,),
                crossed + (crossed[-1] + 1,),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum(expected_costs[boundary] for boundary in successor),
                        successor,
                    ),
                )
    return np.array(
        [[boundary in crossed for boundary in range(last + 1)] for crossed in sets],
        np.int64,
    )


def build_tables(family: HashFamily, ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Build a shard's hash tables. Return its ids, vectors, sorted bucket keys, bucket offsets and bucket members."""
    keys = np.concatenate(
        [
            family.bucket_keys(batch)
            for batch in np.array_split(vectors, len(vectors) // 1024 + 1)
        ]
    )
    order = np.argsort(keys, axis=None)
    offsets = run_offsets(keys.ravel()[order])
    return (
        ids,
        vectors,
        keys.ravel()[order[offsets[:-1]]],
        np.int32(offsets),
        np.int32(order // keys.shape[1]),
    )


def probe_tables(family: HashFamily, shard: Arrays, top_k: TopK) -> None:
    """Deduplicate each query's candidates across all tables and update ``top_k`` with their exact scores."""
    ids, vectors, buckets, offsets, members = shard

    def find_candidates(keys: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(buckets, keys), len(buckets) - 1)
        matched = indices[buckets[indices] == keys]
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            members[
                concat_ranges(offsets[matched], offsets[matched + 1] - offsets[matched])
            ]
        ] = True
        return np.flatnonzero(is_candidate)

    probes = (
        keys
        for batch in _iter_probe_keys(family, top_k.queries)
        for keys in np.sort(batch)
    )
    top_k.offer_each(map(find_candidates, probes), ids, vectors)


def _iter_probe_keys(family: HashFamily, queries: np.ndarray) -> Iterator[np.ndarray]:
    return map(
        family.probe_keys,
        np.array_split(queries, count_partitions(len(queries), QUERIES_PER_STEP)),
    )


def approximate_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    pilot_queries: int = 256,
    hashing: LSHConfig = LSHConfig(),
    components: int = BLOCK_COMPONENTS,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every row is indexed. The slot width is tuned to the smallest value that meets the target ``recall`` against brute
    force on a sample of at most ``pilot_queries`` queries. Scores are exact, ties go to the smaller id and a query
    never matches its own id. Queries with fewer than ``k`` candidates fall back to a brute-force scan.

    Rows with a null id or vector, a null or non-finite component, or a zero norm are dropped. Rows are deduplicated
    by id, short vectors are zero-padded and other columns are ignored. The result is empty if either input is empty.
    The ``effort`` metrics exclude calibration.
    """
    is_nonzero = squared_norm("embedding") > 0
    queries, data = (
        VectorSet.of(finite_vectors(df).filter(is_nonzero)) for df in (queries, data)
    )
    family = _calibrate_slot_width(queries, data, k, recall, pilot_queries, hashing)
    matches = materialize(_probe_shards(queries, data, k, family, components, effort))
    complete_ids = matches.filter(col("rank") == k).select("query_id")
    if complete_ids.count() == queries.size:
        return matches
    incomplete = VectorSet.of(
        queries.rows.join(
            complete_ids.toDF("vec_id").hint("merge"), "vec_id", "left_anti"
        )
    )
    return matches.join(complete_ids.hint("merge"), "query_id", "left_semi").union(
        _scan(incomplete, data, k, effort)
    )


def _probe_shards(
    queries: VectorSet,
    data: VectorSet,
    k: int,
    family: HashFamily,
    components: int,
    effort: SearchMetrics | None,
) -> DataFrame:
    def search(block: Arrays, shard: Arrays) -> pa.Table:
        top_k = TopK(*block, k)
        probe_tables(family, shard, top_k)
        return top_k.table(effort)

    width = max(queries.width, data.width)
    partitioned_queries, partitioned_data = partition_by_region(
        queries, data, components
    )
    shards = pack(
        partitioned_data.rows,
        lambda rows: build_tables(family, *to_matrix(rows, width)),
    )
    blocks = pack(
        partitioned_queries.rows, lambda rows: to_matrix(rows, width), lambda _: [0]
    )
    if partitioned_data.n_blocks > 1:
        directory = _explode_buckets(
            shards, lambda shard: [shard[2]]
        ).withColumnRenamed("block", "shard")
        probes = _explode_buckets(
            blocks, lambda block: map(np.unique, _iter_probe_keys(family, block[1]))
        )
        hits = lookup_join(probes, directory.hint("merge"), ["bucket"])
        routes = hits.groupBy("block").agg(collect_set("shard").alias("shards"))
        blocks = materialize(blocks.drop("shards").join(routes.hint("merge"), "block"))
    return visit(
        blocks,
        shards,
        search,
        RESULT_SCHEMA,
        lambda matches: top_k_per_group(matches, k),
    )


def _explode_buckets(
    packed: DataFrame, get_keys: Callable[[Arrays], Iterator[np.ndarray]]
) -> DataFrame:
    """Return one row per packed ``block`` and ``bucket``. The bucket key also identifies the hash table."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, arrays in zip(batch["block"], batch["arrays"]):
                for keys in get_keys(unpack(arrays)):
                    yield pa.record_batch(
                        {"block": pa.repeat(block, len(keys)), "bucket": keys}
                    )

    return packed.mapInArrow(explode_batches, "block long, bucket long")


def _scan(
    queries: VectorSet, data: VectorSet, k: int, effort: SearchMetrics | None = None
) -> DataFrame:
    def search(block: Arrays, shard: Arrays) -> pa.Table:
        top_k = TopK(*block, k)
        top_k.offer(np.arange(len(top_k.queries)), *shard)
        return top_k.table(effort)

    width = max(queries.width, data.width)
    block_rows = count_partitions(BLOCK_COMPONENTS, width)
    all_shards = range(count_partitions(data.size, block_rows))
    blocks = pack(
        queries.dealt(block_rows),
        lambda rows: to_matrix(rows, width),
        lambda _: all_shards,
    )
    shards = pack(data.dealt(block_rows), lambda rows: to_matrix(rows, width))
    return visit(
        blocks,
        shards,
        search,
        RESULT_SCHEMA,
        lambda matches: top_k_per_group(matches, k),
    )


def _calibrate_slot_width(
    queries: VectorSet,
    data: VectorSet,
    k: int,
    recall: float,
    sample_size: int,
    hashing: LSHConfig,
) -> HashFamily:
    """Binary search for the slot width. Only the sampled queries and their exact top ``k`` are collected."""
    width = max(queries.width, data.width)
    max_norm = data.rows.agg(sqrt(F.max(squared_norm("embedding")))).first()[0] or 1.0
    sample = queries.rows.orderBy(xxhash64("vec_id", lit("pilot"))).limit(sample_size)
    ground_truth = _scan(
        VectorSet(sample, min(sample_size, queries.size), width), data, k
    ).select("query_id", "vec_id")
    pairs = data.rows.join(broadcast(ground_truth), "vec_id").toArrow()
    if not len(pairs):
        return HashFamily(hashing, width, max_norm, WIDEST)

    sample_ids, sample_vectors = to_matrix(sample.toArrow(), width)
    _, neighbours = to_matrix(pairs, width)
    query_ids = pairs["query_id"].to_numpy()
    low, high = NARROWEST, WIDEST
    for _ in range(CALIBRATION_STEPS):
        slot = (low * high) ** 0.5
        family = HashFamily(hashing, width, max_norm, slot)
        keys, probes = family.bucket_keys(neighbours), family.probe_keys(sample_vectors)
        n_hits = sum(
            np.isin(keys[query_ids == qid], probed).any(axis=1).sum()
            for qid, probed in zip(sample_ids, probes)
        )
        low, high = (low, slot) if n_hits >= recall * len(pairs) else (slot, high)
    return HashFamily(hashing, width, max_norm, high)
