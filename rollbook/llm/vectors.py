"""Shared vector search utilities: input cleaning, routing of query blocks to data shards, and exact ranking."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    format_string,
    length,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.tasks import count_partitions
from rollbook.operators.joins import broadcast_if_small
from rollbook.session import materialize

# Number of vector components per query block or data shard, and number of scores held in memory at once.
BLOCK_COMPONENTS = 2**20
SCORES_PER_STEP = 2**19

# Each task holds one shard plus roughly this many bytes of the query blocks routed to it.
TASK_BYTES = 48 * 2**20

# Approximate limit on the query block bytes shuffled per wave. The total shard size is used instead if it is larger.
WAVE_BYTES = 2**30

# Fast matrix products only select candidates. Scores within this relative tolerance of the cutoff are recomputed exactly.
ROUNDING_TOLERANCE = 1e-11

# Sentinel magnitude for integer scores that overflow a long.
OVERFLOW = 2**63 - 1

# An indexed block or shard: its ids, its vectors, and any additional index arrays.
Arrays = Sequence[np.ndarray]


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def finite_vectors(rows: DataFrame, *others: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` as doubles and ``others``, dropping rows with nulls or non-finite components."""
    typed_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>"), *others
    )
    return typed_df.dropna().filter(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
    )


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x to floor(scale * x), kept as a double to represent it exactly at any magnitude."""

    def quantize_component(x: Column) -> Column:
        return when(
            F.abs(x * scale) < 2.0**52, floor(x * scale).cast("double")
        ).otherwise(x * scale)

    return vectors.withColumn("embedding", transform("embedding", quantize_component))


class VectorSet(NamedTuple):
    """Materialized vectors with unique ids. Vectors shorter than ``width`` are treated as zero-padded."""

    rows: DataFrame
    size: int
    width: int

    @classmethod
    def of(cls, rows: DataFrame) -> VectorSet:
        """Build a vector set, deduplicating by id and keeping the first row in sort order."""
        first_row = F.min(struct(*rows.drop("vec_id").columns)).alias("first")
        deduplicated_df = materialize(
            rows.groupBy("vec_id").agg(first_row).select("vec_id", "first.*")
        )
        size, width = deduplicated_df.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        return cls(deduplicated_df, size, width or 1)

    def dealt(self, block_rows: int) -> DataFrame:
        """Assign each row a ``block`` by hashing its id, so duplicate vectors do not cause skew."""
        return self.rows.withColumn(
            "block", pmod(xxhash64("vec_id"), count_partitions(self.size, block_rows))
        )


def to_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the zero-padded embedding matrix."""
    return rows["vec_id"].to_numpy(), to_padded_matrix(
        rows["embedding"].combine_chunks(), width
    )


def to_padded_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class SearchMetrics:
    """Pruning metrics: the number of block-shard pairs searched (``visits``) and of inner ``products`` computed.

    Both are accumulators, so work that Spark recomputes is counted again.
    """

    def __init__(self, spark: SparkSession):
        self.visits = spark.sparkContext.accumulator(0)
        self.products = spark.sparkContext.accumulator(0)


class TopK:
    """Track the ``k`` largest inner products seen for each query, breaking ties by the smaller id.

    Scores below a query's lower bound in ``floors`` may be skipped. Set ``whole`` to get exact integer scores for
    integer-valued vectors.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | None = None,
        whole: bool = False,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.whole = whole
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.zeros((len(queries), k), np.int64 if whole else np.float64)
        self.held = np.zeros((len(queries), k), bool)
        self.kth = np.full(len(queries), -np.inf) if floors is None else floors.copy()
        self.norms = l2_norms(queries)
        self.n_scored = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top k of the queries indexed by ``rows``. Pass each vector at most once per query."""
        if not len(ids):
            return
        max_norm = l2_norms(vectors).max()
        batch_size = count_partitions(SCORES_PER_STEP, len(ids))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            query_indices, vector_indices = self._shortlist(
                batch_rows, ids, vectors, max_norm
            )
            self._admit(batch_rows[query_indices], ids, vectors, vector_indices)

    def offer_each(
        self, candidates: Iterable[np.ndarray], ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update each query's top k using only the vectors indexed by its ``candidates``. Vectors must be nonzero.

        Fetching the vectors dominates the cost, so they are prefiltered in float32, scaled to at most unit length.
        """
        scaled_vectors = np.float32(vectors / l2_norms(vectors).max())
        unit_queries = np.float32(self.queries / self.norms[:, None])
        tolerance = 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        rows = []
        vector_indices = []
        for row, indices in enumerate(candidates):
            self.n_scored += len(indices)
            if len(indices) > self.k:
                approx_scores = scaled_vectors.take(indices, axis=0) @ unit_queries[row]
                # Keep the top k + 1, since the candidates may include the query itself.
                indices = indices[
                    approx_scores
                    >= np.partition(approx_scores, -self.k - 1)[-self.k - 1] - tolerance
                ]
            eligible_indices = indices[ids[indices] != self.query_ids[row]]
            rows += [row] * len(eligible_indices)
            vector_indices += eligible_indices.tolist()
            if len(rows) >= SCORES_PER_STEP or row == len(self.queries) - 1:
                self._admit(
                    np.array(rows, np.int64),
                    ids,
                    vectors,
                    np.array(vector_indices, np.int64),
                )
                rows, vector_indices = [], []

    def table(self, effort: SearchMetrics | None = None) -> pa.Table:
        """Return the results as ``query_id``, ``vec_id`` and ``score``, recording metrics in ``effort`` if given."""
        if effort:
            effort.visits.add(1)
            effort.products.add(self.n_scored)
        rows, _ = np.nonzero(self.held)
        columns = [self.query_ids[rows], self.ids[self.held], self.scores[self.held]]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def _shortlist(
        self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, max_norm: float
    ) -> tuple:
        self.n_scored += len(rows) * len(ids)
        eligible = self.query_ids[rows, None] != ids
        approx_scores = np.where(eligible, self.queries[rows] @ vectors.T, -np.inf)
        cutoff = self.kth[rows]
        if len(ids) > self.k:
            cutoff = np.maximum(
                cutoff, np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
            )
        cutoff -= ROUNDING_TOLERANCE * max_norm * self.norms[rows]
        return np.nonzero(eligible & ~(approx_scores < cutoff[:, None]))

    def _exact_scores(
        self, rows: np.ndarray, vectors: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        """Compute inner products by summing in component order, so identical vectors tie regardless of position."""
        scores = np.zeros(len(rows))
        for query_components, vector_components in zip(self.queries.T, vectors.T):
            scores += query_components[rows] * vector_components[vector_indices]
        if not self.whole:
            return scores
        is_exact = self.norms[rows] * l2_norms(vectors)[vector_indices] < 2.0**52
        scores = np.where(is_exact, scores, 0).astype(np.int64)
        for pair in np.flatnonzero(~is_exact):
            score = sum(
                int(a) * int(b)
                for a, b in zip(self.queries[rows[pair]], vectors[vector_indices[pair]])
            )
            scores[pair] = max(-OVERFLOW, min(score, OVERFLOW))
        return scores

    def _admit(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        vector_indices: np.ndarray,
    ) -> None:
        if not len(rows):
            return
        affected_rows = np.unique(rows)
        occupied = self.held[affected_rows]
        scores = np.concatenate(
            [
                self._exact_scores(rows, vectors, vector_indices),
                self.scores[affected_rows][occupied],
            ]
        )
        ids = np.concatenate([ids[vector_indices], self.ids[affected_rows][occupied]])
        rows = np.concatenate([rows, affected_rows[np.nonzero(occupied)[0]]])

        order = np.lexsort([ids, -scores, rows])
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.ids[rows[order], ranks], self.scores[rows[order], ranks] = (
            ids[order],
            scores[order],
        )
        self.held[rows[order], ranks] = True
        full_rows = affected_rows[self.held[affected_rows, -1]]
        self.kth[full_rows] = np.maximum(
            self.kth[full_rows], self.scores[full_rows, -1]
        )


def pack(
    rows: DataFrame,
    build_index: Callable[[pa.Table], Arrays],
    route: Callable[[Arrays], Sequence[int]] = lambda _: (),
) -> DataFrame:
    """Materialize one row per ``block`` with its serialized ``arrays``, built in id order, and its target ``shards``."""

    def serialize_block(block: pa.Table) -> pa.Table:
        arrays = build_index(block.sort_by("vec_id"))
        buffer = io.BytesIO()
        np.savez(buffer, *arrays)
        shards = pa.array([np.asarray(route(arrays), np.int64)], pa.list_(pa.int64()))
        return pa.table(
            {
                "block": block["block"][:1],
                "shards": shards,
                "arrays": [buffer.getvalue()],
            }
        )

    return materialize(
        rows.groupBy("block").applyInArrow(
            serialize_block, "block long, shards array<long>, arrays binary"
        )
    )


def unpack(serialized: pa.BinaryScalar) -> Arrays:
    return list(np.load(io.BytesIO(serialized.as_py())).values())


def visit(
    blocks: DataFrame,
    shards: DataFrame,
    search: Callable[[Arrays, Arrays], pa.Table],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``search`` for each packed query block against its target shards, and ``merge`` the results.

    Only routed block-shard pairs are shuffled, and hot shards are replicated across several tasks. Blocks are
    processed in *waves*, each of which is merged and materialized before the next begins. Peak disk usage therefore
    scales with the index size rather than the number of pairs.
    """

    def search_shard(block_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(block_table) or not len(shard_table):
            return pa.table({})
        shard = unpack(shard_table["arrays"][0])
        return pa.concat_tables(
            [search(unpack(block), shard) for block in block_table["arrays"]]
        )

    def run_wave(wave: DataFrame) -> DataFrame:
        routed_blocks = wave.select("block", explode("shards").alias("shard"), "arrays")
        task_counts = routed_blocks.groupBy("shard").agg(
            ceil(F.sum(length("arrays")) / TASK_BYTES).alias("n_tasks")
        )
        task_counts = broadcast_if_small(materialize(task_counts))
        salt = pmod(xxhash64("block"), "n_tasks")
        all_salts = expr("explode(sequence(0L, n_tasks - 1))")
        salted_blocks = routed_blocks.join(task_counts, "shard").select(
            "shard", salt.alias("task"), "arrays"
        )
        shard_replicas = shards.withColumnRenamed("block", "shard").join(
            task_counts, "shard"
        )
        shard_replicas = shard_replicas.select(
            "shard", all_salts.alias("task"), "arrays"
        )
        cogrouped = salted_blocks.groupBy("shard", "task").cogroup(
            shard_replicas.groupBy("shard", "task")
        )
        return merge(cogrouped.applyInArrow(search_shard, schema))

    shuffle_bytes = (
        blocks.agg(F.sum(length("arrays").cast("double") * F.size("shards"))).first()[0]
        or 0
    )
    if shuffle_bytes <= WAVE_BYTES:
        return run_wave(blocks)
    n_waves = count_partitions(
        shuffle_bytes,
        max(WAVE_BYTES, shards.agg(F.sum(length("arrays"))).first()[0] or 0),
    )
    waves = (
        blocks.filter(col("block") % n_waves == wave_index)
        for wave_index in range(n_waves)
    )
    return reduce(DataFrame.union, (materialize(run_wave(wave)) for wave in waves))


def top_k_per_group(
    found: DataFrame, k: int, keys: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return the ``keys``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest-scoring rows in each group."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("score"), "vec_id"))
    return found.select(*keys, rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def raise_on_overflow(ranked_df: DataFrame) -> DataFrame:
    """Add a check that raises at execution time if an integer ``score`` has overflowed."""
    if dict(ranked_df.dtypes)["score"] != "bigint":
        return ranked_df
    overflow_error = raise_error(
        format_string("the score of vector %d does not fit a long", "vec_id")
    )
    return ranked_df.withColumn(
        "score",
        when(F.abs("score") == OVERFLOW, overflow_error).otherwise(col("score")),
    )
