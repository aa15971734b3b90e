"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

A negative that outscores the positive is often a mislabelled positive, and one far below it gives no training signal.
Negatives are therefore the top-scoring rows in a score window just below each positive. The bounds are hard cutoffs,
so scores are computed as exact integers using ``residues``. Anchors and data are both partitioned by label. An anchor
block searches the shards with its own labels for positives, then the shards with any other label for negatives, so it
searches most shards only once. Each search returns only its local top-k rows, never all pairwise scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, lit, struct

from rollbook.llm.residues import ResidueMatrix, exact_products
from rollbook.llm.tasks import count_partitions
from rollbook.llm.vectors import (
    BLOCK_COMPONENTS,
    OVERFLOW,
    SCORES_PER_STEP,
    Arrays,
    VectorSet,
    finite_vectors,
    pack,
    to_padded_matrix,
    quantize,
    raise_on_overflow,
    to_matrix,
    top_k_per_group,
    visit,
)
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.ordering import with_preceding
from rollbook.session import materialize

POSITIVE_COLUMNS = ("anchor_id", "vec_id", "score")
PAIR_COLUMNS = ("anchor_id", "positive_id", "positive_score")
NEGATIVE_COLUMNS = (*PAIR_COLUMNS, "vec_id", "score")


def mine_hard_negatives(
    anchors: DataFrame,
    data: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    *,
    components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return training triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both inputs need a ``vec_id``, an ``embedding`` and an integer ``label``. Each component x is quantized to
    floor(scale * x), and a row's score is its inner product with the anchor. An anchor's positives are the top
    ``n_positives`` other rows with the same label. Each is paired with the top ``n_negatives`` rows that have a
    different label and score within ``window``, an inclusive range in integer percent of the positive's score. The
    default window is thus empty for a score below zero. An empty window produces no rows. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    short vectors are zero-padded and other columns are ignored. The result is empty if either input is empty. Raises
    an error if the score of a positive or a selected negative overflows a long.
    """
    anchors, data = (
        VectorSet.of(quantize(finite_vectors(df, col("label").cast("long")), scale))
        for df in (anchors, data)
    )
    width = max(anchors.width, data.width)
    block_rows = count_partitions(components, width)
    n_shards = count_partitions(data.size, block_rows)
    (anchors_df, _), (data_df, shard_ranges) = _partition_by_label(
        anchors, block_rows
    ), _partition_by_label(data, block_rows)
    anchors_df = lookup_join(anchors_df, shard_ranges, ["label"])

    def to_labelled_arrays(rows: pa.Table) -> Arrays:
        return *to_matrix(rows, width), rows["label"].to_numpy()

    def to_anchor_arrays(rows: pa.Table) -> Arrays:
        return np.unique(
            np.column_stack([rows["first"], rows["last"]]), axis=0
        ), *to_labelled_arrays(rows)

    def to_arrays_with_windows(rows: pa.Table) -> Arrays:
        return *to_anchor_arrays(rows), *_compute_score_windows(
            rows, n_positives, window
        )

    def get_positive_shards(block: Arrays) -> np.ndarray:
        return np.unique(
            np.concatenate([np.arange(first, last + 1) for first, last in block[0]])
        )

    def get_negative_shards(block: Arrays) -> np.ndarray:
        first_shards, last_shards = block[0].T
        return np.setdiff1d(
            np.arange(n_shards), np.arange(first_shards.max() + 1, last_shards.min())
        )

    shards = pack(data_df, to_labelled_arrays)
    positives = visit(
        pack(anchors_df, to_anchor_arrays, get_positive_shards),
        shards,
        lambda block, shard: _to_arrow_table(
            _search_positives(block[1:], shard, n_positives), POSITIVE_COLUMNS
        ),
        _long_columns_ddl(POSITIVE_COLUMNS),
        lambda matches: raise_on_overflow(
            top_k_per_group(matches, n_positives, ["anchor_id"])
        ),
    )
    positive_lists = positives.groupBy("anchor_id").agg(
        collect_list(struct("vec_id", "score")).alias("found")
    )
    positive_lists = materialize(
        positive_lists.selectExpr(
            "anchor_id AS vec_id", "found.vec_id AS positives", "found.score AS scores"
        )
    )
    negatives = visit(
        pack(
            anchors_df.join(positive_lists.hint("merge"), "vec_id"),
            to_arrays_with_windows,
            get_negative_shards,
        ),
        shards,
        lambda block, shard: _to_arrow_table(
            _search_negatives(block[1:], shard, n_negatives), NEGATIVE_COLUMNS
        ),
        _long_columns_ddl(NEGATIVE_COLUMNS),
        lambda matches: raise_on_overflow(
            top_k_per_group(matches, n_negatives, PAIR_COLUMNS)
        ),
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _partition_by_label(
    vectors: VectorSet, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their assigned ``block``, and the ``first`` and ``last`` block of each label.

    Each label gets a contiguous range of offsets, rows are hashed into it by id, and offsets are split into blocks.
    Rare labels share a block, while a frequent label is spread evenly and its interior blocks contain no other label.
    """
    counts = vectors.rows.groupBy("label").agg(count("*").alias("n"))
    if vectors.size <= block_rows:
        label_offsets = counts.withColumn("preceding", lit(0))
    else:
        label_offsets = with_preceding(
            counts.withColumn("line", lit(0)), ["line"], "label", "sum", "n"
        )
    label_ranges = broadcast_if_small(materialize(label_offsets.fillna(0, "preceding")))

    def build_block_expr(offset: str, alias: str) -> str:
        return f"(preceding + {offset}) div {block_rows} AS {alias}"

    joined = lookup_join(vectors.rows, label_ranges, ["label"])
    return (
        joined.selectExpr(
            *vectors.rows.columns,
            build_block_expr("pmod(xxhash64(vec_id), n)", "block"),
        ),
        label_ranges.selectExpr(
            "label", build_block_expr("0", "first"), build_block_expr("n - 1", "last")
        ),
    )


def _compute_score_windows(
    anchors: pa.Table, n_positives: int, window: tuple[int, int]
) -> Arrays:
    """Return the ids, scores and window bounds of each anchor's positives. Missing positives get an empty window."""
    ids, scores = (anchors[name].combine_chunks() for name in ("positives", "scores"))
    present = np.arange(n_positives) < ids.value_lengths().to_numpy()[:, None]
    exact_scores = to_padded_matrix(scores, n_positives).astype(object)
    low, high = -(-window[0] * exact_scores // 100), window[1] * exact_scores // 100
    low, high = (
        np.clip(bound, -OVERFLOW, OVERFLOW).astype(np.int64) for bound in (low, high)
    )
    bounds = np.where(present, low, OVERFLOW), np.where(present, high, -OVERFLOW)
    return (
        to_padded_matrix(ids, n_positives),
        to_padded_matrix(scores, n_positives),
        *bounds,
    )


def _search_positives(block: Arrays, shard: Arrays, k: int) -> Iterator[Arrays]:
    """Yield each anchor's top ``k`` positives in the shard, scoring only rows with the same label."""
    (anchor_ids, anchors, anchor_labels), (ids, vectors, labels) = block, shard
    left = ResidueMatrix(anchors)
    right = ResidueMatrix(vectors)
    for label in np.intersect1d(anchor_labels, labels):
        columns = np.flatnonzero(labels == label)
        for rows in _split_into_batches(
            np.flatnonzero(anchor_labels == label), len(columns)
        ):
            scores = exact_products(left, rows, right, columns)
            # Take the top k + 1, since the anchor itself may be among them.
            kth = max(len(columns) - k - 1, 0)
            is_candidate = scores >= np.partition(scores, kth, axis=1)[:, kth, None]
            row, column, score = _sort_by_row_and_score(
                scores, is_candidate & (anchor_ids[rows, None] != ids[columns])
            )
            top_k = _top_k_mask(row, k)
            yield anchor_ids[rows[row[top_k]]], ids[columns[column[top_k]]], score[
                top_k
            ]


def _search_negatives(block: Arrays, shard: Arrays, k: int) -> Iterator[Arrays]:
    """Yield the top ``k`` negatives per window. The few scores within an anchor's overall bounds are sorted once."""
    anchor_ids, anchors, anchor_labels, positive_ids, positive_scores, low, high = block
    ids, vectors, labels = shard
    left = ResidueMatrix(anchors)
    right = ResidueMatrix(vectors)
    for rows in _split_into_batches(np.arange(len(anchors)), len(ids)):
        scores = exact_products(left, rows, right, np.arange(len(ids)))
        in_bounds = (scores >= low[rows].min(axis=1, keepdims=True)) & (
            scores <= high[rows].max(axis=1, keepdims=True)
        )
        row, column, score = _sort_by_row_and_score(
            scores, in_bounds & (anchor_labels[rows, None] != labels)
        )
        row = rows[row]
        for positive_index in range(low.shape[1]):
            in_window = np.flatnonzero(
                (score >= low[row, positive_index])
                & (score <= high[row, positive_index])
            )
            top_k = in_window[_top_k_mask(row[in_window], k)]
            pair = row[top_k], positive_index
            yield anchor_ids[row[top_k]], positive_ids[pair], positive_scores[
                pair
            ], ids[column[top_k]], score[top_k]


def _split_into_batches(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(
        rows, min(len(rows), count_partitions(len(rows) * n_columns, SCORES_PER_STEP))
    )


def _sort_by_row_and_score(scores: np.ndarray, mask: np.ndarray) -> Arrays:
    """Return the selected rows, columns and scores, sorted by row and descending score. Columns are in id order."""
    row, column = np.nonzero(mask)
    order = np.lexsort([-scores[row, column], row])
    return row[order], column[order], scores[row[order], column[order]]


def _top_k_mask(sorted_rows: np.ndarray, k: int) -> np.ndarray:
    return np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows) < k


def _to_arrow_table(pieces: Iterator[Arrays], names: tuple[str, ...]) -> pa.Table:
    empty_columns = [np.zeros(0, np.int64)] * len(names)
    return pa.table(
        [np.concatenate(column) for column in zip(empty_columns, *pieces)], names=names
    )


def _long_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)
