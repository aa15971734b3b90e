"""Identify languages with prediction by partial matching (PPM), choosing the model that compresses a text best.

Each language has a tree of byte contexts, counted over all its labelled texts. A byte is encoded in the longest
matching context. If it was never seen after that context, the model encodes an escape and backs off to the next
shorter context, excluding the bytes already ruled out. Escapes follow Moffat's method C (1990). Counts are not
updated during scoring, so a text's code length is exact and independent of the other texts being scored.

The trees grow with corpus diversity, so they are stored in a DataFrame. Only the most frequent contexts are
broadcast, up to a size limit, and tasks score each text with those. A rare context's effect on a byte's code length
depends only on that context and its parent, so these corrections are precomputed, joined to the texts that need
them and added to the code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rint,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform_values,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.arrays import from_binary, lengths_to_offsets, run_offsets
from rollbook.llm.corpus import MAX_BROADCAST_VERDICTS, text_or_empty
from rollbook.llm.tasks import temp_column_name, with_computed_columns
from rollbook.operators.joins import broadcast_if_small
from rollbook.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6
BYTES_PER_STEP = 1_500_000

# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
START_PADDING_BYTE = 0xFF

# Size limit for the broadcast counts. Root contexts are always broadcast, even if they exceed it.
MAX_BROADCAST_BYTES = 20 * 2**20
EVENT_BYTES = 18
ROOT_CONTEXT = 1

# Corrections are rounded to multiples of this so that their sum does not depend on aggregation order.
BIT_STEP = 2.0**-30

PREDICTION_COLUMNS = ("lang_pred", "score", "bits_per_byte")
CODE_LENGTH_SCHEMA = pa.schema(
    {
        "bits": pa.list_(pa.float64()),
        "has_letter": pa.bool_(),
        "event": pa.list_(pa.int64()),  # events whose contexts were not broadcast
        "repeats": pa.list_(pa.int32()),
    }
)


class LanguageModels(NamedTuple):
    """Per-language sorted events and counts for frequent contexts, plus corrections for any ``rare`` contexts.

    An event is an integer that packs a leading 1, the context bytes and the next byte.
    """

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    rare: DataFrame | None


class ContextTree:
    """The PPM context tree for one language. A context's parent is that context without its oldest byte."""

    def __init__(self, events: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.events = events
        self.counts = counts
        offsets = run_offsets(events >> 8)
        self.contexts = events[offsets[:-1]] >> 8
        self.totals = np.add.reduceat(counts, offsets[:-1])
        self.escapes = np.diff(offsets)

        parent_counts = np.zeros(len(events), np.int64)
        for length in range(1, order + 1):
            level_mask = events >> 8 * (length + 1) == 1
            parent_counts[level_mask] = counts[
                np.searchsorted(events, _encode_events(events[level_mask], length - 1))
            ]
        self.ruled_out = np.add.reduceat(parent_counts, offsets[:-1])

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits, excluded_counts = np.zeros((2, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(self.order, -1, -1):
            active = np.flatnonzero(is_pending)
            events = _encode_events(ngrams[active], length)
            nodes, context_found = _search_sorted(self.contexts, events >> 8)
            active = active[context_found]
            nodes = nodes[context_found]
            event_indices, event_found = _search_sorted(
                self.events, events[context_found]
            )
            symbol_counts = np.where(
                event_found, self.counts[event_indices], self.escapes[nodes]
            )
            bits[active] += np.log2(
                (self.totals[nodes] - excluded_counts[active] + self.escapes[nodes])
                / symbol_counts
            )
            excluded_counts[active] = self.ruled_out[nodes]
            is_pending[active[event_found]] = False
        bits[is_pending] += np.log2(max(256 - self.escapes[0], 1))
        return bits


def train_language_models(
    labelled: DataFrame, order: int = 4, max_bytes: int = MAX_BROADCAST_BYTES
) -> LanguageModels:
    """Train a PPM model per language by counting contexts of up to ``order`` bytes in each ``text`` with a ``lang``.

    Duplicate rows are counted each time, and no contexts are pruned. ``max_bytes`` limits the counts collected to
    the driver and broadcast to tasks; it does not affect the results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    nodes = materialize(_count_contexts(labelled, order))
    languages = sorted(
        row.lang
        for row in nodes.filter(col("context") == ROOT_CONTEXT)
        .select("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModels(order, {}, None)
    nodes = nodes.withColumn(
        "lang", (array_position(lit(languages), col("lang")) - 1).cast("short")
    )

    tiers, sizes = zip(
        *sorted(
            nodes.groupBy("tier").agg(F.sum(size("counts"))).collect(), reverse=True
        )
    )
    n_broadcast_tiers = max(
        np.searchsorted(np.cumsum(sizes) * EVENT_BYTES, max_bytes, "right"), 1
    )
    is_common = col("tier") >= tiers[n_broadcast_tiers - 1]
    common = nodes.filter(is_common).select(
        "lang", "context", explode("counts").alias("byte", "n")
    )
    common = common.select(
        "lang", (256 * col("context") + col("byte")).alias("event"), "n"
    ).toArrow()

    counts = {}
    for lang_index, language in enumerate(languages):
        lang_events = common.filter(pc.field("lang") == lang_index).sort_by("event")
        counts[language] = lang_events["event"].to_numpy(), lang_events["n"].to_numpy()
    rare = (
        materialize(_compute_rare_context_corrections(nodes.filter(~is_common), nodes))
        if n_broadcast_tiers < len(tiers)
        else None
    )
    return LanguageModels(order, counts, rare)


def _count_contexts(labelled: DataFrame, order: int) -> DataFrame:
    """Return one row per ``lang`` and ``context`` with next-byte ``counts``, their ``total`` and a frequency ``tier``.

    The tier increases with the context's count across all languages, so a parent's tier is never below its child's.
    """
    texts = labelled.select(
        col("lang").cast("string").alias("lang"),
        text_or_empty().cast("binary").alias("text"),
    )
    partial_counts = texts.filter("lang IS NOT NULL").mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    ngrams = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    event_exprs = [
        col("gram") % 256 ** (length + 1) + 256 ** (length + 1)
        for length in range(order + 1)
    ]
    events = ngrams.select("lang", explode(array(event_exprs)).alias("event"), "n")
    events = (
        events.groupBy("lang", "event")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", shiftright("event", 8))
    )
    counts = map_from_entries(collect_list(struct(_event_byte("event"), "n"))).alias(
        "counts"
    )
    nodes = (
        events.repartition("context")
        .groupBy("context", "lang")
        .agg(F.sum("n").alias("total"), counts)
    )
    pooled_total = F.sum("total").over(Window.partitionBy("context"))
    return nodes.withColumn(
        "tier",
        floor(8 * log2(pooled_total)) + (col("context") == ROOT_CONTEXT).cast("int"),
    )


def _compute_rare_context_corrections(
    rare_nodes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute each rare context's code length corrections relative to its parent, in bits.

    ``if_seen`` maps each byte seen in the context to its correction; ``if_new`` applies to all other bytes.
    """
    parent_marker = greatest(
        *(when(col("context") >= 256 ** (n + 1), 256**n) for n in range(MAX_ORDER))
    )
    parents = nodes.selectExpr(
        "lang",
        "context AS parent",
        "total + size(counts) AS whole",
        "counts AS inherited",
    )
    with_parents = rare_nodes.withColumn(
        "parent", col("context") % parent_marker + parent_marker
    ).join(parents.hint("merge"), ["lang", "parent"])

    def compute_correction(ratio: Column) -> Column:
        return (
            rint(
                log2((col("total") + size("counts")) / col("whole") * ratio) / BIT_STEP
            )
            * BIT_STEP
        )

    excluded_count = aggregate(
        map_keys("counts"),
        lit(0).cast("long"),
        lambda acc, byte: acc + col("inherited")[byte],
    )
    if_seen = transform_values(
        "counts", lambda byte, n: compute_correction(col("inherited")[byte] / n)
    ).alias("if_seen")
    if_new = compute_correction((col("whole") - excluded_count) / size("counts")).alias(
        "if_new"
    )
    return with_parents.select("context", "lang", if_seen, if_new)


def code_lengths(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``digest``, ``n_bytes``, per-language code lengths (``bits``) and ``has_letter`` per distinct text."""
    order = models.order
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(models.counts)
    is_fully_broadcast = models.rare is None
    chunk_size = BYTES_PER_STEP

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        trees = [
            ContextTree(*lang_counts, order)
            for lang_counts in broadcast_counts.value.values()
        ]
        common_contexts = (
            None
            if is_fully_broadcast
            else np.unique(np.concatenate([tree.contexts for tree in trees]))
        )
        for texts in batches:
            bits, *rare_event_columns = _compute_code_lengths(
                texts, trees, order, common_contexts, chunk_size
            )
            yield [
                list(bits),
                pc.match_substring_regex(texts, r"\pL"),
                *rare_event_columns,
            ]

    texts = docs.select(
        text_or_empty().alias("text"),
        _text_digest().alias("digest"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    scored = (
        with_computed_columns(texts, col("text"), score_batches, CODE_LENGTH_SCHEMA)
        .drop("text")
        .dropDuplicates(["digest"])
    )
    if is_fully_broadcast:
        return scored.drop("event", "repeats")

    # Use a compact surrogate key instead of the digest, since the join has many rows per text.
    scored = materialize(scored.withColumn("number", monotonically_increasing_id()))
    events = scored.select("number", inline(arrays_zip("event", "repeats")))
    events = events.select(
        "number",
        shiftright("event", 8).alias("context"),
        _event_byte("event"),
        "repeats",
    )
    correction = col("repeats") * coalesce(
        try_element_at("if_seen", col("byte")), "if_new"
    )
    sums = (
        events.join(models.rare.hint("merge"), "context")
        .groupBy("number", "lang")
        .agg(F.sum(correction).alias("sum"))
    )
    corrections = sums.groupBy("number").agg(
        map_from_entries(collect_list(struct("lang", "sum"))).alias("changes")
    )
    corrected_bits = "transform(bits, (own, lang) -> own + coalesce(try_element_at(changes, smallint(lang)), 0)) AS bits"
    return scored.join(corrections.hint("merge"), "number", "left").selectExpr(
        "digest", "n_bytes", corrected_bits, "has_letter"
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and its ``bits_per_byte``.

    Predictions use the full ``text`` and no other column; ties are broken alphabetically. Text that is null or has
    no letters gets ``und``, a score of 0 and null bits, as does every text if no language was trained. The row count
    is preserved, including for empty input. Existing columns with the output names are overwritten.
    """
    join_key = temp_column_name()
    prediction_col = temp_column_name()
    predictions = materialize(
        _predict_languages(docs, models)
        .select("digest", struct(*PREDICTION_COLUMNS))
        .toDF(join_key, prediction_col)
    )
    joined = docs.withColumn(join_key, _text_digest()).join(
        broadcast_if_small(predictions, MAX_BROADCAST_VERDICTS), join_key
    )
    return joined.withColumns(
        {name: col(prediction_col)[name] for name in PREDICTION_COLUMNS}
    ).drop(join_key, prediction_col)


def filter_identified_documents(
    docs: DataFrame,
    models: LanguageModels | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Drop documents that have no letters, a low-confidence prediction, or text that no model can compress.

    Remaining rows are unchanged. Without ``models``, texts are split into two folds by hash, and each fold is scored
    by models trained on the other's ``lang`` labels. This prevents leakage: no text is scored by a model trained on
    it or on a duplicate of it. If no language was trained, any text with a letter is kept. Texts are shuffled only
    if the rejected set is too large to broadcast.
    """
    if models is None:
        folds = [
            docs.filter(pmod(xxhash64(text_or_empty()), 2) == fold) for fold in (0, 1)
        ]
        predictions = [
            _predict_languages(held_out, train_language_models(train))
            for held_out, train in (folds, folds[::-1])
        ]
    else:
        predictions = [_predict_languages(docs, models)]
    meets_thresholds = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    is_accepted = col("has_letter") & (col("bits_per_byte").isNull() | meets_thresholds)
    join_key = temp_column_name()
    rejected = materialize(
        reduce(DataFrame.union, predictions)
        .filter(~is_accepted)
        .select(col("digest").alias(join_key))
    )
    return (
        docs.withColumn(join_key, _text_digest())
        .join(broadcast_if_small(rejected), join_key, "left_anti")
        .drop(join_key)
    )


def _predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    scored = code_lengths(docs, models).withColumn(
        "least", when(col("has_letter"), array_min("bits"))
    )
    best_lang = get(
        lit(list(models.counts)).cast("array<string>"),
        array_position("bits", col("least")) - 1,
    )
    total_odds = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, col("least") - bits)
    )
    return scored.select(
        "digest",
        "has_letter",
        coalesce(best_lang, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(try_divide(lit(1), total_odds), lit(0.0)).alias("score"),
        try_divide("least", "n_bytes").alias("bits_per_byte"),
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _event_byte(event_col: str) -> Column:
    return (col(event_col) % 256).cast("short").alias("byte")


def _compute_code_lengths(
    texts: pa.Array,
    trees: list[ContextTree],
    order: int,
    common_contexts: np.ndarray | None,
    chunk_size: int,
) -> list:
    """Return a text-by-tree code length matrix, plus each text's events outside ``common_contexts`` and their counts.

    Duplicate n-grams within a chunk are scored only once.
    """
    data, offsets = from_binary(texts)
    bits = np.zeros((len(texts), len(trees)))
    rare_events = [np.zeros((3, 0), np.int64)]
    for chunk_start, ngrams in _iter_ngrams(data, offsets, order, chunk_size):
        row_offsets = np.clip(offsets - chunk_start, 0, len(ngrams))
        chunk_rows = np.flatnonzero(np.diff(row_offsets))
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, ranks = np.unique(encoded.dictionary, return_inverse=True)
        for lang_index, tree in enumerate(trees):
            byte_costs = (
                pa.array(tree.code_lengths(distinct)[ranks])
                .take(encoded.indices)
                .to_numpy()
            )
            bits[chunk_rows, lang_index] += np.add.reduceat(
                byte_costs, row_offsets[chunk_rows]
            )
        if common_contexts is not None:
            is_rare = ~_search_sorted(
                common_contexts, _encode_events(distinct, order) >> 8
            )[1]
            positions = np.flatnonzero(is_rare[ranks][encoded.indices.to_numpy()])
            rows = np.searchsorted(row_offsets, positions, "right") - 1
            pairs, counts = np.unique(
                rows * len(distinct) + ranks[encoded.indices.take(positions)],
                return_counts=True,
            )
            rare_events += _iter_rare_events(
                pairs // len(distinct),
                distinct[pairs % len(distinct)],
                counts,
                order,
                common_contexts,
            )

    rows, events, counts = np.concatenate(rare_events, axis=1)
    sort_indices, row_offsets = np.argsort(rows, kind="stable"), lengths_to_offsets(
        np.bincount(rows, minlength=len(texts))
    )
    return [
        bits,
        *(
            pa.ListArray.from_arrays(row_offsets, values[sort_indices])
            for values in (events, np.int32(counts))
        ),
    ]


def _iter_rare_events(
    rows: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
    order: int,
    common_contexts: np.ndarray,
) -> Iterator[np.ndarray]:
    for length in range(order, 0, -1):
        events = _encode_events(ngrams, length)
        yield np.stack([rows, events, counts])[
            :, ~_search_sorted(common_contexts, events >> 8)[1]
        ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, ngrams in _iter_ngrams(
                *from_binary(batch["text"].filter(pc.equal(batch["lang"], language))),
                order,
            ):
                values, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(values)),
                        "gram": values,
                        "n": counts,
                    }
                )


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int, chunk_size: int = BYTES_PER_STEP
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and n-grams of each chunk.

    An n-gram packs a byte and the ``order`` preceding bytes of the same text into one integer.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=1)
    for chunk_start in range(0, len(data), chunk_size):
        ngrams = byte_windows[chunk_start : chunk_start + chunk_size] & (
            256 ** (order + 1) - 1
        )
        for position in range(order):
            pad_indices = (
                offsets[:-1][np.diff(offsets) > position] + position - chunk_start
            )
            pad_mask = int.from_bytes(
                bytes([START_PADDING_BYTE] * (order - position)), "big"
            ) << 8 * (position + 1)
            ngrams[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(ngrams))]
            ] |= pad_mask
        yield chunk_start, ngrams


def _encode_events(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    marker = 256 ** (context_length + 1)
    return ngrams & (marker - 1) | marker


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
