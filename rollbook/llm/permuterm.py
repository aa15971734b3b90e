"""Group spelling variants under their most frequent form using a permuterm index.

Each word gets a terminator and is rotated (Garfield, "The Permuterm Subject Index", 1976): ``cart`` gives ``cart$``,
``art$c``, ``rt$ca``, ``t$car`` and ``$cart``. Words that differ from it only in the third letter have a rotation made
of ``t$ca`` and at most one more character: ``t$cas`` is a substitution and ``t$ca`` a deletion. Two words share such
a *prefix range* of the sorted rotations if and only if they are within edit distance 1.

A range has at most one word per character of the alphabet, regardless of data skew. A single scan gives each member's
neighbour count and most frequent neighbour, so word pairs are never materialized.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    nth_value,
    regexp_extract_all,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.corpus import lower_ascii, text_or_empty
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_position
from rollbook.session import materialize

# Matches ASCII letters and the upper range of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Sentinel bytes that never occur in valid UTF-8.
TERMINATOR, ABRIDGED = b"\xff", b"\xfe"

# Whenever one side of a rotation exceeds this many bytes, it is replaced by its digest before being extended further.
# Otherwise the rotations of a very long word would need space quadratic in its length.
MAX_SIDE_BYTES = 48

ENTRIES_PER_BATCH = 100_000

# A rotation is indexed under two prefixes: in full (WHOLE) and without its last character (EDITED). DOUBLED replaces
# EDITED when that character repeats the previous one, since deleting either gives the same word.
WHOLE, EDITED, DOUBLED = range(3)
ENTRY_SCHEMA = pa.schema(
    {"prefix": pa.binary(), "kind": pa.int8(), "position": pa.int64()}
)


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match in the full, ASCII-lowercased text. Null text produces no rows."""
    matches = regexp_extract_all(lower_ascii(text_or_empty()), lit(pattern), 0)
    return docs.select("doc_id", explode(matches).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and count ``n`` >= ``min_count``.

    ``n_near`` counts the qualifying words at edit distance 1 (one code point inserted, deleted or substituted). The
    most frequent, with ties broken in code point order, is the word's ``form`` if it is at least ``min_ratio`` times
    as frequent; ``form_n`` is its count. Otherwise both are null. ``root`` is the last word in the chain of forms.

    Every input row counts as an occurrence, including duplicates. Null words and other columns are ignored, there is
    no maximum word length, and empty input produces an empty result.
    """
    if not min_ratio > 1:
        raise ValueError(
            "a form must be more common than its variants, or forms could run in circles"
        )
    counts = occurrences.groupBy(col("word").cast("string").alias("word")).agg(
        count("*").alias("n")
    )
    frequent = counts.where((length("word") >= min_length) & (col("n") >= min_count))
    # Use the position in frequency order as the word id. Lower positions take precedence.
    words = materialize(with_position(frequent, ["-n", "word"]).drop("group_size"))

    form_lookup = words.selectExpr("position AS nearest", "word AS form", "n AS form_n")
    candidates = lookup_join(
        words.join(_find_neighbours(words), "position", "left"),
        form_lookup,
        ["nearest"],
        "left",
    )
    is_variant = col("form_n") >= min_ratio * col("n")
    forms = candidates.withColumns(
        {name: when(is_variant, col(name)) for name in ("form", "form_n")}
    )
    forms = materialize(
        forms.select(
            "word", "form", "n", coalesce("n_near", lit(0)).alias("n_near"), "form_n"
        )
    )

    resolved = forms.join(
        _resolve_roots(forms.select("word", col("form").alias("root")).dropna()),
        "word",
        "left",
    )
    return resolved.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def iter_index_entries(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield a ``(prefix, kind)`` entry for each prefix range that contains a rotation of ``word``."""
    letters = [letter.encode() for letter in word]
    heads = list(
        accumulate(letters, lambda head, letter: _hash_side(head + letter), initial=b"")
    )
    tails = list(
        accumulate(
            reversed(letters),
            lambda tail, letter: _hash_side(letter + tail),
            initial=b"",
        )
    )[::-1]
    for i, (tail, head) in enumerate(zip(tails, heads)):
        yield tail + TERMINATOR + head, WHOLE
        if i:
            yield tail + TERMINATOR + heads[i - 1], (
                DOUBLED if i > 1 and word[i - 1] == word[i - 2] else EDITED
            )


def _hash_side(side: bytes) -> bytes:
    if len(side) <= MAX_SIDE_BYTES:
        return side
    return ABRIDGED + hashlib.blake2b(side, digest_size=16).hexdigest().encode()


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``n_near`` and the most frequent neighbour (``nearest``) for each ``position`` that has a neighbour."""

    def build_index_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_positions = zip(
                batch["word"].to_pylist(), batch["position"].to_pylist()
            )
            entries = (
                (*entry, position)
                for word, position in word_positions
                for entry in iter_index_entries(word)
            )
            while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=ENTRY_SCHEMA)

    index = (
        words.select("word", "position")
        .mapInArrow(build_index_batches, from_arrow_schema(ENTRY_SCHEMA))
        .repartitionByRange("prefix")
    )
    window = Window.partitionBy("prefix").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_whole, n_edited, n_doubled = (
        count_if(col("kind") == kind).over(window) for kind in (WHOLE, EDITED, DOUBLED)
    )
    first, second = (nth_value("position", offset).over(window) for offset in (1, 2))
    n_near = (
        when(col("kind") == WHOLE, n_edited)
        .when(col("kind") == EDITED, n_edited + n_doubled - 1 + n_whole)
        .otherwise(n_edited + n_doubled - 1)
    )
    nearest = when(col("position") == first, second).otherwise(first)
    range_stats = index.select(
        "position", n_near.alias("n_near"), nearest.alias("nearest")
    ).dropna()
    return range_stats.groupBy("position").agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping. Each iteration doubles the distance covered."""
    while True:
        parent_links = links.selectExpr("word AS root", "root AS further")
        joined = materialize(lookup_join(links, parent_links, ["root"], "left"))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.where(col("further").isNotNull()).isEmpty():
            return links
