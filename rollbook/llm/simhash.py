"""Detect near-duplicate documents using Charikar's SimHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count
from xxhash import xxh64_intdigest

from rollbook.llm.arrays import as_bytes
from rollbook.llm.bk_trees import SHARD_SIZE, find_hamming_links
from rollbook.llm.corpus import MAX_BROADCAST_VERDICTS, text_or_empty
from rollbook.llm.tasks import with_computed_columns
from rollbook.operators.components import connected_components
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.session import materialize

SEED = 42
SHINGLES_PER_STEP = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each full text.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint 0. Returns one row per input
    row (none for empty input) and overwrites any existing ``fingerprint`` column.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [[fingerprint(text, shingle_words) for text in as_bytes(texts)]]

    return with_computed_columns(
        docs,
        text_or_empty().cast("binary"),
        compute_fingerprints,
        pa.schema({"fingerprint": pa.int64()}),
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    *,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_bits``. Each connected component is
    identified by its smallest ``doc_id``. Fingerprints are deduplicated before the search, but duplicate rows are
    preserved in the output. Rows with a null id are linked as usual, and a component containing only such rows has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select(doc_id, "fingerprint")
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_hamming_links(
        unique_fingerprints.select("fingerprint"), max_bits, shard_size
    )

    roots = connected_components(edges, scope=[]).withColumnRenamed(
        "node", "fingerprint"
    )
    members = unique_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id (including null) are kept or dropped together, and are deduplicated by text.
    Texts are shuffled only if there are too many dropped ids to broadcast.
    """
    components = near_duplicate_classes(docs, shingle_words, max_bits)
    keep_flags = components.groupBy("doc_id").agg(
        bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
        count("*").alias("n_rows"),
    )
    affected_ids = materialize(keep_flags.filter("NOT stays OR n_rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup_ids = broadcast_if_small(
            ids.select("doc_id"), MAX_BROADCAST_VERDICTS
        ).alias("listed")
        return docs.alias("docs").join(
            lookup_ids, col("docs.doc_id").eqNullSafe(col("listed.doc_id")), how
        )

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
