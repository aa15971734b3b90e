"""Encode and decode text with a byte-level BPE vocabulary, and update token ids incrementally after edits."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit, struct

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.corpus import text_or_empty
from rollbook.llm.prefix_bpe import PrefixEncoder
from rollbook.llm.tasks import with_computed_columns

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ENCODED_SCHEMA = pa.schema({"ids": TOKEN_IDS_TYPE, "ids_sha256": pa.string()})
DECODED_SCHEMA = pa.schema({"decoded": pa.binary()})
EDITABLE_SCHEMA = pa.schema(
    {"text": pa.string(), "ids": TOKEN_IDS_TYPE, "last_tokens": TOKEN_IDS_TYPE}
)

# Several times the size of the largest public vocabularies, but still only tens of megabytes to broadcast.
MAX_VOCABULARY = 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken vocabulary file, with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class Tokenizer:
    """BPE tokenizer backed by a broadcast vocabulary. Special-token strings are encoded as ordinary text.

    Every method returns one row per input row and preserves other columns. Null texts and null id arrays are
    treated as empty.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if not all(0 <= rank < MAX_VOCABULARY for rank in ranks.values()):
            raise ValueError(f"ranks must be between 0 and {MAX_VOCABULARY - 1}")
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the token ``ids`` of each full ``text``, and ``ids_sha256``, their checksum as little-endian uint32s.

        Null text is treated as empty. Like the other methods, this returns one row per input row (none for empty
        input) and overwrites existing columns that share a name with an output column.
        """
        ranks = self.ranks
        return with_computed_columns(
            docs,
            text_or_empty(),
            lambda batches: _encode(batches, ranks.value),
            ENCODED_SCHEMA,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, which is null if any id is null or out of vocabulary."""
        ranks = self.ranks

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
            tokens = _tokens_by_id(ranks.value)
            return ([_decode(ids, tokens)] for ids in batches)

        ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
        return with_computed_columns(encoded, ids, decode_batches, DECODED_SCHEMA)

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF. Chaining ``encode`` and ``decode`` would use two Python workers per task."""
        ranks = self.ranks

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
            tokens = _tokens_by_id(ranks.value)
            return (
                [ids, digests, _decode(ids, tokens)]
                for ids, digests in _encode(batches, ranks.value)
            )

        return with_computed_columns(
            docs,
            text_or_empty(),
            round_trip_batches,
            pa.schema([*ENCODED_SCHEMA, *DECODED_SCHEMA]),
        )

    def encode_for_editing(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``last_tokens``, the per-byte table that ``apply_edits`` uses to re-encode incrementally."""
        ranks = self.ranks

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
            encoder = PrefixEncoder(ranks.value)
            for texts in batches:
                tables = list(map(encoder.table, texts.to_pylist()))
                yield [texts, list(map(encoder.read_ids, tables)), tables]

        return with_computed_columns(
            docs, text_or_empty(), encode_batches, EDITABLE_SCHEMA
        )

    def apply_edits(self, docs: DataFrame) -> DataFrame:
        """Replace the text from ``edit_start`` to ``edit_end`` with ``replacement``, updating ``ids`` and ``last_tokens``.

        Offsets are 0-based code point positions, clamped to the text. A null start appends, a null end inserts and a
        null replacement deletes. The result is identical to encoding the edited ``text`` from scratch.
        """
        ranks = self.ranks

        def edit_batches(batches: Iterator[pa.StructArray]) -> Iterator[list]:
            encoder = PrefixEncoder(ranks.value)
            for batch in batches:
                edits = list(zip(*(column.to_pylist() for column in batch.flatten())))
                texts = [
                    text[:start] + replacement + text[end:]
                    for text, _, start, end, replacement in edits
                ]
                tables = [encoder.edit(*edit) for edit in edits]
                yield [texts, list(map(encoder.read_ids, tables)), tables]

        length = F.length(text_or_empty())
        start = greatest(least("edit_start", length), lit(0))
        end = least(greatest("edit_end", start), length)
        edit = struct(
            text_or_empty(), "last_tokens", start, end, text_or_empty("replacement")
        )
        return with_computed_columns(docs, edit, edit_batches, EDITABLE_SCHEMA)


def _encode(batches: Iterator[pa.Array], ranks: dict[bytes, int]) -> Iterator[list]:
    encoder = PrefixEncoder(ranks)
    for texts in batches:
        ids = [np.frombuffer(encoder.encode(text.as_py()), np.int32) for text in texts]
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), np.concatenate(ids)
        )
        yield [
            id_lists,
            [hashlib.sha256(token_ids.astype("<u4")).hexdigest() for token_ids in ids],
        ]


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array, with nulls for unused ids and a trailing null for out-of-range ids."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    unknown_id = len(tokens) - 1
    ids = np.minimum(
        id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(id_lists.value_lengths()), tokens.take(ids)
        ),
        b"",
    )
