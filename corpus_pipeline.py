"""Pipeline that turns raw documents into token ids for a training mixture.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve arbitrary input columns and pass their nulls through. Texts are never truncated. An empty input
produces an empty output at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from rollbook.llm.corpus import read_table
from rollbook.llm.language import filter_identified_documents
from rollbook.llm.mixing import sample_mixture
from rollbook.llm.queries import load_multilingual_tokenizer, fit_quality_mixture
from rollbook.llm.repeats.suffix_tree import deduplicate_passages
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.tasks import corpus_job
from rollbook.session import get_shared_folder


@corpus_job
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages in the ``lang`` column.

    The texts are split into two folds. Each fold is scored by models trained on the other, and is kept if the other
    has no labelled text. Rows without a ``lang`` are excluded from training but still scored. Duplicate rows are
    kept or dropped together.
    """
    return filter_identified_documents(docs)


@corpus_job
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Null texts and texts without words form one cluster. Duplicate rows are kept once, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


@corpus_job
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence, and drop documents that become empty.

    Texts that had no words are kept, null texts become empty strings, and ``n_chars`` is recomputed. Duplicate rows
    are not deduplicated against each other, and null ids sort last.
    """
    return deduplicate_passages(docs, min_words=20).withColumn(
        "n_chars", length("text").cast("long")
    )


@corpus_job
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to its target weight, without replacement.

    Null texts are treated as empty, and duplicate rows are kept or dropped together. If no document is labelled,
    all are kept.
    """
    return sample_mixture(
        docs,
        fit_quality_mixture(docs, read_table(spark, sf_dir, "labels"), max_rate=1.0),
    )


@corpus_job
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, their checksum, and whether they decode back to the original text.

    Emits one row per input row, with its ``doc_id``, ``lang`` and ``source``. A null or empty text has no tokens.
    """
    encoded = load_multilingual_tokenizer(spark).encode_and_decode(docs)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    lossless = (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
        "lossless"
    )
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "ids", "ids_sha256", lossless
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written to ``<output>/<stage>.parquet``, which must not exist yet, and read back for the next
    stage. ``output`` defaults to a new folder inside the session's shared folder.
    """
    output = output or f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output}/{name}.parquet", compression="zstd"
        )
        docs = read_table(spark, output, name)
    return docs
