"""Jobs that run each operator on the tables in a folder, using production settings.

Full-text results are reported as sizes and SHA-256 digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from rollbook.llm.corpus import read_table
from rollbook.llm.cover_trees import exact_top_k
from rollbook.llm.domains import predict_domains, train_domain_model
from rollbook.llm.language import identify_languages, train_language_models
from rollbook.llm.mixing import Mixture, fit_rates, with_copy_counts
from rollbook.llm.multiprobe import approximate_top_k
from rollbook.llm.repeats.suffix_array import remove_repeated_bytes
from rollbook.llm.repeats.suffix_tree import remove_repeated_words
from rollbook.llm.simhash import near_duplicate_classes
from rollbook.llm.tasks import corpus_job
from rollbook.llm.tokenizing import Tokenizer, read_ranks
from rollbook.llm.url_filters import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_declared_links,
    filter_urls,
)
from rollbook.llm.wrappers import extract_main_text

URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
DOMAIN_WEIGHTS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB reference queries for two of the jobs, written for clarity rather than scale.
TOP_INTEGER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[])::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

URL_RULINGS_SQL = """
WITH rules(action, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""


@corpus_job
def top_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 matches for every 50th embedding, quantized at scale 256 and excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256)


@corpus_job
def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products found by LSH for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


@corpus_job
def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(
        read_table(spark, folder, "documents"), shingle_words=4, max_bits=4
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


@corpus_job
def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document deduplication stats for 50-byte substrings that occur in an earlier document."""
    cleaned = remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_bytes=50
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_removed_length(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


@corpus_job
def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document deduplication stats for repeated 20-word spans. Whitespace is normalized before hashing."""
    cleaned = remove_repeated_words(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_words=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_removed_length(),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def fit_quality_mixture(docs: DataFrame, labels: DataFrame, max_rate: float) -> Mixture:
    """Train a clean/low-quality/toxic classifier on ``labels`` and fit sampling rates to match ``DOMAIN_WEIGHTS``."""
    quality = col("quality")
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when(quality == 1, "clean")
    )
    model = train_domain_model(docs, labels.select("doc_id", domain.alias("domain")))
    return fit_rates(
        predict_domains(docs, model), model.domains, DOMAIN_WEIGHTS, max_rate=max_rate
    )


@corpus_job
def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate (capped at four epochs) and number of sampled copies."""
    mixture = fit_quality_mixture(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        max_rate=4.0,
    )
    posterior_by_domain = {
        domain: col("posteriors")[index] for index, domain in enumerate(mixture.wanted)
    }
    posteriors = [
        posterior_by_domain.get(domain, lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    return with_copy_counts(mixture.rates).select(
        "doc_id", "n_tokens", *posteriors, "rate", "n_copies"
    )


@corpus_job
def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page, taking declared redirects and canonical links into account."""
    pages = read_table(spark, folder, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
        extract_declared_links(pages),
    )
    return verdicts.drop("url")


@corpus_job
def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        spark,
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )


@corpus_job
def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    decoded = load_multilingual_tokenizer(spark, tokenizer_dir).encode_and_decode(
        read_table(spark, folder, "documents")
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", n_tokens, "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


@corpus_job
def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained without the 25% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def _total_removed_length() -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        "removed", zero, lambda total, span: total + span["end"] - span["start"]
    ).alias("n_removed")
