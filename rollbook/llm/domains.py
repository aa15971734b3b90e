"""A Bernoulli naive Bayes domain classifier for documents, trained and applied using only DataFrame operations.

A document's features are its distinct words, a length bucket and a lexical diversity bucket. The model keeps
features that strongly indicate one domain, and features that rule out the majority domain even if several others
share them (e.g. junk text, some of which is also toxic). A document with none of these features is usually
assigned to the majority domain.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    log2,
    octet_length,
    posexplode,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.corpus import text_or_empty, split_words
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

MAX_DOMAINS = 64

# Weight tables up to this size are broadcast. Larger ones are shuffle-joined to the document features.
MAX_BROADCAST_BYTES = 48 * 2**20
ROW_BYTES = 64

# Number of pseudo-examples added to each domain, following the feature distribution pooled across all domains.
SMOOTHING = 2.0

# A feature rules out domains if their share of the documents containing it is at most this fraction of their prior.
# It indicates a domain if it rules out all others. Common words do neither and are dropped: they are highly
# correlated, and the thousands of them in a long document would outweigh its discriminative features.
MAX_IMPURITY = 0.1

# Minimum margin of the G statistic over its expected value. With so many features tested, less may well be noise.
MIN_EVIDENCE = 12.0

# Lower bound on the probability that a document in a domain has none of the selected features. Features are
# correlated, so the product of their absence probabilities is a severe underestimate.
MIN_UNMARKED = 0.02

# Fallback domain for a corpus with no labelled documents.
UNLABELLED_DOMAIN = "unlabelled"


class DomainModel(NamedTuple):
    """Per-domain ``biases`` (the score with no features) and ``weights`` (the ``log_odds`` each feature adds)."""

    domains: list[str]
    biases: list[float]
    weights: DataFrame


def train_domain_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DomainModel:
    """Train the classifier on a sample of at most ``max_labelled`` documents listed in ``labels`` (doc_id, domain).

    Labels with a null field or no matching document are ignored. A document with two domains is an example of each.
    There is no limit on the number of informative features kept.
    """
    valid_labels = (
        labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    sample = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        xxhash64("doc_id"), "domain"
    )
    sample = materialize(sample.limit(max_labelled))
    examples = _explode_features(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id"), "domain"
    )
    counts = materialize(
        examples.groupBy("domain", "feature").agg(
            count("*").alias("n"), _count_input_rows()
        )
    )

    sizes = (
        counts.groupBy("domain")
        .agg(F.sum("n_rows"))
        .orderBy("domain")
        .take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    domains, n_examples = map(list, zip(*sizes or [(UNLABELLED_DOMAIN, 1)]))
    feature_probs = materialize(
        _select_informative_features(counts, domains, n_examples)
    )

    log_absence_exprs = (F.sum(log1p(-col("chances")[i])) for i in range(len(domains)))
    n_bytes, *log_absence_probs = feature_probs.agg(
        F.sum(octet_length("feature") + 8 * len(domains) + ROW_BYTES),
        *log_absence_exprs,
    ).first()
    absence_probs = [
        max(math.exp(log_prob or 0.0), MIN_UNMARKED) for log_prob in log_absence_probs
    ]
    biases = [
        math.log(prob * size / sum(n_examples))
        for size, prob in zip(n_examples, absence_probs)
    ]
    log_odds = transform("chances", lambda prob: log(prob / (1 - prob))).alias(
        "log_odds"
    )
    weights = feature_probs.select("feature", log_odds)
    return DomainModel(
        domains,
        biases,
        weights.hint("broadcast" if (n_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"),
    )


def _select_informative_features(
    counts: DataFrame, domains: list[str], n_examples: list[int]
) -> DataFrame:
    """Return the informative features with their smoothed per-domain occurrence probabilities (``chances``)."""
    domain_counts = array(
        [
            F.sum(when(col("domain") == domain, col("n")).otherwise(0))
            for domain in domains
        ]
    )
    feature_counts = counts.groupBy("feature").agg(
        domain_counts.alias("seen"), F.sum("n").alias("n")
    )
    pooled_prob = col("n") / (sum(n_examples) + 1)
    probs = zip_with(
        "seen",
        lit(n_examples),
        lambda n, size: (n + SMOOTHING * pooled_prob) / (size + SMOOTHING),
    )

    majority_count = col("seen")[n_examples.index(max(n_examples))]
    rules_out_majority = majority_count / col("n") <= MAX_IMPURITY * max(
        n_examples
    ) / sum(n_examples)
    g_statistic = lit(0.0)
    is_discriminative = rules_out_majority
    for i, size in enumerate(n_examples):
        n_docs = col("seen")[i]
        prob = col("chances")[i]
        g_statistic += 2 * (
            n_docs * log(prob / pooled_prob)
            + (size - n_docs) * log((1 - prob) / (1 - pooled_prob))
        )
        is_discriminative |= 1 - n_docs / col("n") <= MAX_IMPURITY * (
            1 - size / sum(n_examples)
        )
    informative = feature_counts.withColumn("chances", probs).filter(
        is_discriminative & (g_statistic > MIN_EVIDENCE + len(domains))
    )
    return informative.select("feature", "chances")


def predict_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each document's ``posteriors``, in ``model.domains`` order, and its word count as ``n_tokens``.

    The result has one row per (``doc_id``, ``text_hash``); ``n_rows`` is the number of input rows with that key.
    Null text is treated as empty and classified by its length alone.
    """
    domain_indices = range(len(model.domains))
    features = _explode_features(docs, "doc_id", text_hash().alias("text_hash"))
    weighted = lookup_join(features, model.weights, ["feature"], "left").filter(
        "place = 0 OR log_odds IS NOT NULL"
    )
    scores = [
        coalesce(F.sum(col("log_odds")[i]), lit(0.0)) + model.biases[i]
        for i in domain_indices
    ]
    scored = weighted.groupBy("doc_id", "text_hash", "n_tokens").agg(
        _count_input_rows(), array(scores).alias("scores")
    )

    odds = scored.withColumn(
        "odds", transform("scores", lambda score: exp(score - array_max("scores")))
    )
    total = sum(col("odds")[i] for i in domain_indices)
    return odds.withColumn("posteriors", transform("odds", lambda x: x / total)).drop(
        "scores", "odds"
    )


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes documents even when ids are duplicated or null."""
    return xxhash64(text_or_empty())


def _count_input_rows() -> Column:
    return count_if(col("place") == 0).alias("n_rows")


def _explode_features(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """Return one row per document and ``feature``, indexed by ``place``. Non-word features start with a space."""
    tokenized = docs.select(*kept, split_words(text_or_empty()).alias("words"))
    with_counts = tokenized.withColumns(
        {"n_tokens": F.size("words").cast("long"), "words": array_distinct("words")}
    )
    length_bucket = concat(lit(" length "), floor(log2(col("n_tokens") + 1)))
    diversity_bucket = concat(
        lit(" variety "), floor(5 * F.size("words") / (col("n_tokens") + 1))
    )
    features = posexplode(
        concat(array(length_bucket, diversity_bucket), "words")
    ).alias("place", "feature")
    return with_counts.select("*", features).drop("words")
