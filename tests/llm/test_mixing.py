"""Tests for domain classifier accuracy on held-out documents and for fitting sampling rates to targets."""

import re

import numpy as np
import pytest

from rollbook.llm import domains, queries
from rollbook.llm.domains import predict_domains, train_domain_model
from rollbook.llm.mixing import (
    ConvergenceError,
    sample_mixture,
    fit_rates,
    with_copy_counts,
)
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.samples import make_df, generate_text, read_rows, write_tables

MEMBERSHIPS_SCHEMA = (
    "doc_id long, text_hash long, n_tokens long, n_rows long, posteriors array<double>"
)
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def soft(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 200, 3000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 3000)
    return make_df(
        spark,
        [(n, n, int(token_counts[n]), 1, posteriors[n].tolist()) for n in range(3000)],
        MEMBERSHIPS_SCHEMA,
    )


def totals(rates_df, column: str) -> np.ndarray:
    rates_pdf = rates_df.toPandas()
    return (rates_pdf[column] * rates_pdf.n_tokens).to_numpy() @ np.stack(
        rates_pdf.posteriors
    )


def test_expected_and_sampled_token_totals_match_targets(soft):
    mixture = fit_rates(
        soft,
        "abc",
        {"a": 1, "b": 2, "c": 5, "absent": 9},
        total_tokens=80_000,
        tolerance=1e-6,
    )
    assert mixture.wanted == {"a": 10_000, "b": 20_000, "c": 50_000}
    assert np.allclose(
        totals(mixture.rates, "rate"), [10_000, 20_000, 50_000], rtol=1e-3
    )
    assert np.allclose(
        totals(with_copy_counts(mixture.rates), "n_copies"),
        [10_000, 20_000, 50_000],
        rtol=0.05,
    )
    min_rate, max_rate = mixture.rates.selectExpr("min(rate)", "max(rate)").first()
    assert 0 <= min_rate < 1e-4 and max_rate <= 4


def test_infeasible_targets_return_least_squares_optimum(spark):
    rows = [(1, 1, 100, 1, [1.0, 0.0]), (2, 2, 50, 2, [0.5, 0.5])]
    mixture = fit_rates(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA),
        "ab",
        {"b": 1},
        total_tokens=100,
        tolerance=1e-7,
    )
    # With the first rate at 0, (50 r)^2 / 150 + (50 r - 100)^2 / 50 is minimized at r = 1.5.
    assert_rows(
        mixture.rates.select("doc_id", "rate"), [(1, 0.0), (2, 1.5)], tolerance=1e-3
    )


def test_optimum_matches_reference_coordinate_descent(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 200, 60)
    posteriors = rng.dirichlet([0.5, 0.3, 0.1], 60)
    domain_tokens = token_counts[:, None] * posteriors
    targets = np.array([500, 1500, 3000])
    rates = np.zeros(60)
    normalized = domain_tokens / domain_tokens.sum(axis=0)
    for n in list(range(60)) * 500:
        rates[n] = np.clip(
            rates[n]
            - normalized[n]
            @ (rates @ domain_tokens - targets)
            / (normalized[n] @ domain_tokens[n]),
            0,
            2,
        )

    memberships_df = make_df(
        spark,
        [(n, n, int(token_counts[n]), 1, posteriors[n].tolist()) for n in range(60)],
        MEMBERSHIPS_SCHEMA,
    )
    mixture = fit_rates(
        memberships_df,
        "abc",
        dict(zip("abc", targets.tolist())),
        total_tokens=5000,
        max_rate=2,
        tolerance=1e-5,
    )
    assert not np.allclose(rates @ domain_tokens, targets, rtol=0.1)
    assert np.allclose(totals(mixture.rates, "rate"), rates @ domain_tokens, rtol=5e-3)


def test_fit_rates_raises_when_not_converged(soft):
    with pytest.raises(ConvergenceError):
        fit_rates(soft, "abc", {"a": 1, "b": 2, "c": 5}, max_steps=2)


@pytest.mark.parametrize("max_broadcast", [0, 2**30])
def test_posteriors_match_naive_bayes_with_small_domain_and_many_features(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(domains, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [400, 400, 30])
    vocabularies = np.split(np.arange(5600), [2500, 5000])
    has_word = np.zeros((len(labels), 5600), bool)
    for row, domain in zip(has_word, labels):
        row[rng.choice(vocabularies[domain], 300, replace=False)] = True
    docs_df = make_df(
        spark,
        [
            (n, " ".join(f"w{word}" for word in np.flatnonzero(row)))
            for n, row in enumerate(has_word)
        ],
    )
    model = train_domain_model(
        docs_df,
        make_df(
            spark,
            [(n, "abc"[domain]) for n, domain in enumerate(labels)],
            LABELS_SCHEMA,
        ),
    )
    assert model.weights.count() == 5600

    test_docs = [[7], [2600], [5100], [7, 5100], [7, 2600, 5599]]
    input_df = docs_df.union(
        make_df(
            spark,
            [
                (-1 - n, " ".join(f"w{w}" for w in words))
                for n, words in enumerate(test_docs)
            ],
        )
    )
    predictions_df = predict_domains(input_df, model)
    assert ("BroadcastExchange" in get_executed_plan(predictions_df)) == bool(
        max_broadcast
    )
    posteriors = {row.doc_id: row.posteriors for row in predictions_df.collect()}
    assert [np.argmax(posteriors[n]) for n in range(len(labels))] == list(labels)

    doc_counts = np.bincount(labels)
    pseudocounts = domains.SMOOTHING * has_word.sum(axis=0) / (len(labels) + 1)
    likelihoods = np.array(
        [
            (has_word[labels == d].sum(axis=0) + pseudocounts)
            / (doc_counts[d] + domains.SMOOTHING)
            for d in range(3)
        ]
    )
    priors = doc_counts * np.maximum(
        (1 - likelihoods).prod(axis=1), domains.MIN_UNMARKED
    )
    for n, words in enumerate(test_docs):
        odds = priors * (likelihoods / (1 - likelihoods))[:, words].prod(axis=1)
        assert np.allclose(posteriors[-1 - n], odds / odds.sum())


def test_sampling_preserves_edge_case_rows_and_avoids_python_udfs(spark, tmp_path):
    rows = [
        (n, generate_text(n, 100, "ka lo mi" if n < 30 else "zu ber ax"))
        for n in range(40)
    ]
    rows += [rows[39], (None, rows[38][1]), (41, None), (42, "")]
    input_dir = write_tables(
        tmp_path,
        docs=make_df(spark, rows).selectExpr(
            "*", "'own' AS rate", "'own' AS text_hash"
        ),
    )
    docs_df = spark.read.parquet(f"{input_dir}/docs.parquet")
    labels_df = make_df(
        spark,
        [(n, "ab"[n >= 30]) for n in range(0, 40, 2)] + [(1, None), (99, "c")],
        LABELS_SCHEMA,
    )

    model = train_domain_model(docs_df, labels_df)
    memberships_df = predict_domains(docs_df, model)
    mixture = fit_rates(memberships_df, model.domains, {"a": 5, "b": 4})
    assert mixture.wanted == pytest.approx({"a": 3000, "b": 2400})

    sampled_df = sample_mixture(docs_df, mixture)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(memberships_df) + get_executed_plan(sampled_df),
    )
    assert_rows(
        sampled_df.where("text != ''"),
        [(*row, "own", "own") for row in rows[:30] + 2 * rows[30:42]],
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 50_000))]])
def test_samples_each_document_once_without_labels(spark, rows):
    docs_df = make_df(spark, rows)
    model = train_domain_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert_rows(
        sample_mixture(
            docs_df, fit_rates(predict_domains(docs_df, model), model.domains, {"a": 1})
        ),
        rows,
    )


def test_per_domain_recall_when_junk_and_toxic_overlap(spark):
    # The junk text and insults are synthetic.
    junk, insults = "| THE!! the&&&", "dolt oaf"
    cases = (
        [("clean", "")] * 14
        + [("junk", junk)] * 4
        + [("toxic", insults)] * 2
        + [("toxic", f"{junk} {insults}")]
    )
    labels, suffixes = zip(*cases * 20)
    docs_df = make_df(
        spark,
        [(n, f"{generate_text(n, 40)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    model = train_domain_model(
        docs_df,
        make_df(spark, list(enumerate(labels)), LABELS_SCHEMA).where("doc_id % 4 != 0"),
    )
    held_out = predict_domains(docs_df.where("doc_id % 4 = 0"), model).collect()
    for index, domain in enumerate(model.domains):
        assert (
            np.mean(
                [
                    np.argmax(row.posteriors) == index
                    for row in held_out
                    if labels[row.doc_id] == domain
                ]
            )
            >= 0.95
        )


def test_held_out_accuracy_and_domain_weights_on_sample_documents(
    spark, data_dir, tmp_path
):
    source_dir = str(data_dir / "sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{source_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    input_dir = write_tables(
        tmp_path, documents=docs_df, labels=labels_df.where("doc_id % 4 != 0")
    )
    rates_pdf = queries.mixing_rates(spark, input_dir).toPandas().set_index("doc_id")
    posteriors = rates_pdf[[f"p_{domain}" for domain in queries.DOMAIN_WEIGHTS]]

    predictions = posteriors.idxmax(axis=1)
    held_out = [
        row
        for row in read_rows(source_dir, "labels", "doc_id", "quality", "toxic")
        if row[0] % 4 == 0
    ]
    labels = {
        n: "p_toxic" if toxic else "p_clean" if quality else "p_low_quality"
        for n, quality, toxic in held_out
    }
    assert (
        np.mean([predictions[doc_id] == domain for doc_id, domain in labels.items()])
        >= 0.9
    )
    for domain, min_recall in {
        "p_clean": 0.95,
        "p_low_quality": 0.95,
        "p_toxic": 0.85,
    }.items():
        assert (
            np.mean(
                [
                    predictions[doc_id] == domain
                    for doc_id in labels
                    if labels[doc_id] == domain
                ]
            )
            >= min_recall
        )

    expected_tokens = (rates_pdf.rate * rates_pdf.n_tokens) @ posteriors
    assert np.allclose(
        expected_tokens / expected_tokens.sum(),
        list(queries.DOMAIN_WEIGHTS.values()),
        atol=0.002,
    )
