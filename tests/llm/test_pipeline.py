"""End-to-end pipeline tests on a synthetic corpus, and per-stage tests on edge-case rows."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.samples import (
    apply_random_edits,
    make_df,
    generate_text,
    read_rows,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, removed int"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Names that collide with the operators' internal columns and aliases (one differs in case), plus one that needs quoting.
CONFLICTING_COLUMNS = """lang_pred Score bits_per_byte fingerprint component_id stays n_rows block content n_words removed n_tokens
    words feature place domain text_hash posteriors rate n_copies ids decoded docs drawn listed carried_2 column_0 a.b
""".split()

# Synthetic rows covering a null in each column, empty and very long text, a duplicate row and duplicate text with a different ID.
EDGE_CASE_ROWS = {
    "null text": (1, None, "aa", "web", None),
    "empty": (2, "", "aa", "web", 0),
    "long": (3, generate_text(3, 60_000), "aa", "web", None),
    "no lang or source": (4, generate_text(4, 50), None, None, None),
    "no id": (None, generate_text(5, 50), "aa", "web", None),
    "repeated": (6, generate_text(6, 50), "aa", "web", None),
    "repeated again": (6, generate_text(6, 50), "aa", "web", None),
    "copy": (7, generate_text(4, 50), "aa", "web", None),
}


def write_corpus(spark, directory, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (n, text, None if n == 5 else "aa", None, text and len(text), "own", 1)
        for n, text in texts
    ]
    return write_tables(
        directory,
        documents=make_df(spark, rows, DOCUMENTS_SCHEMA),
        labels=make_df(spark, labels, LABELS_SCHEMA),
    )


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 2000 if n == 0 else 200) + "\n" for n in range(40)}
    # Synthetic junk documents, and a synthetic passage duplicated across two documents.
    junk = {
        n: generate_text(n, 200, "BUY!! NOW!! $$$ ### WIN!!") for n in range(100, 140)
    }
    passage = " ".join(clean[3].split()[50:110])
    injected = {
        200: None,
        201: "1 2 3",
        202: clean[1],
        203: apply_random_edits(clean[0], 1, 1),
        204: f"kalo {passage} mine",
    }
    texts = [*clean.items(), *junk.items(), *injected.items(), (2, clean[2])]
    input_dir = write_corpus(
        spark, tmp_path, texts, [(n, int(n in clean), 0) for n in [*clean, *junk][::2]]
    )

    result = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    filtered, doc_deduped, passage_deduped, mixed = (
        sorted(read_rows(tmp_path / "out", name, "doc_id", "text"))
        for name in stage_names
    )
    assert filtered == sorted(row for row in texts if row[0] not in (200, 201))
    assert doc_deduped == [*clean.items(), *junk.items(), (204, injected[204])]
    assert passage_deduped == [*clean.items(), *junk.items(), (204, "kalo mine")]
    assert mixed[:40] == list(clean.items()) and len(mixed) < 48
    assert sorted(row.doc_id for row in result) == [n for n, _ in mixed] and all(
        row.lossless for row in result
    )

    for name in stage_names:
        output_df = spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        assert output_df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert output_df.filter("n_chars != length(text) OR score != 'own'").isEmpty()


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [])).count()
        == 0
    )


def make_edge_case_documents(spark, rows):
    columns = ["doc_id long, text string, lang string, source string, n_chars long"]
    return make_df(
        spark,
        with_conflicting_columns(rows),
        ", ".join(columns + [f"`{name}` string" for name in CONFLICTING_COLUMNS]),
    )


def with_conflicting_columns(rows) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


@pytest.fixture
def unlabelled(spark, tmp_path) -> str:
    return write_tables(
        tmp_path, labels=make_df(spark, [(None, 1, 0), (4, None, None)], LABELS_SCHEMA)
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.keep_known_languages, {"null text", "empty"}),
        (corpus_pipeline.keep_one_of_each_group, {"empty", "repeated again", "copy"}),
        (corpus_pipeline.mix_to_weights, set()),
    ],
)
def test_filter_stages_do_not_modify_retained_edge_case_rows(
    spark, unlabelled, stage, dropped
):
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS.values())
    result_df = stage(spark, docs_df, unlabelled)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df,
        with_conflicting_columns(
            row for name, row in EDGE_CASE_ROWS.items() if name not in dropped
        ),
    )


def test_passage_deduplication_handles_edge_case_rows(spark, unlabelled):
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS.values())
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, unlabelled)
    expected = [
        (n, text or "", lang, source, len(text or ""))
        for n, text, lang, source, _ in EDGE_CASE_ROWS.values()
        if n != 7
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df, with_conflicting_columns(expected))


def test_tokenize_handles_edge_case_rows(spark, unlabelled):
    tokens_df = corpus_pipeline.tokenize(
        spark, make_edge_case_documents(spark, EDGE_CASE_ROWS.values()), unlabelled
    )
    expected = [
        (n, lang, source, bool(text), True)
        for n, text, lang, source, _ in EDGE_CASE_ROWS.values()
    ]
    assert_rows(
        tokens_df.selectExpr("doc_id", "lang", "source", "n_tokens > 0", "lossless"),
        expected,
    )
