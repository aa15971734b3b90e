"""Small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null, blank, no letters, unusual whitespace and highly repetitive text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34 = 46",
    "one",
    "Ünï cödé 漢字 🙂 \x00 \x1c   İ " * 6,
    "a" * 300,
    "a" * 299 + "\x00" * 80,
    "ha " * 120,
    "\x0bha\x0c" * 70,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_overlapping_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Build a corpus with exact duplicates, near-duplicates and quoted excerpts of varying length.

    A third of the documents share a boilerplate line, and ids are shuffled.
    """
    rng = random.Random(seed)
    texts = [generate_text(rng.random(), rng.randint(5, 150)) for _ in range(40)]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(30, 250)]
        text_with_excerpt = f"{generate_text(rng.random(), 9)}\n{excerpt} {excerpt}"
        texts.append(
            rng.choice(
                [source, apply_random_edits(source, rng.random(), 2), text_with_excerpt]
            )
        )
    boilerplate = "all rights to this invented text are reserved by nobody at all"
    texts += [
        f"{generate_text(i % 7, 8, 'x y')} {boilerplate} {generate_text(i % 5, 12, 'x y')}"
        for i in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_df(spark: SparkSession, rows: list, schema: str = DOCS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def write_tables(folder, **tables: DataFrame | pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(
            table.toArrow() if isinstance(table, DataFrame) else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
