"""Test spelling groups against a brute-force reference that tries every edit. All words are synthetic."""

import random

import pytest

from rollbook.llm.permuterm import (
    MAX_SIDE_BYTES,
    WHOLE,
    group_spellings,
    iter_index_entries,
    extract_words,
)
from tests.comparing import assert_plan_scales, assert_rows
from tests.llm.plain_versions import spelling_groups
from tests.llm.samples import make_df


def make_occurrences(spark, counts: dict):
    counts_df = make_df(spark, list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS position", "n", "'own' AS form"
    )


def test_short_words_are_indexed_by_full_rotations():
    rotations = [
        prefix.replace(b"\xff", b"$")
        for prefix, kind in iter_index_entries("cart")
        if kind == WHOLE
    ]
    assert rotations == [b"cart$", b"art$c", b"rt$ca", b"t$car", b"$cart"]


def test_handles_edit_chains_ties_and_doubled_letters(spark):
    counts = {
        "letter": 48,
        "better": 48,
        "leter": 24,
        "later": 12,
        "laterz": 6,
        "lazerz": 3,
        "bettor": 25,
    }
    counts |= {"lonely": 3, "lettre": 3, "letters": 2, "lter": 9, None: 5}
    assert_rows(
        group_spellings(make_occurrences(spark, counts)),
        [
            ("letter", None, "letter", 48, 2, None),
            ("better", None, "better", 48, 2, None),
            ("bettor", None, "bettor", 25, 1, None),
            ("leter", "letter", "letter", 24, 2, 48),
            ("later", "leter", "letter", 12, 2, 24),
            ("laterz", "later", "letter", 6, 2, 12),
            ("lazerz", "laterz", "letter", 3, 1, 6),
            ("lonely", None, "lonely", 3, 0, None),
            ("lettre", None, "lettre", 3, 0, None),
        ],
    )


def test_dense_vocabulary_matches_reference_across_truncation_threshold(spark):
    rng, alphabet = random.Random(0), "ab$é\x00🙂"
    words = ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(900)]
    for length in (MAX_SIDE_BYTES - 1, 2 * MAX_SIDE_BYTES, 200):
        words.append("".join(rng.choices("ab", k=length)))
        for _ in range(60):
            word = rng.choice(
                words[-1:]
                + [candidate for candidate in words[-5:] if len(candidate) > 9]
            )
            position = rng.randrange(len(word) + 1)
            words.append(
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randint(0, 1) :]
            )
    counts = {word: rng.choice([1, 2, 2, 4, 8, 16, 40]) for word in words}
    result_df = group_spellings(
        make_occurrences(spark, counts), min_length=0, min_count=2
    )
    assert_plan_scales(result_df)
    assert_rows(
        result_df,
        spelling_groups([word for word, n in counts.items() for _ in range(n)], 0, 2),
    )


def test_groups_very_long_words_with_bounded_index_key_size(spark):
    long_word = "ab" * 50_000
    misspelling = long_word[:777] + long_word[778:]
    assert (
        max(len(prefix) for prefix, _ in iter_index_entries(long_word))
        <= 2 * MAX_SIDE_BYTES + 1
    )
    result_df = group_spellings(make_occurrences(spark, {long_word: 6, misspelling: 3}))
    assert_rows(
        result_df,
        [
            (long_word, None, long_word, 6, 1, None),
            (misspelling, long_word, long_word, 3, 1, 6),
        ],
    )


def test_extract_words_handles_edge_case_texts(spark):
    docs_df = make_df(
        spark, [(1, None), (2, ""), (None, "Éa-B×c 1x 漢"), (3, "Hi"), (3, "Hi")]
    ).selectExpr("*", "1 AS word")
    assert_rows(
        extract_words(docs_df),
        [(None, "Éa"), (None, "b×c"), (None, "x"), (3, "hi"), (3, "hi")],
    )


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    assert group_spellings(make_occurrences(spark, {})).count() == 0
    with pytest.raises(ValueError, match="circles"):
        group_spellings(make_occurrences(spark, {}), min_ratio=1)
