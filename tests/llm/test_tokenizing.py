"""Test the prefix BPE encoder against tiktoken."""

import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.pieces import SPLIT_PATTERN, pretokenize
from rollbook.llm.prefix_bpe import PrefixEncoder
from rollbook.llm.tokenizing import Tokenizer, read_ranks
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_rows,
    write_tables,
)

FRAGMENTS = [
    *"aaeinst '\n\t1.-é漢🙂 \x1c\x85",
    "  ",
    "'ll",
    "'re",
    "ing",
    " the",
    "<|endoftext|>",
]
# A letter and a digit that are unassigned in Unicode 16.0.
FRAGMENTS += ["\ua7ce", "\U00011de0"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_token_ids_match_tiktoken(encoder, library, text):
    assert list(memoryview(encoder.encode(text)).cast("i")) == library(text)


@pytest.mark.parametrize(
    "kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"[^\s\p{L}\p{N}]", "!")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, member):
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x110000)]
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(
        reference_encoding.decode(
            reference_encoding.encode_ordinary("".join(characters))
        )
    )
    assert {
        character
        for character in characters
        if len(pretokenize(member + character)) == 1
    } == expected


def test_prefix_table_encodes_every_prefix(encoder, library):
    word = "internationalizationsaaaaaaaaaaaaaaaaathethethe"
    table = encoder.table(word)
    assert all(
        encoder.read_ids(table[:length]) == library(word[:length])
        for length in range(len(word) + 1)
    )
    assert encoder.extend(table[:13], word.encode()) == table


@settings(deadline=None, max_examples=1000)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_table_rebuild(encoder, prefix, old, suffix, new):
    text = prefix + old + suffix
    table = encoder.edit(text, encoder.table(text), len(prefix), len(prefix + old), new)
    assert table == encoder.table(prefix + new + suffix)


def test_round_trips_sample_and_edge_case_texts(spark, library, medium, tmp_path):
    texts = [text for (text,) in read_rows(medium, "documents", "text")]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 30_000).replace(" ", ""), " " * 5000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]

    def build_expected_row(doc_id, text):
        ids = library(text or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    input_dir = write_tables(
        tmp_path, documents=make_df(spark, rows).selectExpr("*", "'clash' AS ids")
    )
    assert_rows(
        queries.token_round_trip(spark, input_dir),
        [build_expected_row(*row) for row in rows],
    )


def test_appends_and_edits_update_stored_encodings(spark, ranks, library):
    rows = [
        ("the nation", None, None, "al park"),
        ("a big ox", 2, 5, "tiny"),
        ("b cd", -3, 2, None),
        (None, 9, 1, "x"),
    ]
    tokenizer = Tokenizer(spark, ranks)
    input_df = make_df(
        spark, rows, "text string, edit_start int, edit_end int, replacement string"
    )
    edited_df = tokenizer.apply_edits(tokenizer.encode_for_editing(input_df)).select(
        "text", "ids"
    )
    assert_rows(
        edited_df,
        [
            (text, library(text))
            for text in ("the national park", "a tiny ox", "cd", "x")
        ],
    )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, ranks):
    tokenizer = Tokenizer(spark, ranks)
    rows = [([ranks[b"a"]],), (None,), ([],), ([5, -1],), ([10**6],), ([None],)]
    decoded_df = tokenizer.decode(make_df(spark, rows, "ids array<int>"))
    assert_rows(
        decoded_df,
        [(*row, text) for row, text in zip(rows, [b"a", b"", b"", None, None, None])],
    )
    assert tokenizer.encode(make_df(spark, [])).collect() == []


def test_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        PrefixEncoder({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
