from __future__ import annotations

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.plainly import generate_text
from tillworks.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tillworks.llm.pieces import split_texts
from tillworks.llm.queries import read_vocabulary

BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))
ALL_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "same", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            " \t\n\r\x0b\x1c\x85\xa0 'sdtlrevmaeiouAZ019.,!-éßñ中文ж😀́\0", max_size=80
        ),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [expected(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    ranks = {token: rank for rank, token in enumerate(BYTE_TOKENS)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (pieces,) = split_texts(pa.array([ALL_CHARACTERS]), kind)
    assert not set(pieces) ^ set(
        encoding.decode(encoding.encode_ordinary(ALL_CHARACTERS))
    )


def test_alphanumeric_encoding_matches_tiktoken_across_unicode_versions(
    vocabulary, expected
):
    texts = [
        f"a{char}'s 1{char}2 {char}."
        for char in regex.findall(r"[\p{L}\p{N}]", ALL_CHARACTERS)[::41]
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_dataframe_round_trip_handles_edge_cases_and_long_pieces(
    frame, vocabulary, expected
):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "twice",
        "twice",
        "a" * 20_001,
        " " * 700 + "x",
        "abc" * 400,
        generate_text(1, 40_000),
    ]
    docs = frame(
        "text string, token_ids string, decoded int",
        [(text, "old", 0) for text in texts],
    )
    result_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert_same_rows(
        result_df,
        [(text, expected(text or ""), (text or "").encode()) for text in texts],
    )
    assert encode_texts(frame("text string", []), vocabulary).collect() == []


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    vocabulary = Vocabulary((*BYTE_TOKENS, b"bc", b"ab", b"aa", None, b"xyz"))
    token_ids = vocabulary.encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    assert token_ids == [[97, 256], [258, 97], [260], [120, 121, 122, 120]]


def test_unknown_ids_decode_to_null():
    vocabulary = Vocabulary((*BYTE_TOKENS, None, b"ab"))
    token_ids = pa.array(
        [[257, 99], None, [], [256], [258], [-1], [97, None]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        b"abc",
        None,
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTE_TOKENS[1:])
