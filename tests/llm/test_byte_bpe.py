"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import struct
from functools import cache
from itertools import chain, product
from pathlib import Path

import pytest
import regex
import tiktoken

from citeloom.llm import byte_bpe, pre_tokens, queries
from citeloom.llm.byte_bpe import ByteBpe, Encoder, serialize_model
from citeloom.llm.documents import resolve_tokenizer_path
from citeloom.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from tests.llm.support import (
    kept_clashes,
    make_text,
    load_sample_texts,
    table,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import bag

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def library_encoder(name=queries.BYTE_BPE_RANKS):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PRE_TOKENS", 500)
    monkeypatch.setattr(pre_tokens, "BLOCK_CHARS", 50)
    encoder = Encoder(ByteBpe.from_file(resolve_tokenizer_path(name)))
    characters = [
        chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *make_edge_case_texts(1, 3_000, 25),
        *(f"a{c}'s {c}1" for c in characters),
        "a" * 20_001,
    ]
    assert not [
        text
        for text in texts
        if list(encoder.encode(text)) != library_encoder(name)(text)
    ]


@pytest.mark.parametrize("block", [1, 2**19])
def test_pre_tokenizer_matches_regex_on_all_short_texts(block, monkeypatch):
    monkeypatch.setattr(pre_tokens, "BLOCK_CHARS", block)
    pre_tokenize = make_pre_tokenizer(SPLIT_PATTERN)
    pattern = regex.compile(SPLIT_PATTERN)
    for length in range(6):
        for text in map("".join, product(" \n'slé1\x1c", repeat=length)):
            assert [
                pre_token.decode() for pre_token in chain(*pre_tokenize(text))
            ] == pattern.findall(text)


def test_custom_pattern_is_applied_and_drops_unmatched_text():
    encoder = Encoder(
        ByteBpe(serialize_model(SINGLE_BYTE_RANKS | {b"12": 300}), r"\p{N}{1,3}")
    )
    assert list(encoder.encode("121212 x")) == [300, *b"12", 300]


def test_merges_lowest_rank_first_and_allows_rank_gaps():
    ranks = SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 301, b"aa": 305, b"xyz": 306}
    encoder = Encoder(ByteBpe(serialize_model(ranks)))
    assert list(encoder.encode("abc")) == [97, 300]
    assert list(encoder.encode("aaa")) == [305, 97]
    assert list(encoder.encode("xyz,xyzz")) == [306, *b",xyzz"]
    with pytest.raises(ValueError, match="every single byte"):
        serialize_model({b"a": 0})


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = library_encoder()(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed, text.encode())),
        )

    actual = queries.byte_bpe_round_trip(spark, sample_dir)
    assert bag(actual) == bag(
        build_expected_row(*row) for row in load_sample_texts(sample_dir).items()
    )


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [(None, "a"), (1, None), (2, "é"), (2, "é"), (3, make_text(1, 150_000))]
    rows += enumerate(make_edge_case_texts(2, 50, 40))
    bpe = queries.load_standard_bpe()
    docs = with_conflicting_columns(table(spark, rows), "token_ids", "decoded")
    actual = byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).collect()
    assert bag((row.doc_id, row.text) for row in actual) == bag(rows)
    for row in actual:
        assert row.token_ids == library_encoder()(row.text or "")
        assert row.decoded == (row.text or "").encode() and kept_clashes(row)


def test_unknown_ids_decode_to_null(spark):
    bpe = ByteBpe(serialize_model(SINGLE_BYTE_RANKS | {b"ab": 300}))
    expected = [([300, 0xC3], b"ab\xc3"), ([], b""), (None, None)]
    expected += [([97, invalid_id], None) for invalid_id in (None, -1, 299, 301, 10**6)]
    input_df = spark.createDataFrame(
        [(ids,) for ids, _ in expected], "token_ids array<int>"
    )
    assert byte_bpe.decode(input_df.coalesce(1), bpe).collect() == expected
