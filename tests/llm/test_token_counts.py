"""Tests that chunked token counts match the tokenizer libraries' counts for the full text."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from citeloom.llm import queries
from citeloom.llm.documents import resolve_tokenizer_path
from citeloom.llm.token_counts import (
    ENCODERS,
    batch_counts,
    count_tokens,
    count_tokens_chunked,
)
from tests.llm.support import (
    kept_clashes,
    make_text,
    load_sample_texts,
    table,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")

# Long runs where a normal-sized chunk overlap contains no usable boundary.
LONG_RUN_TEXTS = (
    "a" * 3_000,
    "ab" * 900 + " end",
    " " * 2_000 + "x",
    "1" * 1_001,
    "!" * 700 + "<|endoftext|>" * 90,
    "e" + "̖" * 600 + "́ tail",
    "'s'll" * 300,
    "龘" * 900,
)


@cache
def whole_counter(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def load_encoder(name):
    path = Path(resolve_tokenizer_path(name))
    return ENCODERS[path.suffix](path.read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (61, 50), (200, 64), (400, 90)])
def test_chunked_counts_match_full_text_counts(name, chunk, overlap):
    encoder = load_encoder(name)
    texts = [
        *make_edge_case_texts(chunk, 120, 400),
        *(f"{make_text(1, 30)} {x}{x[:9]}" for x in LONG_RUN_TEXTS),
    ]
    chunked_counts = [
        count_tokens_chunked(encoder, text, chunk, overlap) for text in texts
    ]
    assert chunked_counts == list(map(whole_counter(name), texts))
    for max_length in (chunk, 10_000):
        assert (
            batch_counts(encoder, pa.array(texts), max_length, overlap).tolist()
            == chunked_counts
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_size_grows_only_as_needed(name, monkeypatch):
    encoder, chunk_sizes = load_encoder(name), []
    original_chunk = encoder.chunk

    def chunk_spy(text, start, end):
        chunk_sizes.append(end - start)
        return original_chunk(text, start, end)

    monkeypatch.setattr(encoder, "chunk", chunk_spy)
    count_tokens_chunked(encoder, make_text(1, 5_000), 1_000, 128)
    assert max(chunk_sizes) == 1_128
    count_tokens_chunked(
        encoder, f"{make_text(1, 500)} {'a' * 3_000} {make_text(2, 5_000)}", 1_000, 128
    )
    assert 3_000 < max(chunk_sizes) < 10_000 and chunk_sizes[-1] == 1_128


def test_words_are_cached_only_when_tokenizer_drops_whitespace():
    assert [load_encoder(name).is_word_wise for name in TOKENIZER_FILES[:2]] == [
        True,
        False,
    ]


def test_sample_counts_match_reference(spark, sample_dir):
    result_df = queries.token_counts(spark, sample_dir)
    reference_count = whole_counter(queries.COUNTING_TOKENIZER)
    assert collect_as_dict(
        result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (
            len(text.encode()),
            (n_tokens := reference_count(text)),
            n_tokens > 2_048,
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
    }


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_handles_edge_case_rows(spark, name):
    rows = [
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, "a b c"),
        (2, "a b c"),
        (3, make_text(1, 60_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "n_tokens")
    actual = count_tokens(docs_df, resolve_tokenizer_path(name), limit=2).collect()
    expected_counts = [
        (doc_id, whole_counter(name)(text or "")) for doc_id, text in rows
    ]
    assert bag((row.doc_id, row.n_tokens, row.over_limit) for row in actual) == bag(
        (doc_id, n_tokens, n_tokens > 2) for doc_id, n_tokens in expected_counts
    )
    assert all(map(kept_clashes, actual))
