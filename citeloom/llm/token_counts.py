"""Exact token counts for texts of any length, in bounded memory.

A tokenizer needs on the order of a hundred bytes per character, so long texts are encoded in
overlapping chunks with offsets. Chunking changes the tokens near each chunk edge, so adjacent
chunks are spliced inside their overlap, at a boundary where their tokenizations agree.

A tokenizer's output consists of independently encoded units: pre-tokens, or spans split between
adjacent characters that no vocabulary piece contains together. Units are scanned left to right,
with no state carried across a boundary. If both chunks contain the same two adjacent complete units
away from the chunk edges, the left chunk is therefore correct up to the boundary between them and
the right chunk is correct after it. If there is no such splice point, for example within a very
long word, the overlap is doubled until one is found.
"""

import os
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise, product, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import text_or_empty
from citeloom.llm.tasks import make_arrow_udf

# Number of characters at a chunk edge that lookahead and normalization may treat differently.
SPLICE_MARGIN = 8
MAX_CACHED_WORDS = 2_500_000
MAX_CACHED_CHARS = 2**25
ENCODED_WORDS = 32

# Varied sample words used to probe how a tokenizer handles whitespace.
_PROBE_WORDS = (
    "",
    "a",
    "The",
    "'s",
    "7",
    "2024",
    ".",
    "?!",
    "\t",
    "é",
    "\u0301",
    "Σ",
    "語",
    "😀",
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2_048,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag to each row.

    ``tokenizer_path`` is a Hugging Face ``.json`` or SentencePiece ``.model`` file, which is sent to
    the executors. Counts match encoding the whole text without added special tokens, truncation or
    padding. Null text has zero bytes and tokens, and invalid UTF-8 is tokenized as U+FFFD. Results
    depend only on each row's text, and no shuffle is required.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    path = Path(tokenizer_path)
    if path.suffix not in ENCODERS:
        raise ValueError(f"{path.name} is neither a .json nor a .model file")
    count_udf = make_arrow_udf(
        docs.sparkSession,
        partial(batch_counts, chunk_chars=chunk_chars, overlap_chars=overlap_chars),
        "long",
        partial(ENCODERS[path.suffix], path.read_bytes()),
        batched=True,
    )
    counts_df = docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_udf(F.make_valid_utf8(text_or_empty())),
        }
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


@dataclass(frozen=True)
class Tokens:
    """Token ids, chunk-relative offsets and unit indices for the chunk beginning at ``start``."""

    start: int
    ids: Sequence[int]
    offsets: Sequence[tuple[int, int]]
    units: Sequence[int]

    def boundaries(self, low: int, high: int) -> dict[tuple, int]:
        """Map each pair of adjacent units fully within a character range to its boundary index."""
        first, last = (
            bisect_left(self.offsets, (pos - self.start,)) for pos in (low, high)
        )
        units = [
            list(unit)
            for _, unit in groupby(range(first, last), self.units.__getitem__)
        ]
        return {
            (self._described(left_unit), self._described(right_unit)): right_unit[0]
            for left_unit, right_unit in pairwise(units[1:-1])
        }

    def _described(self, indices: list[int]) -> tuple:
        return tuple(
            (self.ids[i], *(self.start + x for x in self.offsets[i])) for i in indices
        )


class HuggingFaceEncoder:
    """Wrapper for a Hugging Face tokenizer, using pre-tokens as units.

    If the tokenizer drops whitespace and encodes words independently, texts that need no splicing
    are counted using cached per-word token counts. Chunks are always encoded in full.
    """

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = SPLICE_MARGIN + max(map(len, added_tokens), default=0)
        self.is_word_wise = {" ", "\n"}.isdisjoint(
            "".join(added_tokens)
        ) and self._drops_white_space()
        self._known: dict[str, int] = {}
        self._known_chars = 0

    def counts(self, texts: pa.Array) -> np.ndarray:
        if not self.is_word_wise:
            return np.int64([len(self._encoded([text.as_py()])[0]) for text in texts])
        if len(self._known) > MAX_CACHED_WORDS or self._known_chars > MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        word_lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(counts < 0)
        for indices in np.split(
            cache_misses, range(ENCODED_WORDS, len(cache_misses), ENCODED_WORDS)
        ):
            counts[indices] = self._word_counts(words[indices].tolist())
        self._known.update(zip(words[cache_misses], counts[cache_misses].tolist()))
        self._known_chars += sum(map(len, words[cache_misses]))
        return np.diff(
            np.append(0, counts[dict_encoded.indices].cumsum())[word_lists.offsets]
        )

    def chunk(self, text: str, start: int, end: int) -> Tokens:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return Tokens(start, encoding.ids, encoding.offsets, encoding.word_ids)

    def _word_counts(self, words: list[str]) -> Sequence[int]:
        """Count tokens per word in one pass, or word by word if a token crosses a word boundary."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        offsets = chain.from_iterable(encoding.offsets)
        word_ends = np.fromiter(accumulate(len(word) + 1 for word in words), np.int64)
        word_indices = word_ends.searchsorted(np.fromiter(offsets, np.int64), "right")
        if (word_indices[::2] == word_indices[1::2]).all():
            return np.bincount(word_indices[::2], minlength=len(words))
        return list(map(len, self._encoded(words)))

    def _encoded(self, texts: list[str]) -> list[tokenizers.Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _drops_white_space(self) -> bool:
        probe_encodings = (
            self._encoded([left + separator + right, left, right])
            for left, separator, right in product(_PROBE_WORDS, " \n", _PROBE_WORDS)
        )
        return self._tokenizer.pre_tokenizer is not None and all(
            joined.ids == left.ids + right.ids
            for joined, left, right in probe_encodings
        )


class SentencePieceEncoder:
    """Wrapper for a SentencePiece model. Units split at character pairs that no piece contains."""

    margin = SPLICE_MARGIN

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self._joined = {pair for piece in pieces for pair in pairwise(piece)}

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.int64([len(self._model.encode(text.as_py())) for text in texts])

    def chunk(self, text: str, start: int, end: int) -> Tokens:
        encoding = self._model.encode(text[start:end], out_type="offset_mapping")
        is_boundary = (
            (a[-1], b[0]) not in self._joined for a, b in pairwise(encoding["pieces"])
        )
        units = list(accumulate(is_boundary, initial=0))
        return Tokens(start, encoding["ids"], encoding["offsets"], units)


ENCODERS = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}


def batch_counts(
    encoder: HuggingFaceEncoder | SentencePieceEncoder,
    texts: pa.Array,
    chunk_chars: int,
    overlap_chars: int,
) -> np.ndarray:
    """Return the token count of each text. Texts that fit in one chunk are counted as a batch."""
    is_long = pc.greater(pc.utf8_length(texts), chunk_chars + overlap_chars)
    counts = encoder.counts(pc.if_else(is_long, "", texts))
    for index in np.flatnonzero(is_long):
        counts[index] = count_tokens_chunked(
            encoder, texts[index].as_py(), chunk_chars, overlap_chars
        )
    return counts


def count_tokens_chunked(
    encoder: HuggingFaceEncoder | SentencePieceEncoder,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in a text, keeping two chunks in memory at a time."""
    end = chunk_chars + overlap_chars
    left = encoder.chunk(text, 0, end)
    overlap = overlap_chars
    n_tokens = n_skipped = 0
    while end < len(text):
        right = encoder.chunk(text, end - overlap, end + chunk_chars)
        safe_range = (right.start + encoder.margin, end - encoder.margin)
        left_boundaries, right_boundaries = left.boundaries(
            *safe_range
        ), right.boundaries(*safe_range)
        if splice := next(
            (pair for pair in left_boundaries if pair in right_boundaries), None
        ):
            n_tokens += left_boundaries[splice] - n_skipped
            left = right
            n_skipped = right_boundaries[splice]
            end = end + chunk_chars
            overlap = overlap_chars
        else:
            end, overlap = end + overlap, 2 * overlap
            left = encoder.chunk(text, left.start, end)
    return n_tokens + len(left.ids) - n_skipped
