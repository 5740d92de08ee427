"""Byte-level BPE tokenization from a merge ranks file, backed by SentencePiece.

Byte-level BPE merges the adjacent pair whose concatenated bytes have the lowest rank, while
SentencePiece BPE merges the pair whose concatenated piece has the highest score. Both break ties
leftmost first. Converting the ranks to a SentencePiece model with one character per byte, the
negated rank as the score and no normalization therefore gives the same ids, without any training.
"""

import base64
import codecs
import struct
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.documents import text_or_empty
from citeloom.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from citeloom.llm.tasks import make_arrow_udf, with_struct_fields

# One character per byte value, chosen so that none has a special meaning in SentencePiece.
ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
BYTE_OF = {ord(character): byte for byte, character in enumerate(ALPHABET)}

# Piece type and model type enum values in the SentencePiece model format.
NORMAL_PIECE = 1
UNKNOWN_PIECE = 2
CONTROL_PIECE = 3
BPE_MODEL = 2

CACHED_PRE_TOKENS = 400_000
CACHED_BYTES = 2**23


@dataclass(frozen=True)
class ByteBpe:
    """A serialized SentencePiece model whose ids are the BPE ranks, and its pre-tokenizer regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(serialize_model(ranks), pattern)


def encode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize each row's text, adding ``token_ids`` and ``n_tokens`` columns.

    Pre-tokens are encoded separately, and special token strings are treated as ordinary text. Null
    text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Each row's encoding depends
    only on its text, so no shuffle is needed.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, Encoder.encode, "array<int>", partial(Encoder, bpe)
    )
    encoded = docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty()))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id. It stays
    binary because a slice of token ids may end in the middle of a multi-byte character.
    """
    return df.withColumn("decoded", make_decoder(df.sparkSession, bpe)("token_ids"))


def make_decoder(spark: SparkSession, bpe: ByteBpe) -> Callable[[Column | str], Column]:
    """Return a UDF that decodes any column of token ids, with the same semantics as ``decode``."""
    return make_arrow_udf(
        spark, _decode_ids, "binary", partial(_build_token_table, bpe)
    )


def encode_with_round_trip_check(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize like ``encode`` and add ``round_trip_ok``, true if the ids decode back to the text.

    Both steps run in one Python worker, whereas chaining ``encode`` and ``decode`` uses two per
    task.
    """
    round_trip_udf = make_arrow_udf(
        docs.sparkSession,
        _check_round_trip,
        "token_ids array<int>, n_tokens long, round_trip_ok boolean",
        lambda: (Encoder(bpe), _build_token_table(bpe)),
    )
    return with_struct_fields(docs, round_trip_udf(F.make_valid_utf8(text_or_empty())))


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize ranks as a SentencePiece model. Unused ranks get pieces that match no text."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    pieces = [
        (f"<unused{rank}>", CONTROL_PIECE) for rank in range(max(ranks.values()) + 1)
    ]
    for token, rank in ranks.items():
        pieces[rank] = (_bytes_to_chars(token), NORMAL_PIECE)
    pieces.append(("<unk>", UNKNOWN_PIECE))
    vocabulary = b"".join(
        _encode_protobuf_message(
            {
                1: _encode_protobuf_message(
                    {1: piece.encode(), 2: -float(rank), 3: piece_type}
                )
            }
        )
        for rank, (piece, piece_type) in enumerate(pieces)
    )
    trainer_spec = _encode_protobuf_message({3: BPE_MODEL, 4: len(pieces)})
    # Disable add_dummy_prefix (3), remove_extra_whitespaces (4) and escape_whitespaces (5).
    normalizer_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    return vocabulary + _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec})


class Encoder:
    """A per-worker encoder that holds the loaded model and pre-tokenizer."""

    def __init__(self, bpe: ByteBpe):
        self._split = make_pre_tokenizer(bpe.pattern)
        self._ids = _PackedIdCache(
            sentencepiece.SentencePieceProcessor(model_proto=bpe.model)
        )

    def encode(self, text: str) -> np.ndarray:
        blocks = (
            b"".join(map(self._ids.__getitem__, block)) for block in self._split(text)
        )
        return np.frombuffer(b"".join(blocks), np.int32)


class _PackedIdCache(dict):
    """A bounded cache that maps pre-tokens to packed token ids, encoding them on a miss.

    A pre-token in the vocabulary maps to a single token, even if no merges would produce it.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self._model = model
        self._whole = {
            token: array("i", [rank]).tobytes()
            for rank, token in enumerate(_extract_token_bytes(model))
            if token
        }
        self._forget()

    def __missing__(self, pre_token: bytes) -> bytes:
        if (
            len(self) - len(self._whole) > CACHED_PRE_TOKENS
            or self._bytes > CACHED_BYTES
        ):
            self._forget()
        self._bytes += len(pre_token)
        ids = self[pre_token] = array(
            "i", self._model.encode(_bytes_to_chars(pre_token))
        ).tobytes()
        return ids

    def _forget(self) -> None:
        self.clear()
        self.update(self._whole)
        self._bytes = 0


def _extract_token_bytes(
    model: sentencepiece.SentencePieceProcessor,
) -> list[bytes | None]:
    """Return each piece's bytes, indexed by token id, with None for control and unknown pieces."""
    pieces = model.id_to_piece(list(range(len(model))))
    return [
        p.translate(BYTE_OF).encode("latin-1") if p[0] in ALPHABET else None
        for p in pieces
    ]


def _build_token_table(bpe: ByteBpe) -> pa.Array:
    model = sentencepiece.SentencePieceProcessor(model_proto=bpe.model)
    return pa.array(_extract_token_bytes(model), pa.binary())


def _decode_ids(tokens: pa.Array, ids: np.ndarray | None) -> bytes | None:
    if ids is None or not ((ids >= 0) & (ids < len(tokens))).all():
        return None
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        return None
    return token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()


def _check_round_trip(
    tools: tuple[Encoder, pa.Array], text: str
) -> tuple[np.ndarray, int, bool]:
    encoder, tokens = tools
    ids = encoder.encode(text)
    return ids, len(ids), _decode_ids(tokens, ids) == text.encode()


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", ALPHABET)[0]


def _encode_protobuf_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
