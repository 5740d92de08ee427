"""Pre-tokenization: split text into the pre-tokens that byte-level BPE encodes independently."""

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import tokenizers

# Pattern of the common 50k vocabularies: English contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_CHARS = 2**19

SIGN, LETTER, DIGIT, SPACE = range(4)

_KINDS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", SPACE: r"\s+"}
_ENDING = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Safe block boundary: this space always starts a pre-token, and splitting here does not change
# the preceding pre-tokens.
_SEAM = re.compile(r" (?=\S)")
# Delimiter byte that never occurs in valid UTF-8.
_MARK = b"\xff"


def make_pre_tokenizer(pattern: str) -> Callable[[str], Iterator[list[bytes]]]:
    """Return a function that yields a text's UTF-8 encoded pattern matches in batches.

    Custom patterns use the regex engine of the tokenizers library. The standard pattern depends
    only on the classes of adjacent characters, so it uses a vectorized implementation.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_iter_standard_blocks, _build_char_class_table())
    find_matches = _make_regex_matcher(pattern)
    return lambda text: iter([list(map(str.encode, find_matches(text)))])


def _make_regex_matcher(pattern: str) -> Callable[[str], list[str]]:
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )
    return lambda text: [pre_token for pre_token, _ in splitter.pre_tokenize_str(text)]


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class. Surrogates and U+40000 onward are ``SIGN``."""
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    class_table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for char_class, pattern in _KINDS.items():
        class_table[
            _to_code_points("".join(_make_regex_matcher(pattern)(characters)))
        ] = char_class
    return class_table


def _iter_standard_blocks(kinds: np.ndarray, text: str) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        boundary = _SEAM.search(text, start + BLOCK_CHARS)
        block = text[start : boundary.start() if boundary else None]
        data = np.frombuffer(block.encode(), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        delimited = np.insert(
            data, char_offsets[_find_token_boundaries(kinds, block)], ord(_MARK)
        )
        yield delimited.tobytes().split(_MARK)
        start += len(block)


def _find_token_boundaries(kinds: np.ndarray, text: str) -> np.ndarray:
    """Return a boolean mask of the characters before which the standard pattern splits."""
    code_points = _to_code_points(text)
    char_classes = kinds.take(code_points)
    is_space = char_classes == SPACE
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run when non-whitespace follows.
    is_boundary[1:-2] |= is_space[1:-1] & ~is_space[2:]
    for contraction in _ENDING.finditer(text):
        start, end = contraction.span()
        if start == 0 or is_boundary[start]:
            is_boundary[start + 1], is_boundary[end] = False, True
    return is_boundary[:-1]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
