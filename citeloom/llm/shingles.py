"""64-bit hashing of words and shingles (word n-grams)."""

import re

import numpy as np
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2**20
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = re.compile(rb"\s")


def word_hashes(data: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word. Long texts are processed in blocks."""
    blocks, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        boundary = _SPACE.search(data, start + BLOCK_BYTES)
        end = boundary.end() if boundary else len(data)
        words = data[start:end].split()
        blocks.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(blocks)


def shingle_hashes(hashed_words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle in order. The result is empty for fewer than ``shingle_size`` words."""
    n_shingles = max(len(hashed_words) - shingle_size + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        hashes += hashed_words[offset : offset + n_shingles]
        hashes *= HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]
