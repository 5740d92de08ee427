"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is assigned an entropy class, and the classes are ranked by rarity in
the corpus. A window is selected as a feature if it is the rarest in enough of the spans (stretches
of consecutive windows) that contain it. A text's features are inserted into a sequence of small
Bloom filters, and similarity measures how far two texts' filters overlap beyond what is expected by
chance. The fingerprint of a long text is about a tenth of its size.
"""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from citeloom.llm.documents import text_bytes
from citeloom.llm.tasks import make_arrow_udf, expand, with_struct_fields

# Fingerprint format. Fingerprints are comparable only if these values and the ranks match.
WINDOW_BYTES = 32
ENTROPY_CLASSES = 1_001
LOWEST_CLASS = 100
STRETCH_WINDOWS = 32
MIN_POPULARITY = 8
MIN_STRETCHES = 16
FILTER_BITS = 2_048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Standard deviations above chance at which the overlap of two filters becomes significant.
SIGNIFICANCE = 4.5
BLOCK_BYTES = 2**16
BLOCK_FILTER_PAIRS = 2**16

# c log c for each count c of a byte, in fixed point so that running sums are exact.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_WEIGHTS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**12).astype(np.int32)
_STEPS = np.diff(_WEIGHTS)
_PLACE_BITS = 20
_SHIFTS = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (FILTER_BITS.bit_length() - 1)


def compute_rarity_ranks(docs: DataFrame) -> tuple[int, ...]:
    """Rank each entropy class by its window count across all texts, from 0 for the rarest.

    Ties go to the lower class. Save the ranks to fingerprint additional texts later.
    """
    texts = docs.select(F.lit(0).alias("corpus"), text_bytes().alias("data"))
    by_class = expand(
        texts, _count_entropy_classes, "entropy long, windows long"
    ).groupBy("entropy")
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for entropy_class, window_count in by_class.sum("windows").collect():
        counts[entropy_class] = window_count
    return tuple(counts.argsort(kind="stable").argsort().tolist())


def with_fingerprints(
    docs: DataFrame, ranks: Sequence[int], columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, or one per output-to-input name mapping in ``columns``.

    A fingerprint consists of base64-encoded Bloom filters and depends only on the text and the
    ranks, not on ids or other rows. If a text has no features (it is null, empty, short or low in
    entropy), the whole text is used as a single feature. No shuffle is required.
    """
    text_columns = columns or {"fingerprint": "text"}
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession,
        lambda fingerprinter, *values: tuple(map(fingerprinter, values)),
        ", ".join(f"`{name}` string" for name in text_columns),
        partial(_make_cached_fingerprinter, ranks, len(text_columns)),
    )
    return with_struct_fields(
        docs, fingerprint_udf(*map(text_bytes, text_columns.values()))
    )


def with_fingerprint_similarity(
    df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a ``likeness`` score per named pair of fingerprint columns; null if either is null."""
    similarity_udf = make_arrow_udf(df.sparkSession, likeness, "double")
    return df.withColumns(
        {name: similarity_udf(*pair) for name, pair in column_pairs.items()}
    )


def fingerprint(ranks: np.ndarray, data: bytes) -> str:
    """Encode a text's distinct features, in text order, as a base64 sequence of Bloom filters."""
    features = [
        data[start : start + WINDOW_BYTES]
        for start in select_feature_offsets(ranks, data)
    ]
    hashes = np.fromiter(
        dict.fromkeys(map(xxh3_64_intdigest, features or [data])), np.uint64
    )
    filter_indices = np.arange(len(hashes)) // FEATURES_PER_FILTER
    filters = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
    filters[filter_indices[:, None], (hashes[:, None] >> _SHIFTS) % FILTER_BITS] = True
    return base64.b64encode(np.packbits(filters)).decode()


def likeness(one: str | None, other: str | None) -> float | None:
    """Return the fraction of set bits two fingerprints share: 1 if equal, 0 for chance overlap.

    All pairs of filters across the two sides are compared. Memory is bounded, but time grows with
    the product of the lengths, to about two seconds for two texts of 16 MB.
    """
    if not one or not other:
        return None
    left, right = (
        np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for encoded in (one, other)
    )
    left_bits = _count_set_bits(left)
    right_bits = _count_set_bits(right)
    # An insertion shifts later features, so one filter may match two filters on the other side.
    matched_bits = 0.0
    right_top_two = np.zeros((2, len(right)))
    step = max(BLOCK_FILTER_PAIRS // len(right), 1)
    for block in (slice(start, start + step) for start in range(0, len(left), step)):
        shared_bits = _estimate_shared_bits(
            _count_set_bits(left[block, None] & right),
            left_bits[block, None],
            right_bits,
        )
        if shared_bits.any():
            matched_bits += np.minimum(
                np.sort(shared_bits)[:, -2:].sum(axis=1), left_bits[block]
            ).sum()
            right_top_two = np.sort(
                np.concatenate([right_top_two, shared_bits]), axis=0
            )[-2:]
    if not matched_bits:
        return 0.0
    matched_bits += np.minimum(right_top_two.sum(axis=0), right_bits).sum()
    return round(float(matched_bits / (left_bits.sum() + right_bits.sum())), 6)


def compute_entropy_classes(data: bytes) -> np.ndarray:
    """Return each window's entropy class, from 0 (one repeated byte) to 1000 (all distinct)."""
    values = np.frombuffer(data, np.uint8)
    if len(values) < WINDOW_BYTES:
        return np.empty(0, np.int32)
    # Each slide removes one byte and adds one; only their counts in the rest of the window matter.
    shifted_views = np.ndarray(
        (WINDOW_BYTES + 1, len(data) - WINDOW_BYTES), np.uint8, data, strides=(1, 1)
    )
    outgoing_counts, incoming_counts = (
        (shifted_views[1:-1] == edge_bytes).view(np.uint8).sum(axis=0, dtype=np.uint8)
        for edge_bytes in (shifted_views[0], shifted_views[-1])
    )
    deltas = np.empty(len(outgoing_counts) + 1, np.int32)
    deltas[0] = _WEIGHTS[np.bincount(values[:WINDOW_BYTES])].sum()
    deltas[1:] = _STEPS.take(incoming_counts) - _STEPS.take(outgoing_counts)
    max_class = ENTROPY_CLASSES - 1
    return max_class - deltas.cumsum(dtype=np.int32) * max_class // _WEIGHTS[-1]


def select_feature_offsets(ranks: np.ndarray, data: bytes) -> Iterator[int]:
    """Yield the offsets of windows that are the rarest (leftmost on ties) in enough spans.

    For short texts, the span length and the minimum popularity are halved until enough spans fit.
    """
    max_span = max((len(data) - WINDOW_BYTES + 1) // MIN_STRETCHES, 1)
    log2_span = min(max_span, STRETCH_WINDOWS).bit_length() - 1
    min_popularity = max((MIN_POPULARITY << log2_span) // STRETCH_WINDOWS, 1)
    for block_start in range(0, len(data), BLOCK_BYTES):
        offset = max(block_start - STRETCH_WINDOWS, 0)
        block_end = block_start + BLOCK_BYTES
        classes = compute_entropy_classes(
            data[offset : block_end + STRETCH_WINDOWS + WINDOW_BYTES]
        )
        rolling_min = ranks.take(classes) << _PLACE_BITS | np.arange(
            len(classes), dtype=np.int32
        )
        for level in range(log2_span):
            rolling_min = np.minimum(
                rolling_min[: -(1 << level)], rolling_min[1 << level :]
            )
        # The spans in which a given window is the minimum are consecutive.
        shifted_min = rolling_min[min_popularity - 1 :]
        is_popular = shifted_min == rolling_min[: len(shifted_min)]
        is_popular[1:] &= ~is_popular[:-1] | (shifted_min[1:] != shifted_min[:-1])
        positions = shifted_min[is_popular] & (1 << _PLACE_BITS) - 1
        starts = positions[classes[positions] >= LOWEST_CLASS] + offset
        yield from starts[(starts >= block_start) & (starts < block_end)].tolist()


def _make_cached_fingerprinter(
    ranks: Sequence[int], texts: int
) -> Callable[[bytes], str]:
    """Return an LRU-cached fingerprint function.

    In tables of pairs or neighbours, the same text often appears in consecutive rows.
    """
    return lru_cache(texts)(partial(fingerprint, np.int32(ranks)))


def _count_entropy_classes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for block_start in range(0, len(data), BLOCK_BYTES):
        classes = compute_entropy_classes(
            data[block_start : block_start + BLOCK_BYTES + WINDOW_BYTES - 1]
        )
        counts += np.bincount(classes, minlength=ENTROPY_CLASSES)
    observed_classes = np.flatnonzero(counts)
    return observed_classes, counts[observed_classes]


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def _estimate_shared_bits(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Estimate how many overlapping bits come from shared features, given the set-bit counts."""
    expected = left_bits * right_bits / FILTER_BITS
    max_overlap = np.minimum(left_bits, right_bits)
    stddev = (
        np.sqrt(expected * (FILTER_BITS - left_bits) * (FILTER_BITS - right_bits))
        / FILTER_BITS
    )
    excess = overlap - expected
    is_significant = (excess > SIGNIFICANCE * stddev) & (
        overlap >= np.minimum(max_overlap, BITS_PER_FEATURE)
    )
    return is_significant * excess / (max_overlap - expected) * max_overlap
