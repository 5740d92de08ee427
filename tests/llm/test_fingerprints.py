"""Test fingerprint features against reference implementations, and similarity on edited texts."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from citeloom.llm import fingerprints
from citeloom.llm.fingerprints import (
    ENTROPY_CLASSES,
    compute_entropy_classes,
    select_feature_offsets,
    fingerprint,
    likeness,
    compute_rarity_ranks,
    with_fingerprints,
    with_fingerprint_similarity,
)
from tests.llm.support import (
    kept_clashes,
    make_text,
    runs,
    table,
    with_conflicting_columns,
)


def reference_ranks(texts):
    counts = Counter(
        c
        for text in texts
        for c in compute_entropy_classes((text or "").encode()).tolist()
    )
    order = sorted(
        range(ENTROPY_CLASSES), key=lambda entropy: (counts[entropy], entropy)
    )
    return np.int32(order).argsort().astype(np.int32)


RANKS = reference_ranks([make_text(0, 20_000)])


def text_similarity(left, right):
    return likeness(*(fingerprint(RANKS, text.encode()) for text in (left, right)))


def test_rolling_entropy_matches_per_window_entropy():
    data = make_text(1, 60).encode() + b"a" * 40 + random.Random(1).randbytes(200)
    expected = [
        sum(-n / 32 * math.log2(n / 32) for n in Counter(window).values()) / 5 * 1_000
        for window in runs(data, 32)
    ]
    assert compute_entropy_classes(data).tolist() == pytest.approx(expected, abs=1.01)
    assert [
        len(compute_entropy_classes(data[:length])) for length in (0, 31, 32, 33)
    ] == [0, 0, 1, 2]


@pytest.mark.parametrize("block", [50, 2**16])
def test_selects_windows_repeatedly_ranked_rarest(block, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", block)
    data = f"{make_text(1, 200)}{'=' * 90}{make_text(2, 200)}".encode()
    classes = compute_entropy_classes(data)
    ranked = [(rank, start) for start, rank in enumerate(RANKS[classes])]
    votes = Counter(min(window)[1] for window in runs(ranked, 32))
    expected = [
        start for start in sorted(votes) if votes[start] >= 8 and classes[start] >= 100
    ]
    assert list(select_feature_offsets(RANKS, data)) == expected


@pytest.mark.parametrize("length", [150, 1_500, 30_000])
def test_similarity_scales_with_text_overlap(length):
    text = make_text(1, length)
    other = make_text(2, length)
    half = len(text) // 2
    assert text_similarity(text, text) == 1
    assert text_similarity(text, other) < 0.02
    assert 0.35 < text_similarity(text, text[:half] + other[:half]) < 0.65
    assert text_similarity(text, other[: half // 10] + text) > 0.75
    assert (
        text_similarity(text, text[half:]) == text_similarity(text[half:], text) > 0.5
    )


@pytest.mark.parametrize("size", [80, 120, 240])
def test_detects_partial_overlap_in_short_texts(size):
    texts = [make_text(seed, 60).encode()[:size] for seed in range(201)]
    triples = [
        (base, base[: size // 2] + other[: size // 2], other)
        for base, other in runs(texts, 2)
    ]
    triples = [[fingerprint(RANKS, text) for text in triple] for triple in triples]
    assert sum(0 < likeness(base, mixed) < 0.8 for base, mixed, _ in triples) >= 190
    assert sum(likeness(base, other) for base, _, other in triples) < 2


def plain_chain(data):
    features = dict.fromkeys(
        data[start : start + 32] for start in select_feature_offsets(RANKS, data)
    )
    bits = [{xxh3_64_intdigest(x) >> 11 * n & 2047 for n in range(5)} for x in features]
    return [
        set().union(*bits[start : start + 160]) for start in range(0, len(bits), 160)
    ]


def reference_similarity(left, right):
    def estimate_overlap(a, b):
        expected_overlap = len(a) * len(b) / 2048
        max_overlap = min(len(a), len(b))
        stddev = math.sqrt(expected_overlap * (2048 - len(a)) * (2048 - len(b))) / 2048
        excess = len(a & b) - expected_overlap
        return (
            excess / (max_overlap - expected_overlap) * max_overlap
            if excess > 4.5 * stddev
            else 0
        )

    def sum_overlap(filters, others):
        return sum(
            min(sum(sorted(estimate_overlap(x, y) for y in others)[-2:]), len(x))
            for x in filters
        )

    return (sum_overlap(left, right) + sum_overlap(right, left)) / sum(
        map(len, left + right)
    )


def test_bloom_filters_and_similarity_match_set_based_reference(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_FILTER_PAIRS", 7)
    texts = [
        f"{make_text(seed, 700 * seed)} {make_text(0, 2_000)}".encode()
        for seed in (1, 2)
    ]
    digests = [fingerprint(RANKS, text) for text in texts]
    expected_filters = list(map(plain_chain, texts))
    filters = np.unpackbits(
        np.frombuffer(base64.b64decode(digests[0]), np.uint8)
    ).reshape(-1, 2048)
    assert [set(np.flatnonzero(bits).tolist()) for bits in filters] == expected_filters[
        0
    ]
    assert len(expected_filters[0]) > 3
    assert likeness(*digests) == pytest.approx(
        reference_similarity(*expected_filters), abs=1e-6
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        "a" * 500,
        make_text(1, 100),
        make_text(2, 100_000),
    ]
    docs = with_conflicting_columns(
        table(spark, zip([None, 1, 2, 2, 3, 3, 4], texts)), "fingerprint"
    )
    ranks = compute_rarity_ranks(docs)
    assert list(ranks) == reference_ranks(texts).tolist()
    fingerprinted_df = with_fingerprints(
        docs, ranks, {"fingerprint": "text", "of_nothing": "source"}
    )
    column_pairs = {
        "to_nothing": ("fingerprint", "of_nothing"),
        "to_null": ("fingerprint", "source"),
    }
    actual = with_fingerprint_similarity(fingerprinted_df, column_pairs).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.fingerprint == fingerprint(
            np.int32(ranks), (row.text or "").encode()
        )
        assert (row.to_nothing, row.to_null) == (not row.text, None) and kept_clashes(
            row
        )
