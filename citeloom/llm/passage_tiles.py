"""Match query spans against candidate sources within one tile of a large hash group.

Few candidates cover any new words of a query span. Two vectorized upper bounds on the similarity
prune most of them, and only the rest are aligned and verified, earliest first. Each passage found
covers more words, which prunes further candidates. The bounds cause no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np

from citeloom.llm.compact_windows import (
    WORD_CODE_BYTES,
    PassageRules,
    expand_ranges,
    hash_word_shingles,
    verified_passages,
)
from citeloom.llm.shingles import sorted_unique

# Number of (candidate, token) pairs per block of bounds, chosen to fit in the CPU cache.
BLOCK_CELLS = 2**14


class Excerpt(NamedTuple):
    """A text span beginning at word ``start``, with its probe positions and known passages."""

    text_id: int
    start: int
    probes: np.ndarray
    known_starts: np.ndarray
    known_ends: np.ndarray
    codes: bytes
    tokens: np.ndarray


def tile_passages(
    rules: PassageRules, seeks: np.ndarray, *fields: np.ndarray
) -> list[np.ndarray]:
    """Find passages that cover new words of the query excerpts, using the others as sources.

    ``seeks`` flags the queries, and ``fields`` are the ``Excerpt`` fields through ``codes``. Return
    one array each for the text id, the source id, the start and end in both, and the similarity.
    """
    excerpts = [
        Excerpt(*values, hash_word_shingles(values[-1], rules))
        for values in zip(*fields)
    ]
    candidates = sorted(
        compress(excerpts, ~seeks), key=lambda candidate: candidate.text_id
    )
    passages = []
    if candidates:
        text_ids = np.array([candidate.text_id for candidate in candidates])
        postings = _build_postings(candidates)
        for query in compress(excerpts, seeks):
            earlier_candidates = candidates[
                : text_ids.searchsorted(query.text_id, "right")
            ]
            passages += _find_additional_passages(
                rules, query, earlier_candidates, *postings
            )
    table = np.array(passages, "i8, i8, i4, i4, i4, i4, f8")
    return [table[name] for name in table.dtype.names]


def _find_run_boundaries(tokens: np.ndarray) -> np.ndarray:
    """Return the boundary positions of equal-token runs. Interior positions affect no token set."""
    is_boundary = np.ones(len(tokens) + 1, bool)
    is_boundary[1:-1] = tokens[1:] != tokens[:-1]
    return np.flatnonzero(is_boundary[:-1] | is_boundary[1:])


def _build_postings(candidates: list[Excerpt]) -> tuple[np.ndarray, ...]:
    """Build an inverted index of distinct (token, candidate index) pairs, sorted by token.

    Each also has the cumulative distinct-token count at its first and last position.
    """
    candidate_tokens = [
        candidate.tokens[_find_run_boundaries(candidate.tokens)]
        for candidate in candidates
    ]
    tokens = np.concatenate(candidate_tokens)
    candidate_ids = np.arange(len(candidate_tokens)).repeat(
        [*map(len, candidate_tokens)]
    )
    order = tokens.argsort(kind="stable")
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (np.diff(tokens[order]) != 0) | (
        np.diff(candidate_ids[order]) != 0
    )
    first_indices = order[is_boundary[:-1]]
    last_indices = order[is_boundary[1:]]
    distinct_counts = np.bincount(first_indices, None, len(tokens)).cumsum()
    return (
        tokens[first_indices],
        candidate_ids[first_indices],
        distinct_counts[first_indices],
        distinct_counts[last_indices],
    )


def _find_additional_passages(
    rules: PassageRules,
    query: Excerpt,
    candidates: list[Excerpt],
    *postings: np.ndarray,
) -> Iterator[tuple]:
    """Yield the query's passages that cover a word not in a known or already yielded passage."""
    is_uncovered = np.ones(len(query.codes) // WORD_CODE_BYTES, bool)
    for start, end in zip(
        query.known_starts - query.start, query.known_ends - query.start
    ):
        is_uncovered[max(start, 0) : max(end, 0)] = False
    positions = _find_run_boundaries(query.tokens)
    nearest_ends = _find_nearest_ends(rules, positions, is_uncovered)
    for candidate_ids, scores, thresholds in _compute_similarity_bounds(
        rules, query, positions, len(candidates), *postings
    ):
        rows = _find_candidate_rows(nearest_ends, scores, thresholds)
        while len(rows):
            source = candidates[candidate_ids[rows[0]]]
            rows = rows[1:]
            prev_n_uncovered = is_uncovered.sum()
            for start, end, *rest in sorted(_verified(rules, query, source)):
                if is_uncovered[start:end].any():
                    is_uncovered[start:end] = False
                    yield query.text_id, source.text_id, query.start + start, query.start + end, *rest
            if is_uncovered.sum() < prev_n_uncovered:
                if not len(
                    nearest_ends := _find_nearest_ends(rules, positions, is_uncovered)
                ):
                    return
                rows = rows[
                    _find_candidate_rows(
                        nearest_ends, scores[:, rows], thresholds[:, rows]
                    )
                ]


def _compute_similarity_bounds(
    rules: PassageRules,
    query: Excerpt,
    positions: np.ndarray,
    n_candidates: int,
    tokens: np.ndarray,
    candidate_ids: np.ndarray,
    *distinct_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of candidate indices with their ``scores`` and ``thresholds`` per position.

    Only those of the first ``n_candidates`` that contain a probe token are included. A passage
    from position i to j or beyond satisfies ``scores[j] >= thresholds[i]`` under both bounds. Its
    intersection has at most the candidate's tokens that occur both up to j and from i on. Its union
    has at least the tokens in between that the candidate lacks, plus either the shared tokens or
    those that first occur in the candidate between the two ends. All counts are of distinct tokens,
    so repetitions count once.
    """
    vocab, first_indices, token_ids = np.unique(
        query.tokens[positions], return_index=True, return_inverse=True
    )
    columns = np.arange(len(token_ids))
    last_indices = first_indices.copy()
    is_probe = np.zeros(len(vocab), bool)
    np.maximum.at(last_indices, token_ids, columns)
    is_first = first_indices[token_ids] == columns
    is_last = last_indices[token_ids] == columns
    is_probe[vocab.searchsorted(query.tokens[query.probes - query.start])] = True
    starts = tokens.searchsorted(vocab)
    ends = tokens.searchsorted(vocab, "right")
    entries = expand_ranges(starts, ends)[0]
    entry_token_ids = np.arange(len(vocab)).repeat(ends - starts)
    entry_candidates = candidate_ids[entries]
    matched_ids = np.flatnonzero(
        np.bincount(entry_candidates[is_probe[entry_token_ids]])[:n_candidates]
    )
    order = entry_candidates.astype(
        np.min_scalar_type(entry_candidates.max(initial=0))
    ).argsort(kind="stable")
    offsets = np.concatenate([[0], np.bincount(entry_candidates).cumsum()])
    block_size = max(BLOCK_CELLS // len(token_ids), 1)
    min_similarity = rules.similarity
    for block in (
        matched_ids[start : start + block_size]
        for start in range(0, len(matched_ids), block_size)
    ):
        selected = order[expand_ranges(offsets[block], offsets[block + 1])[0]]
        rows = np.arange(len(block)).repeat(offsets[block + 1] - offsets[block])
        cells = rows * len(vocab) + entry_token_ids[selected]
        counts = np.zeros((2, len(block), len(vocab)))
        for table, values in zip(counts, distinct_counts):
            table.ravel()[cells] = values[entries[selected]]
        count_at_first, count_at_last = counts.take(token_ids, axis=2)
        is_shared = count_at_first > 0
        n_started = (is_shared & is_first).cumsum(axis=1)
        n_ended = (is_shared & is_last).cumsum(axis=1) - is_last
        missing_penalty = min_similarity * (is_first.cumsum() - n_started)
        scores = np.where(
            is_shared, n_started - missing_penalty, -np.inf
        ) - min_similarity * np.array([n_started, count_at_first])
        thresholds = np.where(
            is_shared, n_ended - missing_penalty, np.inf
        ) - min_similarity * np.array([n_ended, count_at_last - 1])
        yield block, np.maximum.accumulate(scores[..., ::-1], axis=2)[
            ..., ::-1
        ], thresholds - 1e-6


def _find_nearest_ends(
    rules: PassageRules, positions: np.ndarray, is_uncovered: np.ndarray
) -> np.ndarray:
    """Find each position's nearest end, if any, giving a long enough range with an uncovered word."""
    uncovered = np.append(np.flatnonzero(is_uncovered), len(is_uncovered))
    next_uncovered = (
        uncovered[uncovered.searchsorted(positions)] - rules.shingle_words + 1
    )
    nearest_ends = positions.searchsorted(
        np.maximum(positions + rules.span - 1, next_uncovered)
    )
    return nearest_ends[nearest_ends < len(positions)]


def _find_candidate_rows(
    nearest_ends: np.ndarray, scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the rows whose bounds allow a passage from a position to its nearest end or beyond."""
    return np.flatnonzero(
        (scores[..., nearest_ends] >= thresholds[..., : len(nearest_ends)])
        .all(axis=0)
        .any(axis=1)
    )


def _verified(rules: PassageRules, query: Excerpt, source: Excerpt) -> list[tuple]:
    """Verify passages at the shifts where probes match. Returned source positions are absolute."""
    probes = query.probes[query.tokens[query.probes - query.start].argsort()]
    probe_tokens = query.tokens[probes - query.start]
    match_starts = probe_tokens.searchsorted(source.tokens)
    match_ends = probe_tokens.searchsorted(source.tokens, "right")
    source_positions = source.start + np.arange(len(match_starts)).repeat(
        match_ends - match_starts
    )
    shifts = sorted_unique(
        probes[expand_ranges(match_starts, match_ends)[0]] - source_positions
    )
    if is_same_text := query.text_id == source.text_id:
        shifts = shifts[shifts >= rules.min_words]
    if not len(shifts):
        return []
    slice_start = max(query.start - shifts.max() - rules.span, 0)
    slice_end = (
        query.start + len(query.codes) // WORD_CODE_BYTES - shifts.min() + rules.span
    )
    source_codes = np.frombuffer(source.codes, np.uint32)[
        slice_start - source.start : slice_end - source.start
    ]
    seed_starts = np.zeros_like(shifts)
    offset = int(slice_start - query.start)
    seeds = (seed_starts, seed_starts + len(query.tokens) - rules.span, shifts + offset)
    min_shift = rules.min_words + offset if is_same_text else None
    passages = verified_passages(
        rules, query.codes, source_codes.tobytes(), *seeds, min_shift
    )
    return [
        (start, end, slice_start + source_start, slice_start + source_end, score)
        for start, end, source_start, source_end, score in passages
    ]
