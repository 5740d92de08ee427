"""Per-text NumPy routines for finding passage sources masked by hot hashes.

A window votes for the earliest text containing its min-hash, which may quote only part of the
passage. All tokens around such votes are indexed. A passage starts and ends with a token found in
an earlier text, and consists mostly of such tokens. This prunes nearly every frequent line without
any comparison; for the rest, a few *probe* tokens retrieve every candidate source.
"""

import numpy as np

from citeloom.llm.compact_windows import PassageRules, depth

# Token frequency from which it pays to prune texts where the token cannot be a passage's rarest.
PRUNING_HOLDER_THRESHOLD = 32
# Approximate reduction factor from that pruning. Both constants affect only search cost.
PRUNING_GAIN = 16


def find_hot_token_ranges(
    rules: PassageRules, firsts: np.ndarray, lasts: np.ndarray, is_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token range around each run of starts with enough votes and any hot window."""
    size, margin = lasts.max() + 2, rules.span // 2
    starts = np.flatnonzero(depth(firsts, lasts, size) >= rules.votes).astype(np.int32)
    in_hot_window = depth(firsts[is_hot], lasts[is_hot], size)[starts] > 0
    run_starts = np.flatnonzero(
        np.diff(starts, prepend=-np.inf) > rules.span + 2 * margin
    )
    is_hot_run = np.logical_or.reduceat(in_hot_window, run_starts)
    lows = starts[run_starts][is_hot_run]
    highs = np.maximum.reduceat(starts, run_starts)[is_hot_run]
    return np.maximum(lows - margin, 0), highs + rules.span + margin


def probes(
    rules: PassageRules,
    starts: np.ndarray,
    ends: np.ndarray,
    places: np.ndarray,
    holders: np.ndarray,
    hashes: np.ndarray,
    *more: np.ndarray,
) -> list[np.ndarray]:
    """Select probe tokens such that any source of words outside known passages contains one.

    ``places`` holds the sorted positions of tokens found in earlier texts. For each probe, returns
    the first and last start of the segment to compare, whether it only needs matching against
    ``sifted_tokens``, and its position, frequency (``holders``), hash and any ``more`` fields.
    """
    size = max(places[-1] + rules.shingle_words, ends.max(initial=0)) + 1
    uncovered_sums = np.concatenate(
        [[0], np.cumsum(depth(starts, ends - 1, size) == 0)]
    )
    is_uncovered = uncovered_sums[places + rules.shingle_words] > uncovered_sums[places]
    candidates = np.flatnonzero(_may_repeat(rules, places, is_uncovered, rules.span))
    results = [np.empty((4, 0), np.int64)]
    costs = (holders + float(PRUNING_HOLDER_THRESHOLD)) ** 2
    splits = np.flatnonzero(np.diff(places[candidates]) > rules.span) + 1
    for segment in filter(len, np.split(candidates, splits)):
        # A source shares both an uncovered token and a rarest token, so probe the cheaper set.
        rarest = segment[
            _may_be_rarest(
                rules, places[segment], holders[segment], is_uncovered[segment]
            )
        ]
        probe_idx, use_pruning = segment[is_uncovered[segment]], False
        no_repeats = ~_is_near_repeated_token(
            rules, places[segment], hashes[segment], places[rarest]
        )
        can_prune = no_repeats & (holders[rarest] >= PRUNING_HOLDER_THRESHOLD)
        if (costs[rarest] / np.where(can_prune, PRUNING_GAIN, 1)).sum() < costs[
            probe_idx
        ].sum():
            probe_idx, use_pruning = rarest, can_prune
        first = places[segment[0]]
        last = places[segment[-1]] + 1 - rules.span
        results.append(np.broadcast_arrays(first, last, use_pruning, probe_idx))
    firsts, lasts, pruning_flags, probe_idx = np.concatenate(results, axis=1)
    fields = (field[probe_idx] for field in (places, holders, hashes, *more))
    return [firsts, lasts, pruning_flags > 0, *fields]


def sifted_tokens(
    rules: PassageRules, places: np.ndarray, holders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter a source's shared tokens to frequent ones that can be a passage's rarest shared token.

    For a passage of distinct tokens, the source range is nearly passage length and consists mostly
    of shared tokens. A token repeated in the source may count only once, so it is never a gap.
    """
    _, token_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    freq_buckets = np.log2(holders).astype(int)
    is_repeated = counts[token_ids] > 1
    keep_mask = np.zeros(len(places), bool)
    min_length = int(rules.similarity * rules.span)
    for bucket in np.unique(freq_buckets[holders >= PRUNING_HOLDER_THRESHOLD]):
        common_idx = np.flatnonzero((freq_buckets >= bucket) | is_repeated)
        in_bucket = freq_buckets[common_idx] == bucket
        keep_mask[common_idx] |= in_bucket & _may_repeat(
            rules, places[common_idx], in_bucket, min_length
        )
    return hashes[keep_mask], places[keep_mask]


def adding_words(
    known_starts: np.ndarray,
    known_ends: np.ndarray,
    sources: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    *more: np.ndarray,
) -> list[np.ndarray]:
    """Keep passages with at least one word not covered by a known or earlier-listed passage."""
    size = max(ends.max(), known_ends.max(initial=0)) + 1
    is_covered = depth(known_starts, known_ends - 1, size) > 0
    keep_idx = []
    for i, (start, end) in enumerate(zip(starts, ends)):
        if not is_covered[start:end].all():
            is_covered[start:end] = True
            keep_idx.append(i)
    return [field[keep_idx] for field in (sources, starts, ends, *more)]


def _is_near_repeated_token(
    rules: PassageRules, places: np.ndarray, hashes: np.ndarray, query_pos: np.ndarray
) -> np.ndarray:
    """Flag query positions that lie in a minimum-length passage containing a shared token twice."""
    order = hashes.argsort(kind="stable")
    offsets = places[order] - places[0]
    sorted_hashes = hashes[order]
    is_repeat = (sorted_hashes[1:] == sorted_hashes[:-1]) & (
        np.diff(offsets) < rules.span
    )
    lows = np.maximum(offsets[1:][is_repeat] - rules.span + 1, 0)
    highs = offsets[:-1][is_repeat] + rules.span - 1
    return depth(lows, highs, offsets.max() + rules.span + 1)[query_pos - places[0]] > 0


def _may_repeat(
    rules: PassageRules, places: np.ndarray, is_target: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag positions in a range that is long and dense enough and contains a target position."""
    indices = np.arange(len(places))
    gaps = np.diff(places, prepend=places[0])
    prefix_scores = (
        indices - rules.similarity * places - len(places) * np.cumsum(gaps > rules.span)
    )
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    lasts = indices[-1] - suffix_max.searchsorted(
        prefix_scores + rules.similarity - 1 - 1e-6
    )
    target_sums = np.concatenate([[0], is_target.cumsum()])
    is_valid = (places[lasts] - places + 1 >= min_length) & (
        target_sums[lasts + 1] > target_sums[:-1]
    )
    return depth(indices[is_valid], lasts[is_valid], len(places) + 1)[:-1] > 0


def _may_be_rarest(
    rules: PassageRules,
    places: np.ndarray,
    holders: np.ndarray,
    is_uncovered: np.ndarray,
) -> np.ndarray:
    """Flag tokens that can form a passage using only tokens of similar or higher frequency."""
    freq_buckets = np.log2(holders).astype(int)
    result = np.zeros(len(places), bool)
    for bucket in np.unique(freq_buckets):
        common_idx = np.flatnonzero(freq_buckets >= bucket)
        result[common_idx] = _may_repeat(
            rules, places[common_idx], is_uncovered[common_idx], rules.span
        )
    return result
