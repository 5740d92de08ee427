"""Per-text NumPy routines for repeated passage detection.

Each text is a sequence of tokens (word shingles). For a given hash function, the Cartesian tree of
the tokens has the minimum at its root and the trees of the left and right intervals as children.
All subsequences that lie within a node's interval and contain the node have that token as their
min-hash, so one *compact window* represents them all (Peng, Wang and Deng, 2023). Recursion stops
at intervals shorter than a passage, which leaves about 2n / span windows for n tokens.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from citeloom.llm.shingles import HASH_MULTIPLIER, shingle_hashes, sorted_unique

WORD_CODE_BYTES = 4
BLOCK_TOKENS = 2**17

_WORD = re.compile(rb"\S+")
_TRUE_RUN_PATTERN = re.compile(b"\x01+")
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for repeated passages, and the min-hash matches (votes) a candidate needs.

    With the defaults, a passage of minimum length and similarity gets enough votes with probability
    0.98; recall is higher for longer or more similar ones. With ``exhaustive``, frequent quotes or
    variants cannot mask a source. Without it they may, but cost is never quadratic in their number.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 3
    exhaustive: bool = True

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and votes cannot outnumber hashes"
            )

    @property
    def span(self) -> int:
        """Minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1


def word_codes(data: bytes) -> bytes:
    """Hash each ASCII-lowercased word to four bytes, so words can be sliced by position.

    Words of up to 16 bytes are read as two integers, which vectorizes hashing for nearly all words.
    """
    padded = b" %b%b" % (data.lower(), b" " * 16)
    is_word = np.frombuffer(padded.translate(_IS_WORD_BYTE), bool)
    boundaries = (is_word[1:] != is_word[:-1]).nonzero()[0] + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64)
    for offset in (0, 8):
        hashes *= HASH_MULTIPLIER
        hashes ^= uint64_view[starts + offset] & _BYTE_MASKS.take(
            sizes - offset, mode="clip"
        )
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    for i in (sizes > 16).nonzero()[0]:
        hashes[i] = xxh3_64_intdigest(padded[starts[i] : starts[i] + sizes[i]])
    return hashes.astype(np.uint32).tobytes()


def compact_windows(rules: PassageRules, texts: Iterable[bytes]) -> np.ndarray:
    """Build compact windows from each text's ``word_codes``, for every hash function.

    Returns one array per field: text index, min-hash, first and last start of the ``span``-token
    subsequences the window represents, position of its minimum token, and that token's count in it.
    """
    sequences = [hash_word_shingles(codes, rules) for codes in texts]
    sizes = np.array([len(tokens) for tokens in sequences])
    eligible_idx = np.flatnonzero(sizes >= rules.span)
    block_ids = sizes[eligible_idx].cumsum() // BLOCK_TOKENS
    windows = [np.empty((6, 0), np.int64)]
    # Concatenate the texts in each block and build their trees together.
    for text_idx in (
        eligible_idx[block_ids == block_id] for block_id in np.unique(block_ids)
    ):
        hashes = np.concatenate([sequences[i] for i in text_idx])
        ends = sizes[text_idx].cumsum()
        starts = ends - sizes[text_idx]
        for _ in range(rules.hashes):
            hashes *= HASH_MULTIPLIER
            local_idx, *fields = _build_windows(
                hashes.view(np.int64), starts, ends, rules.span
            )
            windows.append((text_idx[local_idx], *fields))
    return np.concatenate(windows, axis=1)


def depth(firsts: np.ndarray, lasts: np.ndarray, size: int) -> np.ndarray:
    """Count the inclusive ranges covering each of ``size`` positions. None may cover the last."""
    return np.cumsum(
        np.bincount(firsts, None, size) - np.bincount(lasts + 1, None, size)
    )


def find_hot_start_ranges(
    rules: PassageRules, firsts: np.ndarray, lasts: np.ndarray, is_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Find the start ranges in a text's shared windows that could lose their votes to hot hashes.

    Returns None if no start is covered by enough windows for the text to contain a passage.
    """
    size = lasts.max() + 2
    coverage = depth(firsts, lasts, size)
    if coverage.max() < rules.votes:
        return None
    cold_coverage = depth(firsts[~is_hot], lasts[~is_hot], size)
    may_lose_votes = (coverage == rules.hashes) & (cold_coverage < rules.votes)
    boundaries = np.flatnonzero(np.diff(may_lose_votes, prepend=False)).astype(np.int32)
    return boundaries[::2], boundaries[1::2]


def exact_windows(
    rules: PassageRules, codes: bytes, firsts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash the full ``span``-token subsequence at every start in the given ranges.

    Returns each hash, its start, the distance back to an earlier occurrence in the same text (or
    0), and the number of following starts that repeat at the same distance. Those starts are
    omitted, so periodic text produces few rows.
    """
    sums = np.concatenate(
        [np.zeros(1, np.uint64), hash_word_shingles(codes, rules).cumsum()]
    ).view(np.int64)
    starts, _ = expand_ranges(firsts, ends)
    hashes = sums[starts + rules.span] - sums[starts]
    zeros = np.zeros_like(starts)
    if len(unique_hashes := sorted_unique(hashes)) == len(hashes):
        return hashes, starts, zeros, zeros
    keys = unique_hashes.searchsorted(hashes) * 2 * len(sums) + starts
    sorted_keys = np.sort(np.append(keys, -len(sums)))
    lags = (
        keys
        - sorted_keys[sorted_keys.searchsorted(keys - rules.min_words, "right") - 1]
    )
    lags[(lags < 0) | (lags >= len(sums))] = 0
    extends_run = (
        (lags > 0) & (np.diff(lags, prepend=0) == 0) & (np.diff(starts, prepend=0) == 1)
    )
    run_idx = np.flatnonzero(~extends_run)
    return (
        hashes[run_idx],
        starts[run_idx],
        lags[run_idx],
        np.diff(run_idx, append=len(starts)) - 1,
    )


def placed_tokens(
    rules: PassageRules,
    starts: np.ndarray,
    ends: np.ndarray,
    codes: bytes,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens in the ranges from ``lows`` to ``highs``, with their positions.

    Unless the search is exhaustive, tokens deep inside known passages (``starts`` to ``ends``) are
    skipped, since the sources of those passages represent them.
    """
    tokens = hash_word_shingles(codes, rules).view(np.int64)
    positions, _ = expand_ranges(lows, np.minimum(highs, len(tokens)))
    if len(starts) and not rules.exhaustive:
        is_uncovered = (
            depth(starts, ends - 1, len(tokens) + rules.shingle_words)[:-1] == 0
        )
        sums = np.concatenate([[0], is_uncovered.cumsum()])
        margin = 2 * rules.span
        uncovered_nearby = sums.take(positions + margin, mode="clip") - sums.take(
            positions - margin, mode="clip"
        )
        positions = positions[uncovered_nearby > 0]
    return tokens[positions], positions


def verified_passages(
    rules: PassageRules,
    codes: bytes,
    source_codes: bytes,
    firsts: np.ndarray,
    lasts: np.ndarray,
    shifts: np.ndarray,
    least_shift: int | None = None,
) -> list[tuple]:
    """Return the word ranges and similarity of each passage a text shares with a source.

    Colliding windows supply the candidate alignment shifts. Any range of consecutive exact-match
    blocks that meets the length and similarity thresholds is a passage, unless a longer one
    contains it. Passages never span a gap of passage length or more. When both inputs come from the
    same text, ``least_shift`` prevents words from matching themselves.
    """
    tokens = hash_word_shingles(codes, rules)
    source = hash_word_shingles(source_codes, rules)
    blocks = _find_exact_match_blocks(
        tokens, source, firsts, lasts + rules.span, shifts
    )
    if not blocks:
        return []
    least_shift = -len(source) if least_shift is None else least_shift
    blocks = _drop_redundant_blocks(blocks, rules.span)
    blocks = _add_shifted_blocks(tokens, source, blocks, rules.span, least_shift)
    gaps = (max(b[0] - a[1], abs(b[2] - a[3])) for a, b in pairwise(blocks))
    splits = [
        0,
        *(i for i, gap in enumerate(gaps, 1) if gap >= rules.span),
        len(blocks),
    ]
    trailing_words = rules.shingle_words - 1
    return [
        (start, end + trailing_words, source_start, source_end + trailing_words, score)
        for low, high in pairwise(splits)
        for start, end, source_start, source_end, score in _find_maximal_ranges(
            rules, tokens, source, blocks[low:high]
        )
    ]


def without_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Remove word ranges and their trailing whitespace; return the text and removed word count."""
    offsets = np.fromiter((word.start() for word in _WORD.finditer(data)), np.int64)
    offsets = np.append(offsets, len(data))
    segments = []
    removed_count = 0
    cursor = 0
    max_end = 0
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if end > max_end:
            segments.append(data[cursor : max(offsets[start], cursor)])
            removed_count += end - max(start, max_end)
            cursor, max_end = offsets[end], end
    return b"".join([*segments, data[cursor:]]), removed_count


def hash_word_shingles(codes: bytes, rules: PassageRules) -> np.ndarray:
    """Return the shingle hashes of a text's ``word_codes``, in order."""
    return shingle_hashes(
        np.frombuffer(codes, np.uint32).astype(np.uint64), rules.shingle_words
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all positions in the ranges, and each range's offset into it."""
    sizes = ends - starts
    offsets = sizes.cumsum() - sizes
    return np.arange(sizes.sum()) + (starts - offsets).repeat(sizes), offsets


def _build_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int
) -> tuple[np.ndarray, ...]:
    min_pos, left, right = _find_wide_nodes(values, starts, ends, span)
    first = np.maximum(left, min_pos - span + 1)
    last = np.minimum(min_pos, right - span)
    order = np.flatnonzero(first <= last)
    order = order[min_pos[order].argsort()]
    min_hashes = values[min_pos[order]]
    text_idx = ends.searchsorted(min_pos[order], "right")
    # Merge adjacent windows with the same token, or periodic text would yield one window per word.
    is_new_run = (min_hashes[1:] != min_hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    run_starts = np.flatnonzero(np.concatenate([[True], is_new_run]))
    run_ends = np.append(run_starts[1:], len(order))
    head = order[run_starts]
    tail = order[run_ends - 1]
    offset = starts[text_idx[run_starts]]
    positions = (first[head] - offset, last[tail] - offset, min_pos[head] - offset)
    return (
        text_idx[run_starts],
        min_hashes[run_starts],
        *positions,
        run_ends - run_starts,
    )


def _find_wide_nodes(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray, span: int
) -> np.ndarray:
    """Return the position and bounds of each Cartesian tree node that splits a wide interval.

    An interval is wide if it has at least ``span`` tokens. All trees are built together, level by
    level. Splitting at every occurrence of the minimum keeps the trees of repetitive texts shallow.
    """
    levels = []
    positions = _find_candidate_minima(values, span)
    values = values[positions]
    while len(lows):
        starts = positions.searchsorted(lows)
        ends = positions.searchsorted(highs)
        idx, offsets = expand_ranges(starts, ends)
        candidates = values[idx]
        min_pos = positions[
            idx[
                candidates
                == np.minimum.reduceat(candidates, offsets).repeat(ends - starts)
            ]
        ]
        interval_idx = lows.searchsorted(min_pos, "right") - 1
        left = lows[interval_idx]
        right = highs[interval_idx]
        left[1:] = np.maximum(left[1:], min_pos[:-1] + 1)
        levels.append((min_pos, left, right))
        rightmost = min_pos[min_pos.searchsorted(highs) - 1]
        lows = np.concatenate([left, rightmost + 1])
        highs = np.concatenate([min_pos, highs])
        is_wide = highs - lows >= span
        lows = np.sort(lows[is_wide])
        highs = np.sort(highs[is_wide])
    return np.concatenate(levels, axis=1)


def _find_candidate_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Return the few positions that can be the minimum of an interval of ``span`` or more tokens.

    With buckets of half a span, such an interval fully covers the position's bucket or a neighbour.
    """
    width = (span + 1) // 2
    bucket_minima = np.pad(
        np.minimum.reduceat(values, np.arange(0, len(values), width)), 1, "edge"
    )
    limits = np.maximum.reduce(
        [bucket_minima[:-2], bucket_minima[1:-1], bucket_minima[2:]]
    )
    return np.flatnonzero(values <= limits.repeat(width)[: len(values)])


def _find_exact_match_blocks(
    tokens: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shifts: np.ndarray,
) -> list[list[int]]:
    """Return text and source bounds for each run of equal tokens in shifted ranges, in order."""
    blocks = []
    for start, end, shift in zip(starts.tolist(), ends.tolist(), shifts.tolist()):
        low, high = max(start, shift), min(end, len(source) + shift)
        if low < high:
            match_mask = (
                tokens[low:high] == source[low - shift : high - shift]
            ).tobytes()
            spans = (
                (low + run.start(), low + run.end())
                for run in _TRUE_RUN_PATTERN.finditer(match_mask)
            )
            blocks += (
                [first, last, first - shift, last - shift] for first, last in spans
            )
    return blocks


def _group_matches_into_blocks(
    text_pos: np.ndarray, source_pos: np.ndarray
) -> list[list[int]]:
    """Group matched positions into blocks that are contiguous in both the text and the source."""
    is_boundary = np.ones(len(text_pos) + 1, bool)
    is_boundary[1:-1] = (text_pos[1:] != text_pos[:-1] + 1) | (
        source_pos[1:] != source_pos[:-1] + 1
    )
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    bounds = [
        text_pos[is_start],
        text_pos[is_end] + 1,
        source_pos[is_start],
        source_pos[is_end] + 1,
    ]
    return np.transpose(bounds).tolist()


def _add_shifted_blocks(
    tokens: np.ndarray,
    source: np.ndarray,
    blocks: list[list[int]],
    span: int,
    least_shift: int,
) -> list[list[int]]:
    """Add blocks that contain no min-hash and were shifted by a word insertion or deletion.

    Each unmatched token is aligned as closely as possible to the position its nearest block implies.
    """
    if blocks[0][1] - blocks[0][0] == len(tokens):
        return blocks
    order = source.argsort(kind="stable")
    sorted_source = source[order]
    ranks = sorted_source.searchsorted(tokens)
    is_pending = sorted_source.take(ranks, mode="clip") == tokens
    for start, end, *_ in blocks:
        is_pending[start:end] = False
    while len(text_pos := np.flatnonzero(is_pending)):
        starts, ends, source_starts, _ = np.array(blocks).T
        nearest_block = ((ends[:-1] + starts[1:]) // 2).searchsorted(text_pos)
        expected_pos = text_pos - (starts - source_starts)[nearest_block]
        keys = sorted_source.searchsorted(sorted_source) * len(source) + order
        idx = keys.searchsorted(
            ranks[text_pos] * len(source) + expected_pos.clip(0, len(source) - 1)
        )
        candidates = order.take([idx - 1, idx], mode="clip")
        is_valid = (source[candidates] == tokens[text_pos]) & (
            text_pos - candidates >= least_shift
        )
        distances = np.where(is_valid, abs(candidates - expected_pos), span)
        is_near = distances.min(axis=0) < span
        if not is_near.any():
            break
        source_pos = np.where(distances[0] <= distances[1], *candidates)
        blocks = _drop_redundant_blocks(
            blocks + _group_matches_into_blocks(text_pos[is_near], source_pos[is_near]),
            span,
        )
        is_pending[text_pos[is_near]] = False
    return blocks


def _drop_redundant_blocks(blocks: list[list[int]], span: int) -> list[list[int]]:
    """Sort blocks and drop those covered by others, since periodic text has many alignments.

    Two blocks replace a third only if each is long enough to be a passage on its own.
    """
    result = []
    for start, end, *source_bounds in sorted(
        blocks, key=lambda block: (block[0], -block[1], block[2])
    ):
        if not result or end > result[-1][1]:
            earlier_start, earlier_end = result[-2][:2] if len(result) > 1 else (0, 0)
            if (
                start <= earlier_end
                and min(end - start, earlier_end - earlier_start) >= span
            ):
                result.pop()
            result.append([start, end, *source_bounds])
    return result


def _find_maximal_ranges(
    rules: PassageRules, tokens: np.ndarray, source: np.ndarray, blocks: list[list[int]]
) -> Iterator[tuple]:
    """Yield text bounds, source bounds and similarity for each maximal qualifying block range."""
    starts, ends, source_starts, source_ends = zip(*blocks)
    text_slice = slice(starts[0], ends[-1])
    source_slice = slice(min(source_starts), max(source_ends))
    if text_slice.stop - text_slice.start < rules.span:
        return
    score = (
        _jaccard(tokens[text_slice], source[source_slice]) if len(blocks) > 1 else 1.0
    )
    if score >= rules.similarity:
        yield text_slice.start, text_slice.stop, source_slice.start, source_slice.stop, score
        return
    starts, ends, source_starts, source_ends = bounds = np.array(blocks).T
    local_bounds = bounds - [
        [text_slice.start],
        [text_slice.start],
        [source_slice.start],
        [source_slice.start],
    ]
    limits = _compute_block_limits(
        rules.similarity, tokens[text_slice], source[source_slice], *local_bounds
    )
    max_end = 0
    for i, (start, limit) in enumerate(zip(starts.tolist(), limits.tolist())):
        if limit <= i or ends[limit - 1] < max(max_end + 1, start + rules.span):
            continue
        stops, num_blocks = ends[i:limit], limit - i
        lows = np.minimum.accumulate(source_starts[i:limit])
        highs = np.maximum.accumulate(source_ends[i:limit])
        # Score all ranges at once from the block at which each token first appears on each side.
        text_pos = np.arange(start, stops[-1])
        source_pos = np.arange(lows[-1], highs[-1])
        vocab, ids = np.unique(
            np.concatenate([tokens[text_pos], source[source_pos]]), return_inverse=True
        )
        first_seen = np.full((2, len(vocab)), num_blocks)
        np.minimum.at(
            first_seen[0], ids[: len(text_pos)], stops.searchsorted(text_pos, "right")
        )
        source_block_idx = np.maximum(
            highs.searchsorted(source_pos, "right"), (-lows).searchsorted(-source_pos)
        )
        np.minimum.at(first_seen[1], ids[len(text_pos) :], source_block_idx)
        shared_counts = np.bincount(first_seen.max(axis=0), None, num_blocks)[
            :num_blocks
        ].cumsum()
        scores = (
            shared_counts
            / np.bincount(first_seen.min(axis=0), None, num_blocks)[
                :num_blocks
            ].cumsum()
        )
        valid_idx = np.flatnonzero(
            (scores >= rules.similarity) & (stops - start >= rules.span)
        )
        if len(valid_idx) and stops[last := valid_idx[-1]] > max_end:
            max_end = int(stops[last])
            yield start, max_end, int(lows[last]), int(highs[last]), float(scores[last])


def _compute_block_limits(
    similarity: float, tokens: np.ndarray, source: np.ndarray, *blocks: np.ndarray
) -> np.ndarray:
    """For each starting block, return the block index from which no range can reach ``similarity``.

    A token that occurs only once across both sides cannot be shared. Assuming all other tokens are
    shared gives an upper bound on a range's similarity as a difference of two prefix sums.
    """
    _, ids, counts = np.unique(
        np.append(tokens, source), return_inverse=True, return_counts=True
    )
    singleton_sums = np.concatenate([[0], np.cumsum(counts[ids] == 1)])

    def prefix_score(text_pos: np.ndarray, source_pos: np.ndarray) -> np.ndarray:
        return (
            text_pos
            - singleton_sums[text_pos]
            - similarity * (text_pos + singleton_sums[len(tokens) + source_pos])
        )

    starts, ends, source_starts, source_ends = blocks
    suffix_max = np.maximum.accumulate(prefix_score(ends, source_ends)[::-1])
    return len(suffix_max) - suffix_max.searchsorted(
        prefix_score(starts, source_starts) - 1e-6
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    sets = [sorted_unique(left), sorted_unique(right)]
    union_size = len(sorted_unique(np.concatenate(sets)))
    return (len(sets[0]) + len(sets[1]) - union_size) / union_size
