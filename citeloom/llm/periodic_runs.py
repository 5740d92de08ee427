"""Detect and collapse consecutive exact repeats in a text, as left by stuck generators or scrapers.

A *run* is a maximal span in which words one ``period`` apart are identical, where the period is the
smallest for which this holds. The suffix automaton in ``squares`` finds periods of any length. Each
text is processed in the task that reads it, so no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    build_text_updates,
    text_bytes,
    unpack_rows,
)
from citeloom.llm.shingles import shingle_hashes, word_hashes
from citeloom.llm.squares import find_maximal_runs
from citeloom.llm.tasks import make_arrow_udf

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
# Prefilter shingle size in words. A text is split at shingles too rare in it to be part of a run.
CUT_WORDS = 3

_WORD = re.compile(WORD_PATTERN.encode())
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))

Run = tuple[int, int, int]


@dataclass(frozen=True)
class RunRules:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    @cached_property
    def fewest_occurrences(self) -> int:
        """Lower bound on how often each ``CUT_WORDS``-word shingle of a run occurs in that run."""
        periods = range(1, max(self.min_words, CUT_WORDS) + 1)
        return min(
            (max(self.min_words, self.min_repeats * period) - CUT_WORDS + 1) // period
            for period in periods
        )


def collapse_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Collapse periodic runs in each row's ``text``, and add ``runs`` and ``n_removed_words``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a
    ``start``, ``length`` and ``period`` that refer to the original text. Runs are sorted by start,
    then period, and may overlap or be nested. A word is removed, along with its preceding
    whitespace, if it lies in any run after that run's first period.

    Texts without runs, including null and empty ones, are unchanged. Rows are independent, so ids
    may be null or duplicated. Time and memory are roughly linear in the text length.
    """
    collapse_udf = make_arrow_udf(
        docs.sparkSession,
        partial(collapsed, rules),
        f"runs {RUNS_SCHEMA}, text binary, removed long",
    )
    df = docs.select(
        F.struct("*").alias("row"), collapse_udf(text_bytes()).alias("found")
    )
    text = F.coalesce(
        F.col("found.text").cast("string"), F.col("row.text").cast("string")
    )
    extra_cols = {
        "runs": F.col("found.runs"),
        "n_removed_words": F.col("found.removed"),
    }
    return unpack_rows(df, **build_text_updates(docs, text), **extra_cols)


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), max_by_repeats)


def collapsed(rules: RunRules, data: bytes) -> tuple[list[Run], bytes | None, int]:
    """Return a text's runs, the collapsed text (None without runs) and the removed word count."""
    candidate_ranges = _find_candidate_ranges(rules, word_hashes(data))
    if not candidate_ranges:
        return [], None, 0
    end_offsets = _find_word_end_offsets(data)
    runs = [
        (range_start + start, length, period)
        for range_start, range_end in candidate_ranges
        for start, length, period in find_maximal_runs(
            _iter_words(data, end_offsets[range_start], end_offsets[range_end]),
            rules.min_words,
            rules.min_repeats,
        )
    ]
    runs.sort(key=lambda run: (run[0], run[2]))
    return (runs, *_remove_repeats(data, end_offsets, runs)) if runs else ([], None, 0)


def _find_candidate_ranges(rules: RunRules, hashes: np.ndarray) -> list[list[int]]:
    """Return the word ranges that may contain runs, split at positions no run can cross.

    Hash collisions can only widen a range, and the automaton compares the actual words.
    """
    min_count = rules.fewest_occurrences
    if min_count < 2:
        return [[0, len(hashes)]]
    shingles = shingle_hashes(hashes, CUT_WORDS)
    sorted_shingles = np.sort(shingles)
    frequent = sorted_shingles[min_count - 1 :][
        sorted_shingles[min_count - 1 :] == sorted_shingles[: 1 - min_count]
    ]
    if not len(frequent):
        return []
    is_frequent = (
        frequent.take(frequent.searchsorted(shingles), mode="clip") == shingles
    )
    ranges = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False)).reshape(
        -1, 2
    )
    ranges[:, 1] += CUT_WORDS - 1
    return ranges[ranges[:, 1] - ranges[:, 0] >= rules.min_words].tolist()


def _find_word_end_offsets(data: bytes) -> np.ndarray:
    """Return the byte offset at which the first n words end, for n from 0 to the word count."""
    is_word = _IS_WORD_BYTE[np.frombuffer(data + b" ", np.uint8)]
    return np.concatenate([[0], np.flatnonzero(is_word[:-1] > is_word[1:]) + 1])


def _iter_words(data: bytes, start: int, end: int) -> Iterator[bytes]:
    """Iterate over the words in a byte range, interned so that the automaton stores each once."""
    interned: dict[bytes, bytes] = {}
    return (
        interned.setdefault(word := match[0], word)
        for match in _WORD.finditer(data, start, end)
    )


def _remove_repeats(
    data: bytes, end_offsets: np.ndarray, runs: Sequence[Run]
) -> tuple[bytes, int]:
    chunks, cursor, n_removed = [], 0, 0
    for repeat_start, repeat_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        if repeat_end > cursor:
            repeat_start = max(repeat_start, cursor)
            chunks.append(data[end_offsets[cursor] : end_offsets[repeat_start]])
            n_removed = n_removed + repeat_end - repeat_start
            cursor = repeat_end
    return b"".join([*chunks, data[end_offsets[cursor] :]]), n_removed
