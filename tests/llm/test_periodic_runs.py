"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import random
from itertools import product

import pytest

from citeloom.llm.periodic_runs import (
    RunRules,
    collapse_runs,
    collapsed,
    most_repeated_run,
)
from citeloom.llm.squares import LastOccurrenceTree, SuffixAutomaton, find_maximal_runs
from tests.llm.support import (
    kept_clashes,
    make_documents_df,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import bag, collect_as_dict, plan


def reference_runs(items, rules=RunRules()):
    """Return each maximal run with its smallest period, trying periods in ascending order."""
    periods = {}
    for period in range(1, len(items) // rules.min_repeats + 1):
        start = 0
        for pos in range(len(items) - period + 1):
            if pos + period == len(items) or items[pos] != items[pos + period]:
                length = pos + period - start
                if length >= max(rules.min_words, rules.min_repeats * period):
                    periods.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_remove_repeats(items, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [item for n, item in enumerate(items) if n not in dropped]


def make_nested_repeats(rng, vocabulary, depth=3):
    """Generate randomly truncated repeats so runs nest, overlap and narrowly miss the thresholds."""
    if not depth:
        return rng.choices(vocabulary, k=rng.randint(1, 3))
    parts = []
    for _ in range(rng.randint(1, 3)):
        unit = make_nested_repeats(rng, vocabulary, rng.randrange(depth))
        parts += (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]
    return parts[:400]


def fibonacci_word(length):
    previous, current = "b", "a"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_maximal_runs_match_reference_for_all_short_sequences():
    sequences = [
        *product("ab", repeat=12),
        *product("abc", repeat=7),
        fibonacci_word(600),
    ]
    for items in sequences:
        assert sorted(find_maximal_runs(items, 2, 2)) == sorted(
            reference_runs(items, RunRules(2, 2))
        )


def test_append_reports_squares_ending_at_each_word():
    automaton = SuffixAutomaton()
    squares = [sorted(automaton.append(word)) for word in "abaabaa"]
    assert squares == [[], [], [], [(1, 1)], [], [(3, 3)], [(1, 1), (3, 4)]]


@pytest.mark.parametrize(
    "rules", [RunRules(), RunRules(2, 2), RunRules(1, 3), RunRules(20, 5)]
)
def test_splitting_at_rare_words_preserves_all_runs(rules):
    rng = random.Random(rules.min_words)
    for _ in range(400):
        items = make_nested_repeats(rng, words(rng, rng.choice((2, 3, 30))))
        runs, text, n_removed = collapsed(rules, " ".join(items).encode())
        assert runs == reference_runs(items, rules)
        expected_words = reference_remove_repeats(items, runs)
        assert text == (" ".join(expected_words).encode() if runs else None)
        assert n_removed == len(items) - len(expected_words)


@pytest.mark.parametrize(
    "items",
    ["a" * 20_000, fibonacci_word(20_000), "".join("a" * n + "b" for n in range(200))],
    ids=["one word", "fibonacci", "growing"],
)
def test_rotation_count_is_bounded_for_long_suffix_link_paths(monkeypatch, items):
    rotations = []
    original_rotate = LastOccurrenceTree._rotate
    monkeypatch.setattr(
        LastOccurrenceTree,
        "_rotate",
        lambda tree, node: rotations.append(original_rotate(tree, node)),
    )
    find_maximal_runs(items, 6, 4)
    assert len(rotations) < 15 * len(items)


def test_removes_repeats_and_preserves_whitespace(spark):
    texts = [
        " Title\n\nno no no no no no\tend ",
        "no no no no no",
        "x a b a b a b a b a y",
        "A a A a A a a A",
        "é é " * 6,
        "b b b b b b c " * 4,
    ]
    result_df = collapse_runs(make_documents_df(spark, texts)).withColumn(
        "best", most_repeated_run()
    )
    rows = collect_as_dict(
        result_df, "doc_id", "text", "runs", "n_removed_words", "best"
    )
    inner_runs = [(start, 6, 1) for start in (7, 14, 21)]
    assert rows == {
        0: (" Title\n\nno\tend ", [(1, 6, 1)], 5, (1, 6, 1)),
        1: (texts[1], [], 0, None),
        2: ("x a b y", [(1, 9, 2)], 7, (1, 9, 2)),
        3: (texts[3], [], 0, None),
        4: ("é é ", [(0, 6, 1)], 5, (0, 6, 1)),
        5: ("b c ", [(0, 6, 1), (0, 28, 7), *inner_runs], 26, (0, 6, 1)),
    }


def test_handles_edge_case_rows(spark):
    unit, repeated = make_text(1, 50_000), "go " * 9
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, repeated),
        (4, repeated),
        (None, repeated),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (5, " ".join([unit] * 5))]), "found"
    )
    actual = collapse_runs(
        docs_df.selectExpr("*", "0 AS n_chars", "'old' AS runs")
    ).collect()
    collapsed_values = ("go ", 3, [(0, 9, 1)])
    assert bag((row.doc_id, row.text, row.n_chars, row.runs) for row in actual) == bag(
        [
            *((1, None, None, []), (2, "", 0, []), (3, " \n", 2, [])),
            *(
                (4, *collapsed_values),
                (4, *collapsed_values),
                (None, *collapsed_values),
            ),
            (5, unit, len(unit), [(0, 250_000, 50_000)]),
        ]
    )
    assert all(kept_clashes(row, "found") for row in actual)
    assert collapse_runs(table(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RunRules(min_repeats=1)


def test_evaluates_udf_once_without_shuffle(spark, sample_dir):
    result_df = collapse_runs(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    query_plan = plan(result_df.filter("size(runs) > 0"))
    assert query_plan.count("ArrowEvalPython") == 1 and "Exchange" not in query_plan
