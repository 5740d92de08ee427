"""Tests for repeated passage detection and compact windows against brute-force references."""

import random
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from citeloom.llm import queries
from citeloom.llm.compact_windows import (
    PassageRules,
    compact_windows,
    find_hot_start_ranges,
    hash_word_shingles,
    verified_passages,
    without_words,
    word_codes,
)
from citeloom.llm.contested import sifted_tokens
from citeloom.llm.passage_tiles import tile_passages
from citeloom.llm.passages import find_repeated_passages, remove_repeated_passages
from citeloom.llm.shingles import HASH_MULTIPLIER, shingle_hashes
from citeloom.sources.scratch import materialize
from tests.llm.support import (
    apply_random_edits,
    kept_clashes,
    make_documents_df,
    plain_words,
    make_text,
    runs,
    load_sample_texts,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import bag, collect_as_dict


def covered_words(texts, passages):
    """Validate each passage and return the covered word positions per document."""
    doc_words = {doc_id: plain_words(text) for doc_id, text in texts.items()}
    covered = defaultdict(set)
    for row in passages:
        target = doc_words[row.doc_id][row.start_word : row.end_word]
        source = doc_words[row.source_doc_id][
            row.source_start_word : row.source_end_word
        ]
        target_set = set(runs(target, 5))
        source_set = set(runs(source, 5))
        assert row.similarity == pytest.approx(
            len(target_set & source_set) / len(target_set | source_set)
        )
        assert row.similarity >= 0.8 and len(target) >= 50
        assert (row.source_doc_id, row.source_start_word) < (row.doc_id, row.start_word)
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    return covered


def assert_no_verbatim_repeat_is_missed(texts, covered):
    first_seen = {}
    for doc_id, text in sorted(texts.items()):
        for start, ngram_hash in enumerate(map(hash, runs(plain_words(text), 50))):
            if first_seen.setdefault(ngram_hash, (doc_id, start)) <= (
                doc_id,
                start - 50,
            ):
                assert covered[doc_id].issuperset(range(start, start + 50)), (
                    doc_id,
                    start,
                )


def reference_repeats(target, source):
    """Return word positions in sufficiently long and similar ranges between two shared shingles."""
    shingles = runs(target, 5)
    source_shingles = runs(source, 5)
    repeated = set()
    matches = [
        (n, source_shingles.index(s))
        for n, s in enumerate(shingles)
        if s in source_shingles
    ]
    for (start, source_start), (last, source_last) in combinations(matches, 2):
        if last - start >= 45:
            left = set(shingles[start : last + 1])
            right = set(source_shingles[source_start : source_last + 1])
            if len(left & right) / len(left | right) >= 0.8:
                repeated.update(range(start, last + 5))
    return repeated


def verified_words(target, source):
    codes = (word_codes(" ".join(text).encode()) for text in (target, source))
    source_shingles = runs(source, 5)
    shift = next(
        n - source_shingles.index(s)
        for n, s in enumerate(runs(target, 5))
        if s in source_shingles
    )
    passages = verified_passages(
        PassageRules(), *codes, *np.array([[0], [len(target) - 50], [shift]])
    )
    return {pos for start, end, *_ in passages for pos in range(start, end)}


def test_detects_passage_spanning_max_gap():
    source = words(random.Random(1), 87)
    target = [f"other{n}" if n in (39, 79) else word for n, word in enumerate(source)]
    assert (
        verified_words(target, source)
        == reference_repeats(target, source)
        == set(range(79))
    )


def test_verification_matches_reference_with_random_edits():
    rng = random.Random(2)
    for _ in range(150):
        source = words(rng, rng.randint(60, 160))
        target = apply_random_edits(rng, source, rng.randint(1, 8))
        assert verified_words(target, source) == reference_repeats(target, source)


def test_starts_are_hot_when_all_hashes_are_shared_and_too_few_are_certain():
    def get_hot_ranges(*windows):
        result = find_hot_start_ranges(
            PassageRules(hashes=3, votes=2), *map(np.array, zip(*windows))
        )
        return result and list(zip(*result))

    assert get_hot_ranges((0, 4, True), (5, 9, True)) is None
    assert get_hot_ranges((0, 5, True), (5, 9, True)) == []
    third_hash = [(0, 2, True), (3, 6, False), (7, 8, True), (9, 9, True)]
    assert get_hot_ranges((0, 9, True), (0, 9, False), *third_hash) == [(0, 3), (7, 10)]


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1_000])
def test_windows_match_min_hash_of_every_subsequence(vocabulary):
    rng = random.Random(vocabulary)
    rules = PassageRules(min_words=12, shingle_words=2, hashes=3)
    for length in (0, 11, 12, 13, 40, 300):
        data = " ".join(str(rng.randrange(vocabulary)) for _ in range(length)).encode()
        hashes = shingle_hashes(
            np.frombuffer(word_codes(data), np.uint32).astype(np.uint64), 2
        )
        expected = []
        for _ in range(rules.hashes):
            hashes = hashes * HASH_MULTIPLIER
            expected += enumerate(
                map(min, runs(hashes.view(np.int64).tolist(), rules.span))
            )
        windows = compact_windows(rules, map(word_codes, [data, b"", data]))
        actual = [
            (text_id, start, value)
            for text_id, value, first, last, *_ in windows.T.tolist()
            for start in range(first, last + 1)
        ]
        assert sorted(actual) == sorted(
            (text_id, *entry) for text_id in (0, 2) for entry in expected
        )


def test_word_codes_map_one_to_one_to_words():
    edge_cases = [
        f"{'x' * size}{end}"
        for size in range(20)
        for end in ("a", "A", "b", "\x00", "\x1c")
    ]
    text = "\x0b \n".join([*edge_cases, *words(random.Random(1), 5_000), *edge_cases])
    codes = np.frombuffer(word_codes(text.encode()), np.uint32).tolist()
    word_code_pairs = set(zip(plain_words(text), codes, strict=True))
    assert len(word_code_pairs) == len(set(codes)) == len(set(plain_words(text)))


def test_window_count_is_bounded_even_for_periodic_text():
    rules = PassageRules()
    assert (
        len(compact_windows(rules, [word_codes(b"again and " * 5_000)])[0])
        == rules.hashes
    )
    assert (
        len(compact_windows(rules, [word_codes(make_text(1, 10_000).encode())])[0])
        < 2_800
    )


def test_detects_all_verbatim_repeats_in_sample(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    covered = covered_words(
        texts, queries.repeated_passages(spark, sample_dir).collect()
    )
    assert_no_verbatim_repeat_is_missed(texts, covered)


def test_detects_injected_duplicate_passages(spark, at_scale):
    rng, texts, injected = random.Random(1), [], {}

    def add_document(passage, is_repeat=False):
        # Use unique boundary words so a match cannot accidentally extend past the passage.
        prefix = [*words(rng, rng.randint(0, 80)), f"start{len(texts)}"]
        suffix = [f"end{len(texts)}", *words(rng, rng.randint(0, 80))]
        if is_repeat:
            injected[len(texts)] = set(range(len(prefix), len(prefix) + len(passage)))
        texts.append(" ".join([*prefix, *passage, *suffix]))

    # Earlier documents contain every shingle of these passages, but never the full passage.
    for _ in range(12):
        passage = words(rng, 50)
        for start in range(0, 40, 4):
            add_document(words(rng, 50) + passage[start : start + 14])
        add_document(passage)
        add_document(passage, is_repeat=True)
    for n_edits, length in [(0, 60), (1, 100), (3, 300)] * 3:
        passage = words(rng, length)
        add_document(passage)
        for _ in range(12):
            add_document(apply_random_edits(rng, passage, n_edits), is_repeat=True)
    too_short = words(rng, 49)
    periodic = words(rng, 3) * 60
    for _ in range(2):
        add_document(too_short)
        add_document(periodic, is_repeat=True)

    passages = find_repeated_passages(make_documents_df(spark, texts)).collect()
    covered = covered_words(dict(enumerate(texts)), passages)
    assert covered.keys() == injected.keys()
    for doc_id, positions in injected.items():
        assert covered[doc_id] <= positions and len(covered[doc_id]) >= 0.7 * len(
            positions
        )
    assert_no_verbatim_repeat_is_missed(dict(enumerate(texts)), covered)


def test_earlier_excerpts_and_variants_do_not_mask_source(spark, at_scale):
    rng, distractors, pairs = random.Random(3), [], []

    def pad_passage(passage):
        return " ".join([*words(rng, 40), *passage, *words(rng, 40)])

    def edit_words(passage, *positions):
        return [
            f"{word}x" if n in positions else word for n, word in enumerate(passage)
        ]

    for trial in range(90):
        passage = words(rng, 60)
        excerpts = [passage[:45], passage[15:], passage[8:53]]
        variants = [edit_words(passage, 10, 45), edit_words(passage, 18, 52)]
        distractors += map(
            pad_passage, [excerpts[:1], excerpts * 2, variants][trial % 3]
        )
        pairs += [pad_passage(passage), pad_passage(edit_words(passage, 30))]

    def find_duplicate_ids(texts):
        passages = find_repeated_passages(table(spark, texts.items())).collect()
        covered = covered_words(texts, passages)
        return {
            n
            for n in covered
            if n >= len(distractors) and covered[n] >= set(range(40, 100))
        }

    baseline_ids = find_duplicate_ids(dict(enumerate(pairs, len(distractors))))
    assert len(baseline_ids) == 90
    assert (
        len(baseline_ids - find_duplicate_ids(dict(enumerate(distractors + pairs))))
        == 0
    )


def test_recall_with_distractors_before_and_after_source(spark):
    rng, entries = random.Random(4), []
    for trial in range(120):
        passage = words(rng, rng.randint(60, 120))
        excerpts = [
            passage[start : start + 45] for start in range(0, len(passage) - 30, 15)
        ]
        variants = [
            apply_random_edits(rng, passage, len(passage) // 15) for _ in range(4)
        ]
        distractors = [[], excerpts, variants, excerpts + variants][trial % 4]
        entries += [
            (trial, body) for body in (passage, apply_random_edits(rng, passage, 2))
        ]
        entries += [(None, distractor) for distractor in distractors]
    rng.shuffle(entries)
    doc_words = [[*words(rng, 30), *body, *words(rng, 30)] for _, body in entries]
    sources, expected = {}, {}
    for n, (trial, _) in enumerate(entries):
        if trial is not None and sources.setdefault(trial, n) != n:
            expected[n] = reference_repeats(doc_words[n], doc_words[sources[trial]])
    texts = dict(enumerate(map(" ".join, doc_words)))
    for rules, min_recall in (
        (PassageRules(), 0.95),
        (PassageRules(exhaustive=True), 0.98),
    ):
        passages = find_repeated_passages(table(spark, texts.items()), rules).collect()
        covered = covered_words(texts, passages)
        hits = [
            covered[n] >= positions for n, positions in expected.items() if positions
        ]
        assert len(hits) > 100 and sum(hits) >= min_recall * len(hits)


def test_finds_source_regardless_of_surrounding_excerpt_count(spark):
    rng = random.Random(6)
    texts = []
    expected_pairs = []

    def add_documents(*bodies):
        texts.extend(
            " ".join([*words(rng, 40), *body, *words(rng, 40)]) for body in bodies
        )

    for n_copies in (3, 20) * 8:
        passage = words(rng, 60)
        excerpts = [passage[:45], passage[15:], passage[8:53]] * n_copies
        add_documents(
            *excerpts, passage, *excerpts, [*passage[:30], "changed", *passage[31:]]
        )
        expected_pairs.append((len(texts) - 1, len(texts) - 2 - len(excerpts)))

    passages_df = find_repeated_passages(make_documents_df(spark, texts))
    full_matches_df = passages_df.filter("start_word <= 40 AND end_word >= 100")
    assert set(bag(full_matches_df.select("doc_id", "source_doc_id"))) == set(
        expected_pairs
    )


def test_near_misses_do_not_inflate_candidate_pairs(spark, monkeypatch):
    template = words(random.Random(7), 71)
    pair_counts = []

    def fill_template(a, b):
        return " ".join(
            [*template[:23], f"one{a}", *template[24:47], f"other{b}", *template[48:]]
        )

    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"text_id", "source_id"} <= set(materialized_df.columns):
            pair_counts.append(
                materialized_df.select("text_id", "source_id").distinct().count()
            )
        return materialized_df

    monkeypatch.setattr("citeloom.llm.passages.materialize", materialize_spy)
    texts = [*(fill_template(n, n) for n in range(150)), fill_template(70, 150)]
    passages_df = find_repeated_passages(make_documents_df(spark, texts)).drop(
        "similarity"
    )
    assert list(map(tuple, passages_df.collect())) == [(150, 70, 0, 71, 0, 71)]
    assert max(pair_counts) <= 3 * len(texts)


def test_finds_masked_source_across_many_tiles(spark, at_scale):
    rng = random.Random(8)
    passage = words(rng, 60)
    excerpts = [passage[:45], passage[15:], passage[8:53]] * 10
    repeats = [[*passage[:30], f"changed{n}", *passage[31:]] for n in range(5)]
    bodies = [body for variant in (passage, *repeats) for body in (*excerpts, variant)]
    texts = [" ".join([f"start{n}", *body, f"end{n}"]) for n, body in enumerate(bodies)]
    passages_df = find_repeated_passages(make_documents_df(spark, texts)).drop(
        "similarity"
    )
    assert bag(passages_df) == bag(
        (n, 30, 1, 61, 1, 61) for n in range(61, len(texts), 31)
    )


@pytest.mark.parametrize(
    "vocabulary, stutter", [(3, 1), (6, 8), (1_000, 1), (1_000, 5)]
)
def test_tile_passages_matches_exhaustive_verification(vocabulary, stutter):
    rng = random.Random(stutter)
    rules = PassageRules(min_words=12, shingle_words=3)
    total = 0

    def make_variant(base):
        text = list(base)
        for pos in rng.sample(range(len(base)), len(base) // 7):
            text[pos : pos + rng.randrange(3)] = rng.sample(base, rng.randrange(3))
        return word_codes(" ".join(text).encode())

    for _ in range(40):
        sampled_words = [
            str(rng.randrange(vocabulary)) for _ in range(60 // stutter + 5)
        ]
        base = [word for word in sampled_words for _ in range(rng.randint(1, stutter))]
        *sources, target = (make_variant(base) for _ in range(13))
        tokens = hash_word_shingles(target, rules)
        n_covered = rng.randrange(1, 30)
        covered, expected = set(range(n_covered)), []
        for n, source in enumerate(sources):
            target_pos, source_pos = np.nonzero(
                tokens[:, None] == hash_word_shingles(source, rules)
            )
            seeds = np.broadcast_arrays(
                0, len(tokens) - rules.span, np.unique(target_pos - source_pos)
            )
            for start, end, *rest in sorted(
                verified_passages(rules, target, source, *seeds)
            ):
                if not covered.issuperset(range(start, end)):
                    covered.update(range(start, end))
                    expected.append((12, n, start, end, *rest))
        probe = (
            12,
            0,
            np.arange(len(tokens)),
            np.array([0]),
            np.array([n_covered]),
            target,
        )
        members = [
            probe,
            *((n, 0, None, None, None, codes) for n, codes in enumerate(sources)),
        ]
        assert (
            list(zip(*tile_passages(rules, np.arange(13) == 0, *zip(*members))))
            == expected
        )
        total += len(expected)
    assert total > 20


def test_frequent_line_is_searched_only_where_passage_is_possible():
    line = np.arange(20)
    isolated = np.arange(200, 220)
    nearby = np.arange(24, 50)
    positions = np.concatenate([line, nearby, isolated])
    _, retained = sifted_tokens(
        PassageRules(), positions, np.full(len(positions), 100), positions
    )
    assert retained.tolist() == [*line, *nearby]


def test_removes_repeated_passages_within_document(spark):
    passage = make_text(1, 200)
    short = make_text(2, 50)
    edited = passage.replace(passage.split()[100], "changed")
    texts = [
        f"{passage} between {passage}",
        f"{short} {short} {short}",
        f"{make_text(3, 49)} " * 2,
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, [*texts, f"{edited} x {passage}"[::-1]])
    )
    assert collect_as_dict(result_df, "doc_id", "n_removed_words") == {
        0: 200,
        1: 100,
        2: 0,
        3: 200,
    }


def test_rejects_long_heavily_edited_copy_in_linear_time():
    source = words(random.Random(5), 400_000)
    target = [f"{word}x" if n % 15 == 14 else word for n, word in enumerate(source)]
    start_time = time.process_time()
    assert not verified_words(target, source) and time.process_time() - start_time < 20


def test_removes_later_occurrences_from_edge_case_rows(spark):
    passage = make_text(1, 50)
    long_text = make_text(2, 100_000)
    unchanged = [(1, f"first\n{passage}")] * 2 + [
        (2, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
    ]
    expected_changes = {
        (5, f"first\n{passage}"): (5, "", 51),
        (6, f"{long_text}\n{passage}\n\tthe end"): (6, f"{long_text}\nthe end", 50),
        (None, f"{passage} rest"): (None, "rest", 50),
    }
    docs_df = with_conflicting_columns(
        table(spark, [*expected_changes, *unchanged]), "n_removed_words"
    )
    actual = remove_repeated_passages(docs_df).collect()
    assert bag((row.doc_id, row.text, row.n_removed_words) for row in actual) == bag(
        [*expected_changes.values(), *((*row, 0) for row in unchanged)]
    )
    assert all(map(kept_clashes, actual))


def test_overlapping_ranges_are_removed_once():
    starts = np.array([5, 1, 2, 2])
    ends = np.array([6, 3, 4, 3])
    assert without_words(b" a b c\nd e f g", starts, ends) == (b" a e g", 4)
