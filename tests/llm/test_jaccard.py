"""Test near-duplicate groups and links against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from citeloom.llm import jaccard, queries, queries_sql
from citeloom.llm.jaccard import (
    SimilarityRules,
    connect_similar,
    drop_near_duplicates,
    join_similar,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    query_documents,
    apply_random_edits,
    kept_clashes,
    make_documents_df,
    plain_words,
    make_text,
    runs,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import bag, collect_as_dict


def reference_shingle_sets(texts, rules):
    return [
        set(runs(tokens, min(rules.words, len(tokens)))) if tokens else set()
        for tokens in map(plain_words, texts)
    ]


def reference_similar_pairs(texts, rules):
    return {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(
            enumerate(reference_shingle_sets(texts, rules)), 2
        )
        if left and 100 * len(left & right) >= rules.percent * len(left | right)
    }


def reference_components(texts, rules):
    shingles = reference_shingle_sets(texts, rules)
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - overlap
        if (
            overlap
            and components[a] != components[b]
            and 100 * overlap >= rules.percent * union_size
        ):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return {n: (len(shingles[n]), components[n]) for n in range(len(texts))}


def make_near_duplicate_texts(rng):
    """Generate clusters with and without their original, edit chains, boilerplate and short texts."""
    texts, boilerplate = [], words(rng, 70)
    for length in (12, 30, 60, 100, 200):
        original = edited = words(rng, length)
        for _ in range(40):
            edited = apply_random_edits(rng, edited, 1)
            texts += [
                edited,
                apply_random_edits(rng, original, rng.randint(length == 100, 4)),
            ]
    slots = [words(rng, 2) for _ in range(6)]
    for _ in range(60):
        texts.append(boilerplate + words(rng, rng.randint(4, 14)))
        texts.append(
            [w for n in range(6) for w in (*boilerplate[n::6], rng.choice(slots[n]))]
        )
        texts.append(rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 7)))
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity", [SimilarityRules(), SimilarityRules(2, 57)], ids=str
)
def test_near_duplicate_groups_match_brute_force(spark, at_scale, similarity):
    texts = make_near_duplicate_texts(random.Random(similarity.percent))
    actual = find_near_duplicate_groups(make_documents_df(spark, texts), similarity)
    assert collect_as_dict(
        actual, "doc_id", "n_shingles", "component_id"
    ) == reference_components(texts, similarity)


def test_join_finds_all_links_between_distinct_texts(spark, at_scale):
    texts = make_near_duplicate_texts(random.Random(5))
    # Add exact duplicates, plus texts that share a group because only their last word differs.
    texts += texts[::9] + [f"{make_text(6, 40)} ending{n}" for n in range(30)]
    links = reference_similar_pairs(texts, SimilarityRules())
    class_ids = [texts.index(text) if text else n for n, text in enumerate(texts)]
    joined = join_similar(make_documents_df(spark, texts))
    assert bag(joined.pairs()) == bag(
        (a, b, score)
        for (a, b), score in links.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    )
    degrees = Counter(doc_id for link in links for doc_id in link)
    assert collect_as_dict(joined.membership(), "doc_id", "class_id", "n_links") == {
        n: (class_id, degrees[n]) for n, class_id in enumerate(class_ids)
    }


def test_join_handles_edge_case_rows_and_empty_input(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (3, nine_words),
        (3, nine_words),
        (4, nine_words),
        (2, nine_words[:-2]),
        (None, nine_words.upper()),
    ]
    joined = join_similar(
        with_conflicting_columns(table(spark, [*rows, (5, None), (6, None), (7, "")]))
    )
    assert bag(joined.pairs()) == bag([(2, 3, 0.8), (2, None, 0.8), (3, None, 1.0)])
    linked_rows = [
        (3, 3, 5, 3),
        (3, 3, 5, 3),
        (4, 3, 5, 3),
        (2, 2, 4, 3),
        (None, None, 5, 3),
    ]
    assert bag(joined.membership()) == bag(
        [*linked_rows, *((n, n, 0, 0) for n in (5, 6, 7))]
    )
    empty_result = join_similar(table(spark, []))
    assert empty_result.pairs().isEmpty() and empty_result.membership().isEmpty()


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    expected = query_documents(sample_dir, queries_sql.JACCARD_COMPONENTS)
    assert bag(queries.jaccard_components(spark, sample_dir)) == bag(expected)


def test_join_counts_direct_links_not_component_members(spark):
    chain = [" ".join("abcdefghij"[:length]) for length in (8, 9, 10, 10)]
    actual = join_similar(
        make_documents_df(spark, [*chain, "alone", None, None])
    ).membership()
    assert collect_as_dict(actual, "doc_id", "n_links") == dict(
        enumerate([1, 3, 2, 2, 0, 0, 0])
    )


def test_subset_of_valid_links_spans_every_component(spark):
    texts = make_near_duplicate_texts(random.Random(7))
    links = reference_similar_pairs(texts, SimilarityRules())
    connected = connect_similar(make_documents_df(spark, texts))
    pairs = connected.pairs().collect()
    assert (
        all(links[a, b] == score for a, b, score in pairs)
        and len(pairs) < len(links) / 2
    )
    components = collect_as_dict(connected.membership(), "doc_id", "class_id")
    for a, b, _ in pairs:
        low, high = sorted((components[a], components[b]))
        components = {
            n: low if label == high else label for n, label in components.items()
        }
    assert components == {
        n: label
        for n, (_, label) in reference_components(texts, SimilarityRules()).items()
    }


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    verify = jaccard._verified
    original = words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(2_000)]

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    actual = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert actual.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) < 10 * len(texts)


def test_dedup_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = make_text(1, 200_000)
    nine_words = "a b c d e f g h i"
    expected = [
        (1, long_text),
        (3, nine_words),
        (3, "other"),
        (5, None),
        (6, None),
        (7, " "),
        (None, "alone"),
    ]
    expected += [(8, "r s t u v w x y"), (9, "r s t u v w x")]
    # Sharing 4 of 5 shingles meets the threshold exactly; 3 of 4 (docs 8 and 9) is below it.
    duplicates = [
        (2, f"{long_text} more"),
        (4, nine_words[:-2]),
        (None, nine_words.upper()),
        (3, nine_words),
        (5, None),
    ]
    deduped = drop_near_duplicates(
        with_conflicting_columns(table(spark, duplicates + expected), "component_id")
    ).collect()
    assert bag((row.doc_id, row.text) for row in deduped) == bag(expected)
    assert all(kept_clashes(row, "component_id") for row in deduped)


def test_dedup_breaks_id_and_text_ties_by_remaining_columns(spark):
    rows = [(1, "same text", source) for source in "cab"] + [(2, "same text", "A")]
    assert drop_near_duplicates(table(spark, rows)).collect() == [(1, "same text", "a")]
