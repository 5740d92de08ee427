"""Tests for stemming, indexing and search against brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from datetime import date
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from citeloom.functions.stemming import ENGLISH, INFLECTIONS
from citeloom.operators import index_search, indexes
from citeloom.operators.search import search_authors, search_titles
from citeloom.plans.indexing import (
    ABSTRACT_TERMS_TABLE,
    ABSTRACTS_TABLE,
    build_title_index,
    import_abstracts,
    read_title_index,
)
from citeloom.queries import ingest_sql, search
from citeloom.schemas import AUTHOR_PROFILES, PAPERS, SEARCH_REQUESTS
from citeloom.settings import ImportSettings
from citeloom.sources.tables import create_literal_df
from citeloom.sources.versioned import VersionedTables
from tests.plain_stemmers import porter_step_one, snowball_english
from tests.support import (
    NEXT_RUN_TIMESTAMP,
    bag,
    create_df,
    collect_as_dict,
    plan,
    fetch_duckdb_rows,
    work,
    works,
)

STEMMERS = {INFLECTIONS.name: porter_step_one, ENGLISH.name: snowball_english}


def stem_words(spark, analyzer, words):
    words_df = create_literal_df(
        spark, [{"word": word} for word in set(words)], "word string"
    )
    return collect_as_dict(
        words_df.withColumn("stem", analyzer.stem(F.col("word"))), "word", "stem"
    )


def count_reference_terms(text, analyzer):
    runs = groupby(text.lower(), lambda char: char.isalpha() or char.isdecimal())
    words = ("".join(run) for is_word, run in runs if is_word)
    stop_words = set(analyzer.stop_words.split())
    return Counter(
        STEMMERS[analyzer.name](word) for word in words if word not in stop_words
    )


def extract_reference_terms(text, analyzer):
    return set(count_reference_terms(text, analyzer))


def run_reference_search(folder, analyzer):
    papers = fetch_duckdb_rows(
        folder,
        """SELECT paper_id, title FROM papers WHERE title IS NOT NULL
           ORDER BY cited_by_count DESC NULLS FIRST, publication_date DESC NULLS FIRST, paper_id""",
    )
    title_terms = {
        paper_id: extract_reference_terms(title, analyzer) for paper_id, title in papers
    }
    requests_sql = (
        "SELECT search_id, search_text FROM search_requests WHERE kind = 'title'"
    )
    for search_id, text in fetch_duckdb_rows(
        folder, f"{requests_sql} AND search_text IS NOT NULL"
    ):
        query_terms = extract_reference_terms(text, analyzer)
        like_regex = re.escape(text.lower()).replace("%", ".*").replace("_", ".")
        pattern = re.compile(like_regex, re.DOTALL)
        matches = [
            paper_id
            for paper_id, title in papers
            if (query_terms and query_terms <= title_terms[paper_id])
            or pattern.search(title.lower())
        ]
        yield from (
            (search_id, paper_id, n) for n, paper_id in enumerate(matches[:20], start=1)
        )


def create_search_requests_df(spark, *texts):
    rows = [{"search_id": n, "search_text": text} for n, text in enumerate(texts)]
    return create_df(spark, SEARCH_REQUESTS, rows)


def create_papers_df(spark, *titles):
    return create_df(
        spark, PAPERS, [{"paper_id": f"W{n}", "title": t} for n, t in enumerate(titles)]
    )


@pytest.mark.parametrize(
    ("analyzer", "examples"),
    [
        (
            INFLECTIONS,
            """caresses>caress ponies>poni ties>ti cats>cat feed>feed agreed>agree bled>bled
            plastered>plaster motoring>motor sing>sing conflated>conflate troubled>trouble
            sized>size hopping>hop falling>fall hissing>hiss failing>fail filing>file happy>happi
            sky>sky studies>studi is>is cafés>cafés 1990s>1990s""",
        ),
        (
            ENGLISH,
            """optimize>optim optimization>optim generously>generous communication>communic
            consolation>consol conspiracy>conspiraci knightly>knight knives>knive gas>gas ties>tie
            cries>cri dying>die skies>sky proceeds>proceed hoping>hope controlling>control""",
        ),
    ],
    ids=["inflections", "english"],
)
def test_known_stems(spark, analyzer, examples):
    expected = dict(pair.split(">") for pair in examples.split())
    assert stem_words(spark, analyzer, expected) == expected


@pytest.mark.parametrize(
    "analyzer", [INFLECTIONS, ENGLISH], ids=lambda analyzer: analyzer.name
)
def test_stemming_rules_match_published_algorithm(spark, analyzer):
    rng = random.Random(1)
    roots = [
        "".join(rng.choices("aeiyylbstnw", k=rng.randint(1, 7))) for _ in range(150)
    ]
    suffixes = """- e y ll ss us ie ee eed ed ing at iz ation ational ization tional ator ous ful
        fulness ness ive ative ivity ability ably logy ogy ency ent ement ion ical alize less al"""
    endings = "- s es d ed ing ly y"
    words = [
        "".join(parts).replace("-", "")
        for parts in product(
            [*roots, "gener", "commun"], suffixes.split(), endings.split()
        )
    ]
    actual = stem_words(spark, analyzer, words)
    reference_stemmer = STEMMERS[analyzer.name]
    assert not {
        word: stem for word, stem in actual.items() if stem != reference_stemmer(word)
    }


def test_title_terms(spark, folder):
    titles = fetch_duckdb_rows(
        folder, "SELECT paper_id, title FROM papers WHERE title IS NOT NULL"
    )
    expected = [
        (key, term)
        for key, title in titles
        for term in extract_reference_terms(title, INFLECTIONS)
    ]
    assert bag(search.title_terms(spark, folder)) == bag(expected)


@pytest.mark.parametrize(
    ("query", "analyzer"),
    [
        (search.search_papers, INFLECTIONS),
        (search.search_papers_linguistic, ENGLISH),
        (search.search_papers_indexed, INFLECTIONS),
    ],
    ids=["inflections", "english", "indexed"],
)
def test_title_search_matches_reference(spark, folder, query, analyzer):
    result_df = query(spark, folder).select("search_id", "paper_id", "place")
    assert bag(result_df) == bag(run_reference_search(folder, analyzer))


def test_abstract_import_matches_reference_on_sample_data(spark, sample_dir):
    accepted_records = fetch_duckdb_rows(
        sample_dir,
        f"""SELECT paper_id, ord, abstract_inverted_index
            FROM ({ingest_sql.ROUTE_RECORDS}) JOIN raw_works USING (ord)
            WHERE outcome = 'accepted' ORDER BY fetched_at, ord""",
    )
    expected = {}
    for paper_id, ordinal, inverted_index in accepted_records:
        pairs = {
            (n, word)
            for word, positions in (inverted_index or {}).items()
            for n in positions or ()
        }
        if tokens := sorted((n, word) for n, word in pairs if word and n is not None):
            text = " ".join(word for _, word in tokens)
            terms = extract_reference_terms(text, ENGLISH)
            expected[paper_id] = (paper_id, ordinal, text, len(tokens), len(terms))
    assert bag(search.import_abstracts(spark, sample_dir)) == bag(expected.values())


def test_abstract_import_handles_malformed_input_and_is_idempotent(
    spark, at_scale, tmp_path
):
    def make_work(work_id, inverted_index, **fields):
        return work(work_id, abstract_inverted_index=inverted_index, **fields)

    malformed_index = {
        "rivers": [9, -1, 9, None],
        "b": [3],
        "River,": [3],
        "": [0],
        "lost": None,
    }
    works(
        spark,
        make_work("W1", malformed_index, fetched_at=NEXT_RUN_TIMESTAMP),
        make_work("W1", {"earlier": [0]}),
        make_work("W1", {"": [0], "x": [None], "y": []}, fetched_at=NEXT_RUN_TIMESTAMP),
        make_work("W1", {"rejected": [0]}, fetched_at=NEXT_RUN_TIMESTAMP, title=None),
        make_work("W2", {"the": [0]}),
        make_work("W3", None),
    ).write.parquet(f"{tmp_path}/raw_works.parquet")
    output = VersionedTables(spark, tmp_path / "output")
    for _ in range(2):
        actual = search.import_abstracts(spark, tmp_path, output.location).collect()
        assert sorted(actual) == [
            ("W1", 1, "rivers River, b rivers", 4, 2),
            ("W2", 5, "the", 1, 0),
        ]
        assert bag(output.read(ABSTRACT_TERMS_TABLE)) == bag(
            [("W1", "b", 1, 4), ("W1", "river", 3, 4)]
        )


def test_title_search_matches_reference_on_random_input(spark, tmp_path):
    rng = random.Random(4)
    alphabet = "aaAbb \n%%__\\.$([É\U0001d400"

    def generate_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    papers = [
        {
            "paper_id": f"W{n}",
            "title": generate_text(30),
            "cited_by_count": rng.randrange(40) or None,
        }
        for n in range(300)
    ]
    requests = [
        {"search_id": n, "kind": "title", "search_text": generate_text(7)}
        for n in range(400)
    ]
    for table, rows in ((PAPERS, papers), (SEARCH_REQUESTS, requests)):
        create_df(spark, table, rows).write.parquet(f"{tmp_path}/{table.name}.parquet")
    for query in (search.search_papers, search.search_papers_indexed):
        result_df = query(spark, tmp_path).select("search_id", "paper_id", "place")
        assert bag(result_df) == bag(run_reference_search(tmp_path, INFLECTIONS))


def test_only_english_analyzer_matches_derived_forms(spark):
    papers_df = create_papers_df(spark, "On the optimization of rivers")
    requests_df = create_search_requests_df(spark, "optimize river")
    assert search_titles(papers_df, requests_df, INFLECTIONS).isEmpty()
    assert search_titles(papers_df, requests_df, ENGLISH).count() == 1


def test_indexed_search_fetches_only_candidate_titles(spark, tmp_path):
    titles = (
        "Learned networks",
        "A network that learns",
        "Networking",
        None,
        "Rivers",
        "",
    )
    papers_df = create_papers_df(spark, *titles)
    tables = VersionedTables(spark, tmp_path)
    fetched_ids = set()

    def fetch_papers(ids_df):
        fetched_ids.update(paper_id for (paper_id,) in ids_df.collect())
        return papers_df.join(ids_df, "paper_id", "left_semi")

    build_title_index(papers_df, tables)
    index = read_title_index(tables.current())
    requests_df = create_search_requests_df(spark, "learning network", "work")
    result_df = index_search.search_titles(index, fetch_papers, requests_df)
    assert bag(result_df) == bag(search_titles(papers_df, requests_df))
    assert result_df.count() == 5 and fetched_ids == {"W0", "W1", "W2"}
    terms_df = create_literal_df(
        spark, [{"term": "work"}, {"term": "learn"}], "term string"
    )
    assert "In(term, [learn,work])" in plan(
        index_search.look_up_postings(index.terms, terms_df)
    )


@pytest.mark.parametrize("known_words", [0, 2, 100])
def test_term_indexing_avoids_shuffle_for_any_stem_lookup_size(
    spark, monkeypatch, known_words
):
    monkeypatch.setattr(indexes, "KNOWN_WORDS", known_words)
    papers_df = create_papers_df(
        spark, "Rivers of the river: flooded, FLOODING", "Optimized rivers", "of", None
    )
    terms_df = indexes.term_index(papers_df, "title", ENGLISH)
    frequencies_df = indexes.term_frequency_index(papers_df, "title", ENGLISH)
    expected = [("W0", "flood", 2, 4), ("W0", "river", 2, 4)]
    expected += [("W1", "optim", 1, 2), ("W1", "river", 1, 2)]
    assert bag(frequencies_df) == bag(expected) and bag(terms_df) == bag(
        row[:2] for row in expected
    )
    assert not re.search("Exchange|Join", plan(terms_df) + plan(frequencies_df))


def test_abstract_search_matches_brute_force_bm25(spark, folder, tmp_path):
    result_df = search.search_abstracts(spark, folder, str(tmp_path))
    abstracts = collect_as_dict(
        VersionedTables(spark, tmp_path).read(ABSTRACTS_TABLE), "paper_id", "abstract"
    )
    term_freqs = {
        key: count_reference_terms(text, ENGLISH) for key, text in abstracts.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return idf * 2.2 * tf[term] / (tf[term] + length_norm)

    expected = []
    requests_sql = "SELECT search_id, coalesce(search_text, '') FROM search_requests WHERE kind = 'title'"
    for search_id, text in fetch_duckdb_rows(folder, requests_sql):
        query_terms = extract_reference_terms(text, ENGLISH)
        matches = (
            key
            for key, tf in term_freqs.items()
            if query_terms and query_terms <= tf.keys()
        )
        scores = {
            key: sum(score_term(term, term_freqs[key]) for term in query_terms)
            for key in matches
        }
        top_ids = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:20]
        expected += [
            (search_id, k, n, scores[k], abstracts[k]) for n, k in enumerate(top_ids, 1)
        ]
    assert bag(result_df) == bag(expected)


def test_abstract_search_matches_hand_computed_scores(spark, at_scale, tmp_path):
    """Check BM25 scores for four abstracts averaging two terms, three of which contain "river"."""
    texts = {
        "W1": "river sand",
        "W2": "rivers river sand mud",
        "W3": "the",
        "W0": "Sand river",
    }
    positions = {
        key: {word: [n] for n, word in enumerate(t.split())} for key, t in texts.items()
    }
    works_df = works(
        spark, *(work(key, abstract_inverted_index=p) for key, p in positions.items())
    )
    index = import_abstracts(
        works_df, VersionedTables(spark, tmp_path), ImportSettings()
    )
    requests_df = create_search_requests_df(
        spark, "RIVERS of river", "river clay", "the", None, "riv%"
    )
    result_df = index_search.search_abstracts(index, requests_df, limit=2)
    idf = math.log(1 + 1.5 / 3.5)
    expected = [
        (0, "W2", 1, idf * 4.4 / 4.1, texts["W2"]),
        (0, "W0", 2, idf, texts["W0"]),
    ]
    assert bag(result_df) == bag(expected)


def test_wildcards_match_long_title_without_backtracking(spark):
    papers_df = create_papers_df(spark, "ab " * 3000 + "end")
    requests_df = create_search_requests_df(
        spark, "a%" * 30 + "end", "a%" * 30 + "missing"
    )
    assert collect_as_dict(
        search_titles(papers_df, requests_df), "search_id", "paper_id"
    ) == {0: "W0"}


def test_search_results_use_default_labels_for_missing_values(spark):
    paper = {"paper_id": "W", "title": "x", "publication_date": "2020-02-02"}
    (match,) = search_titles(
        create_df(spark, PAPERS, [paper]), create_search_requests_df(spark, "X")
    ).collect()
    assert match == (
        0,
        "W",
        1,
        "x",
        "Unknown Journal",
        date(2020, 2, 2),
        None,
        None,
        "Unknown",
    )


def test_author_search_matches_names_sharing_only_boundary_trigrams(spark):
    """Three of ten trigrams overlap, all word-boundary trigrams that the join tries to prune."""
    authors_df = create_df(
        spark, AUTHOR_PROFILES, [{"author_id": "A", "display_name": "ab"}]
    )
    result_df = search_authors(
        authors_df, create_search_requests_df(spark, "ab cdefgh", "ab cdefghi")
    )
    assert collect_as_dict(result_df, "search_id", "similarity") == {0: 0.3}
