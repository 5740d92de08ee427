"""Tests for sketch estimates against exact results, including inputs large enough to be lossy."""

import math
from collections import Counter, defaultdict

import pytest

from citeloom.corpus import Corpus
from citeloom.operators import sketches
from citeloom.queries import TODAY
from citeloom.sources.tables import read_corpus


@pytest.fixture(params=["sample_dir", "odd_dir", "generated"])
def tables(request, spark):
    if request.param != "generated":
        return read_corpus(spark, request.getfixturevalue(request.param))
    ids_df = spark.range(120_000, numPartitions=6)
    papers_df = ids_df.selectExpr(
        "string(id) AS paper_id",
        f"date_sub(DATE '{TODAY}', int(id % 4000) - 5) AS publication_date",
        "concat('T', id % 3) AS primary_topic",
        "int(id * 7919 % 50021) AS cited_by_count",
        "array(string(id), concat(' K', int(sqrt(id * 31 % 120000))), 'common') AS keywords",
    )
    links_df = ids_df.selectExpr(
        "string(id) AS paper_id",
        "string(id % 70001) AS author_id",
        "array(concat('X', int(log2(id + 1)))) AS countries",
    )
    return Corpus(papers_df, None, links_df)


def test_active_authors(tables):
    dated_df = tables.paper_authors.join(tables.papers, "paper_id").dropna(
        subset="publication_date"
    )
    exact = defaultdict(set)
    for author, day, countries in dated_df.select(
        "author_id", "publication_date", "countries"
    ).collect():
        for lookback_days in sketches.PERIODS:
            if (TODAY - day).days <= lookback_days:
                for country in (None, *filter(None, countries or ())):
                    exact[lookback_days, country].add(author)
    actual = {
        row[:2]: row[2] for row in sketches.active_authors(tables, TODAY).collect()
    }
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in exact.items()}, rel=0.05, abs=2
    )


def test_citation_quantiles(tables):
    exact = defaultdict(list)
    sorted_df = tables.papers.filter("cited_by_count >= 0").orderBy("cited_by_count")
    for topic, count in sorted_df.select("primary_topic", "cited_by_count").collect():
        for group in {None, topic or None}:
            exact[group].append(count)
    actual = sketches.citation_quantiles(tables.papers).collect()
    assert {row.topic: row.paper_count for row in actual} == {
        t: len(c) for t, c in exact.items()
    }
    for topic, size, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.001) * size)
            high = math.ceil((quantile + 0.001) * size)
            assert estimate in exact[topic][max(low - 1, 0) : high]


def test_frequent_keywords(tables):
    exact = Counter()
    for (keywords,) in tables.papers.select("keywords").collect():
        exact.update(
            {keyword.lower().strip(" ") for keyword in keywords or () if keyword} - {""}
        )
    total_count = exact.total()
    actual = dict(sketches.frequent_keywords(tables.papers).collect())
    assert actual.keys() >= {
        keyword for keyword, n in exact.items() if n >= 0.002 * total_count
    }
    for keyword, estimate in actual.items():
        assert exact[keyword] >= 0.001 * total_count
        assert abs(estimate - exact[keyword]) <= 0.0005 * total_count
