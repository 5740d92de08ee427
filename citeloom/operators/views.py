"""Define the store's three views and run user-supplied SQL over its tables and views."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import exact_ratio
from citeloom.operators.authorships import FIRST
from citeloom.operators.metrics import authors_with_metrics, has_metrics
from citeloom.operators.skew import salted_join


def first_authors(corpus: Corpus) -> DataFrame:
    """Return first authorships with the author's details and the link's affiliations."""
    return _authorships(corpus, F.col("author_position") == FIRST)


def corresponding_authors(corpus: Corpus) -> DataFrame:
    """Return corresponding authorships with the author's details and the link's affiliations."""
    return _authorships(corpus, F.col("is_corresponding"))


def author_productivity(corpus: Corpus) -> DataFrame:
    """Return totals, mean citations and active years per author with papers, most cited first."""
    years_active = F.year("last_seen_date") - F.year("first_seen_date") + 1
    return (
        authors_with_metrics(corpus)
        .filter("total_papers > 0")
        .select(
            "author_id",
            "display_name",
            "orcid",
            "total_papers",
            "total_citations",
            "h_index",
            citations_per_paper().alias("avg_citations_per_paper"),
            "primary_institution",
            "primary_country",
            "first_seen_date",
            "last_seen_date",
            years_active.alias("years_active"),
        )
        # The id tie-breaker avoids skew by spreading the many uncited authors across partitions.
        .orderBy(F.desc("total_citations"), "author_id")
    )


def citations_per_paper() -> Column:
    """Return an author's mean citations to two decimals, or null if they have no papers."""
    return exact_ratio(F.col("total_citations"), F.col("total_papers"), 2)


VIEWS = {
    "first_authors": first_authors,
    "corresponding_authors": corresponding_authors,
    "author_productivity": author_productivity,
}


def tables_and_views(corpus: Corpus) -> dict[str, DataFrame]:
    """Return the three tables (including author metrics) and the three views, keyed by name."""
    tables = corpus._replace(authors=authors_with_metrics(corpus))
    return {**tables.by_name(), **{name: view(corpus) for name, view in VIEWS.items()}}


def register_views(corpus: Corpus) -> dict[str, DataFrame]:
    """Register ``tables_and_views`` as temporary views and return them."""
    relations = tables_and_views(corpus)
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return relations


def run_sql(
    corpus: Corpus, query: str, params: Mapping | Sequence | None = None
) -> DataFrame:
    """Run parameterized Spark SQL over the tables and views, binding ``:name`` or ``?`` markers."""
    register_views(corpus)
    args = dict(params) if isinstance(params, Mapping) else list(params or ())
    return corpus.papers.sparkSession.sql(query, args=args)


def _authorships(corpus: Corpus, condition: Column) -> DataFrame:
    links = corpus.paper_authors.filter(condition)
    authors = corpus.authors
    # Stored metrics identify hot keys at no extra cost; otherwise rely on Spark's skew handling.
    if has_metrics(authors):
        joined = salted_join(
            links, authors, ["author_id"], ["paper_id"], size="total_papers"
        )
    else:
        joined = links.join(authors, "author_id")
    return joined.select(
        "paper_id",
        "author_id",
        "display_name",
        "orcid",
        "institution_names",
        "countries",
    )
