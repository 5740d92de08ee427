"""Author profiles derived from paper-author links: papers, roles, topics and affiliations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.arrays import filter_non_empty
from citeloom.functions.identifiers import last_segment
from citeloom.operators.ranking import SLICE_COLUMN, with_row_number, with_range_slices
from citeloom.operators.skew import with_group_totals
from citeloom.sources.scratch import materialize

POSITIONS = ("first", "middle", "last")


def is_author(author: str) -> Column:
    """Return whether a row's ``author_id`` matches the given author id or URL."""
    return F.col("author_id") == last_segment(F.lit(author))


def papers_by_author(corpus: Corpus, author: str) -> DataFrame:
    """Return an author's stored papers, ranked newest first, with the author's role on each."""
    output_cols = (
        "title",
        "publication_year",
        "publication_date",
        "journal_name",
        "cited_by_count",
        "author_position",
        "is_corresponding",
    )
    author_papers = corpus.paper_authors.filter(is_author(author)).join(
        corpus.papers, "paper_id"
    )
    order_by = [F.desc_nulls_first("publication_date"), "paper_id"]
    ranked = with_row_number(
        author_papers.select("paper_id", *output_cols), "place", order_by
    )
    return ranked.select("paper_id", "place", *output_cols)


def authorship_roles(links: DataFrame) -> DataFrame:
    """Count each author's papers as solo, first, middle, last and corresponding author."""
    position = F.col("author_position")
    role = (
        F.when(F.col("team_size") == 1, "solo")
        .when(position.isin(*POSITIONS), position)
        .otherwise("other")
    )
    return (
        with_group_totals(links, ["paper_id"], "team_size", spread_by=["author_id"])
        .withColumn("role", role)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("paper_count"),
            *(
                F.count_if(F.col("role") == name).alias(f"{name}_papers")
                for name in ("solo", *POSITIONS, "other")
            ),
            F.count_if("is_corresponding").alias("corresponding_papers"),
            F.avg("team_size").alias("avg_team_size"),
        )
    )


def author_expertise(corpus: Corpus, limit: int = 3) -> DataFrame:
    """Return each author's top topics and each topic's share of the author's papers.

    Papers are pre-aggregated, so the window runs over one row per topic rather than per paper.
    """
    topic_counts = (
        corpus.paper_authors.join(
            corpus.papers.filter("primary_topic != ''"), "paper_id"
        )
        .groupBy("author_id", F.col("primary_topic").alias("topic"))
        .agg(F.count("*").alias("paper_count"))
    )
    author_window = Window.partitionBy("author_id")
    return topic_counts.select(
        "author_id",
        "topic",
        F.row_number()
        .over(author_window.orderBy(F.desc("paper_count"), "topic"))
        .alias("place"),
        "paper_count",
        (F.col("paper_count") / F.sum("paper_count").over(author_window)).alias(
            "topic_share"
        ),
    ).filter(F.col("place") <= limit)


def modal_affiliation(corpus: Corpus) -> DataFrame:
    """Return each author's most frequent institution and country, breaking ties by ascending name."""
    array_cols = {"institution": "institution_names", "country": "countries"}
    names_by_kind = F.map_from_arrays(
        F.lit(list(array_cols)), F.array(*array_cols.values())
    )
    counts = (
        corpus.paper_authors.select(
            "author_id", F.explode(names_by_kind).alias("kind", "names")
        )
        .select(
            "author_id",
            "kind",
            F.explode(F.array_distinct(filter_non_empty("names"))).alias("name"),
        )
        .groupBy("author_id", "kind", "name")
        .agg((-F.count("*")).alias("rank"))
    )
    modes = counts.groupBy("author_id").agg(
        *(
            F.min(F.when(F.col("kind") == k, F.struct("rank", "name"))).alias(k)
            for k in array_cols
        )
    )
    output_cols = []
    for kind in array_cols:
        output_cols.append(F.col(f"{kind}.name").alias(kind))
        output_cols.append(F.zeroifnull(-F.col(f"{kind}.rank")).alias(f"{kind}_links"))
    return corpus.authors.join(modes, "author_id", "left").select(
        "author_id", *output_cols
    )


def affiliation_lookup(
    links: DataFrame, countries: Sequence[str] = (), institution_ids: Sequence[str] = ()
) -> DataFrame:
    """Return the links that match any of the given countries or institutions."""

    def array_contains_any(column: str, values: Sequence[str]) -> Column:
        return F.arrays_overlap(
            column, F.lit(list(values)).cast("array<string>")
        ).eqNullSafe(True)

    return links.select(
        "paper_id",
        "author_id",
        "author_position",
        array_contains_any("countries", countries).alias("by_country"),
        array_contains_any("institution_ids", institution_ids).alias("by_institution"),
    ).filter("by_country OR by_institution")


def affiliation_history(corpus: Corpus) -> DataFrame:
    """Derive each author's consecutive affiliation periods (spells) from publication dates.

    An over-merged author profile can be far too large for one task, so timelines are
    range-partitioned into slices. Runs of the same institution are found within each slice
    (gaps and islands), then merged across slice boundaries.
    """
    affiliations = (
        corpus.paper_authors.withColumn(
            "institution_id", F.get(filter_non_empty("institution_ids"), 0)
        )
        .filter("institution_id IS NOT NULL")
        .join(corpus.papers.filter("publication_date IS NOT NULL"), "paper_id")
        .select("author_id", "publication_date", "paper_id", "institution_id")
    )
    runs = materialize(_runs_within_slices(affiliations))
    runs_with_offsets = runs.join(
        _spell_offsets_per_slice(runs), ["author_id", SLICE_COLUMN]
    )
    # Each run contributes to its own spell; its start is a candidate valid_to for the previous one.
    stack_expr = """stack(2,
        spells_before + run_no, institution_id, valid_from, NULL, paper_count,
        spells_before + run_no - 1, NULL, NULL, valid_from, NULL
    ) AS (spell_no, institution_id, valid_from, valid_to, paper_count)"""
    return (
        runs_with_offsets.selectExpr("author_id", stack_expr)
        .filter("spell_no > 0")
        .groupBy("author_id", "spell_no")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("institution_id", "valid_from", "valid_to")
            ),
            F.sum("paper_count").alias("paper_count"),
        )
    )


def _runs_within_slices(affiliations: DataFrame) -> DataFrame:
    order_by = ("publication_date", "paper_id")
    slice_window = Window.partitionBy("author_id", SLICE_COLUMN).orderBy(*order_by)
    is_new_run = ~F.col("institution_id").eqNullSafe(
        F.lag("institution_id").over(slice_window)
    )
    return (
        with_range_slices(affiliations, ["author_id", *order_by])
        .withColumn("moved", is_new_run)
        .withColumn("run_no", F.count_if("moved").over(slice_window))
        .groupBy("author_id", SLICE_COLUMN, "run_no", "institution_id")
        .agg(
            F.min("publication_date").alias("valid_from"),
            F.count("*").alias("paper_count"),
        )
    )


def _spell_offsets_per_slice(runs: DataFrame) -> DataFrame:
    """For each author and slice, count the spells that ended before the slice's first run."""
    author_window = Window.partitionBy("author_id").orderBy(SLICE_COLUMN)
    is_continuation = F.col("first").eqNullSafe(F.lag("last").over(author_window))
    cumulative_spells = F.sum("runs").over(author_window) - F.count_if(
        "continues"
    ).over(author_window)
    return (
        runs.groupBy("author_id", SLICE_COLUMN)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("institution_id", "run_no").alias("first"),
            F.max_by("institution_id", "run_no").alias("last"),
        )
        .withColumn("continues", is_continuation)
        .select(
            "author_id",
            SLICE_COLUMN,
            (cumulative_spells - F.col("runs")).alias("spells_before"),
        )
    )
