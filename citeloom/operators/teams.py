"""Extract the authors and paper-author links that make up the co-author graph."""

from pyspark.sql import DataFrame

from citeloom.operators.skew import with_group_totals


def linked_authors(links: DataFrame) -> DataFrame:
    """Return the distinct ``author_id`` values in the links."""
    return links.select("author_id").distinct()


def multi_author_links(links: DataFrame) -> DataFrame:
    """Return the links of multi-author papers, each with its paper's ``team_size``."""
    pairs = links.select("paper_id", "author_id")
    return with_group_totals(
        pairs, ["paper_id"], "team_size", spread_by=["author_id"], min_size=2
    )
