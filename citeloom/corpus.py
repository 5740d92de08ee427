"""The three related tables used by analytics and data quality checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Corpus(NamedTuple):
    """A consistent snapshot of papers, authors and the links between them."""

    papers: DataFrame
    authors: DataFrame
    paper_authors: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()
