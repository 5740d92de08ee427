"""Text features and the train/test split for papers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.stemming import ENGLISH


def paper_words() -> Column:
    """Return distinct lowercase title and keyword tokens, excluding stop words; never null."""
    return ENGLISH.content_words(F.concat_ws(" ", "title", "keywords")).alias("words")


def is_training(has_label: Column, cutoff_date: date) -> Column:
    """Return whether a paper is labelled and was published before the cutoff; never null."""
    return (has_label & (F.col("publication_date") < cutoff_date)).eqNullSafe(True)
