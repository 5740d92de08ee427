"""Fetch job: select each run's recent AI works, rank them and stage them for import."""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from citeloom.functions.numbers import sum_or_zero
from citeloom.operators import relevance
from citeloom.session import run_concurrently
from citeloom.settings import FetchSettings
from citeloom.sources.scratch import delete_materialized, materialize
from citeloom.sources.staging import write_staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchResult:
    """The staging directory, per-run statistics and overall totals of a fetch."""

    folder: str
    statistics: DataFrame
    retrieved: int
    kept: int
    dropped: int


def fetch_works(
    works: DataFrame, concepts: DataFrame, output: str, settings: FetchSettings
) -> FetchResult:
    """Stage the relevant works of every run in a new directory under ``output``.

    Scoring and ranking use a narrow projection; full records are read only for the final write.
    """
    concept_id = relevance.resolve_concept(concepts, settings.concept)
    if concept_id is None:
        log.warning(
            "no concept is named like %r, so nothing is retrieved", settings.concept
        )
    selection = materialize(relevance.select_works(works, concept_id, settings))
    statistics, ranks = run_concurrently(
        works.sparkSession,
        lambda: materialize(relevance.run_statistics(selection)),
        lambda: materialize(
            relevance.rank_relevant_works(selection).drop("fetched_at")
        ),
    )
    staging_dir = f"{output}/works-{uuid4().hex[:12]}"
    retrieved = works.filter(relevance.is_retrieved(concept_id, settings.days_back))
    write_staged(retrieved.join(ranks, "ord"), statistics, staging_dir)
    delete_materialized(selection, ranks)
    count_columns = ("retrieved", "kept", "dropped")
    totals = statistics.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns)
    ).first()
    log.info("staged in %s: %s", staging_dir, totals.asDict())
    return FetchResult(staging_dir, statistics, **totals.asDict())
