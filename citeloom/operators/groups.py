"""Detect research groups as communities in the co-authorship graph."""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import clamp_non_negative
from citeloom.operators.skew import salted_join
from citeloom.operators.team_blocks import (
    RECEIVER_KEY,
    SLOT_KEY,
    TeamBlocks,
    pack_blocks,
)
from citeloom.operators.teams import linked_authors
from citeloom.sources.scratch import delete_materialized, materialize

log = logging.getLogger(__name__)

# Cap on an author's total vote weight across all their papers.
MAX_VOTES = 100
# Number of label changes after which an author is considered to be oscillating.
FREE_MOVES = 6

_VOTE = "decimal(8,6)"


def research_groups(
    corpus: Corpus, settled: float = 0.01, min_tie: float = 0.125
) -> DataFrame:
    """Return one row per author with their group and its size, paper count and citation count.

    Label propagation (Raghavan et al., 2007) finds communities, iterating until the fraction of
    authors changing label is at most ``settled``, which may be 0. A community is then merged,
    transitively, into a larger one if their tie strength is at least ``min_tie``. The group id is
    the smallest author id. Each stored paper with any member as an author counts once per group.
    """
    links = corpus.paper_authors
    with TeamBlocks(links) as teams:
        slot_labels = _propagate_labels(teams, settled)
        merge_targets = resolve_merge_targets(
            _find_label_merges(teams, slot_labels, min_tie)
        )
        labels = materialize(
            slot_labels.join(teams.authors, SLOT_KEY).select("author_id", "label")
        )
        delete_materialized(slot_labels)
    labels_with_targets = salted_join(
        labels, merge_targets, ["label"], ["author_id"], how="left"
    )
    members = materialize(
        linked_authors(links)
        .join(labels_with_targets, "author_id", "left")
        .select("author_id", F.coalesce("host", "label", "author_id").alias("label"))
    )
    groups = materialize(_group_totals(corpus, members))
    return salted_join(
        members, groups, ["label"], ["author_id"], size="group_size"
    ).select("author_id", "group_id", "group_size", "group_papers", "group_citations")


def resolve_merge_targets(merges: DataFrame) -> DataFrame:
    """Resolve each ``label`` to its final merge target (``host``) by pointer jumping.

    Each pass halves the chain length. There are no cycles, as a target is larger than its source.
    """
    while True:
        next_hops = merges.selectExpr("label AS host", "host AS next_host")
        joined = materialize(
            salted_join(
                merges.select("label", "host"),
                next_hops,
                ["host"],
                ["label"],
                how="left",
            )
        )
        merges = joined.selectExpr("label", "coalesce(next_host, host) AS host")
        if joined.filter("next_host IS NOT NULL").isEmpty():
            return merges


def _propagate_labels(teams: TeamBlocks, settled: float) -> DataFrame:
    """Propagate labels from authors to papers and back by weighted vote until convergence.

    A paper is weighted by its winning label's vote share, so large mixed teams have little effect.
    An oscillating author may only switch to a smaller label, which guarantees termination.
    """
    labels = teams.authors.selectExpr("*", "author_id AS label", "0 AS moves")
    for step in count():
        papers = _paper_labels(
            teams.to_papers(pack_blocks([labels], "label", "degree"))
        )
        papers = [
            part.withColumn("share", F.col("share").cast(_VOTE)) for part in papers
        ]
        messages = teams.to_authors(pack_blocks(papers, "label", "share"))
        previous = labels.select(
            *SLOT_KEY, "degree", "moves", F.col("label").alias("before")
        )
        label_changed = F.expr(
            f"if(moves < {FREE_MOVES}, label != before, label < before)"
        )
        new_labels = materialize(
            reduce(
                DataFrame.union,
                (_majority_vote(part, F.col("share")) for part in messages),
            )
            .join(previous, SLOT_KEY)
            .withColumn("moved", label_changed)
            .selectExpr(
                *SLOT_KEY,
                "hot_links",
                "degree",
                "if(moved, label, before) AS label",
                "moves + int(moved) AS moves",
                "double(moved) AS moved",
            )
        )
        delete_materialized(labels)
        labels = new_labels
        (changed_fraction,) = labels.agg(F.zeroifnull(F.avg("moved"))).first()
        log.debug("groups step %d: %.4f of the authors moved", step, changed_fraction)
        if changed_fraction <= settled:
            return labels


def _paper_labels(messages: list[DataFrame]) -> list[DataFrame]:
    """Label papers by degree-weighted vote, down-weighting hubs so they don't merge all groups."""
    weight = F.least(F.log1p("degree"), MAX_VOTES / F.col("degree"))
    return [_majority_vote(part, weight) for part in messages]


def _majority_vote(messages: DataFrame, weight: Column) -> DataFrame:
    """Return each receiver's winning ``label``, its vote ``share`` and voter count (``backers``)."""
    # Decimal sums are order-independent, and hashing the label breaks ties deterministically.
    vote_totals = messages.groupBy(*RECEIVER_KEY, "label").agg(
        F.sum(weight.cast(_VOTE)).alias("votes"), F.count("*").alias("backers")
    )
    winner = F.max(F.struct("votes", F.xxhash64("label"), "label", "backers"))
    return vote_totals.groupBy(*RECEIVER_KEY).agg(
        winner["label"].alias("label"),
        F.try_divide(winner["votes"].cast("double"), F.sum("votes")).alias("share"),
        winner["backers"].alias("backers"),
    )


def _find_label_merges(
    teams: TeamBlocks, labels: DataFrame, min_tie: float
) -> DataFrame:
    """Return the merge target (``host``) of each label that should be merged into another.

    An author whose label differs from a paper's is tied to the co-authors with the paper's label.
    Tie strength is a fraction of the smaller community's papers, minus the fraction expected by
    chance (as in modularity).
    """
    messages = teams.to_papers(pack_blocks([labels], "label", "degree"))
    paper_labels = (
        reduce(DataFrame.union, _paper_labels(messages))
        .join(teams.papers, SLOT_KEY)
        .selectExpr(*SLOT_KEY, "team_size", "label AS host", "backers")
    )
    label_counts = reduce(
        DataFrame.union,
        (part.groupBy(*RECEIVER_KEY, "label").count() for part in messages),
    )
    edge_weights = (
        salted_join(
            label_counts,
            materialize(paper_labels),
            SLOT_KEY,
            ["label"],
            size="team_size",
        )
        .filter("label != host")
        .selectExpr(
            "stack(2, label, host, host, label) AS (label, host)",
            "count * backers / (team_size - 1) AS tie",
        )
        .groupBy("label", "host")
        .agg(F.round(F.sum("tie"), 6).alias("tie"))
    )
    volumes = materialize(labels.groupBy("label").agg(F.sum("degree").alias("volume")))
    expected_fraction = F.col("host_volume") / volumes.select(F.sum("volume")).scalar()
    return materialize(
        edge_weights.join(volumes, "label")
        .join(volumes.toDF("host", "host_volume"), "host")
        .filter("(host_volume, host) > (volume, label)")
        .withColumn("gain", F.col("tie") / F.col("volume") - expected_fraction)
        .filter(F.col("gain") >= min_tie)
        .groupBy("label")
        .agg(F.max(F.struct("gain", "host"))["host"].alias("host"))
    )


def _group_totals(corpus: Corpus, members: DataFrame) -> DataFrame:
    links = corpus.paper_authors.select("paper_id", "author_id")
    paper_totals = (
        salted_join(links, members, ["author_id"], ["paper_id"])
        .select("label", "paper_id")
        .distinct()
        .join(corpus.papers, "paper_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("group_papers"),
            F.sum(clamp_non_negative("cited_by_count")).alias("group_citations"),
        )
    )
    return (
        members.groupBy("label")
        .agg(F.min("author_id").alias("group_id"), F.count("*").alias("group_size"))
        .join(paper_totals, "label", "left")
        .fillna(0)
    )
