"""Compute author centrality in the co-authorship graph."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.team_blocks import (
    RECEIVER_KEY,
    SLOT_KEY,
    TeamBlocks,
    pack_blocks,
    unpack_blocks,
)
from citeloom.operators.teams import linked_authors
from citeloom.sources.scratch import delete_materialized, materialize

log = logging.getLogger(__name__)


def author_influence(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for a random walk from an author to one of their papers to a co-author.

    The relative error of every value is at most ``tolerance``. Before the final normalization,
    an author without co-authors has rank 1, and ``rank = 1 + damping * incoming_rank``.
    """
    with TeamBlocks(links) as teams:
        converged = _solve_pagerank(teams, damping, tolerance)
        ranks = (
            unpack_blocks(converged, "rank")
            .join(teams.authors, SLOT_KEY)
            .select("author_id", "rank")
        )
        all_ranks = materialize(
            linked_authors(links).join(ranks, "author_id", "left").fillna(1)
        )
    delete_materialized(converged)
    total = all_ranks.select(F.sum("rank")).scalar()
    return all_ranks.select("author_id", (F.col("rank") / total).alias("influence"))


def _solve_pagerank(teams: TeamBlocks, damping: float, tolerance: float) -> DataFrame:
    """Solve PageRank with the Chebyshev semi-iterative method (Golub and Varga, 1961).

    The walk is reversible, so its eigenvalues are real and each step can be extrapolated by a
    known weight. This takes about a third as many steps as plain power iteration.
    """
    mean_degree = teams.authors.select(F.avg("degree")).scalar()
    initial_rank = 1 + damping / (1 - damping) * F.col("degree") / mean_degree
    initial_state = pack_blocks(
        [teams.authors.withColumn("rank", initial_rank)], "degree", "own_part", "rank"
    )
    state = initial_state.withColumn("earlier", F.col("rank"))
    team_sizes = materialize(pack_blocks([teams.papers], "team_size"))
    current = None
    for step, weight in enumerate(_chebyshev_weights(damping)):
        previous = current
        current = materialize(_pagerank_step(teams, team_sizes, state, damping))
        delete_materialized(previous)
        error = _relative_error_bound(
            unpack_blocks(current, "degree", "rank", "walked"), damping
        )
        log.debug("influence step %d: error at most %.4f", step, error)
        if error <= tolerance:
            delete_materialized(team_sizes)
            return current
        next_rank = F.zip_with(
            "walked", "earlier", lambda new, old: weight * new + (1 - weight) * old
        )
        state = current.withColumns({"rank": next_rank, "earlier": F.col("rank")}).drop(
            "walked"
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _pagerank_step(
    teams: TeamBlocks, team_sizes: DataFrame, state: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration and add the new ranks to the packed state as ``walked``.

    Each paper sums its authors' contributions; each author then receives an equal share of their
    co-authors' contributions.
    """
    contributions = state.selectExpr(
        "block", "hot_links", "zip_with(rank, degree, (r, d) -> r / d) share"
    )
    paper_sums = (
        part.groupBy(*RECEIVER_KEY).agg(F.sum("share").alias("pool"))
        for part in teams.to_papers(contributions)
    )
    coauthor_shares = (
        pack_blocks(paper_sums, "pool")
        .join(team_sizes.drop("hot_links").hint("merge"), "block")
        .selectExpr(
            "block",
            "hot_links",
            "zip_with(pool, team_size, (p, n) -> p / (n - 1)) part",
        )
    )
    author_sums = (
        part.groupBy(*RECEIVER_KEY).agg(F.sum("part").alias("pooled"))
        for part in teams.to_authors(coauthor_shares)
    )

    def compute_rank(author: Column) -> Column:
        return 1 + damping * (
            author.pooled - author.rank / author.degree * author.own_part
        )

    authors = F.arrays_zip("pooled", "rank", "degree", "own_part")
    joined = state.join(
        pack_blocks(author_sums, "pooled").drop("hot_links").hint("merge"), "block"
    )
    return joined.withColumn("walked", F.transform(authors, compute_rank)).drop(
        "pooled"
    )


def _relative_error_bound(ranks: DataFrame, damping: float) -> float:
    """Return a guaranteed upper bound on the relative error of every ``rank``.

    If no residual exceeds e * (1 + c * degree), no error exceeds e * (true rank + c * degree /
    (1 - damping)). With c = 0 that is e times the true rank. The largest c that keeps the second
    term below the rank costs a factor of two, but avoids an absolute residual bound on hubs.
    """
    residual = F.abs(F.col("walked") - F.col("rank"))
    slope = ranks.select(
        F.min(F.col("rank") / F.col("degree")) * (1 - damping)
    ).scalar()
    scale = 1 + F.greatest(slope, F.lit(0.0)) * F.col("degree")
    max_residual, max_scaled = (
        ranks.select(residual.alias("plain"), (residual / scale).alias("scaled"))
        .agg(F.max("plain"), F.max("scaled"))
        .first()
    )
    if max_residual is None:
        return 0.0
    return (
        min(max_residual, 2 * max_scaled / (1 - max_scaled))
        if max_scaled < 1
        else max_residual
    )
