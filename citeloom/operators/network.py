"""Co-author graph analysis: connected components and shortest-path distances from an author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.components import connected_components
from citeloom.operators.profiles import is_author
from citeloom.operators.teams import linked_authors
from citeloom.sources.scratch import (
    delete_materialized,
    materialize,
    union_materialized,
)


def coauthor_components(links: DataFrame) -> DataFrame:
    """Return each author's connected component id (its smallest author id) and component size."""
    components = connected_components(links, "author_id", "paper_id")
    return (
        linked_authors(links)
        .join(components, "author_id", "left")
        .select(
            "author_id",
            F.coalesce("component_id", "author_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def collaboration_distance(links: DataFrame, source_author: str) -> DataFrame:
    """Return each author's shortest-path distance from ``source_author``, or null if unreachable.

    Uses breadth-first search. Whenever half of the remaining authors have been visited, their
    links are pruned, so the long tail of small levels scans little data.
    """
    all_authors = materialize(linked_authors(links))
    remaining_count = all_authors.count()
    visited_count = 0
    active_links = links.select("paper_id", "author_id")
    levels = [
        materialize(
            all_authors.filter(is_author(source_author)).withColumn(
                "distance", F.lit(0)
            )
        )
    ]
    while frontier_size := levels[-1].count():
        frontier_papers = materialize(
            active_links.join(levels[-1], "author_id", "left_semi")
            .select("paper_id")
            .distinct()
        )
        visited_count += frontier_size
        if 2 * visited_count >= remaining_count:
            pruned_links = materialize(
                active_links.join(union_materialized(levels), "author_id", "left_anti")
            )
            delete_materialized(active_links)
            active_links = pruned_links
            remaining_count = remaining_count - visited_count
            visited_count = 0
        # Visited neighbors of the frontier can only be in the last two levels.
        next_frontier = (
            linked_authors(active_links.join(frontier_papers, "paper_id", "left_semi"))
            .join(union_materialized(levels[-2:]), "author_id", "left_anti")
            .withColumn("distance", F.lit(len(levels)))
        )
        levels.append(materialize(next_frontier))
        delete_materialized(frontier_papers)
    return all_authors.join(union_materialized(levels), "author_id", "left")
