"""Connected components of nodes linked by a shared group key, such as a paper or a DOI.

Each group's members are linked to one anchor node instead of being expanded into all pairs. The
graph is then reduced by randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration
removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations, each on a
smaller graph.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.skew import salted_join, with_group_totals
from citeloom.sources.scratch import delete_materialized, materialize


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return ``component_id`` and ``component_size`` for each member connected to another.

    The component id is its smallest member. A member must appear at most once per group.
    """
    with_anchors = with_group_totals(
        memberships.select(member_col, group_col),
        [group_col],
        "members",
        F.min(member_col).alias("anchor"),
        spread_by=[member_col],
        min_size=2,
    )
    edges = materialize(_distinct_edges(with_anchors, "anchor", member_col))
    mappings = []
    for seed in count():
        mappings.append(_choose_representatives(edges, seed))
        contracted = materialize(_contract_edges(edges, mappings[-1]))
        delete_materialized(edges)
        edges = contracted
        if edges.isEmpty():
            break
    roots = _resolve_representatives(mappings)
    component_id = F.min("node").alias("component_id")
    return with_group_totals(
        roots, ["leader"], "component_size", component_id, spread_by=["node"]
    ).select(F.col("node").alias(member_col), "component_id", "component_size")


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (
        F.least(src_col, dst_col).alias("a"),
        F.greatest(src_col, dst_col).alias("b"),
    )
    return df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's representative (``leader``) and ``degree``.

    Nodes are ranked by a seeded hash. Each node picks its neighbour with the lowest hash, then
    takes a second hop if that reaches an even lower hash. The second hop lets a star subgraph
    contract to one representative in a single iteration.
    """

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("lot"),
            F.col(node_col).alias("node"),
        )

    first_hops = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min(hash_sort_key("neighbour"))["node"].alias("first"),
            F.count("*").alias("degree"),
        )
    )
    second_hops = first_hops.toDF("first", "second", "visitors")
    representative = F.least(hash_sort_key("first"), hash_sort_key("second"))[
        "node"
    ].alias("leader")
    representatives = materialize(
        salted_join(first_hops, second_hops, ["first"], ["node"], "visitors").select(
            "node", representative, "degree"
        )
    )
    delete_materialized(first_hops)
    return representatives


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    src_mapped = salted_join(
        edges, representatives.toDF("a", "one", "degree_a"), ["a"], ["b"], "degree_a"
    )
    both_mapped = salted_join(
        src_mapped,
        representatives.toDF("b", "other", "degree_b"),
        ["b"],
        ["a"],
        "degree_b",
    )
    return _distinct_edges(both_mapped, "one", "other")


def _resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final representative by joining the mappings from last to first."""
    roots = mappings[-1]
    for representatives in reversed(mappings[:-1]):
        root_lookup = roots.selectExpr("node AS leader", "leader AS root")
        resolved = materialize(
            salted_join(
                representatives, root_lookup, ["leader"], ["node"], how="left"
            ).select("node", F.coalesce("root", "leader").alias("leader"))
        )
        delete_materialized(roots, representatives)
        roots = resolved
    return roots
