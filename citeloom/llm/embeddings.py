"""Exact near-duplicate detection for embeddings, using a blocked comparison on principal axes.

1. Identical vectors with the same label are deduplicated into one row with a duplicate count.
2. The principal axes are computed from the second moments of all distinct vectors.
3. Each label's vectors are sorted by their cell in a grid on the leading axes (Böhm et al., 2001)
   and split into blocks of bounded size, so a dominant label does not cause skew.
4. A bounding-box tree over the blocks is traversed pairwise, pruning pairs that are too far apart.
5. Each remaining block pair is one unit of work for ``cosine_tiles``. It returns link counts and a
   spanning forest instead of pairs, and the forests are merged into connected components.

The axes and the sort order only affect pruning, never the result. Unstructured vectors cannot be
pruned, in which case the cost is quadratic in the number of vectors per label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.cosine_tiles import (
    find_block_links,
    max_link_distance,
    summarize_links,
    turned,
)
from citeloom.llm.documents import pack_keyed_rows, unpack_rows
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.llm.tasks import limit_arrow_batch_size
from citeloom.operators.components import connected_components
from citeloom.operators.ranking import with_row_number
from citeloom.operators.skew import salted_join, with_group_totals
from citeloom.sources.scratch import delete_materialized, materialize

# Number of leading axes used for sorting the vectors and for the bounding boxes.
GRID_AXES = 12
# Number of children per node in the bounding-box tree.
FANOUT = 16
# The driver holds a square matrix of this width, so longer vectors are not rotated.
MAX_TURNED_LENGTH = 4096

_BLOCK = ["scope", "block"]
_PAIR = ["scope", "one", "other"]


@dataclass(frozen=True)
class CosineRules:
    """Vectors are linked if they match on the column ``within`` and meet the cosine ``threshold``.

    If ``within`` is None, all are compared. A task holds two blocks of ``block_values`` numbers.
    """

    threshold: float = 0.98
    within: str | None = "label"
    block_values: int = 2**21

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("a cosine lies between -1 and 1")


def find_near_duplicate_vectors(
    vectors: DataFrame, rules: CosineRules = CosineRules()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows that a row is linked to. ``component_id`` is the smallest id
    in its connected component; the row with that id is ``kept``. Cosines use double precision.

    A vector has no links if it is null, empty or zero, if it has a null or non-finite element, or
    if its label is null. Vectors of different lengths are never linked; identical ones always are.
    Duplicate rows count as additional copies and get the same result. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    return _join_dedup_results(
        vectors.select("vec_id", _dedup_key(rules).alias("key")), vectors, rules
    )


def drop_near_duplicate_vectors(
    vectors: DataFrame, rules: CosineRules = CosineRules()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_vectors`` keeps, with all their columns."""
    keyed_df = pack_keyed_rows(vectors, _dedup_key(rules)).withColumn(
        "vec_id", F.col("row.vec_id")
    )
    return unpack_rows(_join_dedup_results(keyed_df, vectors, rules).filter("kept"))


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes as matrix columns, in descending order of eigenvalue.

    Uses the ``embedding`` values of the most common length, which must be valid vectors.
    """
    with_length = vectors.select("embedding", F.size("embedding").alias("length"))
    length_counts = (
        with_length.filter(F.col("length") <= MAX_TURNED_LENGTH)
        .groupBy("length")
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if not most_common:
        return np.empty((0, 0))
    length = most_common.length
    limit_arrow_batch_size(vectors.sparkSession)
    moments = (
        with_length.filter(F.col("length") == length)
        .mapInArrow(
            partial(_compute_second_moments, length), "cell long, moment double"
        )
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    _, axes = np.linalg.eigh(moments["moment"].to_numpy().reshape(length, length))
    return np.ascontiguousarray(axes[:, ::-1])


def _comparison_scope(rules: CosineRules) -> Column:
    label = F.col(rules.within) if rules.within else F.lit(0)
    return F.struct(label.alias("label"), F.size("embedding").alias("length"))


def _dedup_key(rules: CosineRules) -> Column:
    """Return a 128-bit hash of a vector and its label, or null if either is invalid."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = (
        _comparison_scope(rules).label.isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(n), _comparison_scope(rules), "embedding").alias(f"half{n}")
        for n in range(2)
    )
    return F.when(is_valid, F.struct(*hashes))


def _join_dedup_results(
    keyed_df: DataFrame, vectors: DataFrame, rules: CosineRules
) -> DataFrame:
    """Join the deduplication results onto rows with ``vec_id`` and ``key``, dropping ``key``."""
    with freeing_shuffles(vectors.sparkSession):
        distinct_vectors = materialize(
            vectors.select(
                _dedup_key(rules).alias("key"),
                _comparison_scope(rules).alias("scope"),
                "vec_id",
                "embedding",
            )
            .filter("key IS NOT NULL")
            .groupBy("key", "scope")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        linked_nodes = _find_linked_nodes(
            distinct_vectors.select("scope", "node", "copies", "embedding"), rules
        )
        members = materialize(
            distinct_vectors.join(linked_nodes, "node", "left")
            .filter("hub IS NOT NULL OR copies > 1")
            .selectExpr(
                "key",
                "first_id",
                "copies",
                "coalesce(hub, node) AS hub",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
        min_id = F.min("first_id").alias("component_id")
        with_component_ids = with_group_totals(
            members, ["hub"], "size", min_id, spread_by=["key"]
        )
        results = materialize(with_component_ids)
        delete_materialized(distinct_vectors, members)
    # Replace null keys with non-matching placeholders so that they do not skew one partition.
    placeholder_key = F.struct(
        F.xxhash64("vec_id").alias("half0"), F.lit(None).cast("long").alias("half1")
    )
    filled_df = keyed_df.withColumn("key", F.coalesce("key", placeholder_key))
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        filled_df, results, ["key"], ["vec_id"], "copies", "left"
    ).select(
        *keyed_df.drop("key").columns,
        F.zeroifnull("n_links").alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_linked_nodes(distinct_vectors: DataFrame, rules: CosineRules) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and its component label, ``hub``."""
    axes = distinct_vectors.sparkSession.sparkContext.broadcast(
        compute_principal_axes(distinct_vectors)
    )
    block_assignments = _assign_blocks(distinct_vectors, axes, rules)
    exploded_pairs = _block_pairs(
        block_assignments, max_link_distance(rules.threshold)
    ).withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))

    def compare_blocks(pair: pa.Table) -> pa.Table:
        return _compare_block_pair(pair, axes.value, rules.threshold)

    forests = materialize(
        distinct_vectors.join(block_assignments.drop("point", "scope"), "node")
        .join(exploded_pairs, _BLOCK)
        .groupBy(_PAIR)
        .applyInArrow(compare_blocks, "node long, links long, leader long")
    )
    delete_materialized(block_assignments)
    aggregations = (F.sum("links").alias("links"), F.min("leader").alias("hub"))
    nodes = materialize(forests.groupBy("node").agg(*aggregations))
    # Most components lie within one block pair; only those that span several need merging.
    merge_edges = materialize(
        forests.join(nodes.drop("links"), "node")
        .filter("leader != hub")
        .select(F.array("hub", "leader").alias("bridge"))
        .distinct()
    )
    delete_materialized(forests)
    if merge_edges.isEmpty():
        return nodes
    components = connected_components(
        merge_edges.withColumn("hub", F.explode("bridge")), "hub", "bridge"
    )
    return salted_join(
        nodes, materialize(components), ["hub"], ["node"], how="left"
    ).select("node", "links", F.coalesce("component_id", "hub").alias("hub"))


def _assign_blocks(
    distinct_vectors: DataFrame, axes: Broadcast, rules: CosineRules
) -> DataFrame:
    """Return each node's projection onto the leading axes (``point``), ``rank`` and ``block``.

    Only the projections are sorted, not the full vectors.
    """

    def project(embeddings: pa.Array) -> pa.Array:
        return _project_embeddings(embeddings, axes.value)

    point = F.arrow_udf(project, "array<double>")("embedding")
    projected = materialize(
        distinct_vectors.select("scope", "node", point.alias("point"))
    )
    cell = F.transform(
        "point", lambda x: F.floor(2 * x / max_link_distance(rules.threshold))
    )
    block_size = f"greatest({rules.block_values} div scope.length, 1)"
    ranked = with_row_number(
        projected.withColumn("cell", cell), "rank", ["cell", "node"], ["scope"]
    )
    block_assignments = materialize(
        ranked.drop("cell").withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
    )
    delete_materialized(projected)
    return block_assignments


def _block_pairs(placed: DataFrame, distance: float) -> DataFrame:
    """Return the block pairs ``one <= other`` whose bounding boxes are within ``distance``."""
    bound_specs = {
        f"{side}{n}": (agg_fn, n)
        for side, agg_fn in (("low", F.min), ("high", F.max))
        for n in range(GRID_AXES)
    }

    def compute_bounding_boxes(boxes: DataFrame) -> DataFrame:
        bounds = (agg_fn(name).alias(name) for name, (agg_fn, _) in bound_specs.items())
        return materialize(boxes.groupBy(_BLOCK).agg(*bounds))

    def explode_children(name: str) -> Column:
        return F.explode(
            F.sequence(F.col(name) * FANOUT, F.col(name) * FANOUT + FANOUT - 1)
        )

    point_bounds = {name: F.col("point")[n] for name, (_, n) in bound_specs.items()}
    levels = [compute_bounding_boxes(placed.withColumns(point_bounds))]
    (max_block,) = levels[0].agg(F.zeroifnull(F.max("block"))).first()
    pairs = (
        levels[0]
        .filter("block = 0")
        .selectExpr("scope", "block AS one", "block AS other")
    )
    if not max_block:
        return pairs
    while max_block := max_block // FANOUT:
        levels.append(
            compute_bounding_boxes(
                levels[-1].withColumn("block", F.expr(f"block div {FANOUT}"))
            )
        )
    gaps = (
        f"greatest(a.low{n} - b.high{n}, b.low{n} - a.high{n}, 0)"
        for n in range(GRID_AXES)
    )
    is_within_distance = (
        F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= distance**2
    )
    for level in reversed(levels):
        boxes = level.select(*_BLOCK, F.struct(*bound_specs))
        child_pairs = pairs.withColumn("one", explode_children("one")).withColumn(
            "other", explode_children("other")
        )
        pairs = materialize(
            child_pairs.filter("one <= other")
            .join(boxes.toDF("scope", "one", "a"), ["scope", "one"])
            .join(boxes.toDF("scope", "other", "b"), ["scope", "other"])
            .filter(is_within_distance)
            .select(_PAIR)
        )
    delete_materialized(*levels)
    return pairs


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy(zero_copy_only=False).reshape(len(embeddings), -1)
    )


def _compute_second_moments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((length, length))
    for batch in filter(len, batches):
        unit_vectors = turned(_to_matrix(batch["embedding"]), np.empty((0, 0)))
        moments += unit_vectors.T @ unit_vectors
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _project_embeddings(embeddings: pa.Array, axes: np.ndarray) -> pa.Array:
    lengths = embeddings.value_lengths().to_numpy()
    points = np.zeros((len(lengths), GRID_AXES))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        projected = turned(_to_matrix(embeddings.take(indices)), axes[:, :GRID_AXES])[
            :, :GRID_AXES
        ]
        points[indices, : projected.shape[1]] = projected
    return pa.FixedSizeListArray.from_arrays(points.ravel(), GRID_AXES).cast(
        pa.list_(pa.float64())
    )


def _compare_block_pair(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return a block pair's linked nodes, with their ``links`` and ``leader`` within that pair."""
    pair = pair.sort_by("rank")
    nodes, copies, blocks = (
        pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    split_index = int((blocks == blocks[0]).sum())
    vectors = _to_matrix(pair["embedding"].combine_chunks())
    link_counts, leaders = summarize_links(
        find_block_links(vectors, split_index, axes, threshold), copies
    )
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes[leaders]}
    ).filter(link_counts > 0)
