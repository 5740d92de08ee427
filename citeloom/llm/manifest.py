"""A Merkle manifest: a root digest for a dataset and a compact inclusion proof per document.

Every document is a leaf. Each source's leaves are sorted by id and hashed in groups of ``fanout``
until one *subroot* remains. The subroots, sorted by source, are combined the same way into the
root. Digests are lower-case hex SHA-256, and a node hashes its children's concatenated digests.

Nodes are content-addressed: each record maps a digest to its children. A leaf's *address* is the
base-``fanout`` digits of its source's rank followed by those of its own rank. A proof is built by
following these digits from the root and collecting the siblings at each level. Requests with a
common address prefix share that part of the traversal. Everything runs in the JVM, and no task
collects more than one node's children, regardless of the size or number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.shuffles import freeing_shuffles
from citeloom.operators.ranking import with_row_number
from citeloom.operators.skew import salted_join
from citeloom.sources.scratch import (
    delete_materialized,
    materialize,
    union_materialized,
)
from citeloom.sources.tables import create_literal_df
from citeloom.sources.versioned import VersionedTables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

# One step per level, from leaf to root: the node's index within its parent, and its siblings.
PROOF_SCHEMA = "array<struct<place: int, siblings: array<string>>>"

_SUMMARY_SCHEMA = "root string, fields array<string>, depth int"


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` over a dataset's ``fields``, with the tables needed to build proofs.

    ``entries`` holds every row's ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``address``.
    ``nodes`` holds each distinct ``digest`` and its ``children``. ``depth`` is the maximum address
    length.
    """

    root: str | None
    fields: Sequence[str]
    depth: int
    entries: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "Manifest":
        """Read the latest manifest version from ``location``."""
        version = VersionedTables(spark, location).current()
        return cls(
            *version.read("summary").first(), *map(version.read, ("entries", "nodes"))
        )

    def write(self, location: str) -> None:
        """Publish the manifest atomically as Parquet tables."""
        spark = self.entries.sparkSession
        summary = {"root": self.root, "fields": self.fields, "depth": self.depth}
        tables = {"entries": self.entries, "nodes": self.nodes}
        VersionedTables(spark, location).publish(
            tables | {"summary": create_literal_df(spark, [summary], _SUMMARY_SCHEMA)}
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add an inclusion ``proof`` for each row's entry ``address``; null if the address is null.

        Proofs are assembled in the final join, so per-leaf proofs are never shuffled.
        """
        packed_rows = requests.select("address", F.struct("*").alias("row"))
        with freeing_shuffles(requests.sparkSession):
            parents = self._descend(packed_rows.select("address"))
        leaf_paths = _descend_level(packed_rows, parents, "left")
        proof = F.when(F.size("address") == 0, _empty_proof()).otherwise(
            F.reverse("path")
        )
        return leaf_paths.select(
            F.col("row").withField("proof", proof).alias("row")
        ).select("row.*")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs`` against the root, using the proof of the entry with its id.

        Returns ``doc_id``; the entry's ``leaf``, ``subroot`` and ``proof``; the ``root``; the
        ``folded_root`` recomputed from the input row; and a ``verified`` flag. If several entries
        share the id, including null, the first with a matching digest is used, falling back to the
        first with that id. Rows with an unknown id get nulls and are not verified.
        """
        key = F.struct("doc_id").alias("key")
        first_entry = F.min(F.struct("address", "leaf", "subroot"))
        entries_by_id = self.entries.groupBy(key).agg(first_entry.alias("first"))
        entries_by_leaf = self.entries.groupBy(F.col("leaf").alias("given")).agg(
            first_entry.alias("equal")
        )
        input_digests = materialize(
            docs.select(key, leaf_digest(docs, self.fields).alias("given"))
        )
        with freeing_shuffles(docs.sparkSession):
            # Collapse duplicate rows into one request, then expand them once the proof is built.
            digest_counts = (
                input_digests.groupBy(input_digests.columns)
                .count()
                .join(entries_by_leaf, "given", "left")
            )
            requests = materialize(
                salted_join(
                    digest_counts, entries_by_id, ["key"], ["given"], how="left"
                )
                .withColumn("entry", F.coalesce("equal", "first"))
                .select("key.doc_id", "given", "count", "entry.*")
            )
        delete_materialized(input_digests)
        root = F.lit(self.root).cast("string")
        return (
            self.prove(requests)
            .withColumn("folded_root", folded_root(F.col("given"), F.col("proof")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
            .select(
                "doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root"
            )
            .withColumn("verified", (F.col("folded_root") == root).eqNullSafe(True))
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``digest`` and ``n_missing`` for leaves absent from ``docs``.

        Unlike ``verify``, this detects deletions. Only the root is trusted, so a deleted or
        modified row is reported even if its entry was also removed, and a missing or forged node
        is reported in place of its subtree. Both cases have a null id. Duplicate rows are counted
        individually.
        """
        input_digests = docs.select(leaf_digest(docs, self.fields), F.lit(-1))
        with freeing_shuffles(docs.sparkSession):
            count_diffs = (
                self._leaves()
                .union(input_digests)
                .groupBy("digest")
                .agg(F.sum("copies"))
            )
            missing_digests = materialize(
                count_diffs.toDF("digest", "n_missing").filter("n_missing > 0")
            )
        return (
            missing_digests.join(
                self.entries.selectExpr("leaf AS digest", "doc_id"), "digest", "left"
            )
            .select("doc_id", "digest", "n_missing")
            .distinct()
        )

    def _leaves(self) -> DataFrame:
        """Traverse the tree and return each terminal ``digest`` with its number of ``copies``."""
        root_rows = [{"digest": self.root, "copies": 1}] if self.root else []
        frontier = create_literal_df(
            self.nodes.sparkSession, root_rows, "digest string, copies long"
        )
        children = F.col("children")
        valid_children = F.when(_node_digest(children) == F.col("digest"), children)
        for _ in range(self.depth):
            previous_frontier = frontier
            joined = frontier.join(self.nodes, "digest", "left")
            next_level = joined.withColumn(
                "digest", F.explode(valid_children.otherwise(F.array("digest")))
            )
            frontier = materialize(
                next_level.groupBy("digest").agg(F.sum("copies").alias("copies"))
            )
            delete_materialized(previous_frontier)
        return frontier

    def _descend(self, addresses: DataFrame) -> DataFrame:
        """Return each ancestor node's address (as ``parent``), ``children`` and proof ``path``."""
        prefixes = F.expr("transform(parent, (digit, n) -> slice(parent, 1, n + 1))")
        parents = addresses.select(_parent_address()).distinct()
        ancestors = materialize(
            parents.select(F.explode(prefixes).alias("address")).distinct()
        )
        root_node = self.nodes.filter(F.col("digest") == self.root).select(
            F.array().cast("array<int>").alias("parent"),
            "children",
            _empty_proof().alias("path"),
        )
        levels = [materialize(root_node)]
        for depth in range(1, self.depth):
            frontier = _descend_level(
                ancestors.filter(F.size("address") == depth), levels[-1], "inner"
            )
            joined = frontier.join(self.nodes, "digest")
            levels.append(
                materialize(joined.selectExpr("address AS parent", "children", "path"))
            )
        delete_materialized(ancestors)
        return union_materialized(levels)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
) -> Manifest:
    """Build a manifest in a single scan of ``docs``. Only the columns in ``fields`` are hashed.

    Sources are sorted by their UTF-8 bytes, nulls first. Within a source, rows are sorted by id,
    nulls last, then by leaf digest; each duplicate row gets its own leaf. The last group of a level
    is hashed even if it has only one node, but a single leaf or subroot is its own root. An empty
    table produces no entries and a root of None.
    """
    if fanout < 2:
        raise ValueError("a node needs room for two children")
    with freeing_shuffles(docs.sparkSession):
        # Wrap the source in a struct to make the join key null-safe.
        tree_key = F.struct(F.col("source").cast("string").alias("source")).alias(
            "tree"
        )
        hashed = materialize(
            docs.select(tree_key, "doc_id", leaf_digest(docs, fields).alias("digest"))
        )
        leaves = _with_tree_rank(hashed, [F.asc_nulls_last("doc_id"), "digest"])
        subroots, lower_levels = _build_merkle_trees(leaves, fanout)
        upper_leaves = subroots.withColumnRenamed("tree", "source").withColumn(
            "tree", F.lit(0)
        )
        sources = _with_tree_rank(upper_leaves, ["source"])
        roots, upper_levels = _build_merkle_trees(sources, fanout)
        source_metadata = sources.select(
            F.col("source").alias("tree"),
            F.col("digest").alias("subroot"),
            _rank_digits(F.lit(len(upper_levels)), fanout).alias("source_address"),
            "height",
            "size",
        )
        entries = materialize(
            salted_join(leaves, source_metadata, ["tree"], ["rank"], "size").select(
                "doc_id",
                "tree.source",
                F.col("digest").alias("leaf"),
                "subroot",
                F.concat("source_address", _rank_digits(F.col("height"), fanout)).alias(
                    "address"
                ),
            )
        )
        empty_nodes = create_literal_df(
            docs.sparkSession, [], "digest string, children array<string>"
        )
        levels = (
            level.select(empty_nodes.columns)
            for level in (*lower_levels, *upper_levels)
        )
        nodes = materialize(reduce(DataFrame.union, levels, empty_nodes).distinct())
        root = roots.first()
        delete_materialized(hashed, leaves, sources, *lower_levels, *upper_levels)
    return Manifest(
        root and root.digest,
        list(fields),
        len(lower_levels) + len(upper_levels),
        entries,
        nodes,
    )


def leaf_digest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<bytes>:<value>``, or ``-`` if null or absent."""

    def encode_field(name: str) -> Column:
        value = (F.col(name) if name in docs.columns else F.lit(None)).cast("string")
        length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(length, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. This alone is enough to check a proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return _node_digest(F.array_insert(step.siblings, step.place + 1, digest))

    return F.aggregate(proof, leaf, hash_parent)


def _node_digest(children: Column) -> Column:
    return F.sha2(F.concat_ws("", children), 256)


def _with_tree_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based ``rank`` within its ``tree``."""
    ranked = with_row_number(df, "rank", order_by, ["tree"])
    return materialize(ranked.withColumn("rank", F.col("rank") - 1))


def _build_merkle_trees(
    leaves: DataFrame, fanout: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the root ``digest``, ``height`` and ``size`` per ``tree``, and the non-leaf levels."""
    sizes = materialize(leaves.groupBy("tree").agg(F.count("*").alias("size")))
    (max_size,) = sizes.agg(F.zeroifnull(F.max("size"))).first()
    children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias(
        "children"
    )
    levels = [leaves]
    while (leaves_per_node := fanout ** (len(levels) - 1)) < max_size:
        sibling_groups = (
            levels[-1]
            .withColumn("run", F.expr(f"rank div {fanout}"))
            .repartition("tree", "run")
            .groupBy("tree", "run")
            .agg(children)
        )
        # If the first group has only one node, that node is already the root of its tree.
        nodes = sibling_groups.filter(
            "run > 0 OR size(children) > 1"
        ).withColumnRenamed("run", "rank")
        levels.append(
            materialize(nodes.withColumn("digest", _node_digest(F.col("children"))))
        )
    leftmost_nodes = (
        level.filter("rank = 0").select("tree", F.lit(height).alias("height"), "digest")
        for height, level in enumerate(levels)
    )
    highest_node = F.max(F.struct("height", "digest")).alias("top")
    roots = reduce(DataFrame.union, leftmost_nodes).groupBy("tree").agg(highest_node)
    return roots.join(sizes, "tree").select("tree", "top.*", "size"), levels[1:]


def _rank_digits(n_digits: Column, fanout: int) -> Column:
    """Encode ``rank`` as ``n_digits`` base-``fanout`` digits, most significant first."""
    powers = F.lit([fanout**n for n in range(63) if fanout**n < 2**63]).cast(
        "array<bigint>"
    )
    return F.transform(
        F.reverse(F.slice(powers, 1, n_digits)),
        lambda power: (F.call_function("div", F.col("rank"), power) % fanout).cast(
            "int"
        ),
    )


def _parent_address() -> Column:
    return F.expr(
        "if(size(address) > 0, slice(address, 1, size(address) - 1), NULL) AS parent"
    )


def _empty_proof() -> Column:
    return F.array().cast(PROOF_SCHEMA)


def _descend_level(df: DataFrame, parents: DataFrame, how: str) -> DataFrame:
    """Look up the child ``digest`` by each address's last digit and add its siblings to ``path``."""
    child_index = F.try_element_at("address", F.lit(-1))
    siblings = F.filter("children", lambda _, i: i != child_index)
    step = F.struct(child_index.alias("place"), siblings.alias("siblings"))
    return (
        df.select("*", _parent_address())
        .join(parents, "parent", how)
        .select(
            *df.columns,
            F.get("children", child_index).alias("digest"),
            F.concat("path", F.array(step)).alias("path"),
        )
    )
