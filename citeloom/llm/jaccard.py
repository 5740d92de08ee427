"""Exact near-duplicate groups by the Jaccard similarity of word shingles: a grouped prefix join.

If two sets are similar, their prefixes (the first few elements in any common order) must overlap.
The join follows Bouros, Ge and Mamoulis (2012), adapted to avoid all-pairs work in large clusters:

1. Exact duplicates are collapsed into one text, and a prefilter on hash-ordered prefixes excludes
   texts that share too few shingles with the rest of the corpus.
2. The shingles of the remaining texts are sorted by ascending frequency. Texts with the same size
   and prefix form a group. Shingles unique to one text cannot match, so they are omitted from the
   prefix, and the near-duplicates of a text fall into few groups.
3. Every group is paired with the most central group of each of its prefix shingles. Its members are
   verified against that group's leader and, if they pass, take it as their component label
   (``hub``). Components connected by these links are merged.
4. Members of the same component need no further link. All other group pairs with overlapping
   prefixes are filtered by size and position, expanded into their members and verified.

Each step prunes only pairs that cannot be linked or are already connected, so the groups are exact,
up to collisions of 64-bit shingle hashes. Use ``join_similar`` to get every link: it skips the
component labels, and filters, expands and verifies every group pair with overlapping prefixes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.copies import DistinctTexts, document_key
from citeloom.llm.crowds import with_key_aggregates
from citeloom.llm.documents import digest, pack_keyed_rows, text_bytes, unpack_rows
from citeloom.llm.shingles import shingle_hashes, sorted_unique, word_hashes
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.llm.tasks import make_arrow_udf
from citeloom.operators.components import connected_components
from citeloom.operators.skew import (
    SALT_COLUMN,
    replicate_per_salt,
    add_salt,
    salted_join,
)
from citeloom.sources.scratch import (
    broadcast_if_small,
    delete_materialized,
    materialize,
)

# The prefilter extends a prefix by one shingle per SCREEN_STEP and requires as many matches.
SCREEN_STEP = 12
SKETCH_WORDS = 8
# Filtering this many pairs of postings costs about as much as shuffling one row.
PAIRS_PER_ROW = 100


@dataclass(frozen=True)
class SimilarityRules:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )


@dataclass(frozen=True)
class SimilarTexts:
    """All links in a corpus. Exact duplicates form a class, identified by their smallest id."""

    distinct: DistinctTexts
    sizes: DataFrame
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Return each linked pair once: ``class_id``, the later ``other_id`` and ``similarity``."""
        return _to_class_pairs(self.distinct, self.links)

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_shingles`` and ``n_links`` for every row.

        ``n_links`` counts the other documents that a row is linked to, including exact duplicates;
        repeated rows count once. A text without words forms its own class and has no links.
        """
        link_counts = _count_links(self.distinct, self.links)
        text_results = self.distinct.texts.join(self.sizes, "text_id").join(
            link_counts, "text_id"
        )
        return self.distinct.per_holder(text_results).selectExpr(
            "doc_id",
            "if(size = 0, doc_id, first_doc_id) AS class_id",
            "bigint(size) AS n_shingles",
            "if(size = 0, 0, n_links) AS n_links",
        )


@dataclass(frozen=True)
class ConnectedTexts:
    """The components of a corpus, with enough links between duplicate classes to span each."""

    distinct: DistinctTexts
    sizes: DataFrame
    links: DataFrame
    hubs: DataFrame

    def pairs(self) -> DataFrame:
        """Return the links as in ``SimilarTexts.pairs``; only a few per text in large clusters."""
        endpoints = (
            "least(text_id, partner) AS text_id",
            "greatest(text_id, partner) AS partner",
        )
        return _to_class_pairs(
            self.distinct, self.links.selectExpr(*endpoints, "similarity").distinct()
        )

    def membership(self) -> DataFrame:
        """Return ``find_near_duplicate_groups`` rows with ``class_id`` and the text ``digest``."""
        texts = self.distinct.texts
        first_ids = texts.selectExpr(
            "text_id AS component_id", "first_doc_id AS smallest"
        )
        aggregations = (
            F.min("text_id").alias("component_id"),
            F.count("*").alias("members"),
        )
        components = materialize(
            self.hubs.groupBy("hub").agg(*aggregations).join(first_ids, "component_id")
        )
        assignments = salted_join(
            self.hubs, components, ["hub"], ["text_id"], "members"
        )
        text_results = texts.join(self.sizes, "text_id").join(
            assignments, "text_id", "left"
        )
        is_representative = (
            "coalesce(component_id, text_id) = text_id AND doc_id <=> first_doc_id"
        )
        return self.distinct.per_holder(text_results).selectExpr(
            "doc_id",
            "bigint(size) AS n_shingles",
            "if(size = 0, doc_id, coalesce(smallest, first_doc_id)) AS component_id",
            f"size = 0 OR {is_representative} AS is_representative",
            "if(size = 0, doc_id, first_doc_id) AS class_id",
            "digest",
        )


def join_similar(
    docs: DataFrame, similarity: SimilarityRules = SimilarityRules()
) -> SimilarTexts:
    """Find every link between distinct texts, tokenized as in ``find_near_duplicate_groups``.

    Exact duplicates are never paired, but n distinct near-duplicates produce n(n - 1) / 2 links.
    If only group membership is needed, ``connect_similar`` avoids that cost.
    """
    with freeing_shuffles(docs.sparkSession):
        distinct, sizes, members = _prepare_prefix_join(docs, similarity)
        links = _find_all_links(members, similarity.percent)
        delete_materialized(members)
    return SimilarTexts(distinct, sizes, links)


def connect_similar(
    docs: DataFrame, similarity: SimilarityRules = SimilarityRules()
) -> ConnectedTexts:
    """Find the groups of ``find_near_duplicate_groups`` and verified links that span each one."""
    with freeing_shuffles(docs.sparkSession):
        distinct, sizes, members = _prepare_prefix_join(docs, similarity)
        component_labels, links = _find_components(members, similarity.percent)
        delete_materialized(members)
    return ConnectedTexts(distinct, sizes, links, component_labels)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_representative`` for every row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    counts as a single shingle; a null text or one without words has no shingles and no links.
    ``component_id`` is the representative's id, the smallest in the connected component. It is null
    only if every id in the component is null. Duplicate rows all get the same result.
    """
    return connect_similar(docs, similarity).membership().drop("class_id", "digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return the representative row of each group, with its original columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    duplicate_keys = broadcast_if_small(
        connect_similar(docs, similarity)
        .membership()
        .groupBy(F.struct("doc_id", "digest").alias("key"), "is_representative")
        .count()
        .filter("count > 1 OR NOT is_representative")
    )
    keyed_df = pack_keyed_rows(docs, document_key())
    tied_keys = duplicate_keys.filter("is_representative")
    deduplicated = keyed_df.join(duplicate_keys, "key", "left_anti")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.to_json("row"))
        deduplicated = deduplicated.union(
            keyed_df.join(tied_keys, "key", "left_semi").groupBy("key").agg(first_row)
        )
    return unpack_rows(deduplicated)


def shingle_set(words: int, data: bytes) -> np.ndarray:
    """Return the hashes of a text's distinct shingles, in ascending order."""
    hashes = word_hashes(data.lower())
    return sorted_unique(
        shingle_hashes(hashes, min(words, len(hashes)) or 1).view(np.int64)
    )


def _prepare_prefix_join(
    docs: DataFrame, similarity: SimilarityRules
) -> tuple[DistinctTexts, DataFrame, DataFrame]:
    """Return the distinct texts, their shingle set sizes, and the members of the prefix join."""
    distinct = DistinctTexts.of(docs)
    prefilter_results = _prefilter_texts(distinct, similarity)
    candidates = distinct.with_text(
        prefilter_results.filter("may_be_linked").select("text_id")
    )
    return (
        distinct,
        prefilter_results.select("text_id", "size"),
        _build_prefix_members(candidates, similarity),
    )


def _to_class_pairs(distinct: DistinctTexts, links: DataFrame) -> DataFrame:
    class_ids = distinct.texts.select("text_id", "first_doc_id")
    return (
        links.join(class_ids.toDF("text_id", "class_id"), "text_id")
        .join(class_ids.toDF("partner", "other_id"), "partner")
        .select("class_id", "other_id", "similarity")
    )


def _find_all_links(members: DataFrame, percent: int) -> DataFrame:
    candidates = materialize(_find_all_candidates(members, percent))
    links = materialize(_verified(candidates, members, percent))
    delete_materialized(candidates)
    return links


def _count_links(distinct: DistinctTexts, links: DataFrame) -> DataFrame:
    """Return ``n_links`` per ``text_id``: the other documents with the same or a linked text."""
    doc_counts = distinct.holders.distinct().groupBy("digest").count()
    class_sizes = materialize(
        distinct.texts.join(doc_counts, "digest").select("text_id", "count")
    )
    linked_doc_counts = (
        links.selectExpr(
            "stack(2, text_id, partner, partner, text_id) AS (own, text_id)"
        )
        .join(class_sizes, "text_id")
        .groupBy(F.col("own").alias("text_id"))
        .agg(F.sum("count").alias("others"))
    )
    counts = class_sizes.join(linked_doc_counts, "text_id", "left")
    return counts.selectExpr("text_id", "count - 1 + coalesce(others, 0) AS n_links")


def _compute_extended_prefix(
    similarity: SimilarityRules, data: bytes
) -> tuple[int, int, np.ndarray]:
    """Return the set size, the allowed number of unmatched prefix shingles and the extended prefix.

    If the prefixes of two linked sets are each extended by at least n - 1 elements, both contain
    the first n common elements. The smallest possible matching set has the shortest extension.
    """
    shingles = shingle_set(similarity.words, data)
    min_overlap = _ceil_div(len(shingles) * similarity.percent, 100)
    prefix = shingles[
        : len(shingles) - min_overlap + _ceil_div(len(shingles), SCREEN_STEP)
    ]
    min_matches = max(_ceil_div(min_overlap, SCREEN_STEP), 1)
    return len(shingles), len(prefix) - min_matches, prefix


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _prefilter_texts(distinct: DistinctTexts, similarity: SimilarityRules) -> DataFrame:
    """Return each text's shingle set ``size`` and a ``may_be_linked`` flag."""
    prefix_udf = make_arrow_udf(
        distinct.docs.sparkSession,
        partial(_compute_extended_prefix, similarity),
        "size int, spare int, head array<long>",
    )
    prefixes = materialize(
        distinct.each(prefix_udf(text_bytes()).alias("set")).select("text_id", "set.*")
    )
    unmatched_counts = (
        prefixes.select("text_id", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("text_id").alias("text_id"))
        .filter("holders = 1")
        .groupBy("text_id")
        .count()
    )
    prefilter_results = materialize(
        prefixes.join(unmatched_counts, "text_id", "left").selectExpr(
            "text_id", "size", "coalesce(count, 0) <= spare AS may_be_linked"
        )
    )
    delete_materialized(prefixes)
    return prefilter_results


def _build_prefix_members(texts: DataFrame, similarity: SimilarityRules) -> DataFrame:
    """Return each text's ``size``, ``shared`` shingles, ``prefix``, ``group`` and ``sketch``.

    Texts with an empty prefix are dropped. A sketch holds the number of shingles unique to the text
    (``own``) and an XOR bitmap of the shared ones.
    """
    shingle_udf = make_arrow_udf(
        texts.sparkSession, partial(shingle_set, similarity.words), "array<long>"
    )
    shingle_sets = materialize(
        texts.select("text_id", shingle_udf(text_bytes()).alias("shingles"))
    )
    shingles = shingle_sets.withColumn("size", F.size("shingles")).select(
        "text_id", "size", F.explode("shingles").alias("shingle")
    )
    word_index = f"pmod(shiftright(shingle, 6), {SKETCH_WORDS})"
    bitmap_words = (
        F.expr(
            f"bit_xor(if({word_index} = {n}, shiftleft(1L, int(shingle & 63)), 0L))"
        ).alias(f"bits{n}")
        for n in range(SKETCH_WORDS)
    )
    sorted_sets = (
        with_key_aggregates(shingles, "shingle", holders=F.count("*"))
        .filter("holders > 1")
        .repartition("text_id")
        .groupBy("text_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).shingle.alias(
                "shared"
            ),
            F.struct((F.col("size") - F.count("*")).alias("own"), *bitmap_words).alias(
                "sketch"
            ),
        )
    )
    prefix_length = F.expr(
        f"int(size - (size * {similarity.percent}L + 99) div 100 + 1 - sketch.own)"
    )
    members = materialize(
        sorted_sets.filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length))
        .withColumn("group", digest(F.struct("size", "prefix").cast("string")))
    )
    delete_materialized(shingle_sets)
    return members


def _find_components(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return each member's ``text_id`` with its component label ``hub``, and the links found."""
    candidates = materialize(_find_leader_candidates(members, percent))
    self_links = candidates.filter("text_id = partner").withColumn(
        "similarity", F.lit(1.0)
    )
    leader_links = materialize(
        _verified(candidates.filter("text_id != partner"), members, percent).union(
            self_links
        )
    )
    delete_materialized(candidates)
    top_leader = F.max(F.struct("crowd", "partner")).partner.alias("hub")
    assignments = materialize(
        members.drop("shared")
        .join(leader_links.groupBy("text_id").agg(top_leader), "text_id", "left")
        .withColumn("hub", F.coalesce("hub", "text_id"))
    )
    assignments = _merge_components(assignments, leader_links)
    cross_candidates = materialize(
        _find_cross_component_candidates(assignments, percent)
    )
    cross_links = materialize(_verified(cross_candidates, members, percent))
    component_labels = _merge_components(
        assignments.select("text_id", "hub"), cross_links
    )
    return component_labels, cross_links.union(
        leader_links.filter("text_id != partner").drop("crowd")
    )


def _merge_components(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components connected by ``links``, giving their members the same ``hub``."""
    component_labels = assignments.select("text_id", "hub")
    merge_edges = materialize(
        links.join(component_labels.toDF("partner", "other"), "partner")
        .join(component_labels, "text_id")
        .filter("hub != other")
        .select(F.array("hub", "other").alias("bridge"))
        .distinct()
    )
    if merge_edges.isEmpty():
        return assignments
    components = connected_components(
        merge_edges.withColumn("hub", F.explode("bridge")), "hub", "bridge"
    )
    merged = assignments.join(components, "hub", "left").withColumn(
        "hub", F.coalesce("component_id", "hub")
    )
    return materialize(merged.select(assignments.columns))


def _aggregate_groups(members: DataFrame, *key: str) -> DataFrame:
    """Return each group's ``leader`` and common attributes, plus the ``sketch`` for singletons."""
    return materialize(
        members.groupBy(*key).agg(
            F.first("size").alias("size"),
            F.first("sketch.own").alias("own"),
            F.first("prefix").alias("prefix"),
            F.min("text_id").alias("leader"),
            F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"),
        )
    )


def _build_postings(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a row per prefix ``shingle``; ``rest`` counts the shingles from that position on."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.selectExpr(
        "shingle", "leader", "size", "size - own - place AS rest", *extra_columns
    )


def _find_leader_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pair each member with the leaders of the groups where its prefix shingles occur earliest."""
    groups = _aggregate_groups(members, "group")
    centre = F.struct(F.expr("size - rest").alias("before"), "leader", "size", "rest")
    postings = with_key_aggregates(
        _build_postings(groups), "shingle", crowd=F.count("*"), centre=F.min(centre)
    )
    group_pairs = (
        postings.filter(
            _meets_threshold(
                F.least("rest", "centre.rest"), "size", "centre.size", percent
            )
        )
        .groupBy("leader", F.col("centre.leader").alias("partner"))
        .agg(F.max("crowd").alias("crowd"))
        .join(groups.select("leader", "group"), "leader")
    )
    return members.join(group_pairs, "group").select("text_id", "partner", "crowd")


def _find_cross_component_candidates(assignments: DataFrame, percent: int) -> DataFrame:
    """Return all member pairs from different components that pass the candidate filters.

    Groups are split by component. For each shingle, only groups outside its most frequent component
    probe for matches, so a large cluster that is already connected generates no pairs.
    """
    groups = _aggregate_groups(assignments, "group", "hub")
    postings = _build_postings(groups, "hub")
    cross_component_shingles = materialize(
        postings.groupBy("shingle", "hub")
        .agg(F.count("*").alias("crowd"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("crowd", "hub")).hub.alias("main_hub"),
            F.sum("crowd").alias("crowd"),
            (F.sum("crowd") - F.max("crowd")).alias("seekers"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("hubs"),
        )
        .filter("hubs > 1")
    )
    index_df = materialize(
        salted_join(
            postings, cross_component_shingles, ["shingle"], ["leader"], "crowd"
        )
        .filter(_meets_threshold(F.col("rest"), "size", "smallest", percent))
        .join(groups.select("leader", "sketch"), "leader")
    )
    probe_df = index_df.filter("hub != main_hub")
    group_pairs = _find_group_pairs(
        probe_df, index_df, "b.hub = b.main_hub OR a.hub < b.hub", percent
    )
    leaders = groups.select("group", "hub", "leader")
    sketches = assignments.join(leaders, ["group", "hub"]).select(
        "leader", "text_id", "size", "sketch"
    )
    return (
        group_pairs.join(sketches.alias("a"), F.col("one") == F.col("a.leader"))
        .join(sketches.alias("b"), F.col("other") == F.col("b.leader"))
        .filter(_meets_threshold(_sketch_overlap_bound(), "a.size", "b.size", percent))
        .selectExpr("a.text_id AS text_id", "b.text_id AS partner")
    )


def _find_all_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return all pairs with ``text_id < partner`` that pass the candidate filters."""
    groups = _aggregate_groups(members, "group")
    shared_postings = with_key_aggregates(
        _build_postings(groups), "shingle", crowd=F.count("*")
    ).filter("crowd > 1")
    with_sketches = shared_postings.join(groups.select("leader", "sketch"), "leader")
    postings = materialize(with_sketches.withColumn("seekers", F.col("crowd")))
    self_pairs = groups.filter("sketch IS NULL").select("leader", "leader")
    group_pairs = _find_group_pairs(
        postings, postings, "a.leader < b.leader", percent
    ).union(self_pairs)

    # Salt each group by its number of member pairs rather than its number of members.
    group_costs = materialize(
        members.groupBy("group").agg(
            F.min("text_id").alias("leader"), F.pow(F.count("*"), 2).alias("work")
        )
    )
    sketches = members.join(group_costs, "group").select(
        "leader", "work", "text_id", "size", "sketch"
    )
    probe_df = group_pairs.join(
        group_costs.selectExpr("leader AS other", "work"), "other"
    ).join(sketches.drop("work").withColumnRenamed("leader", "one"), "one")
    index_df = add_salt(
        sketches.withColumnRenamed("leader", "other"), "work", ["text_id"]
    )
    endpoints = ("a.text_id", "b.text_id")
    return (
        replicate_per_salt(probe_df, "work")
        .alias("a")
        .join(index_df.alias("b"), ["other", SALT_COLUMN])
        .filter("one != other OR a.text_id < b.text_id")
        .filter(_meets_threshold(_sketch_overlap_bound(), "a.size", "b.size", percent))
        .select(
            F.least(*endpoints).alias("text_id"),
            F.greatest(*endpoints).alias("partner"),
        )
    )


def _find_group_pairs(
    probe_df: DataFrame, index_df: DataFrame, condition: str, percent: int
) -> DataFrame:
    """Join postings on shingle and return the leader pairs that pass position and sketch filters.

    ``condition`` further restricts the pairs, with ``a`` as the probe side and ``b`` as the index.
    Each shingle is salted by its pair count: probe rows (``seekers``) times postings (``crowd``).
    """
    cost_expr = f"(crowd * greatest(seekers / {PAIRS_PER_ROW}, 1))"
    return (
        replicate_per_salt(probe_df, cost_expr)
        .alias("a")
        .join(
            add_salt(index_df, cost_expr, ["leader"]).alias("b"),
            ["shingle", SALT_COLUMN],
        )
        .filter(condition)
        .filter(
            _meets_threshold(
                F.least("a.rest", "b.rest", _sketch_overlap_bound()),
                "a.size",
                "b.size",
                percent,
            )
        )
        .selectExpr("a.leader AS one", "b.leader AS other")
        .distinct()
    )


def _sketch_overlap_bound() -> Column:
    """Return an upper bound on the overlap of ``a`` and ``b``; null unless both have a sketch.

    Each ``own`` shingle and each differing sketch bit implies a shingle that only one side has.
    """
    hamming_terms = (
        f"bit_count(a.sketch.bits{n} ^ b.sketch.bits{n})" for n in range(SKETCH_WORDS)
    )
    min_unshared = " + ".join(["a.sketch.own", "b.sketch.own", *hamming_terms])
    return F.expr(f"(a.size + b.size - ({min_unshared})) div 2")


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return the ``text_id``, ``partner`` pairs that meet the threshold, with ``similarity``."""
    shingle_sets = members.select("text_id", "size", "shared")
    partner_sets = shingle_sets.toDF("partner", "partner_size", "partner_shared")
    overlap = F.size(F.array_intersect("shared", "partner_shared"))
    joined = salted_join(pairs, partner_sets, ["partner"], ["text_id"]).join(
        shingle_sets, "text_id"
    )
    union_size = F.col("size").cast("long") + F.col("partner_size") - overlap
    matches = joined.filter(_meets_threshold(overlap, "size", "partner_size", percent))
    return matches.select(*pairs.columns, (overlap / union_size).alias("similarity"))


def _meets_threshold(
    overlap: Column, size: str, other_size: str, percent: int
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    total_size = F.col(size).cast("long") + F.col(other_size)
    return overlap.cast("long") * (100 + percent) >= total_size * percent
