"""Tests for properties that matter only at scale: balanced tasks, few shuffles and pruned scans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators import routing, upserts, views
from citeloom.operators.collaboration import coauthor_network
from citeloom.operators.ranking import with_row_number
from citeloom.operators.search import best_matches
from citeloom.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    salted_join,
    with_group_totals,
)
from citeloom.plans.deploy import deploy_store
from citeloom.plans.importing import import_records
from citeloom.queries import SETTINGS, ingest, ingest_sql, quality, reports, search
from citeloom.schemas import PAPER_AUTHORS, PAPERS, RAW_WORKS, SEARCH_REQUESTS
from citeloom.sources.scratch import BROADCAST_BYTES_SETTING, broadcast_if_small
from citeloom.sources.store import Store
from citeloom.sources.tables import conform, read_corpus, read_table
from tests.support import bag, configured, plan, fetch_duckdb_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    ROWS_PER_SLICE_SETTING: "100",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with configured(spark, FORCE_SHUFFLE_CONF):
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_group_totals_spread_hot_key_across_partitions(skewed):
    totals_df = with_group_totals(skewed, ["key"], "size", spread_by=["id"])
    expected_df = skewed.select(
        "key", "id", F.count("*").over(Window.partitionBy("key"))
    )
    assert bag(totals_df) == bag(expected_df)
    assert (
        get_largest_partition_share(totals_df)
        < 0.12
        < get_largest_partition_share(skewed.repartition("key"))
    )


def test_salted_left_join_keeps_unmatched_and_null_keys(skewed):
    left_df = skewed.selectExpr("id", "if(id % 3 = 1, NULL, key) AS key")
    lookup_df = skewed.filter("id < 100").selectExpr("id AS key", "string(id) AS name")
    joined_df = salted_join(left_df, lookup_df, ["key"], ["id"], how="left")
    assert bag(joined_df) == bag(left_df.join(lookup_df, "key", "left"))


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    order_by = [F.desc(F.hash("id")), "id"]
    numbered_df = with_row_number(skewed, "number", order_by, group=["key"])
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(*order_by)
    )
    assert bag(numbered_df) == bag(skewed.select("*", expected_row_number))
    assert get_largest_partition_share(numbered_df) < 0.25


def test_aqe_splits_skewed_author_join(spark, skewed, odd_dir):
    links_df = skewed.selectExpr(
        "id AS paper_id", "key AS author_id", "'first' AS author_position"
    )
    tables = Corpus(
        None, read_corpus(spark, odd_dir).authors, conform(links_df, PAPER_AUTHORS)
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_conf):
        view_df = views.first_authors(tables)
        view_df.collect()
    assert "skew=true" in plan(view_df)


def test_coauthors_are_paired_in_blocks_even_without_hot_keys(skewed):
    links_df = skewed.selectExpr("id DIV 50 AS paper_id", "id AS author_id")
    assert re.search(
        r"Exchange hashpartitioning\(paper_id\S+ low", plan(coauthor_network(links_df))
    )


def test_broadcasts_only_within_size_threshold(spark, skewed):
    for threshold, is_broadcast in (("10000000", True), ("1000", False)):
        with configured(spark, {BROADCAST_BYTES_SETTING: threshold}):
            joined_df = skewed.join(broadcast_if_small(skewed.select("id")), "id")
            assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast


def test_small_batch_is_merged_without_shuffling_large_table(spark, odd_dir):
    ids_df = spark.range(10**10).selectExpr("id AS paper_id", "id AS author_id")
    works_df = read_table(spark, odd_dir, RAW_WORKS)
    routed = routing.route_records(works_df, SETTINGS.imports, ["links"])
    changes_df = upserts.compute_link_changes(conform(ids_df, PAPER_AUTHORS), routed)
    assert re.search("BroadcastHashJoin .* LeftSemi", plan(changes_df))


def test_store_reads_are_plain_scans_after_import(spark, odd_dir, tmp_path, at_scale):
    store = Store(spark, tmp_path)
    deploy_store(read_corpus(spark, odd_dir), store)
    import_records(read_table(spark, odd_dir, RAW_WORKS), store, SETTINGS.imports)
    for query_plan in map(plan, store.corpus()):
        assert query_plan.count("FileScan") == 1 and not re.search(
            "Exchange|Join|Union", query_plan
        )
    expected = [
        row[:-1] for row in fetch_duckdb_rows(odd_dir, ingest_sql.UPSERT_PAPER_AUTHORS)
    ]
    assert bag(store.corpus().paper_authors) == bag(expected)


@pytest.mark.parametrize(
    "query",
    [
        ingest.relevance_scores,
        ingest.flatten_papers,
        ingest.paper_subjects,
        ingest.paper_author_summary,
        ingest.extract_authors,
        ingest.extract_paper_authors,
        quality.paper_violations,
    ],
)
def test_row_level_queries_scan_once_without_shuffles_or_python_udfs(
    spark, sample_dir, query
):
    query_plan = plan(query(spark, sample_dir))
    assert query_plan.count("FileScan") == 1
    assert not re.search("Exchange|Python", query_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    query_plan = plan(reports.publication_trends(spark, sample_dir))
    assert "GreaterThanOrEqual(publication_date,2023-07-01)" in query_plan
    assert (
        "struct<publication_date:date,is_open_access:boolean,cited_by_count:int>"
        in query_plan
    )
    assert "GreaterThanOrEqual(fwci,1.5000)" in plan(
        reports.high_fwci_papers(spark, sample_dir)
    )


def title_matches(spark, folder):
    return best_matches(
        *(read_table(spark, folder, table) for table in (PAPERS, SEARCH_REQUESTS))
    )


def test_bulk_title_search_joins_on_pruned_columns(spark, odd_dir, at_scale):
    query_plan = plan(title_matches(spark, odd_dir))
    assert re.search(r"Generate explode\(.*\), \[paper_id#\d+\], false", query_plan)
    assert "journal_name" not in query_plan


@pytest.mark.parametrize(
    "query",
    [
        reports.top_cited_per_year,
        quality.quality_samples,
        title_matches,
        search.fuzzy_author_search,
    ],
)
def test_top_n_queries_limit_before_shuffle_and_avoid_cross_joins(
    spark, sample_dir, query
):
    query_plan = plan(query(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", query_plan)
    assert not re.search("Cartesian|NestedLoop", query_plan)
