"""Tests for column statistics against exact SQL results and hand-computed values."""

import pytest

from citeloom.operators.statistics import column_profiles
from citeloom.queries import quality, quality_sql
from tests.support import configured, collect_as_dict, run_duckdb_query


def test_column_profiles_have_exact_stats_and_approximate_distinct_counts(
    spark, folder
):
    result_df = quality.profile_store(spark, folder)
    columns, expected_rows = run_duckdb_query(folder, quality_sql.EXACT_COLUMN_PROFILES)
    assert result_df.columns == columns and len(expected_rows) == 57
    for row, expected in zip(
        sorted(result_df.collect()), sorted(expected_rows), strict=True
    ):
        assert (*row[:5], *row[6:]) == (*expected[:5], *expected[6:])
        assert row.distinct_count == pytest.approx(expected[5], rel=0.05, abs=1)


def test_top_value_requires_at_least_one_percent_in_high_cardinality_columns(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, -1, id) AS enough",
        "if(id % 100 = 0 AND id > 0, -1, id) AS one_short",
        "if(id % 10 < 2, 9 + id % 10, -id) AS tied",
        "if(id < 3, 7, NULL) AS sparse",
    )
    actual = collect_as_dict(
        column_profiles({"t": df}), "column_name", "top_value", "top_count"
    )
    expected = {"enough": ("-1", 2_000), "tied": ("9", 20_000), "sparse": ("7", 3)}
    assert actual == expected | {"one_short": (None, None)}


def test_profiles_arrays_decimals_and_timestamps_in_dst_gap(spark):
    df = spark.sql("""FROM VALUES
            (array('b', 'b', NULL, '', '\U0001d400'), 0.0000, TIMESTAMP_NTZ '2025-03-09 02:30'),
            (array(), -10.5, TIMESTAMP_NTZ '2025-03-09 02:30:00.25'), (NULL, NULL, NULL)
            AS t(list, amount, moment)""")
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = {row[1]: row[2:] for row in column_profiles({"t": df}).collect()}
    min_timestamp = "2025-03-09 02:30:00.000000"
    max_timestamp = "2025-03-09 02:30:00.250000"
    assert actual == {
        "list": (3, 1, 1, 3, "", "\U0001d400", 1, "b", 2),
        "amount": (3, 1, 0, 2, "-10.5000", "0.0000", None, "-10.5000", 1),
        "moment": (3, 1, 0, 2, min_timestamp, max_timestamp, None, min_timestamp, 1),
    }
