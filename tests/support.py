"""Test data builders and result comparison helpers. All names and IDs are fictional."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq

from citeloom import schemas
from citeloom.corpus import Corpus
from citeloom.operators.skew import ROWS_PER_SLICE_SETTING
from citeloom.sources.key_ranges import PARTITION_ROWS_SETTING
from citeloom.sources.scratch import BROADCAST_BYTES_SETTING
from citeloom.sources.tables import create_literal_df

INPUT_TABLES = (
    schemas.RAW_WORKS,
    schemas.WORK_FILES,
    schemas.CONCEPTS,
    schemas.PAPERS,
    schemas.AUTHOR_PROFILES,
    schemas.PAPER_AUTHORS,
    schemas.CITATION_UPDATES,
    schemas.REMOVALS,
    schemas.SEARCH_REQUESTS,
)

# Exercise large-table code paths on small inputs: shuffle joins, salting, slicing and partitioning.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    ROWS_PER_SLICE_SETTING: "7",
    BROADCAST_BYTES_SETTING: "0",
    PARTITION_ROWS_SETTING: "100",
}

RUN_TIMESTAMP = "2025-06-20T06:00:00"
NEXT_RUN_TIMESTAMP = "2025-06-21T06:00:00"


def create_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts. Missing columns are null."""
    return create_literal_df(spark, rows, table.ddl)


def authorship(author_id, name="Some Name", position="middle", **fields):
    return {
        "author": {"id": author_id, "display_name": name},
        "author_position": position,
    } | fields


def work(work_id="W1", **fields):
    """Build a work record whose defaults pass import and all checks; ``fields`` override them."""
    return {
        "id": work_id,
        "title": "Some title",
        "publication_date": "2025-06-19",
        "authorships": [authorship("A1", position="first")],
    } | fields


def works(spark, *records):
    """Create a raw works DataFrame. Records default to a single run, in argument order."""
    numbered_records = [
        {"ord": n, "fetched_at": RUN_TIMESTAMP} | r
        for n, r in enumerate(records, start=1)
    ]
    return create_df(spark, schemas.RAW_WORKS, numbered_records)


def make_work_file_row(name, content, at=RUN_TIMESTAMP):
    text = content if isinstance(content, str) else json.dumps(content)
    return {"file_name": name, "landed_at": at, "content": text}


def links(spark, authors_by_paper):
    """Create a paper-author link DataFrame from a mapping of paper ID to author IDs."""
    rows = [
        {"paper_id": paper, "author_id": a}
        for paper, authors in authors_by_paper.items()
        for a in authors
    ]
    return create_df(spark, schemas.PAPER_AUTHORS, rows)


def corpus(spark, papers=(), authors=(), paper_authors=()):
    return Corpus(
        create_df(spark, schemas.PAPERS, papers),
        create_df(spark, schemas.AUTHOR_PROFILES, authors),
        create_df(spark, schemas.PAPER_AUTHORS, paper_authors),
    )


def collect_as_dict(rows, key_column, *value_columns):
    """Collect a dict mapping each unique key to one column's value, or to a tuple of several."""
    collected = rows.select(key_column, *value_columns).collect()
    result = {
        row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in collected
    }
    assert len(result) == len(collected), f"{key_column} is not unique"
    return result


def bag(rows):
    """Return the rows as a multiset, with floats rounded to ten significant digits."""

    def to_hashable(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query on a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_duckdb_rows(data_dir, query):
    return run_duckdb_query(data_dir, query)[1]


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def plan(rows):
    """Return the DataFrame's physical plan as a string."""
    with configured(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def get_input_files(rows):
    return {Path(urlparse(uri).path) for uri in rows.inputFiles()}


def get_prunable_files(rows, column, *values):
    """Return the input files that a lookup of ``values`` in ``column`` can skip.

    A file is required if its min/max range covers a value or is the last to start before it.
    """
    file_values = {
        file: pq.read_table(file)[column].to_pylist() for file in get_input_files(rows)
    }
    sorted_files = sorted(
        file_values, key=lambda file: (min(file_values[file]), max(file_values[file]))
    )
    required = set()
    for value in values:
        required |= {
            file
            for file in sorted_files
            if min(file_values[file]) <= value <= max(file_values[file])
        }
        required |= set(
            [file for file in sorted_files if min(file_values[file]) < value][-1:]
        )
    return set(sorted_files) - required


@contextmanager
def unreadable(files):
    """Temporarily overwrite files with null bytes so that any scan of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
