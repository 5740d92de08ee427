"""Tests for each corpus pipeline stage and for every query on an empty table."""

import random
from collections import Counter
from functools import partial

import corpus_pipeline
from citeloom.llm import queries
from citeloom.llm.fingerprints import compute_rarity_ranks, with_fingerprints
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize
from tests.llm.support import (
    apply_random_edits,
    kept_clashes,
    make_text,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("kept", "n_removed_lines", "component_id", "epoch", "decoded")


def test_each_stage_transforms_previous_stage_output(spark):
    footer = "\n".join(make_text(n, 8) for n in (1, 2, 3))
    long_text = make_text(4, 5_000)
    near_duplicate = " ".join(
        apply_random_edits(random.Random(1), long_text.split(), 20)
    )
    rows = [
        (1, f"{make_text(5, 30)}\n{footer}", "a"),
        (2, f"{make_text(6, 30)}\n{footer}", "a"),
        (3, footer, "a"),
        (4, long_text, None),
        (4, long_text, None),
        (5, near_duplicate, "b"),
        (6, "spam " * 99, "b"),
        (7, None, "b"),
        (None, make_text(7, 40), "b"),
    ]
    input_df = with_conflicting_columns(table(spark, rows), *RESULT_COLUMNS)
    stage_dfs = [input_df.selectExpr("*", "bigint(length(text)) AS n_chars")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, trimmed, deduped, mixed, encoded = results = [
        df.collect() for df in stage_dfs
    ]
    assert all(
        kept_clashes(row, *RESULT_COLUMNS) for result in results for row in result
    )
    assert Counter(row.doc_id for row in filtered) == Counter([1, 2, 3, 4, 4, 5, None])
    assert Counter(row.doc_id for row in trimmed) == Counter([1, 2, 4, 4, 5, None])
    assert Counter(row.doc_id for row in deduped) == Counter([1, 2, 4, None])
    assert Counter(row.doc_id for row in mixed) == {1: 2, 2: 2, 4: 1, None: 2}
    assert {(row.text, row.n_chars) for row in mixed if row.doc_id == 2} == {
        (make_text(6, 30), len(make_text(6, 30)))
    }
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_empty_table_returns_empty_results(spark, tmp_path):
    empty_df = table(spark, [])
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    jobs = (
        corpus_pipeline.run,
        queries.line_dedup,
        queries.license_scan,
        queries.token_counts,
        queries.quality_verdicts,
        queries.byte_bpe_round_trip,
        queries.source_mix,
        queries.repeated_passages,
        queries.jaccard_components,
    )

    def collect_rows(job):
        return job(spark.newSession(), str(tmp_path)).collect()

    assert not any(
        run_concurrently(spark, *(partial(collect_rows, job) for job in jobs))
    )
    assert with_fingerprints(empty_df, compute_rarity_ranks(empty_df)).isEmpty()
