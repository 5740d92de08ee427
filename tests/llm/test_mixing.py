"""Test weighted fair queueing against a sequential reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeloom.llm import queries
from citeloom.llm.mixing import plan_mix
from tests.llm.support import kept_clashes, plain_words, table, with_conflicting_columns
from tests.support import bag, collect_as_dict, plan


def reference_targets(sizes, weights, budget, epochs):
    targets, capacity = {}, {source: epochs * size for source, size in sizes.items()}
    while pending_sources := [source for source in sizes if source not in targets]:
        unit_share = (budget - sum(targets.values())) / sum(
            weights[s] for s in pending_sources
        )
        capped = {
            s: capacity[s]
            for s in pending_sources
            if unit_share * weights[s] > capacity[s]
        }
        targets |= capped or {
            source: unit_share * weights[source] for source in pending_sources
        }
    return targets


def reference_mix(docs):
    """Return the standard mix's per-source targets and its (doc_id, epoch, offset) schedule."""
    key = F.struct("doc_id", "source", F.xxhash64("text"))
    sort_keys = F.array(*(F.xxhash64(F.lit(0), F.lit(epoch), key) for epoch in (1, 2)))
    rows = docs.withColumn("lots", sort_keys).collect()
    doc_sizes = {row.doc_id: len(plain_words(row.text)) for row in rows}
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += doc_sizes[row.doc_id]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    budget = 1.5 * source_sizes.total()
    targets = reference_targets(source_sizes, weights, budget, 2)

    cumulative_sizes, queue = Counter(), []
    for epoch in (1, 2):
        for row in sorted(rows, key=lambda row: row.lots[epoch - 1]):
            if doc_sizes[row.doc_id]:
                cumulative_sizes[row.source] += doc_sizes[row.doc_id]
                finish_time = cumulative_sizes[row.source] / targets[row.source]
                queue.append(
                    (finish_time, row.source is not None, row.source, row.doc_id, epoch)
                )
    offset, schedule = 0, []
    for *_, doc_id, epoch in sorted(queue):
        if offset + doc_sizes[doc_id] > budget:
            break
        schedule.append((doc_id, epoch, offset))
        offset += doc_sizes[doc_id]
    return targets, schedule


def test_skewed_corpus_schedule_matches_reference(spark, at_scale):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["a", "a", "B", "é", "\U00010000", "", None]
    rows = [(n, "w " * rng.randint(0, 60), rng.choice(sources)) for n in range(600)]
    docs = table(spark, [*rows, (600, None, "silent"), (601, "w " * 900, "a")])
    targets, expected_schedule = reference_mix(docs)
    mix = queries.plan_standard_mix(docs)
    assert bag(mix.schedule().select("doc_id", "epoch", "mix_offset")) == bag(
        expected_schedule
    )
    doc_counts = Counter(doc_id for doc_id, _, _ in expected_schedule)
    for row in mix.usage().collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == doc_counts[row.doc_id] * row.size


def test_sample_source_totals_are_within_one_document_of_target(spark, sample_dir):
    actual = queries.source_mix(spark, sample_dir)
    totals = (
        actual.groupBy("source", "target").agg(F.sum("taken"), F.max("size")).collect()
    )
    assert all(abs(taken - target) <= max_size for _, target, taken, max_size in totals)
    assert actual.where("taken NOT IN (0, size, 2 * size)").isEmpty()
    assert not re.search("Python|Arrow|Pandas", plan(actual))


def test_handles_edge_case_rows_and_budget_exceeding_capacity(spark):
    duplicate = (1, "a b", None)
    rows = [
        duplicate,
        duplicate,
        (None, "c", "x"),
        (2, None, "x"),
        (3, "d", "zero"),
        (4, "e", "unlisted"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "epoch", "target")
    mix = plan_mix(
        docs, {None: 1, "x": 5, "zero": 0, "absent": 9}, budget_share=50, max_epochs=3
    )
    mixed_rows = mix.documents().collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 6, None: 3}
    assert all(kept_clashes(row, "epoch", "target") for row in mixed_rows)
    usage = collect_as_dict(mix.usage().distinct(), "doc_id", "target", "taken")
    assert usage == {1: (12, 6), None: (3, 3), 2: (3, 0), 3: (0, 0), 4: (0, 0)}


def test_preserves_rows_differing_only_in_extra_column(spark):
    docs = table(spark, [(1, "a b", "x")]).withColumn(
        "url", F.explode(F.lit(["u1", "u2"]))
    )
    assert sorted(
        row.url for row in plan_mix(docs, {"x": 1}).documents().collect()
    ) == ["u1", "u2"]
