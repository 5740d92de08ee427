"""Test near-duplicate vector detection against a full cosine similarity matrix on synthetic data."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citeloom.llm import cosine_tiles, embeddings, queries, queries_sql
from citeloom.llm.embeddings import (
    CosineRules,
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from tests.llm.support import kept_clashes, with_conflicting_columns
from tests.support import bag, collect_as_dict, plan

VECTOR_TYPE = pa.list_(pa.float64())
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": VECTOR_TYPE, "label": pa.int32()}
)


def table(spark, rows):
    records = [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, EMBEDDING_SCHEMA)
    ).repartition(3)


def make_embeddings_df(spark, vectors, labels):
    return table(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def reference_adjacency(vectors, labels, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= threshold) & (labels == labels[:, None])
    np.fill_diagonal(adjacency, False)
    return adjacency


def reference_components(adjacency):
    components = np.arange(len(adjacency))
    while (
        (updated := np.where(adjacency, components, components[:, None]).min(axis=1))
        < components
    ).any():
        components = updated
    return {
        n: (adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(adjacency))
    }


def make_edge_case_vectors(rng, dim):
    """Generate random vectors, a near-threshold cluster, a long chain, and exact and scaled copies."""
    unrelated = rng.normal(size=(300, dim)) * np.linspace(2, 0.2, dim)
    cluster = rng.normal(size=dim) + 0.15 * rng.normal(size=(250, dim))
    angles = np.arange(40)[:, None] * 0.15
    chain = (
        np.hstack([np.cos(angles), np.sin(angles)]) @ np.linalg.qr(unrelated[:2].T)[0].T
    )
    vectors = np.vstack(
        [unrelated, cluster, chain, np.tile(cluster[0], (60, 1)), 3 * unrelated[:30]]
    )
    return rng.permutation(vectors)


@pytest.mark.parametrize("length", [3, 16, 70])
@pytest.mark.parametrize("threshold", [0.98, 0.5])
def test_tiled_search_finds_all_links_with_random_axes(monkeypatch, length, threshold):
    monkeypatch.setattr(cosine_tiles, "TILE_VECTORS", 90)
    rng = np.random.default_rng(length)
    vectors = make_edge_case_vectors(rng, length)
    axes, _ = np.linalg.qr(rng.normal(size=(length, length)))
    links = cosine_tiles.find_block_links(vectors, len(vectors), axes, threshold)
    counts, component_ids = cosine_tiles.summarize_links(
        links, np.ones(len(vectors), int)
    )
    expected = reference_components(
        reference_adjacency(vectors, np.zeros(len(vectors)), threshold)
    )
    assert list(zip(counts, component_ids)) == [row[:2] for row in expected.values()]


def test_dissimilar_pairs_are_pruned_after_leading_dimensions(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1024, 256)) / np.arange(10, 266)
    widths = []
    suffix_norms = cosine_tiles._suffix_norms

    def spy_suffix_norms(leading):
        widths.append(leading.shape[1])
        return suffix_norms(leading)

    monkeypatch.setattr(cosine_tiles, "_suffix_norms", spy_suffix_norms)
    links = list(cosine_tiles.find_block_links(vectors, 1024, np.eye(256), 0.98))
    assert not any(len(left) for left, _ in links) and set(widths) == {
        cosine_tiles.LEADING
    }


def test_principal_axes_are_ordered_by_descending_variance(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 4)) * [1, 9, 0.1, 3]
    axes = compute_principal_axes(
        make_embeddings_df(spark, vectors, np.zeros(2000, int))
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 3, 0, 2]
    assert np.allclose(axes.T @ axes, np.eye(4))


def test_skewed_label_across_blocks_matches_brute_force(spark, at_scale):
    rng = np.random.default_rng(3)
    vectors = make_edge_case_vectors(rng, 40)
    labels = rng.choice(3, len(vectors), p=[0.8, 0.15, 0.05])
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels), CosineRules(block_values=1000)
    )
    expected = reference_components(reference_adjacency(vectors, labels, 0.98))
    assert (
        collect_as_dict(actual, "vec_id", "n_links", "component_id", "kept") == expected
    )
    assert not re.search("Cartesian|NestedLoop", plan(actual))


def test_distant_block_pairs_are_pruned_and_labels_are_optional(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(3000, 3))
    pair_counts = []
    block_pairs = embeddings._block_pairs

    def spy_block_pairs(*args):
        pairs = block_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(embeddings, "_block_pairs", spy_block_pairs)
    rules = CosineRules(threshold=0.9995, within=None, block_values=90)
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, np.arange(3000)), rules
    )
    expected = reference_components(
        reference_adjacency(vectors, np.zeros(3000), rules.threshold)
    )
    assert (
        collect_as_dict(actual, "vec_id", "n_links", "component_id", "kept") == expected
    )
    assert pair_counts[0] < 100 * 101 / 2 / 5


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    singletons += [
        (23, [3.0, 4.0, 0.0], 1),
        (24, [-3.0, -4.0], 1),
        (None, [4.0, -3.0], 1),
    ]
    duplicates = [(5, [3.0, 4.0], 1), (5, [3.0, 4.0], 1), (None, [6.0, 8.0], 1)]
    duplicates += [(4, [3e300, 4e300], 1), (6, [3e-300, 4e-300], 1)]
    high_dim_rows = [(8, [1.0] * 5000, 1), (9, [1.0] * 4999 + [2.0], 1)]
    conflicting_cols = (
        "node",
        "scope",
        "hub",
        "copies",
        "kept",
        "n_links",
        "component_id",
    )
    vectors = with_conflicting_columns(
        table(spark, singletons + duplicates + high_dim_rows), *conflicting_cols
    )
    assert bag(find_near_duplicate_vectors(vectors)) == bag(
        [(row[0], 0, row[0], True) for row in singletons]
        + [(row[0], 4, 4, row[0] == 4) for row in duplicates]
        + [(8, 1, 8, True), (9, 1, 8, False)]
    )
    deduped = drop_near_duplicate_vectors(vectors).collect()
    assert bag((row.vec_id,) for row in deduped) == bag(
        [(4,), (8,), *(row[:1] for row in singletons)]
    )
    assert all(kept_clashes(row, *conflicting_cols) for row in deduped)
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        CosineRules(threshold=1.5)


def test_query_matches_sql_at_threshold_boundary(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    perturb_expr = "transform(embedding, (x, n) -> float(x + sin(n * vec_id) * 0.036)) AS embedding"
    perturbed_df = sample_df.selectExpr(
        "vec_id + 1000 AS vec_id", perturb_expr, "label"
    )
    # Vectors -1 and -2 have cosine similarity 49 / 50, exactly the threshold.
    boundary_df = table(
        spark, [(-1, [1, 0, 0, 0], 0), (-2, [49, 9, 3, 3], 0), (-3, [49, -10, 0, 0], 0)]
    )
    boundary_df = boundary_df.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    sample_df.union(perturbed_df).union(boundary_df).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
            "embeddings"
        )
        expected = conn.execute(queries_sql.EMBEDDING_COMPONENTS).fetchall()
    assert bag(queries.embedding_components(spark, str(tmp_path))) == bag(expected)
    assert {(-1, 1, -2, False), (-3, 0, -3, True)} < set(expected)
    assert 100 < sum(row[1] for row in expected) < 900
