"""Test the Merkle manifest against in-memory reference trees on synthetic documents."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from citeloom.llm.manifest import FIELDS, Manifest, build_manifest, folded_root
from citeloom.sources.tables import create_literal_df
from tests.llm.support import kept_clashes, make_text, with_conflicting_columns
from tests.support import bag, collect_as_dict, plan

DOCUMENT_DDL = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's inclusion proof, ordered from leaf to root."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // span, fanout)
            proof.append(
                (position, groups[group][:position] + groups[group][position + 1 :])
            )
        nodes, span = [sha256_hex(*group) for group in groups], span * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout=16):
    """Return the root hash and a (doc_id, leaf, subroot, proof) tuple for each row."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], plain_leaf(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree([plain_leaf(row) for row in by_source[name]], fanout)
        for name in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return root, [
        (row[0], plain_leaf(row), subroot, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[name], proofs)
    ]


def documents(spark, rows):
    return create_literal_df(
        spark, [dict(zip(FIELDS, row)) for row in rows], DOCUMENT_DDL
    ).repartition(3)


def build_proofs(manifest):
    return manifest.prove(manifest.entries).select("doc_id", "leaf", "subroot", "proof")


@pytest.fixture(scope="module")
def rows():
    """Return rows with source sizes at tree-level boundaries and names that UTF-16 would missort."""
    rng = random.Random(1)
    sizes = {None: 17, "": 1, "\uffff": 2, "😀": 16, "Z": 256, "hot": 600, "é": 257}
    sizes |= {f"s{n}": n for n in range(1, 11)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 5000), len(sources))
    texts = (None, "", "-", "1:a", "Größe 😀", make_text(1, 30))
    return [
        (doc_id, source, *map(rng.choice, ((None, "en"), (None, -3), texts)))
        for doc_id, source in zip(ids, sources)
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return build_manifest(documents(spark, rows))


def test_proofs_match_reference_tree(manifest, rows):
    root, expected = reference_manifest(rows)
    assert (manifest.root, manifest.depth) == (root, 5)
    assert bag(build_proofs(manifest)) == bag(expected)
    nodes = collect_as_dict(manifest.nodes, "digest", "children")
    assert all(
        digest == sha256_hex(*children) and len(children) <= 16
        for digest, children in nodes.items()
    )


def test_handles_edge_case_rows_with_large_table_plans(spark, at_scale):
    long_row = (2, "a", "en", 1, make_text(2, 100_000))
    rows = [(1, "a", "en", 1, "x")] * 30 + [
        (1, "a", "de", 1, "x"),
        (1, None, None, None, None),
    ]
    rows += [(None, "a", "en", n, "y") for n in range(10)] + [(None,) * 5, long_row]
    conflicting_cols = ("tree", "rank", "leaf", "given", "count", "path", "parent")
    docs = with_conflicting_columns(documents(spark, rows), *conflicting_cols)
    manifest = build_manifest(docs, fanout=5)
    root, expected = reference_manifest(rows, fanout=5)
    assert manifest.root == root and bag(build_proofs(manifest)) == bag(expected)
    verification_df = manifest.verify(docs).select("doc_id", "leaf", "verified")
    assert bag(verification_df) == bag((row[0], plain_leaf(row), True) for row in rows)
    missing_df = manifest.missing(
        with_conflicting_columns(documents(spark, rows[27:]), "digest", "copies")
    )
    assert missing_df.collect() == [(1, plain_leaf(rows[0]), 27)]
    entry_df = with_conflicting_columns(
        manifest.entries.filter("doc_id = 2").select("address"), *conflicting_cols
    )
    assert kept_clashes(manifest.prove(entry_df).first(), *conflicting_cols)


def test_verify_rejects_modified_fields_and_unknown_ids(spark, manifest, rows):
    modified_rows = [
        (*row[:n], f"{row[n]}1" if n != 3 else 7, *row[n + 1 :])
        for n, row in enumerate(rows[:5])
    ]
    input_rows = [*modified_rows[1:], (10**6, *rows[0][1:]), *rows[5:9]]
    verification_df = manifest.verify(documents(spark, input_rows))
    actual = collect_as_dict(verification_df, "doc_id", "verified", "folded_root")
    assert [actual[row[0]][0] for row in input_rows] == [False] * 5 + [True] * 4
    assert actual[10**6] == (False, None)
    assert len({root for _, root in actual.values()}) == 6
    assert not re.search("Python|Cartesian|NestedLoop", plan(verification_df))


def test_detects_deletion_despite_tampered_manifest_tables(spark):
    rows = [(n, "a", "en", 1, "x") for n in range(4)]
    leaves = list(map(plain_leaf, rows))
    original = build_manifest(documents(spark, rows), fanout=2)
    assert original.missing(
        documents(spark, [*rows, rows[0], (9, *rows[0][1:])])
    ).isEmpty()
    remaining_df = documents(spark, rows[1:])
    assert original.missing(remaining_df).collect() == [(0, leaves[0], 1)]
    tampered = replace(original, entries=original.entries.filter("doc_id > 0"))
    assert tampered.missing(remaining_df).collect() == [(None, leaves[0], 1)]
    forged_nodes = original.nodes.withColumn(
        "children", F.array_remove("children", leaves[0])
    )
    assert replace(tampered, nodes=forged_nodes).missing(remaining_df).collect() == [
        (None, sha256_hex(*leaves[:2]), 1)
    ]


def test_stored_manifest_proves_document_using_only_its_path(
    spark, manifest, rows, tmp_path
):
    manifest.write(tmp_path)
    stored = Manifest.read(spark, tmp_path)
    entry_df = stored.entries.filter(F.col("doc_id") == rows[400][0])
    assert stored._descend(entry_df).count() == 5
    root_df = stored.prove(entry_df).select(folded_root(F.col("leaf"), F.col("proof")))
    assert root_df.collect() == [(manifest.root,)]


def test_handles_single_document_and_empty_input(spark):
    row = (7, "a", "en", 1, "x")
    leaf = sha256_hex("1:7", "1:a", "2:en", "1:1", "1:x")
    docs = documents(spark, [row])
    assert build_manifest(docs).verify(docs).collect() == [
        (7, leaf, leaf, leaf, [], leaf, True)
    ]
    empty_manifest = build_manifest(documents(spark, []))
    assert empty_manifest.root is None and build_proofs(empty_manifest).isEmpty()
    assert empty_manifest.verify(docs).collect() == [
        (7, None, None, None, None, None, False)
    ]
    assert empty_manifest.missing(docs).isEmpty()
    assert build_manifest(docs).missing(documents(spark, [])).collect() == [
        (7, leaf, 1)
    ]
    with pytest.raises(ValueError):
        build_manifest(docs, fanout=1)
