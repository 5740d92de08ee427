"""Tests for affiliation matching and institution lookups. All names are fictional."""

from datetime import date

import duckdb

from citeloom.operators.institutions import look_up_links
from citeloom.plans import crediting
from citeloom.queries import models
from citeloom.schemas import PAPER_AUTHORS
from citeloom.sources.tables import read_table
from citeloom.sources.versioned import VersionedTables
from tests.support import bag, create_df, collect_as_dict, fetch_duckdb_rows

OLD = "2024-12-31T23:59:59"
NEW = "2025-01-01T00:00:00"

TRAINING_EXAMPLES = [
    ("I1", "Velmor Institute of Technology", "Reef Lab, Velmor Inst Tech, Oskin"),
    ("I1", "Velmor Institute of Technology", "VIT, Oskin"),
    ("I2", "University of Velmor", "University of Velmor, Oskin"),
    ("I3", "University of Velmor Clinic", "University of Velmor Clinic, Oskin"),
    ("I4", "Großes City Hospital", "Großes City Hospital, Tarn"),
    ("I4", "Großes City Hospital", "Reef Lab, Großes City Hospital, Tarn"),
    ("I5", "Großes City Hospital", "Großes City Hospital, Ulvik"),
]


def link(paper_id, affiliations, ids=None, names=None, created_at=NEW):
    array_fields = {
        "raw_affiliation_strings": affiliations,
        "institution_ids": ids,
        "institution_names": names,
    }
    return {
        "paper_id": paper_id,
        "author_id": "A",
        "created_at": created_at,
    } | array_fields


def test_held_out_links_meet_precision_and_recall_thresholds(
    spark, sample_dir, tmp_path
):
    actual = models.resolve_affiliations(spark, sample_dir, str(tmp_path)).collect()
    expected = fetch_duckdb_rows(
        sample_dir,
        """SELECT paper_id, author_id,
                  list_sort(list_distinct([i FOR i IN coalesce(institution_ids, []) IF i <> '']))
                      AS ids
           FROM paper_authors
           WHERE len([t FOR t IN raw_affiliation_strings IF t <> '']) > 0
             AND (len(ids) > 0 AND created_at < '2025-01-01') IS NOT TRUE""",
    )
    assert bag(row[:3] for row in actual) == bag(expected)
    held_out = [
        (set(row.stored_ids), set(row.matched_ids)) for row in actual if row.stored_ids
    ]
    true_positives = sum(len(stored & matched) for stored, matched in held_out)
    recall, precision = (
        true_positives / sum(map(len, id_sets)) for id_sets in zip(*held_out)
    )
    assert precision > 0.95 and recall > 0.9
    quality_df = VersionedTables(spark, tmp_path).read(crediting.MATCH_QUALITY_TABLE)
    assert bag(quality_df) == bag([(len(held_out), precision, recall)])


def test_matches_affiliation_variants_and_overwrites_on_rerun(
    spark, at_scale, tmp_path
):
    expected = {
        "VELMOR INSTITUTE OF TECHNOLOGY (XA); the university of velmor": ["I1", "I2"],
        "Velmor Inst Tech": ["I1"],
        "Vel. Instit. Technol.": ["I1"],
        "Velmor Instit Technol": [],
        "Sand Lab, vit": ["I1"],
        "Univ. of Velmor Clinic": ["I3"],
        "GROSSES CITY HOSPITAL, ULVIK": ["I5"],
        "Großes City Hospital, Box 7": ["I4"],
        "Oskin": [],
        "Newly Founded College": [],
        "; ": [],
    }
    rows = [
        link(f"T{n}", [t], [i], [name], OLD)
        for n, (i, name, t) in enumerate(TRAINING_EXAMPLES * 2)
    ]
    rows += [link(text, [text, None, ""]) for text in expected]
    rows += [
        link("new id", ["Newly Founded College"], ["I9"], ["Newly Founded College"]),
        link(
            "undated",
            ["VIT", "vit", "University of Velmor"],
            ["I2", "", "I1", "I2"],
            None,
            None,
        ),
        link("no text", [""]),
    ]
    links_df = create_df(spark, PAPER_AUTHORS, rows)
    output = VersionedTables(spark, tmp_path)
    crediting.publish_affiliation_matches(links_df, output, date(2025, 1, 1))
    actual = collect_as_dict(
        output.read(crediting.RESOLVED_LINKS_TABLE),
        "paper_id",
        "stored_ids",
        "matched_ids",
    )
    expected_held_out = {
        "new id": (["I9"], []),
        "undated": (["I1", "I2"], ["I1", "I2"]),
    }
    assert (
        actual
        == {text: ([], ids) for text, ids in expected.items()} | expected_held_out
    )
    expected_matches = [(text, "A", i) for text, ids in expected.items() for i in ids]
    assert bag(output.read(crediting.MATCHED_AFFILIATIONS_TABLE)) == bag(
        expected_matches
    )
    crediting.publish_affiliation_matches(links_df, output, date(2000, 1, 1))
    assert output.read(crediting.MATCHED_AFFILIATIONS_TABLE).isEmpty()
