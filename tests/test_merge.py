"""Compare the set-based merge with sequential upserts into an in-memory dict."""

import random

import pytest

from citeloom.operators.merge import MergePolicy, collapse_updates, merged_table
from citeloom.plans.upkeep import write_changes
from citeloom.schemas import Table
from citeloom.sources.tables import create_literal_df
from citeloom.sources.versioned import VersionedTables
from tests.support import bag, create_df

VALUE_COLUMNS = ("latest", "known", "first", "other")
TABLE = Table(
    "things",
    ("key",),
    dict.fromkeys(("key", *VALUE_COLUMNS), "int"),
    defaults={"other": -1},
)
POLICY = MergePolicy(TABLE, overwrite=["latest"], fill=["known"], on_insert=["first"])


def upsert_sequentially(existing_rows, updates):
    rows_by_key = {row["key"]: row | {"action": "unchanged"} for row in existing_rows}
    for update in sorted(updates, key=lambda row: row["position"]):
        default_row = {
            "key": update["key"],
            **dict.fromkeys(VALUE_COLUMNS),
            "other": -1,
            "action": "inserted",
        }
        row = rows_by_key.setdefault(update["key"], default_row)
        if row["action"] == "unchanged":
            row["action"] = "updated"
        row["latest"] = update["latest"]
        if update["known"] is not None:
            row["known"] = update["known"]
        if row["action"] == "inserted" and row["first"] is None:
            row["first"] = update["first"]
    return [tuple(row.values()) for row in rows_by_key.values()]


@pytest.mark.usefixtures("at_scale")
def test_merge_matches_sequential_upserts_and_is_idempotent(spark, tmp_path):
    rng = random.Random(5)

    def make_row(key):
        return {"key": key} | {
            name: rng.choice((None, *range(3))) for name in VALUE_COLUMNS
        }

    existing_rows = [make_row(key) for key in range(300)]
    positions = rng.sample(range(900), 900)
    updates = [
        make_row(rng.choice((0, rng.randrange(500)))) | {"position": n}
        for n in positions
    ]
    expected = upsert_sequentially(existing_rows, updates)

    target_df = create_df(spark, TABLE, existing_rows)
    updates_df = create_literal_df(
        spark, updates, f"{TABLE.ddl}, position int"
    ).repartition(4)
    changes_df = collapse_updates(target_df, updates_df, POLICY)
    merged_df = merged_table(target_df, changes_df, POLICY)
    assert bag(merged_df) == bag(expected)
    with VersionedTables(spark, tmp_path).draft() as draft:
        draft.replace_by_key(TABLE.name, target_df, TABLE.key)
        write_changes(draft, changes_df, POLICY)
        assert bag(draft.read(TABLE.name)) == bag(values[:-1] for values in expected)

    first_run_df = merged_df.drop("action")
    rerun_df = merged_table(
        first_run_df, collapse_updates(first_run_df, updates_df, POLICY), POLICY
    ).drop("action")
    assert bag(rerun_df) == bag(first_run_df)
