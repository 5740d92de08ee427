"""Join-based upserts: collapse the ordered updates per key, then join them to the table once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.schemas import Table
from citeloom.sources.scratch import broadcast_if_small, is_broadcastable, materialize
from citeloom.sources.tables import conform

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergePolicy:
    """Per-column upsert rules. Unlisted columns are unchanged on update and defaulted on insert."""

    table: Table
    # Use the latest update's value, even if it is null.
    overwrite: Sequence[str] = ()
    # Use the latest non-null value, falling back to the stored one.
    fill: Sequence[str] = ()
    # Use the earliest non-null value, on insert only.
    on_insert: Sequence[str] = ()


def collapse_updates(
    stored: DataFrame, updates: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Collapse the updates into one change per key, equivalent to applying them in order.

    ``updates`` holds the key, the policy's columns and a sortable ``position``. A change holds
    the key, its ``action``, the ``first_position`` of its updates and the ``new_`` values.

    Collapsing is an aggregation, so updates to a hot key are combined map-side. Only the stored
    table's key columns are read, and for a small batch they are not shuffled.
    """
    key = list(policy.table.key)
    agg_exprs = {
        **{name: f"max_by({name}, position)" for name in policy.overwrite},
        **{
            name: f"max_by({name}, nvl2({name}, position, NULL))"
            for name in policy.fill
        },
        **{
            name: f"min_by({name}, nvl2({name}, position, NULL))"
            for name in policy.on_insert
        },
    }
    matched = stored.join(
        materialize(updates.select(*key).distinct()), key, "left_semi"
    )
    # Union the existing keys into the aggregation as rows with a null position to avoid a join.
    update_markers = matched.select(*key, F.lit(UPDATED).alias("action"))
    return (
        updates.unionByName(update_markers, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.min("position").alias("first_position"),
            *(
                F.expr(f"{agg_expr} AS new_{name}")
                for name, agg_expr in agg_exprs.items()
            ),
            F.coalesce(F.max("action"), F.lit(INSERTED)).alias("action"),
        )
    )


def merged_table(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Apply the changes and return the full table with each row's ``action``.

    Unlike a full outer join, this avoids shuffling the table as long as few rows are updated,
    regardless of how many are inserted.
    """
    table, action = policy.table, F.col("action")
    update_exprs = {
        **{name: f"nvl2(action, new_{name}, {name})" for name in policy.overwrite},
        **{name: f"coalesce(new_{name}, {name})" for name in policy.fill},
    }
    updates = changes.filter(action == UPDATED).drop("first_position")
    updates = (
        F.broadcast(updates)
        if is_broadcastable(changes)
        else broadcast_if_small(updates)
    )
    existing = stored.join(updates, list(table.key), "left").selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in table.columns),
        f"coalesce(action, '{UNCHANGED}') AS action",
    )
    inserts = changes.filter(action == INSERTED).toDF(
        *(c.removeprefix("new_") for c in changes.columns)
    )
    return existing.union(conform(inserts, table).withColumn("action", F.lit(INSERTED)))


def with_action(df: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Add the ``action`` column to a table that already has ``changes`` applied."""
    joined = df.join(changes.select(*table.key, "action"), list(table.key), "left")
    return joined.fillna(UNCHANGED, ["action"])
