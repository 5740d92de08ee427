"""Row-level deletes and upserts, represented separately from their table to minimize writes."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from citeloom.schemas import Table


@dataclass(frozen=True)
class TableEdit:
    """A change set for a table: keys to delete (``removed``) and full rows to upsert (``written``).

    Either may be omitted. Both are read multiple times, so they should be materialized.
    """

    table: Table
    removed: DataFrame | None = None
    written: DataFrame | None = None

    def keys(self) -> DataFrame:
        """Return the keys of all deleted, inserted or updated rows."""
        change_dfs = (df for df in (self.removed, self.written) if df is not None)
        return reduce(
            DataFrame.union, (df.select(*self.table.key) for df in change_dfs)
        )

    def applied(self, df: DataFrame) -> DataFrame:
        """Apply the edit to ``df``: the full table or the partitions containing the affected keys."""
        unchanged = df.join(self.keys(), list(self.table.key), "left_anti").select(
            df.columns
        )
        return (
            unchanged
            if self.written is None
            else unchanged.union(self.written.select(df.columns))
        )
