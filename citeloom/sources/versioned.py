"""Versioned Parquet tables using write-audit-publish, with atomic multi-table commits.

::

    <location>/data/<draft>/<table>-<id>/    immutable Parquet files
    <location>/versions/0000000001.json      manifest listing each table's folders

Readers use the latest manifest, so a job that fails partway has no visible effect and a rerun
starts from the last published version. Published files are never deleted here; retention is the
operator's responsibility.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citeloom.schemas import Table
from citeloom.session import run_concurrently
from citeloom.sources.key_ranges import FILE_ROWS, MIN_KEY, KeyRanges
from citeloom.sources.paths import SharedPath


@dataclass(frozen=True)
class _TableManifest:
    """A table's schema and partition folders, keyed by start key (or source folder if derived)."""

    ddl: str
    folders: Mapping[str, str]
    ranges: KeyRanges | None = None


@dataclass
class Version:
    """A snapshot of the tables. A table that was never written falls back to ``initial``."""

    spark: SparkSession
    location: str
    initial: Mapping[str, DataFrame]
    number: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that may contain the given keys."""
        if name not in self.tables:
            if name not in self.initial:
                raise LookupError(
                    f"no table {name!r} has been published in {self.location}"
                )
            return self.initial[name]
        manifest = self.tables[name]
        if keys_df is None or len(manifest.folders) < 2:
            return self._scan(manifest, manifest.folders)
        return self._scan(manifest, manifest.ranges.touched(manifest.folders, keys_df))

    def _scan(self, manifest: _TableManifest, start_keys: Collection[str]) -> DataFrame:
        paths = (
            f"{self.location}/{path}"
            for start, path in manifest.folders.items()
            if start in start_keys
        )
        return self.spark.read.schema(manifest.ddl).parquet(*paths)


@dataclass
class Draft(Version):
    """The next, unpublished version. Its changes are visible only through the draft itself.

    Use it as a context manager: exiting without calling ``publish`` deletes the files it wrote.
    Different tables may be written from different threads.
    """

    _folder: str = field(default_factory=lambda: f"data/{uuid4().hex}", init=False)
    _keep_files: bool = field(default=False, init=False)

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *error) -> None:
        if not self._keep_files:
            self._path(self._folder).remove()

    def replace(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace an unpartitioned table, passing ``options`` to the Parquet writer."""
        folder = self._new_folder(name)
        df.write.options(**(options or {})).parquet(f"{self.location}/{folder}")
        self.tables[name] = _TableManifest(_ddl(df), {MIN_KEY: folder})

    def replace_by_key(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Create or replace a range-partitioned table, reusing any existing key and target size."""
        ranges = self._ranges(name) or KeyRanges.configured(self.spark, key_columns)
        start_keys = ranges.touched((), df.select(*ranges.key))
        self._write_ranges(
            name,
            _TableManifest(_ddl(df), {}, ranges),
            start_keys,
            df,
            len(start_keys) > 1,
        )

    def rewrite(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``keys_df``, applying ``transform`` to their rows.

        ``transform`` may only add rows whose keys are in ``keys_df``. An unpartitioned table is
        rewritten in full and partitioned by the columns of ``keys_df``.
        """
        if not (ranges := self._ranges(name)):
            self.replace_by_key(name, transform(self.read(name)), keys_df.columns)
        elif start_keys := ranges.touched(
            (manifest := self.tables[name]).folders, keys_df
        ):
            self._write_ranges(
                name, manifest, start_keys, transform(self._scan(manifest, start_keys))
            )

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert complete rows by key. Materialize ``df`` first to avoid recomputing it."""
        keys_df = df.select(*key_columns)
        self.rewrite(
            name,
            keys_df,
            lambda existing_df: df.unionByName(
                existing_df.join(keys_df, [*key_columns], "left_anti")
            ),
        )

    def derive(
        self, name: str, source: Version, table: Table, transform: Callable, **layout
    ) -> tuple[DataFrame, DataFrame]:
        """Incrementally refresh a derived table and return the removed and added rows.

        ``transform`` must operate row by row on ``table`` in ``source`` and preserve its key. The
        derived table mirrors the source's partitions, so only those written since the last refresh
        are read, and the output is not shuffled.
        """
        source_manifest = source.tables[table.name]
        folder = self._new_folder(name)
        derived_folders = dict(self.tables[name].folders) if name in self.tables else {}
        unprocessed = {
            start: path
            for start, path in source_manifest.folders.items()
            if path not in derived_folders
        }
        df = transform(source._scan(source_manifest, unprocessed))
        ranges = KeyRanges.configured(self.spark, table.key)
        written = ranges.write(
            df, unprocessed, f"{self.location}/{folder}", gather=False, **layout
        )
        added = {
            unprocessed[start]: f"{folder}/{partition}"
            for start, partition in written.items()
        }
        removed = {
            path: derived_folders.pop(path)
            for path in derived_folders.keys() - source_manifest.folders.values()
        }
        self.tables[name] = _TableManifest(_ddl(df), derived_folders | added)
        return tuple(
            self._scan(_TableManifest(_ddl(df), folders), folders)
            for folders in (removed, added)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def publish(self) -> None:
        """Commit the draft. Raise ``FileExistsError`` if a concurrent writer committed first."""
        tables = {name: asdict(manifest) for name, manifest in self.tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "progress": self.progress}, indent=1
        )
        # Keep the files unless a conflict is confirmed: even after an error, the manifest may
        # have been written and may reference them.
        self._keep_files = True
        try:
            self._path(f"versions/{self.number:010d}.json").create_text(manifest_json)
        except FileExistsError:
            self._keep_files = False
            raise

    def _ranges(self, name: str) -> KeyRanges | None:
        return self.tables[name].ranges if name in self.tables else None

    def _write_ranges(
        self,
        name: str,
        manifest: _TableManifest,
        start_keys: set[str],
        df: DataFrame,
        gather: bool = True,
    ) -> None:
        folder = self._new_folder(name)
        write_options = {"maxRecordsPerFile": str(FILE_ROWS)}
        written = manifest.ranges.write(
            df, start_keys, f"{self.location}/{folder}", gather, options=write_options
        )
        folders = {
            start: path
            for start, path in manifest.folders.items()
            if start not in start_keys
        }
        folders |= {
            start: f"{folder}/{partition}" for start, partition in written.items()
        }
        self.tables[name] = _TableManifest(manifest.ddl, folders, manifest.ranges)

    def _new_folder(self, name: str) -> str:
        return f"{self._folder}/{name}-{uuid4().hex[:8]}"

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{relative_path}")


class VersionedTables:
    """A set of versioned tables published under one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._initial = initial or {}

    def current(self) -> Version:
        """Return the latest published version, which remains readable after later commits."""
        version = Version(self.spark, self.location, self._initial)
        versions_folder = SharedPath(self.spark, f"{self.location}/versions")
        if latest_file := versions_folder.last_match("[0-9]*.json"):
            metadata = json.loads((versions_folder / latest_file).read_text())
            version.number = int(latest_file.removesuffix(".json"))
            for name, manifest in metadata["tables"].items():
                ranges = manifest["ranges"] and KeyRanges(**manifest["ranges"])
                version.tables[name] = _TableManifest(
                    manifest["ddl"], manifest["folders"], ranges
                )
            version.progress = metadata["progress"]
        return version

    def draft(self) -> Draft:
        """Create a draft of the next version, based on the current one."""
        base = self.current()
        return Draft(
            base.spark,
            base.location,
            base.initial,
            base.number + 1,
            base.tables,
            base.progress,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.current().read(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> Version:
        """Atomically replace the given tables and return the new version."""
        with self.draft() as draft:
            draft.replace_all(tables)
            draft.publish()
        return draft


def _ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
