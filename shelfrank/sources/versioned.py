"""A versioned Parquet table with atomic commits.

Each write creates a numbered directory and is committed by a marker file, so readers see either the old or
the new table even if a writer is interrupted. A version is either a full *snapshot* or the *delta* of an
upsert, whose write cost is proportional to the size of the changes.

Nothing is ever deleted; :meth:`VersionedTable.superseded` lists the directories that a retention job can remove.
Concurrent writers are not supported.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from shelfrank.operators.ordering import first_per_group
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import STAGING_FORMAT

MAX_PENDING_CHANGES = 8
_PREFIX = "version-"
_MARKER = "_committed.json"


class _Version(NamedTuple):
    folder: str
    schema: StructType


class VersionedTable:
    """A versioned table at ``path``. Upserts match rows on ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        options: Mapping[str, str] = STAGING_FORMAT,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.options = options

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._merged(*map(self._read, self._required_versions()))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current rows, or return an empty DataFrame with ``schema`` if nothing has been committed."""
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, is_snapshot=True)

    def upsert(self, changes_df: DataFrame, compact: bool = False) -> None:
        """Upsert ``changes_df``, replacing all rows with a matching key. Its keys must be unique and non-null.

        If ``compact`` is set or the delta limit is reached, the table is compacted into a new snapshot
        that can be read without a join.
        """
        active_versions = self._live_versions()
        if (
            active_versions
            and not compact
            and len(active_versions) <= MAX_PENDING_CHANGES
        ):
            self._commit(changes_df, is_snapshot=False)
        else:
            self.replace(self._merged(*map(self._read, active_versions), changes_df))

    def snapshot_folder(self) -> str:
        """Return the directory of the latest snapshot, which is readable as plain Parquet."""
        return self._required_versions()[0].folder

    def superseded(self) -> list[str]:
        """Return the version directories that precede the latest snapshot, which new readers no longer use."""
        snapshot_path = self.snapshot_folder()
        return [
            version_path
            for version_path in self._folders()
            if version_path < snapshot_path
        ]

    def _merged(self, snapshot_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        if not delta_dfs:
            return snapshot_df
        versioned_dfs = (
            df.withColumn("_version", lit(version))
            for version, df in enumerate(delta_dfs)
        )
        changes_df = reduce(lambda acc, df: acc.unionByName(df), versioned_dfs)
        latest_df = (
            first_per_group(changes_df, self.keys, [desc("_version")])
            if len(delta_dfs) > 1
            else changes_df
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(snapshot_df.columns).unionByName(
            latest_df.drop("_version")
        )

    def _commit(self, rows: DataFrame, is_snapshot: bool) -> None:
        # An uncommitted directory left by an interrupted writer keeps its version number but is never read.
        version = (
            max(
                (
                    int(version_path.rpartition(_PREFIX)[2])
                    for version_path in self._folders()
                ),
                default=0,
            )
            + 1
        )
        version_path = f"{self.path}/{_PREFIX}{version:010d}"
        rows.write.options(**self.options).parquet(version_path)
        marker = {"is_snapshot": is_snapshot, "schema": rows.schema.jsonValue()}
        filesystem.write_json(self.spark, f"{version_path}/{_MARKER}", marker)

    def _folders(self) -> list[str]:
        return sorted(
            f"{self.path}/{name}"
            for name in filesystem.list_directory(self.spark, self.path, _PREFIX)
        )

    def _live_versions(self) -> list[_Version]:
        """Return the latest committed snapshot and the deltas committed since, oldest first."""
        active_versions: list[_Version] = []
        for version_path in reversed(self._folders()):
            marker = filesystem.read_json(self.spark, f"{version_path}/{_MARKER}")
            if marker is not None:
                active_versions.insert(
                    0, _Version(version_path, StructType.fromJson(marker["schema"]))
                )
                if marker["is_snapshot"]:
                    break
        return active_versions

    def _required_versions(self) -> list[_Version]:
        active_versions = self._live_versions()
        if not active_versions:
            raise FileNotFoundError(f"No committed table at {self.path}")
        return active_versions

    def _read(self, version: _Version) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.folder)
