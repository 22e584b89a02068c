"""A partitioned Parquet table whose upserts read and write only the affected partitions.

Each write creates a ``version=N`` directory with a subdirectory per partition and is committed by a marker file. The
marker lists the active versions of every partition: a full *snapshot* followed by any *deltas*. Commits are therefore
atomic, as in :class:`VersionedTable`. Nothing is deleted, and concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc
from pyspark.sql.types import StructType

from shelfrank.execution import materialize_with_metric
from shelfrank.operators.ordering import first_per_group
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import STAGING_FORMAT

MAX_PENDING_CHANGES = 8
_VERSION, _PART = "version", "part"
_MARKER = "_committed.json"


class PartitionedTable:
    """A table at ``path``, partitioned by the integer expression ``part``.

    Upserts match rows on ``keys``, which must determine ``part``. Use at most a few thousand partitions,
    such as days or hash buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], part: Column
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.part = part.cast("string")

    def exists(self) -> bool:
        return self._marker() is not None

    def materialize_with_parts(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``rows`` and return the result with its distinct partition values."""
        return materialize_with_metric(rows, collect_set(self.part))

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in ``parts``."""
        return self._merged(self._required_marker(), parts)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def replace_parts(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        self._commit(rows, changed=())

    def upsert(self, changes: DataFrame, parts: Collection[str]) -> None:
        """Upsert ``changes``, replacing all existing rows with a matching key.

        Keys in ``changes`` must be unique and belong to the partitions in ``parts``. A partition that has
        reached the delta limit is compacted into a new snapshot.
        """
        marker = self._marker()
        active_versions = (
            {part: marker["parts"].get(part, []) for part in parts} if marker else {}
        )
        parts_to_compact = [
            part
            for part, versions in active_versions.items()
            if len(versions) > MAX_PENDING_CHANGES
        ]
        if parts_to_compact:
            changes = changes.unionByName(
                self._merged(marker, parts_to_compact).join(
                    changes, self.keys, "left_anti"
                )
            )
        self._commit(changes, changed=active_versions.keys() - parts_to_compact)

    def _merged(
        self, marker: dict[str, Any], parts: Collection[str] | None
    ) -> DataFrame:
        schema = StructType.fromJson(marker["schema"])
        active_versions = {
            part: versions
            for part, versions in marker["parts"].items()
            if parts is None or part in parts
        }

        def read_versions(version_slice: slice) -> DataFrame | None:
            paths = [
                f"{self._folder(version)}/{_PART}={part}"
                for part in active_versions
                for version in active_versions[part][version_slice]
            ]
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                if paths
                else None
            )

        snapshot_df = read_versions(slice(1))
        delta_df = read_versions(slice(1, None))
        if delta_df is None:
            return (
                self.spark.createDataFrame([], schema)
                if snapshot_df is None
                else snapshot_df.select(schema.names)
            )
        latest_df = first_per_group(delta_df, self.keys, [desc(_VERSION)])
        return (
            snapshot_df.join(delta_df, self.keys, "left_anti")
            .select(schema.names)
            .union(latest_df.select(schema.names))
        )

    def _commit(self, rows: DataFrame, changed: Collection[str]) -> None:
        """Commit ``rows`` as deltas for the partitions in ``changed`` and as snapshots for any others."""
        active_versions = (self._marker() or {}).get("parts", {})
        # An uncommitted directory left by an interrupted writer keeps its version number but is never read.
        version = max(self._numbers(), default=0) + 1
        partitioned_df = rows.withColumn(_PART, self.part).hint("rebalance", _PART)
        partitioned_df.write.options(**STAGING_FORMAT).partitionBy(_PART).parquet(
            self._folder(version)
        )
        for name in filesystem.list_directory(
            self.spark, self._folder(version), f"{_PART}="
        ):
            part = name.removeprefix(f"{_PART}=")
            active_versions[part] = (
                [*active_versions.get(part, []), version]
                if part in changed
                else [version]
            )
        marker = {"parts": active_versions, "schema": rows.schema.jsonValue()}
        filesystem.write_json(self.spark, f"{self._folder(version)}/{_MARKER}", marker)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _numbers(self) -> list[int]:
        names = filesystem.list_directory(self.spark, self.path, f"{_VERSION}=")
        return sorted(
            (int(name.removeprefix(f"{_VERSION}=")) for name in names), reverse=True
        )

    def _marker(self) -> dict[str, Any] | None:
        markers = (
            filesystem.read_json(self.spark, f"{self._folder(version)}/{_MARKER}")
            for version in self._numbers()
        )
        return next(filter(None, markers), None)

    def _required_marker(self) -> dict[str, Any]:
        if (marker := self._marker()) is None:
            raise FileNotFoundError(f"No committed table at {self.path}")
        return marker
