"""Review ingestion that can resume after an interruption at any point.

The delivery is split once into contiguous line ranges (*parts*) and that plan is persisted. Each part is
staged by its own distributed job and then checkpointed with a progress record. Output without a progress
record is never read, and is overwritten when the part is retried.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, percentile_approx, xxhash64
from pyspark.sql.types import StructType

from shelfrank.defaults import SHARD_ROWS
from shelfrank.functions.ranges import in_range
from shelfrank.jobs.ingest import LineCounts, stage_review_range
from shelfrank.schemas import REJECTED_LINES, STAGED_REVIEWS
from shelfrank.sources import filesystem

PARTS = 16


class ResumableIngest:
    """An ingestion job that stores its output and progress records under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def run(
        self,
        lines: DataFrame,
        parts: int = PARTS,
        shard_rows: int = SHARD_ROWS,
        max_parts: int | None = None,
    ) -> bool:
        """Stage the pending parts, up to ``max_parts`` if given, and return whether all parts are complete."""
        bounds = self._plan(lines, parts, shard_rows)
        ranges = list(pairwise([None, *bounds, None]))
        completed = self.progress()
        for start, end in ranges[len(completed) :][:max_parts]:
            part = len(completed)
            first_row_id = sum(counts.accepted for counts in completed)
            accepted_path = self._folder("accepted", part)
            rejected_path = self._folder("rejected", part)
            part_lines = lines.filter(in_range(col("line_id"), start, end))
            completed.append(
                stage_review_range(
                    part_lines, accepted_path, rejected_path, first_row_id, shard_rows
                )
            )
            filesystem.write_json(
                self.spark, self._record(part), completed[-1]._asdict()
            )
        return len(completed) == len(ranges)

    def progress(self) -> list[LineCounts]:
        """Return the line counts of the completed parts, in order."""
        completed: list[LineCounts] = []
        while (
            record := filesystem.read_json(self.spark, self._record(len(completed)))
        ) is not None:
            completed.append(LineCounts(**record))
        return completed

    def is_started(self) -> bool:
        return filesystem.exists(self.spark, self._plan_path())

    def is_finished(self) -> bool:
        plan = filesystem.read_json(self.spark, self._plan_path())
        return plan is not None and len(self.progress()) > len(plan["bounds"])

    def accepted(self) -> DataFrame:
        return self._read_finished("accepted", STAGED_REVIEWS)

    def rejected(self) -> DataFrame:
        return self._read_finished("rejected", REJECTED_LINES)

    def account_by_file(self) -> DataFrame:
        """Return the stored ``accepted`` and ``rejected`` line counts and the row id range per source file."""
        lines = self.accepted().unionByName(self.rejected(), allowMissingColumns=True)
        return lines.groupBy("source_file").agg(
            F.count("row_id").alias("accepted"),
            F.count("reason").alias("rejected"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )

    def _plan(self, lines: DataFrame, parts: int, shard_rows: int) -> list[int]:
        """Return the line id boundaries between parts. The first run persists them and later runs reuse them."""
        quantiles = [part / parts for part in range(parts)]
        count, checksum, start_ids = lines.agg(
            F.count("*"),
            bit_xor(xxhash64("line_id")),
            percentile_approx("line_id", quantiles),
        ).first()
        fingerprint = {"lines": count, "checksum": checksum, "shard_rows": shard_rows}

        path = self._plan_path()
        plan = filesystem.read_json(self.spark, path)
        if plan is None:
            plan = {"job": fingerprint, "bounds": sorted(set(start_ids or []))[1:]}
            filesystem.write_json(self.spark, path, plan)
        if plan["job"] != fingerprint:
            raise ValueError(
                f"{self.target} was started with another delivery or shard size"
            )
        return plan["bounds"]

    def _read_finished(self, kind: str, schema: StructType) -> DataFrame:
        paths = [self._folder(kind, part) for part in range(len(self.progress()))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.target}/{kind}"
        )
        return reader.parquet(*paths).select(schema.names)

    def _plan_path(self) -> str:
        return f"{self.target}/progress/plan.json"

    def _folder(self, kind: str, part: int) -> str:
        return f"{self.target}/{kind}/part={part}"

    def _record(self, part: int) -> str:
        return f"{self.target}/progress/part-{part}.json"
