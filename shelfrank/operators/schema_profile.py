"""Field and type profiling for raw JSON lines: schema inference and schema drift detection across files."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shelfrank.defaults import SCHEMA_SAMPLE_RECORDS
from shelfrank.execution import materialize, materialize_with_count, spread
from shelfrank.functions.json_values import parse_json_object, json_type, members
from shelfrank.operators.ordering import limit_by_id
from shelfrank.schemas import struct_of
from shelfrank.session import get_stage_parallelism
from shelfrank.tasks import map_batches

MAX_SCHEMA_PATHS = 10_000

_PYTHON_TYPES = {
    bool: "boolean",
    dict: "object",
    float: "float",
    list: "array",
    str: "string",
}
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "float": DoubleType(),
    "integer": LongType(),
    "null": StringType(),
    "string": StringType(),
}


def take_first_json_objects(
    lines_df: DataFrame, count: int | None = SCHEMA_SAMPLE_RECORDS
) -> DataFrame:
    """Return the first ``count`` lines that are JSON objects, or all of them if ``count`` is None.

    Only a prefix of the input is parsed, and it is extended if it contains too few objects.
    """
    is_object = parse_json_object(col("line")).isNotNull()
    if count is None or (total_lines := lines_df.count()) <= count:
        return lines_df.filter(is_object)
    scan_limit = 2 * count
    while True:
        objects_df, object_count = materialize_with_count(
            limit_by_id(lines_df, "line_id", scan_limit).filter(is_object)
        )
        if object_count >= count or scan_limit >= total_lines:
            return limit_by_id(objects_df, "line_id", count)
        scan_limit *= 4


def profile_paths(lines_df: DataFrame, count: int = SCHEMA_SAMPLE_RECORDS) -> DataFrame:
    """Return one row per field path, such as ``images[].url``, in the first ``count`` JSON objects.

    ``seen_types`` lists the types of the path's non-null values, and ``records`` counts the lines with such a value.
    ``inferred_type`` is the single observed type, ``float`` for mixed numeric types, ``null`` or ``conflict``.
    """
    all_types = sort_array(array_distinct(flatten(collect_set("types"))))
    record_count = F.sum(when(array_size("types") > 0, col("lines")).otherwise(0))
    grouped = _count_path_types(take_first_json_objects(lines_df, count)).groupBy(
        "path"
    )
    profile_df = grouped.agg(
        concat_ws(",", all_types).alias("seen_types"), record_count.alias("records")
    )
    types = col("seen_types")
    inferred_type = when(types == "", "null").when(types == "float,integer", "float")
    inferred_type = inferred_type.when(types.contains(","), "conflict").otherwise(types)
    return profile_df.select(
        "path", inferred_type.alias("inferred_type"), "seen_types", "records"
    )


def infer_schema(
    lines_df: DataFrame, count: int | None = None, max_paths: int = MAX_SCHEMA_PATHS
) -> StructType:
    """Infer an ingestion schema covering every field of all JSON objects, or of the first ``count``.

    Type conflicts resolve to the most common type, and ingestion will reject lines with another type. Raises
    ``ValueError`` for more than ``max_paths`` path and type combinations, which indicates data used as field names.
    """
    counts_df = (
        _count_path_types(take_first_json_objects(lines_df, count))
        .groupBy("steps", "types")
        .sum("lines")
    )
    path_rows = counts_df.limit(max_paths + 1).collect()
    if len(path_rows) > max_paths:
        raise ValueError(
            f"The records have over {max_paths} paths and types; state their schema"
        )
    types_by_path: dict[tuple, Counter] = defaultdict(Counter)
    for steps, type_names, record_count in path_rows:
        types_by_path[tuple(steps)].update(dict.fromkeys(type_names, record_count))

    def infer_struct(path: tuple) -> StructType:
        field_names = sorted(
            steps[-1]
            for steps in types_by_path
            if steps[:-1] == path and steps[-1] is not None
        )
        return struct_of(**{name: infer_type((*path, name)) for name in field_names})

    def infer_type(path: tuple) -> DataType:
        counts = dict(types_by_path.get(path) or {"null": 0})
        if "float" in counts:
            counts["float"] += counts.pop("integer", 0)
        most_common_type = max(sorted(counts), key=counts.get)
        if most_common_type == "array":
            return ArrayType(infer_type((*path, None)))
        return (
            infer_struct(path)
            if most_common_type == "object"
            else _SCALAR_TYPES[most_common_type]
        )

    return infer_struct(())


def schema_drift(lines_df: DataFrame) -> DataFrame:
    """Compare every file's top-level fields with those of the first input file.

    Returns one row per file for each field seen in any file. ``records`` counts the non-null values,
    ``main_type`` is their most common type, and ``drifted`` is true if it differs from the first file's.
    """
    object_line_id = when(col("fields").isNotNull(), col("line_id")).alias("line_id")
    counts_df = materialize(
        spread(lines_df)
        .withColumn("fields", members(parse_json_object(col("line"))))
        .select(
            "source_file",
            object_line_id,
            explode_outer("fields").alias("field", "value"),
        )
        .groupBy("source_file", "field", json_type(col("value")).alias("type"))
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
        .dropna(subset="first_line_id")
    )
    most_common_type = min_by("type", struct(-col("lines"), "type"))
    field_types_df = (
        counts_df.filter(~col("type").isin("null", "missing"))
        .groupBy("source_file", "field")
        .agg(F.sum("lines").alias("records"), most_common_type.alias("main_type"))
    )
    first_file = counts_df.agg(min_by("source_file", "first_line_id")).scalar()
    baseline_df = field_types_df.filter(col("source_file") == first_file)
    baseline_types_df = baseline_df.select(
        "field", col("main_type").alias("first_type")
    )
    # Cross join files and fields by hashing the files into buckets and replicating the fields to each bucket.
    num_buckets = get_stage_parallelism(lines_df.sparkSession)
    files_df = counts_df.select(
        "source_file", pmod(F.hash("source_file"), lit(num_buckets)).alias("share")
    ).distinct()
    fields_df = (
        counts_df.select("field")
        .dropna()
        .distinct()
        .join(baseline_types_df, "field", "left")
    )
    return (
        fields_df.withColumn("share", explode(sequence(lit(0), lit(num_buckets - 1))))
        .join(files_df, "share")
        .join(field_types_df, ["source_file", "field"], "left")
        .select(
            "source_file",
            "field",
            coalesce("records", lit(0)).alias("records"),
            "main_type",
            (~col("main_type").eqNullSafe(col("first_type"))).alias("drifted"),
        )
    )


def _count_path_types(objects_df: DataFrame) -> DataFrame:
    """Count the ``lines`` in each partition by ``path`` and exact set of non-null ``types``.

    ``steps`` holds the path segments, with null denoting an array element. The traversal runs in Python
    because column expressions cannot handle arbitrarily deep nesting.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, steps_by_path = Counter(), {}
        for line in (line for batch in batches for line in batch["line"].to_pylist()):
            types_by_path = defaultdict(set)
            queue = [
                (name, (name,), value) for name, value in _iter_fields(json.loads(line))
            ]
            for path, steps, value in queue:
                steps_by_path[path] = steps
                types_by_path[path].add(_json_type(value))
                if isinstance(value, dict):
                    queue += [
                        (f"{path}.{name}", (*steps, name), child)
                        for name, child in _iter_fields(value)
                    ]
                elif isinstance(value, list):
                    queue += [
                        (f"{path}[]", (*steps, None), element) for element in value
                    ]
            counts.update(
                (path, frozenset(types)) for path, types in types_by_path.items()
            )
        string_list_type = pa.list_(pa.string())
        yield pa.record_batch(
            {
                "path": pa.array([path for path, _ in counts], pa.string()),
                "steps": pa.array(
                    [steps_by_path[path] for path, _ in counts], string_list_type
                ),
                "types": pa.array(
                    [sorted(types - {"null"}) for _, types in counts], string_list_type
                ),
                "lines": pa.array(counts.values(), pa.int64()),
            }
        )

    lines_df = spread(objects_df.select("line"))
    return map_batches(
        lines_df,
        count_partition,
        "path string, steps array<string>, types array<string>, lines bigint",
    )


def _iter_fields(record: dict[str, Any]) -> Iterator[tuple[str, Any]]:
    """Iterate over an object's (name, value) pairs. Unpaired surrogates in names become ``?``, as in Spark's parser."""
    return (
        (name.encode(errors="replace").decode(), value)
        for name, value in record.items()
    )


def _json_type(value: Any) -> str:
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "float"
    return _PYTHON_TYPES.get(type(value), "null")
