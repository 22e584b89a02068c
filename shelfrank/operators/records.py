"""Schema validation for raw JSON lines.

A line is accepted if it is a single JSON object in which every schema field, at any depth, is missing, null
or of the expected JSON type. Types are never coerced. Missing fields become null and unknown fields are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count,
    desc,
    inline,
    is_variant_null,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from shelfrank.functions.json_values import (
    conforms_to_type,
    parse_json_object,
    members,
    parse_record,
)
from shelfrank.operators.ordering import first_per_group

NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
NO_KEY = "no_key"


def parse_and_validate_lines(
    lines_df: DataFrame, schema: StructType, key: str | None = None
) -> DataFrame:
    """Parse each line into a ``record``. Invalid lines keep their raw ``line`` and get a rejection ``reason``.

    If ``key`` is given, records where that field is missing or null are also rejected.
    """
    line, record = col("line"), col("record")
    reason = when(
        record.isNull(),
        when(parse_json_object(line).isNull(), NOT_OBJECT).otherwise(WRONG_TYPE),
    )
    if key is not None:
        reason = reason.when(record[key].isNull(), NO_KEY)
    parsed_df = lines_df.withColumn("record", parse_record(line, schema)).withColumn(
        "reason", reason
    )
    return parsed_df.withColumn("line", when(col("reason").isNotNull(), line))


def accepted_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted records with ``line_id``, ``source_file``, the schema fields and any ``extra_cols``."""
    return parsed_df.filter(col("reason").isNull()).select(
        "line_id", "source_file", "record.*", *extra_cols
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "line_id", "source_file", "line", "reason"
    )


def accepted_reviews(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted reviews, renaming ``timestamp`` to ``posted_ms`` to make its unit explicit."""
    return accepted_records(parsed_df, *extra_cols).withColumnRenamed(
        "timestamp", "posted_ms"
    )


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the record with the highest ``line_id``. Null keys are dropped."""
    return first_per_group(df.filter(col(key).isNotNull()), [key], [desc("line_id")])


def conformance_report(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Count lines by top-level ``field`` and ``outcome``, with the first line ID of each as an example.

    A schema field is ``ok``, ``missing``, ``null`` or ``wrong_type``; any other field is ``unknown``. A line
    that is not a single JSON object is counted once, under an empty field name.
    """
    fields = col("fields")

    def build_result(name: Column, outcome: Column) -> Column:
        return struct(name.alias("field"), outcome.alias("outcome"))

    known_results = []
    for field in schema:
        value = try_element_at(fields, lit(field.name))
        null_outcome = when(value.isNull(), "missing").when(
            is_variant_null(value), "null"
        )
        outcome = null_outcome.when(
            conforms_to_type(value, field.dataType), "ok"
        ).otherwise(WRONG_TYPE)
        known_results.append(build_result(lit(field.name), outcome))
    unknown_names = array_except(map_keys(fields), lit(schema.names))
    unknown_results = transform(
        unknown_names, lambda name: build_result(name, lit("unknown"))
    )
    results = when(fields.isNotNull(), concat(array(*known_results), unknown_results))

    return (
        lines_df.select(
            "line_id", members(parse_json_object(col("line"))).alias("fields")
        )
        .select(
            "line_id",
            inline(results.otherwise(array(build_result(lit(""), lit(NOT_OBJECT))))),
        )
        .groupBy("field", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
