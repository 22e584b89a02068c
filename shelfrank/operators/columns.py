"""Column renaming and completeness profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since SQL tables often use uppercase."""
    return df.toDF(*[name.lower() for name in df.columns])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns to ``names`` by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"Got {len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Count null and empty values in a single scan, returning one row per column in schema order.

    Empty strings, empty arrays and NaN count as empty.
    """
    column_stats = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_rows"),
            count_if(_is_empty(field)).alias("empty_rows"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _is_empty(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return value == ""
    if isinstance(field.dataType, ArrayType):
        return array_size(value) == 0
    if isinstance(field.dataType, DoubleType | FloatType):
        return isnan(value)
    return lit(False)
