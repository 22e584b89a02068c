"""Synthetic documents for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "keys",
    "found",
    "owner",
    "hashes",
    "node",
    "size",
    "count",
    "position",
    "_salt",
    "odd.name",
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text from random words, so that different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], columns: dict[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame with at most three partitions. Missing trailing values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_COLUMNS).withColumn(
        "n_chars", length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
