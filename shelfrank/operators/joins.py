"""Joins between a large, possibly skewed table and a lookup table of unknown size.

Adaptive query execution does not split a skewed join whose other side has just been aggregated on the
join key, and it switches to a broadcast join only after the large side has started shuffling. The lookup
size is therefore estimated first: a small lookup is broadcast, and a large one uses a salted join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfrank.execution import materialize_with_metric
from shelfrank.functions.text import isin_strings
from shelfrank.session import max_broadcast_bytes

# Target rows per salt bucket. Keys with more rows than this are salted.
ROWS_PER_SALT = 100_000
# Any key beyond this limit accounts for less than 0.01% of the table and is joined without salting.
_MAX_HOT_KEYS = 10_000
# Maximum number of keys to push down to a scan as a filter.
MAX_FILTER_KEYS = 5_000


class Lookup:
    """A materialized lookup table that chooses a join strategy based on its estimated size."""

    def __init__(self, rows: DataFrame):
        metrics = struct(
            count("*"), F.sum(_estimate_size_bytes(struct("*"), rows.schema))
        )
        self.rows, (self.count, size_bytes) = materialize_with_metric(rows, metrics)
        self.is_small = (size_bytes or 0) <= max_broadcast_bytes(rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the lookup rows, with a broadcast hint if they are within the broadcast threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def joined_to(
        self, df: DataFrame, on: str, how: str = "inner", hot: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to this lookup. Supports inner, left, left_semi and left_anti joins.

        When joining the same table repeatedly, pass its :func:`find_hot_keys` result as ``hot`` to count keys once.
        """
        if self.is_small:
            return df.join(self.hinted(), on, how)
        lookup_df = (
            self.rows.select(on).distinct()
            if how in ("left_semi", "left_anti")
            else self.rows
        )
        return salted_join(
            df, lookup_df, on, how, find_hot_keys(df, on) if hot is None else hot
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that has few rows per key."""
    return Lookup(lookup_df).joined_to(df, on, how)


def join_on_id(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup`, for a join key that is unique in ``df`` and so needs no salting."""
    return df.join(Lookup(lookup_df).hinted(), on, how)


def fetch_columns(rows: DataFrame, large_df: DataFrame, on: str) -> DataFrame:
    """Left-join ``rows`` to ``large_df``, a much larger table with unique keys.

    If ``rows`` is small, ``large_df`` is filtered during its scan and only the matching rows are shuffled.
    """
    lookup = Lookup(rows)
    right_df = (
        lookup.joined_to(large_df, on, "left_semi") if lookup.is_small else large_df
    )
    return lookup.rows.join(right_df, on, "left").select(
        *rows.columns, *large_df.drop(on).columns
    )


def filter_by_keys(df: DataFrame, keys: Lookup, on: str) -> DataFrame:
    """Return the rows of ``df`` whose string column ``on`` has a value in ``keys``.

    A small key set becomes a pushdown filter, so file and database sources can skip most rows.
    A larger one uses a semi join.
    """
    if not keys.is_small or keys.count > MAX_FILTER_KEYS:
        return keys.joined_to(df, on, "left_semi").select(df.columns)
    return df.filter(
        isin_strings(on, (key for (key,) in keys.rows.select(on).collect()))
    )


def find_hot_keys(
    df: DataFrame, on: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the hashes of the most frequent join keys, each with its number of salt buckets."""
    return (
        df.groupBy(xxhash64(on).alias("_hot"))
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot")
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str, hot: DataFrame
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup_df``, salting each ``hot`` key to distribute it across tasks.

    The lookup rows of a hot key are replicated once per salt. A row's salt is derived from its input
    partition ID, which also spreads exact duplicates and is stable across task retries.
    """
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.withColumn("_hot", xxhash64(on)).join(
            broadcast(hot), "_hot", "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_hot", "_salts")

    left_df = add_salt(df, pmod(xxhash64(spark_partition_id()), num_salts))
    right_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return left_df.join(right_df, [on, "_salt"], how).drop("_salt")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = array_size(value) * slot_bytes
    elif isinstance(data_type, ArrayType | MapType):
        content_bytes = octet_length(to_json(value))
    else:
        return slot_bytes
    return slot_bytes + coalesce(content_bytes, lit(0))
