"""Column expressions for bucketing consecutive ids into staged review shards and vector batches."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat_ws, expr, lit, split


def range_bucket(row_id: Column, size: int) -> Column:
    """Compute ``floor(row_id / size)`` in integer arithmetic, so that it is exact for any 64-bit id."""
    if size < 1:
        raise ValueError(f"A range must hold at least one row, not {size}")
    return call_function("div", row_id, lit(size)) - (row_id % size < 0).cast("long")


def in_range(row_id: Column, start: int | None, end: int | None) -> Column:
    """Check whether ``start <= row_id < end``; ``None`` means unbounded. Supports Parquet predicate pushdown."""
    start_filter = lit(True) if start is None else row_id >= start
    return start_filter if end is None else start_filter & (row_id < end)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Check whether an integer column is in ``values``. Faster to build than ``isin`` for long lists."""
    in_list = ", ".join(str(int(value)) for value in values)
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)


def integer_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal from one or more integers. Faster to build than ``lit`` for long lists."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def shard_label(shard: Column, size: int) -> Column:
    """Format a shard's start row and exclusive end row as a label, such as ``0_7000000``."""
    return concat_ws("_", shard * size, (shard + 1) * size)


def batch_label(batch: Column, size: int) -> Column:
    """Format a batch's first and last id as a label, such as ``50000_99999``."""
    return concat_ws("_", batch * size, batch * size + (size - 1))
