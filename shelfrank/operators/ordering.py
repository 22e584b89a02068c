"""Top-N per group and consecutive row numbering, without moving a whole table or large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfrank.execution import collect_if_small, materialize
from shelfrank.functions.ranges import integer_array_literal
from shelfrank.operators.joins import join_lookup

Columns = Sequence[Column | str]

# monotonically_increasing_id stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = 2**33 - 1


def top_n_per_group(
    df: DataFrame, by: Columns, order: Columns, n: int | Column, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For a constant ``n`` up to 1,000, Spark also applies the limit before the shuffle, so even a very large
    group shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, by: Columns, order: Columns, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, without a rank column."""
    return top_n_per_group(df, by, order, n, "_position").drop("_position")


def exclusive_running_sum(value_col: str, by: Columns, order: Columns) -> Column:
    """Sum ``value_col`` over the preceding rows of a group. The first row gets 0."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def number_rows(
    df: DataFrame, order: Columns, output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows from ``start`` using a distributed sort. ``order`` should leave no ties."""
    return number_checkpointed_rows(materialize(df.orderBy(*order)), output_col, start)


def number_checkpointed_rows(
    df: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Number the rows of a checkpoint in their stored order.

    Only one count per partition is collected. ``df`` must be a materialized table, optionally filtered,
    because a retried task has to see the same rows in the same order.
    """
    row_counts = dict(
        df.select(spark_partition_id().alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.withColumn(
        output_col, get(integer_array_literal(offsets), spark_partition_id()) + position
    )


def number_sorted_runs(
    df: DataFrame, id_col: str, run_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Number rows by unique ID. ``df`` must be a checkpoint, optionally filtered, sorted by ID within partitions.

    A *run* is the rows of one partition that share a ``run_col`` value, such as a file name. If the runs' ID ranges
    do not overlap, rows are numbered from the run sizes without being shuffled. Otherwise the table is sorted.
    """
    temp_cols = {
        "_run": struct(spark_partition_id().alias("part"), run_col),
        "_place": monotonically_increasing_id(),
    }
    tagged_df = df.withColumns(temp_cols)
    run_stats_df = tagged_df.groupBy("_run").agg(
        F.min(id_col), F.max(id_col), count("*"), F.min("_place")
    )
    runs = collect_if_small(
        run_stats_df.toDF("_run", "low", "high", "size", "first").orderBy("low"),
        row_bytes=256,
    )
    if (
        runs is None
        or (runs["high"].to_numpy()[:-1] > runs["low"].to_numpy()[1:]).any()
    ):
        return number_rows(df, [id_col], output_col, start)
    sizes = runs["size"].to_numpy()
    offsets = pa.table(
        {
            "_run": runs["_run"],
            "_shift": start + sizes.cumsum() - sizes - runs["first"].to_numpy(),
        }
    )
    joined_df = tagged_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_run"
    )
    return joined_df.withColumn(output_col, col("_place") + col("_shift")).drop(
        *temp_cols, "_shift"
    )


def with_exclusive_running_sum(
    df: DataFrame, value_col: str, order: Columns, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows of the table. Only one sum per partition is collected."""
    temp_cols = {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(temp_cols))
    sums = dict(sorted_df.groupBy("_part").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (sums.get(partition, 0) for partition in range(max(sums, default=0))), initial=0
    )
    total = get(integer_array_literal(offsets), col("_part")) + exclusive_running_sum(
        value_col, ["_part"], ["_place"]
    )
    return sorted_df.withColumn(output_col, total).drop(*temp_cols)


def number_within_groups(
    df: DataFrame, group_col: str, output_col: str, order: Columns = ()
) -> DataFrame:
    """Number the rows of each non-null ``group_col`` value from 1 in the given ``order``.

    The table is sorted and numbered globally, so a group of any size stays distributed across the cluster.
    """
    # Use the checkpointed row position as a tiebreaker so the sort can split many duplicates across tasks.
    indexed_df = materialize(df).withColumn("_place", monotonically_increasing_id())
    numbered_df = number_rows(indexed_df, [group_col, *order, "_place"], output_col)
    joined_df = join_lookup(
        numbered_df,
        numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_first")),
        group_col,
    )
    return joined_df.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_place", "_first"
    )


def limit_by_id(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest unique IDs, using a pushdown filter.

    The maximum of any ``n`` IDs is an upper bound on the cutoff ID, so the search for it skips most files.
    """
    row_id = col(id_col)
    ids_df = df.select(row_id)
    upper_bound = ids_df.limit(n).agg(F.max(row_id)).first()[0]
    cutoff_id = (
        ids_df.filter(row_id <= lit(upper_bound))
        .orderBy(row_id)
        .limit(n)
        .agg(F.max(row_id))
        .first()[0]
    )
    return df.filter(row_id <= lit(cutoff_id))
