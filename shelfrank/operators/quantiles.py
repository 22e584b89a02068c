"""Exact quantiles for groups of any size.

Spark's ``percentile`` gathers all distinct values of a group in one task. This module instead counts values
in narrow histogram bins (bands). The counts identify the band containing a quantile, and only that band is sorted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    nvl2,
    signum,
    struct,
    when,
)

from shelfrank.functions.ratings import finite
from shelfrank.operators.ordering import exclusive_running_sum

# Bands have equal width on a logarithmic scale; ratings from 1 to 5 span 18,000 bands.
_BANDS_PER_LOG_UNIT = 2**14


class Quantile(NamedTuple):
    """The value at position ``fraction * (n - 1)`` of a column's ``n`` sorted finite values.

    ``shift`` is an offset to that position and must be constant within a group. The shifted position is
    clamped to ``[0, n - 1]``.
    """

    column: str
    fraction: float
    shift: Column | int = 0


def exact_quantiles(
    df: DataFrame,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str] = (),
    frequency: Column | int = 1,
) -> DataFrame:
    """Return one row per group with a column for each of the ``quantiles``, linearly interpolated.

    Each row is counted ``frequency`` times. A quantile is null for a group with no finite values. If ``by`` is
    empty, the result always has one row.
    """
    histogram_df = _histogram(
        df.filter(lit(frequency) > 0), quantiles, by, lit(frequency)
    )
    candidates_df = histogram_df.join(
        _find_quantile_bands(histogram_df), ["series", "band"]
    )
    first_position = col("before") + exclusive_running_sum(
        "copies", ["series", "band"], ["value"]
    )
    positions_df = candidates_df.withColumn("first_position", first_position)

    def interpolate(name: str) -> Column:
        position = when(col("series.quantile") == name, col("position"))
        lower = F.max(when(col("first_position") <= floor(position), col("value")))
        upper = F.max(when(col("first_position") <= ceil(position), col("value")))
        return (lower + (upper - lower) * F.max(position % 1)).alias(name)

    group_cols = [col("series")[column].alias(column) for column in by]
    return positions_df.groupBy(*group_cols).agg(*map(interpolate, quantiles))


def _histogram(
    df: DataFrame,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str],
    frequency: Column,
) -> DataFrame:
    """Count the occurrences of each value per series, where a series is a (group, quantile) pair."""

    def build_observation(
        name: str, column: str, fraction: float, shift: Column | int
    ) -> Column:
        position_fields = lit(float(fraction)).alias("fraction"), lit(shift).cast(
            "long"
        ).alias("shift")
        series = struct(*by, lit(name).alias("quantile"), *position_fields).alias(
            "series"
        )
        return struct(
            series,
            finite(col(column).cast("double")).alias("value"),
            frequency.alias("copies"),
        )

    observations = array(
        *(build_observation(name, *quantile) for name, quantile in quantiles.items())
    )
    value = coalesce("value", lit(0.0))
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    grouped = df.select(inline(observations)).groupBy("series", "value")
    total = F.sum(nvl2("value", "copies", lit(0))).alias("copies")
    return grouped.agg(total).withColumn("band", coalesce(band, lit(0)))


def _find_quantile_bands(histogram_df: DataFrame) -> DataFrame:
    """Find the one or two bands per series that contain the values on either side of its quantile."""
    bands_df = histogram_df.groupBy("series", "band").agg(
        F.sum("copies").alias("in_band")
    )
    total = F.sum("in_band").over(Window.partitionBy("series"))
    last_index = greatest(total - 1, lit(0))
    positions_df = bands_df.withColumns(
        {
            "before": exclusive_running_sum("in_band", ["series"], ["band"]),
            "position": greatest(
                least(
                    col("series.fraction") * last_index + col("series.shift"),
                    last_index,
                ),
                lit(0),
            ),
            "total": total,
        }
    )
    reaches_position = (col("before") + col("in_band") > floor("position")) | (
        col("total") == 0
    )
    quantile_bands_df = positions_df.filter(
        (col("before") <= ceil("position")) & reaches_position
    )
    return quantile_bands_df.select("series", "band", "before", "position")
