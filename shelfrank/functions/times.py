"""Column expressions for UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, substring_index, unix_seconds

from shelfrank.functions.ranges import range_bucket

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column) -> Column:
    """Format a timestamp's UTC date as ``YYYY-MM-DD``."""
    epoch_days = range_bucket(unix_seconds(instant), _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int")).cast("string")


def utc_month(instant: Column) -> Column:
    """Format a timestamp's UTC month as ``YYYY-MM``."""
    return substring_index(utc_day(instant), "-", 2)
