"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    approximate,
    catalog,
    ingest,
    learning,
    rankings,
    recommend,
    search,
    streams,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    catalog,
    vectors,
    search,
    recommend,
    rankings,
    approximate,
    learning,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
