"""Streaming aggregations and rankings: product scores, monthly leaderboards and popular searches.

Spark's state store holds the aggregates, and each micro-batch emits only those that changed. There is no
watermark, because reviews and requests must be counted no matter how late they arrive.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, desc, regexp_replace
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.defaults import TOP_PRODUCTS
from shelfrank.execution import materialize
from shelfrank.functions.text import words
from shelfrank.functions.times import utc_day
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.operators.ranking import (
    SCORE,
    top_products_per_group,
    score_with_population_priors,
)
from shelfrank.operators.review_ratings import monthly_ratings, product_ratings
from shelfrank.sources.partitioned import PartitionedTable
from shelfrank.sources.versioned import VersionedTable

TOP_PHRASES = 10

_RATING_STATS_SCHEMA = "parent_asin string, rating_number bigint, average_rating double"


class ProductScoresJob:
    """Maintains each product's rating count and average rating in a table under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.figures = VersionedTable(spark, f"{target}/figures", keys=["parent_asin"])

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        return (
            product_ratings(reviews_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def process(self, changes_df: DataFrame, micro_batch_id: int) -> None:
        self.figures.upsert(changes_df)

    def result(self) -> DataFrame:
        """Return rating statistics with scores, which are computed on read because any review can change the priors."""
        stats_df = self.figures.read_or_empty(_RATING_STATS_SCHEMA)
        return score_with_population_priors(stats_df, stats_df).select(
            *stats_df.columns, SCORE
        )


class _PeriodLeaderboardJob(ABC):
    """Base job that stores aggregates per period and key (``figures``) and the top ``n`` per period (``leaders``)."""

    period: str
    key: str
    schema: str

    def __init__(self, spark: SparkSession, target: str, n: int):
        self.n = n
        partition_expr = regexp_replace(self.period, "(?<=[0-9])-", "").cast("long")
        self.figures = PartitionedTable(
            spark, f"{target}/figures", [self.period, self.key], partition_expr
        )
        self.leaders = PartitionedTable(
            spark, f"{target}/leaders", [self.period, "rank"], partition_expr
        )

    @abstractmethod
    def rank(self, stats_df: DataFrame) -> DataFrame:
        """Return the top ``n`` rows for each period in ``stats_df``."""

    def process(self, changes_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert the changed aggregates and re-rank the affected periods without reading any other partitions."""
        changes_df, periods = self.figures.materialize_with_parts(changes_df)
        if periods:
            self.figures.upsert(changes_df, periods)
            self.leaders.replace_parts(self.rank(self.figures.read(periods)))

    def result(self) -> DataFrame:
        return self.leaders.read_or_empty(self.schema)


class MonthlyLeaderboardJob(_PeriodLeaderboardJob):
    """Maintains the top-rated products per UTC month. A late review updates the month of its event time."""

    period, key = "review_month", "parent_asin"
    schema = f"review_month string, rank int, {_RATING_STATS_SCHEMA}, {SCORE} double"

    def __init__(self, spark: SparkSession, target: str, n: int = TOP_PRODUCTS):
        super().__init__(spark, target, n)

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        return (
            monthly_ratings(reviews_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def rank(self, stats_df: DataFrame) -> DataFrame:
        top_products_df = top_products_per_group(
            materialize(stats_df), self.period, self.n
        )
        return top_products_df.select(
            self.period, "rank", self.key, "rating_number", "average_rating", SCORE
        )


class PopularSearchesJob(_PeriodLeaderboardJob):
    """Maintains the most frequent search phrases per UTC day. Requests are deduplicated by ``request_id``."""

    period, key = "request_day", "phrase"
    schema = "request_day string, rank int, phrase string, requests bigint"

    def __init__(self, spark: SparkSession, target: str, n: int = TOP_PHRASES):
        super().__init__(spark, target, n)

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        day = utc_day(col("asked_at"))
        phrase = array_join(words(col("text")), " ")
        phrases_df = requests_df.select(
            "request_id", day.alias(self.period), phrase.alias(self.key)
        )
        deduplicated_df = phrases_df.filter(col(self.key) != "").dropDuplicates(
            ["request_id"]
        )
        counts_df = deduplicated_df.groupBy(self.period, self.key).agg(
            count("*").alias("requests")
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self.process)

    def rank(self, stats_df: DataFrame) -> DataFrame:
        top_phrases_df = top_n_per_group(
            stats_df, [self.period], [desc("requests"), self.key], self.n
        )
        return top_phrases_df.select(self.period, "rank", self.key, "requests")
