"""Tests for row numbering, quantiles and joins under data skew."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from shelfrank.execution import collect_if_small, materialize, spread
from shelfrank.operators.joins import (
    Lookup,
    fetch_columns,
    find_hot_keys,
    join_lookup,
    salted_join,
)
from shelfrank.operators.ordering import (
    limit_by_id,
    number_rows,
    number_sorted_runs,
    number_within_groups,
    top_n_per_group,
)
from shelfrank.operators.quantiles import Quantile, exact_quantiles
from shelfrank.session import MAX_BROADCAST_SETTING, session_settings
from tests.builders import INF, NAN, table
from tests.helpers import assert_rows, get_query_plan, to_sorted_rows

NO_AQE_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    ids = np.random.default_rng(0).choice(10**12, 500, replace=False).tolist()
    df = table(spark, "id long", zip(ids)).repartition(partitions)
    with session_settings(spark, NO_AQE_COALESCE):
        numbered = number_rows(df, ["id"], "number", start=5)
    assert (numbered.rdd.getNumPartitions() > 1) == (partitions > 1)
    assert_rows(
        numbered, [(value, number) for number, value in enumerate(sorted(ids), start=5)]
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(table(spark, "id long", []), ["id"], "number").count() == 0


def test_groups_are_numbered_across_partitions(spark):
    df = spark.range(0, 90, numPartitions=5).select(
        "id", (col("id") % 3 == 0).alias("group")
    )
    numbered = number_within_groups(df, "group", "number")
    expected = [(True, n) for n in range(1, 31)] + [(False, n) for n in range(1, 61)]
    assert_rows(numbered.select("group", "number"), expected)
    assert_rows(numbered.select("id"), list(zip(range(90))))


@pytest.mark.parametrize(("file", "in_order"), [("id div 7", True), ("id % 7", False)])
def test_presorted_rows_are_numbered_without_sorting(spark, file, in_order):
    df = materialize(spark.range(0, 100, 1, 5).withColumn("file", expr(file))).filter(
        "id % 2 = 0"
    )
    numbered = number_sorted_runs(df, "id", "file", "number", start=3)
    assert ("BroadcastHashJoin" in get_query_plan(numbered)) == in_order
    assert_rows(numbered.drop("file"), [(2 * i, 3 + i) for i in range(50)])


def test_limit_by_id_keeps_lowest_ids(spark):
    df = table(spark, "id long", zip([70, -3, 2**62, 8]))
    assert_rows(limit_by_id(df, "id", 2), [(-3,), (8,)])
    assert limit_by_id(df, "id", 9).count() == 4


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_rows = top_n_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert_rows(top_rows, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "Partial" in get_query_plan(top_rows).split("Exchange")[1]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(0, 1e3, 501),
        "copies": rng.choice([1.0, 4.5, 5.0], 400),
        "one band": 4 + rng.random(300) * 1e-9,
        "heavy tail": np.floor(rng.pareto(0.4, 200)),
        "pair": np.array([-1e300, 3.0]),
        "single": np.array([-0.0]),
        None: np.array([1.0, 2.0, 4.0, 8.0]),
    }
    probabilities = {
        "low": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "odd": 0.917,
        "high": 1.0,
    }
    valid_rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ]
    invalid_rows = [
        (name, value) for name in ("pair", "empty") for value in (None, NAN, INF, -INF)
    ]
    df = table(spark, "name string, x double", valid_rows + invalid_rows).repartition(3)

    result = exact_quantiles(
        df, {name: Quantile("x", p) for name, p in probabilities.items()}, ["name"]
    )
    expected = {
        name: np.quantile(group, list(probabilities.values())).tolist()
        for name, group in groups.items()
    }
    actual = {name: quantiles for name, *quantiles in to_sorted_rows(result)}
    assert actual.pop("empty") == [None] * 5
    assert actual == {
        name: pytest.approx(quantiles, rel=1e-14)
        for name, quantiles in expected.items()
    }


def test_quantiles_of_empty_input_return_one_null_row(spark):
    assert_rows(
        exact_quantiles(table(spark, "x double", []), {"median": Quantile("x", 0.5)}),
        [(None,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 20)
    skewed = spark.range(0, 300, numPartitions=6).select(key.alias("key"), "id")
    lookup = table(
        spark,
        "key long, value string",
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (99, "e")],
    )
    expected = to_sorted_rows(skewed.join(lookup, "key", how))
    assert_rows(
        salted_join(
            skewed, lookup, "key", how, find_hot_keys(skewed, "key", rows_per_salt=10)
        ),
        expected,
    )
    assert_rows(join_lookup(skewed, lookup, "key", how), expected)


def test_salting_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    duplicates = spark.range(0, 3200, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    with session_settings(spark, NO_AQE_COALESCE):
        joined = salted_join(
            duplicates,
            table(spark, "key long", [(0,)]),
            "key",
            "inner",
            find_hot_keys(duplicates, "key", 100),
        )
        partition_sizes = [
            count
            for _, count in to_sorted_rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 1600


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    def is_small(value):
        return Lookup(
            table(spark, "key int, texts array<string>", [(1, [value])])
        ).is_small

    with session_settings(spark, {MAX_BROADCAST_SETTING: "1000"}):
        assert is_small("x") and not is_small("x" * 1000)


def test_fetch_columns_keeps_unmatched_rows(spark, either_plan):
    left_df = table(spark, "name string, id long", [("a", 3), ("b", 3), ("c", -1)])
    result = fetch_columns(
        left_df, spark.range(10).withColumn("square", col("id") * col("id")), "id"
    )
    assert_rows(result, [("a", 3, 9), ("b", 3, 9), ("c", -1, None)])


def test_collect_if_small_returns_none_above_size_limit(spark):
    with session_settings(spark, {MAX_BROADCAST_SETTING: "1000"}):
        assert collect_if_small(spark.range(100), row_bytes=8).num_rows == 100
        assert collect_if_small(spark.range(126), row_bytes=8) is None
        assert collect_if_small(spark.range(100), row_bytes=8, max_rows=99) is None


def test_spread_repartitions_only_input_with_too_few_partitions(spark):
    assert spread(spark.range(0, 9, numPartitions=1)).rdd.getNumPartitions() == 4
    assert "Exchange" not in get_query_plan(spread(spark.range(0, 9, numPartitions=6)))
