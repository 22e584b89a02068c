"""Tests for column expression helpers."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from shelfrank.functions import ranges, ratings, text, times, vectors
from shelfrank.session import session_settings
from tests.builders import INF, NAN, table
from tests.helpers import assert_rows


def evaluate(spark, data_type, values, column_fn):
    df = table(spark, f"place int, value {data_type}", enumerate(values))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_range_bucket_rounds_down_and_is_exact_for_large_ids(spark):
    ids = [
        0,
        49_999,
        50_000,
        -1,
        -50_000,
        -50_001,
        2**63 - 1,
        -(2**63),
        50_000 * 10**14 - 1,
    ]
    assert evaluate(spark, "long", ids, lambda c: ranges.range_bucket(c, 50_000)) == [
        i // 50_000 for i in ids
    ]


def test_range_bucket_rejects_zero_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        ranges.range_bucket(lit(1), 0)


def test_label_upper_bound_is_exclusive_for_shards_and_inclusive_for_batches(spark):
    assert evaluate(spark, "long", [1], lambda c: ranges.shard_label(c, 7_000_000)) == [
        "7000000_14000000"
    ]
    assert evaluate(spark, "long", [1], lambda c: ranges.batch_label(c, 50_000)) == [
        "50000_99999"
    ]


def test_ranges_are_half_open(spark):
    assert evaluate(
        spark, "long", [1, 2, 3, 4], lambda c: ranges.in_range(c, 2, 4)
    ) == [False, True, True, False]
    assert evaluate(
        spark, "long", [-9, 9], lambda c: ranges.in_range(c, None, None)
    ) == [True, True]


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    texts = [
        "Très BON, 10/10!",
        "snake_case<br>",
        "cafe\u0301s",
        "a\u00a0b 👍",
        " ",
        "",
        None,
    ]
    expected = [
        ["très", "bon", "10", "10"],
        ["snake", "case", "br"],
        ["cafe", "s"],
        ["a", "b"],
        [],
        None,
        None,
    ]
    assert evaluate(spark, "string", texts, text.words) == expected


def test_comma_joined_treats_null_elements_as_empty_strings(spark):
    arrays = [["a", None, "b,c"], [None], [], None]
    assert evaluate(spark, "array<string>", arrays, text.comma_joined) == [
        "a,,b,c",
        "",
        "",
        None,
    ]


def test_only_unescaped_line_feeds_are_removed(spark):
    assert evaluate(spark, "string", ["a\nb\r\\nc", None], text.without_line_feeds) == [
        "ab\r\\nc",
        None,
    ]


def test_compact_json_preserves_nulls_and_uses_minimal_escaping(spark):
    values = [[{"url": 'é/"x"', "variant": None}, None], [], None]
    expected = ['[{"url":"é/\\"x\\"","variant":null},null]', "[]", None]
    assert (
        evaluate(
            spark, "array<struct<url:string,variant:string>>", values, text.compact_json
        )
        == expected
    )


def test_utc_day_and_month_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2023, 1, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate(spark, "timestamp", timestamps, times.utc_day) == [
            "2023-01-01",
            "1969-12-31",
        ]
        assert evaluate(spark, "timestamp", [*timestamps, None], times.utc_month) == [
            "2023-01",
            "1969-12",
            None,
        ]


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    invalid = [
        None,
        [],
        [1],
        [1, 2, 3],
        [NAN, 0],
        [0, None],
        [None, None],
        [INF, 0],
        [0, -INF],
    ]
    actual = evaluate(
        spark,
        "array<float>",
        [[0, 0], [3e38, -3e38], *invalid],
        lambda c: vectors.is_valid_vector(c, 2),
    )
    assert actual == [True, True] + [False] * len(invalid)


def test_has_dimension_does_not_validate_elements(spark):
    actual = evaluate(
        spark,
        "array<float>",
        [[NAN, None], [1], None],
        lambda c: vectors.has_dimension(c, 2),
    )
    assert actual == [True, False, False]


def test_normalization_preserves_zero_vector_and_returns_null_for_invalid_vectors(
    spark,
):
    df = table(
        spark,
        "id int, v array<float>",
        enumerate([[3, 4], [0, 0], [1], [NAN, 1], None, [30, 40]]),
    )
    actual = df.select("id", vectors.normalized(col("v"), 2).alias("unit")).select(
        "id", "unit.*"
    )
    null_rows = [(row_id, None, None) for row_id in (2, 3, 4)]
    assert_rows(
        actual,
        [(0, 5.0, [0.6, 0.8]), (1, 0.0, [0.0, 0.0]), *null_rows, (5, 50.0, [0.6, 0.8])],
    )


def test_distance_is_squared_and_null_for_invalid_vectors(spark):
    pairs = [([1, 0], [0, 2]), ([1], [0, 2]), ([1, 0], None), ([1, 1], [1, 1])]
    df = table(spark, "a array<float>, b array<float>", pairs)
    actual = df.select(vectors.squared_distance(col("a"), col("b"), 2))
    assert_rows(actual, [(5.0,), (None,), (None,), (0.0,)])


def test_undefined_bayesian_average_is_null(spark):
    cases = [
        (4.5, 200, 3.75, 30),
        (4.0, 0, 3.0, 0),
        (NAN, 1, 3.0, 1),
        (INF, 1, 3.0, 1),
        (4.0, None, 3.0, 1),
    ]
    df = table(spark, "r double, v long, c double, m double", cases)
    actual = df.select(ratings.bayesian_average(*map(col, df.columns)))
    assert_rows(actual, [((4.5 * 200 + 3.75 * 30) / 230,)] + [(None,)] * 4)


def test_predictions_are_clipped_to_rating_range(spark):
    assert evaluate(spark, "double", [-2, 3.5, 7, None], ratings.clip_rating) == [
        1,
        3.5,
        5,
        None,
    ]
