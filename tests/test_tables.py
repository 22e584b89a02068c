"""Tests for versioned tables, the published catalog, and merging incoming records into them."""

import os
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, input_file_name, lit

from shelfrank.jobs import deliveries
from shelfrank.jobs.ingest import read_rejected_lines
from shelfrank.operators.columns import profile_column_completeness, rename_by_position
from shelfrank.schemas import PRODUCTS
from shelfrank.session import session_settings, unique_name
from shelfrank.sources import filesystem, product_table, versioned
from shelfrank.sources.product_table import ProductTable, export_over_jdbc
from shelfrank.sources.versioned import VersionedTable
from tests.builders import NAN, lines, products, reviews, table
from tests.helpers import assert_rows, get_query_plan, to_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"
CATALOG = [
    ("a", 4.0, 1),
    ("a", 4.0, 1),
    ("it's", NAN, 2),
    ("A ", 3.0, 3),
    (None, 2.0, 4),
]


@pytest.fixture
def published(spark, tmp_path):
    catalog = ProductTable(
        spark, unique_name("products"), str(tmp_path / "the table's files")
    )
    catalog.publish(products(spark, CATALOG))
    return catalog


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a runner that crashes a job after it writes its data but before it writes the commit marker."""

    def crash(*args):
        raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "write_json", crash)
            job()

    return run


def test_upserts_replace_by_key_and_compact_past_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"])
    versioned_table.replace(
        table(spark, KEY_VALUE_SCHEMA, [("a", 0), ("a", 0), ("b", 0), (None, 0)])
    )
    for value in (1, 2, 3):
        assert versioned_table.superseded() == []
        versioned_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, [("a", value), (f"new {value}", value)])
        )
        inserted_rows = [(f"new {i}", i) for i in range(1, value + 1)]
        assert_rows(
            versioned_table.read(), [("a", value), ("b", 0), (None, 0), *inserted_rows]
        )
    assert len(versioned_table.superseded()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path, crash_before_commit):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"])
    crash_before_commit(
        lambda: versioned_table.replace(table(spark, KEY_VALUE_SCHEMA, [("lost", 0)]))
    )
    assert not versioned_table.exists()

    versioned_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    crash_before_commit(
        lambda: versioned_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    )
    with pytest.raises(PySparkException):
        versioned_table.replace(
            spark.range(3).select(
                assert_true(col("id") < 2).cast("string").alias("key")
            )
        )
    assert_rows(versioned_table.read(), [("a", 1)])


def test_republish_replaces_contents_and_preserves_reader_snapshots(spark, published):
    snapshot_df = published.read()
    published.publish(products(spark, [("z", 1.0, 1)]).select(PRODUCTS.names[::-1]))
    assert published.columns() == sorted(PRODUCTS.names)
    assert_rows(spark.sql(f"SELECT parent_asin FROM {published.name}"), [("z",)])
    assert_rows(snapshot_df, to_sorted_rows(products(spark, CATALOG)))


def test_table_missing_from_metastore_is_recovered_from_files(spark, published):
    spark.sql(f"DROP TABLE {published.name}")
    assert published.read().count() == len(CATALOG)


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    catalog = ProductTable(spark, unique_name("products"), os.path.relpath(tmp_path))
    for rows in (CATALOG, CATALOG[:1]):
        catalog.publish(products(spark, rows))
        assert catalog.read().count() == len(rows)


def test_publish_validates_schema(spark, published):
    invalid_df = (
        products(spark, CATALOG).drop("videos").withColumn("price", lit("free"))
    )
    with pytest.raises(
        ValueError, match="price is string, expected double; videos is missing"
    ):
        published.publish(invalid_df)


def test_publish_does_not_overwrite_unrelated_table(spark, tmp_path):
    name = unique_name("orders")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not a published product table"):
        ProductTable(spark, name, str(tmp_path)).publish(products(spark, CATALOG))
    assert spark.table(name).count() == 3


def test_lookup_treats_keys_as_literals(spark, published, either_plan):
    keys = ["a", "a", "it's", "x') OR ('1'='1", None]
    for lookup_keys in (keys, table(spark, "parent_asin string", zip(keys))):
        assert_rows(
            published.lookup(lookup_keys).select("parent_asin"),
            [("a",), ("a",), ("it's",)],
        )
    assert (
        published.lookup([]).count()
        == published.lookup(table(spark, "parent_asin string", [])).count()
        == 0
    )


def test_lookup_pushes_down_key_filter(published):
    assert "PushedFilters: [In(parent_asin, [a,b])]" in get_query_plan(
        published.lookup(["a", "b"]), "formatted"
    )


def test_large_catalog_is_range_partitioned_by_key(spark, published, monkeypatch):
    monkeypatch.setattr(product_table, "_SMALL_CATALOG_BYTES", 0)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        published.publish(
            products(spark, [(f"p{i}", 4.0, 1) for i in range(400)]).repartition(3)
        )
    bounds_df = (
        published.read()
        .groupBy(input_file_name())
        .agg(F.min("parent_asin"), F.max("parent_asin"))
    )
    ranges = sorted(row[1:] for row in bounds_df.collect())
    assert len(ranges) == 4 and all(
        previous[1] < current[0] for previous, current in pairwise(ranges)
    )


def test_jdbc_export_writes_only_scalar_columns(spark, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args, **kwargs: written_dfs.append(writer._df),
    )
    export_over_jdbc(products(spark, CATALOG), "jdbc:example", "products", {})
    assert {data_type for _, data_type in written_dfs[0].dtypes} == {
        "string",
        "double",
        "bigint",
    }


def test_rename_requires_one_name_per_column(spark):
    with pytest.raises(ValueError, match="1 names for 2 columns"):
        rename_by_position(table(spark, KEY_VALUE_SCHEMA, []), ["only"])


def test_whitespace_and_arrays_of_nulls_are_not_empty(spark):
    schema = "s string, a array<string>, d double"
    rows = [("", [], NAN), (" ", [None], 0.0), (None, None, None)]
    assert_rows(
        profile_column_completeness(table(spark, schema, rows)),
        [(n + 1, name, 3, 1, 1) for n, name in enumerate("sad")],
    )
    assert_rows(
        profile_column_completeness(table(spark, schema, [])),
        [(n + 1, name, 0, 0, 0) for n, name in enumerate("sad")],
    )


def test_merge_products_upserts_valid_lines_and_rejects_invalid_ones(
    spark, published, tmp_path, crash_before_commit
):
    records = [
        {"parent_asin": "a", "rating_number": 7},
        {"parent_asin": "b"},
        {"parent_asin": "a"},
        {"price": 1},
    ]
    lines_df = lines(spark, [*records, {"parent_asin": "a", "price": "1"}])

    def merge():
        return deliveries.merge_products(published, lines_df, str(tmp_path))

    crash_before_commit(merge)
    assert published.read().count() == len(CATALOG)
    for expected_action in ("inserted", "updated"):
        assert_rows(merge(), [("a", "updated"), ("b", expected_action)])
        expected = [("a", None), ("b", None), ("it's", 2), ("A ", 3), (None, 4)]
        assert_rows(published.read().select("parent_asin", "rating_number"), expected)
    rejected_df = read_rejected_lines(spark, str(tmp_path)).select("line_id", "reason")
    assert_rows(rejected_df, [(30, "no_key"), (40, "wrong_type")])


@pytest.mark.parametrize("compact", [True, False])
def test_merge_reviews_upserts_with_stable_ids(spark, tmp_path, compact):
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
    staged = [
        (3, "u", "p", before_1970, "old"),
        (5, "u", "p", before_1970, "old"),
        (8, "v", "p", None, "old"),
    ]
    initial_df = reviews(
        spark,
        "review_id user_id parent_asin posted_at title",
        [*staged, (9, None, None, None, "old")],
    )
    review_table = deliveries.open_review_table(
        spark, str(tmp_path / "table"), initial_df
    )
    redelivered = {"user_id": "u", "parent_asin": "p", "timestamp": -1}
    records = [
        {"user_id": "x"},
        {**redelivered, "title": "new"},
        {"user_id": "w"},
        redelivered,
        {"title": "anonymous"},
    ]
    lines_df = lines(
        spark,
        [*records, {"user_id": "x", "title": "last"}, {**redelivered, "title": 1}],
    )

    for expected_action in ("inserted", "updated"):
        actions_df = deliveries.merge_reviews(
            review_table, lines_df, str(tmp_path), compact
        )
        merged_df = deliveries.with_merge_actions(
            review_table.read(), actions_df, "review_id"
        )
        expected = [
            (3, "updated", "u", None),
            (5, "updated", "u", None),
            (8, "kept", "v", "old"),
        ]
        expected += [
            (9, "updated", None, "anonymous"),
            (10, expected_action, "w", None),
            (11, expected_action, "x", "last"),
        ]
        assert_rows(
            merged_df.select("review_id", "action", "user_id", "title"), expected
        )
