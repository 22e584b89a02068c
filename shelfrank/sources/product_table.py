"""Publish the product catalog as a named SQL table for key lookups."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfrank.execution import estimate_size_bytes
from shelfrank.functions.text import isin_strings
from shelfrank.operators.catalog import flatten_products
from shelfrank.operators.columns import rename_by_position
from shelfrank.operators.joins import Lookup, filter_by_keys
from shelfrank.schemas import PRODUCTS
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import STAGING_FORMAT
from shelfrank.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

# A catalog below this size fits in about one row group and does not benefit from range partitioning.
_SMALL_CATALOG_BYTES = 8 * 2**20
_KEYED_FORMAT = {
    **STAGING_FORMAT,
    "parquet.bloom.filter.expected.ndv#parent_asin": STAGING_FORMAT[
        "parquet.block.row.count.limit"
    ],
    "parquet.bloom.filter.enabled#parent_asin": "true",
}


class ProductTable:
    """A SQL table of products, registered as ``name`` in any catalog available to the session.

    :meth:`publish` writes its files to ``location``, which defaults to a path in the session's warehouse directory.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        location = (
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}_versions"
        )
        self._files = VersionedTable(spark, location, options=_KEYED_FORMAT)

    def publish(self, products: DataFrame, upper_case: bool = False) -> None:
        """Replace the table's contents with ``products``, writing the 13 product columns in alphabetical order.

        Data is written to a new directory before the table location is updated, so the table is never missing or
        partially written. Files are range-partitioned by key and have Bloom filters, so lookups skip most of them.
        """
        check_product_schema(products)
        column_names = [name.upper() if upper_case else name for name in PRODUCTS.names]
        sorted_df = rename_by_position(
            _sort_by_product_key(products.select(PRODUCTS.names)), column_names
        )
        if self._is_registered():
            self._check_replaceable()
        self._files.replace(sorted_df)
        self._point_at_files()
        _log.info("Published table %s", self.name)

    def read(self) -> DataFrame:
        """Read all rows with lowercase column names.

        If published files exist but the table is not registered, as with a non-persistent catalog, register it first.
        """
        if not self._is_registered() and self._files.exists():
            self._point_at_files()
        return rename_by_position(
            self.spark.table(self.name), [name.lower() for name in self.columns()]
        )

    def columns(self) -> list[str]:
        """Return the column names as declared in the table schema, in order."""
        return self.spark.table(self.name).columns

    def lookup(self, keys: DataFrame | Collection[str]) -> DataFrame:
        """Return the rows matching ``keys``, a collection or a DataFrame with a ``parent_asin`` column.

        Up to a few thousand keys are pushed down to the file or JDBC source as a filter; larger key tables are joined.
        """
        if isinstance(keys, DataFrame):
            return filter_by_keys(
                self.read(),
                Lookup(keys.select("parent_asin").distinct()),
                "parent_asin",
            )
        return self.read().filter(isin_strings("parent_asin", keys))

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _check_replaceable(self) -> None:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} exists and is not a published product table")
        check_product_schema(self.spark.table(self.name))

    def _point_at_files(self) -> None:
        # The catalog would resolve a relative path against the warehouse directory.
        snapshot_path = filesystem.qualify_path(
            self.spark, self._files.snapshot_folder()
        )
        if self._is_registered():
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.name, snapshot_path]
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.createTable(
                self.name, snapshot_path, "parquet", self._files.read().schema
            )


def check_product_schema(products: DataFrame) -> None:
    """Raise ``ValueError`` unless all 13 product columns exist with the expected types. Names are case-insensitive."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString().lower()
        for field in products.schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in PRODUCTS
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("Not a product table: " + "; ".join(mismatches))


def export_over_jdbc(
    products: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Export the catalog to a new table in an external warehouse, flattened because JDBC has no nested types."""
    check_product_schema(products)
    flatten_products(products.select(PRODUCTS.names)).write.jdbc(
        url, table, properties=dict(properties)
    )


def _sort_by_product_key(products: DataFrame) -> DataFrame:
    if estimate_size_bytes(products) < _SMALL_CATALOG_BYTES:
        return products.sortWithinPartitions("parent_asin")
    # Use the source partition id as a secondary sort key so that a skewed key can be split across files.
    return (
        products.withColumn("_part", spark_partition_id())
        .orderBy("parent_asin", "_part")
        .drop("_part")
    )
