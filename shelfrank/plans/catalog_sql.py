"""DuckDB reference SQL for the catalog queries."""

from shelfrank.plans._sql import (
    FINITE_RATING,
    FLAT_PRODUCT_COLUMNS,
    PRODUCT_COLUMNS,
    RATED,
    USABLE,
)
from shelfrank.plans.ingest_sql import LATEST_PRODUCTS
from shelfrank.schemas import PRODUCTS

_IS_EMPTY = {
    "string": "{} = ''",
    "array": "len({}) = 0",
    "double": "isnan({})",
    "long": "false",
}

PUBLISH_PRODUCT_TABLE_SQL = f"SELECT {PRODUCT_COLUMNS} FROM products"

UPSERT_PRODUCTS_SQL = f"""
WITH winners AS {LATEST_PRODUCTS}
SELECT if(parent_asin IN (SELECT parent_asin FROM products), 'updated', 'inserted') AS action,
    {PRODUCT_COLUMNS}
FROM winners
UNION ALL
SELECT 'kept', {PRODUCT_COLUMNS} FROM products ANTI JOIN winners USING (parent_asin)
"""

FLATTEN_PRODUCTS_SQL = f"SELECT {FLAT_PRODUCT_COLUMNS} FROM products"

PRODUCT_TABLE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT {ordinal} AS ordinal, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({field.name} IS NULL) AS null_rows,
        count(*) FILTER ({_IS_EMPTY[field.dataType.typeName()].format(field.name)}) AS empty_rows
    FROM products""" for ordinal, field in enumerate(PRODUCTS, start=1))

LOOKUP_SEARCHABLE_PRODUCTS_SQL = f"""
SELECT parent_asin, title, main_category, store, average_rating, rating_number, price
FROM products WHERE parent_asin IN (SELECT parent_asin FROM review_vectors WHERE {USABLE})
"""

CATALOG_COVERAGE_SQL = f"""
SELECT parent_asin,
    count(*) FILTER (origin = 'products') AS catalog_rows,
    count(*) FILTER (origin = 'reviews') AS review_count,
    count(*) FILTER (origin = 'vectors') AS stored_vectors,
    count(*) FILTER (usable) AS usable_vectors,
    parent_asin IS NOT NULL AND catalog_rows > 0 AND usable_vectors > 0 AS reachable
FROM (
    SELECT parent_asin, 'products' AS origin, false AS usable FROM products
    UNION ALL SELECT parent_asin, 'reviews', false FROM reviews
    UNION ALL SELECT parent_asin, 'vectors', {USABLE} FROM review_vectors
)
GROUP BY parent_asin
"""

RATING_RECONCILIATION_SQL = f"""
WITH stated AS (
    SELECT parent_asin, rating_number AS catalog_count, {FINITE_RATING} AS catalog_rating
    FROM products WHERE parent_asin IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parent_asin ORDER BY catalog_count DESC NULLS LAST, catalog_rating DESC NULLS LAST
    )
)
SELECT parent_asin, catalog_count, catalog_rating, count(rating) AS review_count,
    avg(rating) AS review_rating, catalog_rating - review_rating AS rating_gap,
    review_count > coalesce(catalog_count, 0) AS undercounted
FROM stated LEFT JOIN (SELECT parent_asin, rating FROM reviews WHERE {RATED}) USING (parent_asin)
GROUP BY parent_asin, catalog_count, catalog_rating
"""
