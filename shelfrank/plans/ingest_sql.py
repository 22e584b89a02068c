"""DuckDB reference SQL for the ingestion queries."""

import json

from shelfrank.plans._sql import PRODUCT_COLUMNS, REVIEW_COLUMNS

_IMAGES = [{"url": "VARCHAR", "variant": "VARCHAR"}]
_REVIEW_SHAPE = {
    "rating": "DOUBLE",
    "title": "VARCHAR",
    "text": "VARCHAR",
    "images": _IMAGES,
    "asin": "VARCHAR",
    "parent_asin": "VARCHAR",
    "user_id": "VARCHAR",
    "timestamp": "BIGINT",
    "helpful_vote": "BIGINT",
    "verified_purchase": "BOOLEAN",
}
_PRODUCT_SHAPE = {
    "average_rating": "DOUBLE",
    "categories": ["VARCHAR"],
    "description": ["VARCHAR"],
    "details": "VARCHAR",
    "features": ["VARCHAR"],
    "images": _IMAGES,
    "main_category": "VARCHAR",
    "parent_asin": "VARCHAR",
    "price": "DOUBLE",
    "rating_number": "BIGINT",
    "store": "VARCHAR",
    "title": "VARCHAR",
    "videos": [{"title": "VARCHAR", "url": "VARCHAR"}],
}
_TYPES_FOR = {
    "VARCHAR": "'string'",
    "BOOLEAN": "'boolean'",
    "BIGINT": "'integer'",
    "DOUBLE": "'integer', 'float'",
}


def _json_type(value: str) -> str:
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN if(TRY_CAST({value} AS BIGINT) IS NULL, 'float', 'integer')
        ELSE lower(coalesce(json_type({value}), 'NULL')) END"""


def _matches_schema(value: str, schema: str | list | dict) -> str:
    if isinstance(schema, str):
        return f"({_json_type(value)} IN ('null', {_TYPES_FOR[schema]}))"
    if isinstance(schema, list):
        mismatches = f"list_filter(json_extract({value}, '$[*]'), lambda e: NOT {_matches_schema('e', schema[0])})"
        expected_type = "array"
        predicate = f"len({mismatches}) = 0"
    else:
        checks = (
            _matches_schema(f"json_extract({value}, '$.{name}')", dtype)
            for name, dtype in schema.items()
        )
        expected_type = "object"
        predicate = " AND ".join(checks)
    return f"(CASE {_json_type(value)} WHEN 'null' THEN true WHEN '{expected_type}' THEN {predicate} ELSE false END)"


def _parse_json_objects(lines: str) -> str:
    parsed = (
        f"SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM {lines}"
    )
    return f"(SELECT * FROM ({parsed}) WHERE json_type(j) = 'OBJECT')"


def _accepted_records(lines: str, schema: dict) -> str:
    record = f"json_transform(j, '{json.dumps(schema)}')"
    return f"(SELECT line_id, source_file, unnest({record}) FROM {_parse_json_objects(lines)} WHERE {_matches_schema('j', schema)})"


def _conformance_report(lines: str, schema: dict) -> str:
    field_checks = "".join(f"""SELECT line_id, '{name}' AS field, CASE
            WHEN NOT json_exists(j, '$.{name}') THEN 'missing' WHEN json_type(j, '$.{name}') = 'NULL' THEN 'null'
            WHEN {_matches_schema(f"json_extract(j, '$.{name}')", dtype)} THEN 'ok' ELSE 'wrong_type' END AS outcome
        FROM objects UNION ALL """ for name, dtype in schema.items())
    return f"""
        WITH objects AS {_parse_json_objects(lines)}
        SELECT field, outcome, count(*) AS line_count, min(line_id) AS first_line_id
        FROM (
            {field_checks}
            SELECT line_id, field, 'unknown' FROM (SELECT line_id, unnest(json_keys(j)) AS field FROM objects)
            WHERE field NOT IN {tuple(schema)}
            UNION ALL SELECT line_id, '', 'not_object' FROM {lines} ANTI JOIN objects USING (line_id)
        )
        GROUP BY ALL"""


ACCEPTED_REVIEWS = f'(SELECT *, "timestamp" AS posted_ms FROM {_accepted_records("review_lines", _REVIEW_SHAPE)})'
ACCEPTED_PRODUCTS = _accepted_records("product_lines", _PRODUCT_SHAPE)
LATEST_PRODUCTS = f"""(
    SELECT line_id, {PRODUCT_COLUMNS} FROM {ACCEPTED_PRODUCTS} WHERE parent_asin IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY parent_asin)
)"""

INGEST_REVIEWS_SQL = f"""
SELECT row_id, row_id // 7000000 AS shard, line_id, {REVIEW_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS row_id FROM {ACCEPTED_REVIEWS})
"""

INGEST_PRODUCTS_SQL = f"SELECT line_id, {PRODUCT_COLUMNS} FROM {ACCEPTED_PRODUCTS}"

RESUME_REVIEW_INGEST_SQL = f"""
SELECT source_file, count(row_id) AS accepted, count(*) - count(row_id) AS rejected,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM review_lines LEFT JOIN ({INGEST_REVIEWS_SQL}) USING (line_id)
GROUP BY source_file
"""

EXPORT_REVIEW_SHARDS_SQL = """
WITH numbered AS (
    SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS place, (count(*) OVER () + 2) // 3 AS size
    FROM reviews
)
SELECT shard, shard * size AS start_row, shard * size + size AS end_row, start_row || '_' || end_row AS label,
    count(*) AS stored_rows, min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM (SELECT *, place // size AS shard FROM numbered)
GROUP BY shard, size
"""

MERGE_REVIEW_DELIVERY_SQL = f"""
WITH staged AS (SELECT *, floor(epoch_us(posted_at) / 1000)::BIGINT AS posted_ms FROM reviews),
winners AS (
    SELECT * FROM {ACCEPTED_REVIEWS}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, parent_asin, posted_ms)
),
updated AS (
    SELECT s.review_id, w.* FROM staged s JOIN winners w
    ON s.user_id IS NOT DISTINCT FROM w.user_id AND s.parent_asin IS NOT DISTINCT FROM w.parent_asin
        AND s.posted_ms IS NOT DISTINCT FROM w.posted_ms
)
SELECT review_id, 'updated' AS action, {REVIEW_COLUMNS} FROM updated
UNION ALL
SELECT review_id, 'kept', {REVIEW_COLUMNS} FROM staged ANTI JOIN updated USING (review_id)
UNION ALL
SELECT (SELECT coalesce(max(review_id), -1) FROM reviews) + row_number() OVER (ORDER BY line_id), 'inserted',
    {REVIEW_COLUMNS}
FROM winners ANTI JOIN updated USING (line_id)
"""

INFER_PRODUCT_SCHEMA_SQL = rf"""
WITH sample AS (SELECT * FROM {_parse_json_objects("product_lines")} ORDER BY line_id LIMIT 150000),
nodes AS (
    SELECT line_id, regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
        nullif({_json_type("node.value")}, 'null') AS kind
    FROM sample, json_tree(j) node WHERE node.fullkey <> '$'
),
seen AS (
    SELECT path, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS seen_types,
        count(DISTINCT line_id) FILTER (kind IS NOT NULL) AS records
    FROM nodes GROUP BY path
)
SELECT path,
    CASE WHEN seen_types = '' THEN 'null' WHEN seen_types = 'float,integer' THEN 'float'
        WHEN contains(seen_types, ',') THEN 'conflict' ELSE seen_types END AS inferred_type,
    seen_types, records
FROM seen
"""

REVIEW_SCHEMA_DRIFT_SQL = f"""
WITH objects AS {_parse_json_objects("review_lines")},
typed AS (
    SELECT source_file, entry.key AS field, {_json_type("entry.value")} AS kind, count(*) AS n
    FROM objects, json_each(j) entry GROUP BY ALL
),
per_file AS (
    SELECT source_file, field, coalesce(sum(n), 0)::BIGINT AS records,
        first(kind ORDER BY n DESC, kind) AS main_type
    FROM (SELECT * FROM (SELECT DISTINCT source_file FROM objects), (SELECT DISTINCT field FROM typed))
    LEFT JOIN (SELECT * FROM typed WHERE kind <> 'null') USING (source_file, field)
    GROUP BY ALL
)
SELECT own.*, own.main_type IS DISTINCT FROM head.main_type AS drifted
FROM per_file own JOIN per_file head ON own.field = head.field
WHERE head.source_file = (SELECT arg_min(source_file, line_id) FROM objects)
"""

PRODUCT_CONFORMANCE_REPORT_SQL = _conformance_report("product_lines", _PRODUCT_SHAPE)

REVIEW_CONFORMANCE_REPORT_SQL = _conformance_report("review_lines", _REVIEW_SHAPE)
