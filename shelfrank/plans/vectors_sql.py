"""DuckDB reference SQL for the vector store queries."""

from shelfrank.plans._sql import BATCH, USABLE, WORDS, distance, encoded, usable

_L2_NORM = "sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)))"

_PRODUCT_MEANS = f"""(
    SELECT parent_asin, max(n) AS vector_count, list(mean ORDER BY i) AS centre, sqrt(sum(mean * mean)) AS norm
    FROM (
        SELECT parent_asin, i, avg(x) AS mean, count(*) AS n
        FROM (SELECT parent_asin, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM {usable("review_vectors")})
        WHERE parent_asin IS NOT NULL GROUP BY ALL
    )
    GROUP BY parent_asin
)"""

EMBED_REVIEWS_SQL = f"SELECT review_id, parent_asin, {BATCH} AS batch, embedding FROM {encoded('reviews')}"

EMBED_REVIEW_BATCH_SQL = f"""
SELECT * FROM ({EMBED_REVIEWS_SQL}) WHERE batch = 10
UNION ALL
SELECT review_id, parent_asin, {BATCH} AS batch, embedding FROM review_vectors WHERE batch <> 10
"""

EMBED_QUERIES_SQL = f"""
SELECT request_id, embedding, coalesce(len({WORDS}), 0) AS words,
    coalesce(len(list_filter({WORDS}, lambda word: NOT list_contains(known, word))), 0) AS unknown_words
FROM {encoded("(SELECT DISTINCT request_id, text FROM search_requests)")},
    (SELECT list(token) AS known FROM encoder_tokens)
"""

RESUME_EMBEDDING_SQL = f"""
WITH compared AS (
    SELECT {BATCH} AS batch, s.review_id IS NOT NULL AS was_stored, r.review_id IS NOT NULL AS reviewed,
        s.embedding IS NULL AS was_null, r.embedding IS NULL AS encodes_to_null
    FROM review_vectors s FULL JOIN {encoded("reviews")} r USING (review_id)
)
SELECT batch, batch * 50000 AS first_id, batch * 50000 + 49999 AS last_id,
    bool_or(was_stored <> reviewed) AS rebuilt,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (reviewed) AS rows_after,
    if(rebuilt, count(*) FILTER (reviewed AND encodes_to_null), count(*) FILTER (was_null)) AS null_vectors
FROM compared GROUP BY batch
"""

REPAIR_VECTOR_STORE_SQL = f"""
SELECT review_id, r.parent_asin, coalesce(s.embedding, r.embedding) AS embedding,
    s.embedding IS NOT NULL AS reused
FROM {encoded("reviews")} r LEFT JOIN {usable("review_vectors")} s USING (review_id)
"""

COMPACT_VECTOR_STORE_SQL = f"""
SELECT batch, (batch * 50000) || '_' || (batch * 50000 + 49999) AS label, 1::BIGINT AS files,
    count(*) AS stored_rows, count(*) FILTER (embedding IS NULL) AS null_vectors,
    min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM (SELECT *, {BATCH} AS batch FROM review_vectors) GROUP BY batch
"""

LOAD_VECTOR_BATCHES_SQL = f"""
SELECT review_id, parent_asin, {BATCH} AS batch, embedding
FROM review_vectors WHERE batch BETWEEN 0 AND 9 AND len(embedding) = 384
"""

VECTOR_STORE_AUDIT_SQL = f"""
WITH matched AS (
    SELECT review_id, r.parent_asin IS DISTINCT FROM s.parent_asin AS moved,
        coalesce(text <> '', false) AS has_text, embedding
    FROM reviews r JOIN review_vectors s USING (review_id)
)
SELECT review_id, problem, {BATCH} AS batch FROM (
    SELECT review_id, 'missing' AS problem FROM reviews ANTI JOIN review_vectors USING (review_id)
    UNION ALL SELECT review_id, 'orphan' FROM review_vectors ANTI JOIN reviews USING (review_id)
    UNION ALL SELECT review_id, 'wrong_product' FROM matched WHERE moved
    UNION ALL SELECT review_id, 'unusable' FROM matched WHERE has_text AND NOT {USABLE}
    UNION ALL SELECT review_id, 'unexpected' FROM matched WHERE NOT has_text AND embedding IS NOT NULL
)
"""

VECTOR_VALIDITY_REPORT_SQL = f"""
SELECT batch, count(*) AS stored_rows, count(*) FILTER (class = 1) AS null_vectors,
    count(*) FILTER (class = 2) AS wrong_length, count(*) FILTER (class = 3) AS not_finite,
    count(*) FILTER (class = 4) AS not_unit, count(*) FILTER (class = 5) AS sound
FROM (
    SELECT {BATCH} AS batch, CASE WHEN embedding IS NULL THEN 1 WHEN len(embedding) <> 384 THEN 2
        WHEN NOT {USABLE} THEN 3 WHEN abs({_L2_NORM} - 1) > 0.01 THEN 4 ELSE 5 END AS class
    FROM review_vectors
)
GROUP BY batch
"""

NORMALIZE_VECTORS_SQL = f"""
SELECT review_id, norm,
    CASE WHEN norm > 0 THEN list_transform(embedding, lambda x: x / norm)::FLOAT[]
        WHEN norm = 0 THEN embedding END AS embedding
FROM (SELECT *, CASE WHEN {USABLE} THEN {_L2_NORM} END AS norm FROM review_vectors)
"""

PRODUCT_VECTORS_SQL = f"""
SELECT parent_asin, vector_count,
    list_transform(centre, lambda x: if(norm > 0, x / norm, 0))::FLOAT[] AS embedding
FROM {_PRODUCT_MEANS}
"""

REPRESENTATIVE_REVIEWS_SQL = f"""
SELECT parent_asin, count(*) AS vector_count,
    first(review_id ORDER BY round(distance, 9), review_id) AS typical_review_id,
    first(review_id ORDER BY round(distance, 9) DESC, review_id) AS unusual_review_id,
    avg(distance) AS spread
FROM (
    SELECT parent_asin, review_id, {distance("v", "centre")} AS distance
    FROM {usable("review_vectors")} JOIN {_PRODUCT_MEANS} USING (parent_asin)
)
GROUP BY parent_asin
"""
