"""DuckDB reference SQL for the exact search queries."""

from shelfrank.plans._sql import WORDS, distances, encoded, hits, nearest, usable

_TEXT_QUERIES = encoded("search_queries")


def _hit_overlap(queries: str, baseline_hits: str, comparison_hits: str) -> str:
    return f"""(
        WITH a AS {baseline_hits}, b AS {comparison_hits}
        SELECT query_id, count(a.review_id) AS hit_count,
            count(*) FILTER (list_contains(other_reviews, a.review_id)) AS shared_hits,
            count(DISTINCT parent_asin) AS product_count,
            count(DISTINCT parent_asin) FILTER (list_contains(other_products, parent_asin)) AS shared_products
        FROM (SELECT query_id FROM {usable(queries)})
        LEFT JOIN a USING (query_id)
        LEFT JOIN (
            SELECT query_id, list(review_id) AS other_reviews, list(parent_asin) AS other_products
            FROM b GROUP BY query_id
        ) USING (query_id)
        GROUP BY query_id
    )"""


NEAREST_REVIEWS_SQL = (
    f"SELECT query_id, rank, review_id, parent_asin, distance FROM {hits()}"
)

SEARCH_REVIEWS_BY_TEXT_SQL = f"""
SELECT query_id, rank, review_id, h.parent_asin, distance, rating, title, text
FROM {hits(_TEXT_QUERIES)} h LEFT JOIN reviews USING (review_id)
"""

REVIEWS_WITHIN_RADIUS_SQL = f"""
SELECT query_id, review_id, parent_asin, distance
FROM {distances("query_vectors", "review_vectors")} WHERE distance <= 0.6
"""

NEAREST_DISTINCT_PRODUCTS_SQL = f"""
WITH closest AS (
    SELECT * FROM {distances("query_vectors", "review_vectors")} WHERE parent_asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, parent_asin ORDER BY distance, review_id) = 1
)
SELECT query_id, rank, parent_asin, review_id, distance FROM {nearest("closest")}
"""

SEARCH_UNREVIEWED_PRODUCTS_SQL = f"""
WITH wording AS (
    SELECT parent_asin,
        array_to_string(list_filter(list_concat([title], features, description), lambda s: s <> ''), ' ') AS text
    FROM products ANTI JOIN reviews USING (parent_asin) WHERE parent_asin IS NOT NULL
),
closest AS (
    SELECT query_id, parent_asin, min(distance) AS distance
    FROM {distances(_TEXT_QUERIES, encoded("wording"))} GROUP BY ALL
)
SELECT query_id, rank, parent_asin, distance FROM {nearest("closest", 5, "parent_asin")}
"""

PARTIAL_STORE_RECALL_SQL = f"""
WITH loaded AS (SELECT * FROM review_vectors WHERE review_id BETWEEN 0 AND 499999)
SELECT query_id, hit_count AS full_hits, shared_hits, product_count AS full_products, shared_products
FROM {_hit_overlap("query_vectors", hits(), hits(items="loaded"))}
"""

ENCODER_CHANGE_OVERLAP_SQL = f"""
WITH queries AS {_TEXT_QUERIES},
as_stored AS (
    SELECT review_id, r.parent_asin, text, embedding
    FROM reviews r JOIN {usable("review_vectors")} USING (review_id) WHERE text <> ''
),
anew AS {encoded("(SELECT * EXCLUDE (embedding) FROM as_stored)")}
SELECT query_id, hit_count, shared_hits, shared_products
FROM {_hit_overlap("queries", hits("queries", "as_stored"), hits("queries", "anew"))}
"""

HYBRID_SEARCH_REVIEWS_SQL = f"""
WITH texts AS (SELECT review_id, {WORDS} AS words FROM reviews WHERE len(words) > 0),
postings AS (
    SELECT *, count(*) AS f FROM (SELECT review_id, len(words) AS w, unnest(words) AS word FROM texts) GROUP BY ALL
),
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS d
    FROM postings, (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts)
),
scores AS (
    SELECT query_id, review_id,
        sum(ln(1 + (total - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * w / mean))) AS score
    FROM (SELECT DISTINCT query_id, unnest({WORDS}) AS word FROM search_queries) JOIN weighted USING (word)
    GROUP BY ALL
),
by_keyword AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, review_id)::INT AS keyword_rank
    FROM scores QUALIFY keyword_rank <= 100
),
fused AS (
    SELECT query_id, review_id, keyword_rank, rank AS vector_rank,
        coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + rank), 0) AS fused_score
    FROM by_keyword FULL JOIN {hits(_TEXT_QUERIES)} USING (query_id, review_id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(fused_score, 9) DESC, review_id)::INT AS rank,
    review_id, keyword_rank, vector_rank, fused_score
FROM fused QUALIFY rank <= 100
"""
