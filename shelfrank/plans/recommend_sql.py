"""DuckDB reference SQL for the recommendation queries."""

from shelfrank.plans._sql import (
    SCORE_DESC_ORDER,
    FINITE_RATING,
    FLAT_PRODUCT_COLUMNS,
    PRODUCT_COLUMNS,
    candidates,
    distances,
    encoded,
    hits,
    nearest,
    ranked,
    with_bayesian_score,
    top_five,
    usable,
)
from shelfrank.plans.catalog_sql import UPSERT_PRODUCTS_SQL
from shelfrank.plans.ingest_sql import (
    ACCEPTED_REVIEWS,
    MERGE_REVIEW_DELIVERY_SQL,
    LATEST_PRODUCTS,
)

_TEXT_QUERIES = encoded("search_queries")
_RANKED_CATALOG_ROWS = ranked(
    candidates(hits(_TEXT_QUERIES)),
    "query_id",
    f"parent_asin, rating_number DESC NULLS LAST, {FINITE_RATING} DESC NULLS LAST",
)
_HIT_PRODUCTS = f"""(
    SELECT query_id, parent_asin, count(*) AS hit_count, min(distance) AS distance, min(rank) AS first_rank,
        arg_min(review_id, rank) AS review_id
    FROM {hits()} WHERE parent_asin IS NOT NULL GROUP BY ALL
)"""
_HIT_CANDIDATES = f"(SELECT * FROM {_HIT_PRODUCTS} JOIN products USING (parent_asin))"

RECOMMEND_FROM_FILES_SQL = f"""
SELECT query_id, rank, bayes_average_rating, {PRODUCT_COLUMNS} FROM {_RANKED_CATALOG_ROWS} WHERE rank <= 5
"""

RECOMMEND_FROM_TABLE_SQL = f"""
SELECT query_id, rank, bayes_average_rating, {FLAT_PRODUCT_COLUMNS} FROM {_RANKED_CATALOG_ROWS}
"""

RAW_TO_RECOMMENDATIONS_SQL = f"""
WITH vectors AS {encoded(f"(SELECT line_id AS review_id, parent_asin, text FROM {ACCEPTED_REVIEWS})")}
SELECT query_id, rank, parent_asin, bayes_average_rating, title
FROM {ranked(candidates(hits(_TEXT_QUERIES, "vectors"), LATEST_PRODUCTS), "query_id")} WHERE rank <= 5
"""

RECOMMEND_BY_VECTOR_SQL = f"SELECT * FROM {top_five(hits())}"

CANDIDATE_PRODUCTS_SQL = f"""
SELECT query_id, parent_asin, hit_count, distance AS best_distance, first_rank,
    (SELECT count(*) FROM products p WHERE p.parent_asin = h.parent_asin) AS catalog_rows
FROM {_HIT_PRODUCTS} h
"""

RANKING_PRIORS_SQL = f"""
SELECT query_id, count(parent_asin) AS candidates, quantile_cont({FINITE_RATING}, 0.25) AS prior_rating,
    quantile_cont(rating_number::DOUBLE, 0.5) AS prior_weight
FROM {usable("query_vectors")} LEFT JOIN {candidates(hits())} USING (query_id)
GROUP BY query_id
"""

RECOMMEND_REQUEST_LOG_SQL = f"""
SELECT query_id AS request_id, rank, parent_asin, bayes_average_rating
FROM {top_five(hits(encoded("(SELECT DISTINCT request_id AS query_id, text FROM search_requests)")))}
"""

PRODUCT_EXPOSURE_SQL = f"""
SELECT parent_asin, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (rank = 1) AS first_places, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT parent_asin FROM products WHERE parent_asin IS NOT NULL)
LEFT JOIN ({RECOMMEND_REQUEST_LOG_SQL}) USING (parent_asin)
LEFT JOIN search_requests USING (request_id)
GROUP BY parent_asin
"""

RECOMMEND_WITH_FILTERS_SQL = f"""
WITH eligible AS (
    SELECT q.query_id, p.* FROM search_queries q JOIN products p
    ON (q.main_category IS NULL OR p.main_category = q.main_category)
        AND (q.max_price IS NULL OR isnan(q.max_price) OR (NOT isnan(p.price) AND p.price <= q.max_price))
),
pairs AS (
    SELECT * FROM {distances(_TEXT_QUERIES, "review_vectors")} SEMI JOIN eligible USING (query_id, parent_asin)
),
found AS (SELECT * FROM eligible SEMI JOIN {nearest("pairs")} USING (query_id, parent_asin))
SELECT query_id, rank, parent_asin, bayes_average_rating FROM {ranked("found", "query_id")} WHERE rank <= 5
"""

RECOMMEND_WITH_EVIDENCE_SQL = f"""
SELECT query_id, rank, best.parent_asin, bayes_average_rating, hit_count, review_id, distance, text
FROM {ranked(_HIT_CANDIDATES, "query_id")} best LEFT JOIN reviews USING (review_id) WHERE rank <= 5
"""

RECOMMEND_FROM_POSITIVE_REVIEWS_SQL = f"""
WITH praise AS (
    SELECT * FROM review_vectors
    WHERE review_id IN (SELECT review_id FROM reviews WHERE rating BETWEEN 4 AND 5 AND verified_purchase)
)
SELECT * FROM {top_five(hits(items="praise"))}
"""

RECOMMEND_DISTANCE_WEIGHTED_SQL = f"""
WITH weighted AS (
    SELECT *, bayes_average_rating * greatest(0, 1 - distance / 2) AS weighted_score
    FROM {with_bayesian_score(_HIT_CANDIDATES, "query_id")}
)
SELECT query_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(weighted_score, 9) DESC NULLS LAST, {SCORE_DESC_ORDER}, parent_asin
    )::INT AS rank,
    parent_asin, bayes_average_rating, weighted_score
FROM weighted QUALIFY rank <= 5
"""

NEIGHBOR_COUNT_SWEEP_SQL = f"""
WITH keys AS (
    SELECT DISTINCT query_id, k, parent_asin
    FROM {hits(k=2000)} JOIN (SELECT unnest([10, 50, 100, 500, 2000]) AS k) ON rank <= k
)
SELECT query_id, k, rank, parent_asin, bayes_average_rating, prior_rating, prior_weight
FROM {ranked("(SELECT * FROM keys JOIN products USING (parent_asin))", "query_id, k")} WHERE rank <= 5
"""

RECOMMENDATION_CHANGES_SQL = f"""
WITH found AS {hits()}, refreshed AS ({UPSERT_PRODUCTS_SQL})
SELECT query_id, parent_asin, min(was.rank) AS rank_before, min(now.rank) AS rank_after,
    CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
        WHEN rank_before = rank_after THEN 'same' ELSE 'moved' END AS movement
FROM {top_five("found")} was FULL JOIN {top_five("found", "refreshed")} now USING (query_id, parent_asin)
GROUP BY query_id, parent_asin
"""

EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH found AS {hits(encoded("judged_queries"))},
grades AS (
    SELECT query_id, parent_asin, max(grade) AS grade,
        row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS ideal_rank
    FROM judgments WHERE grade IN (1, 2) AND parent_asin IS NOT NULL GROUP BY query_id, parent_asin
),
keys AS (
    SELECT query_id, parent_asin, row_number() OVER (PARTITION BY query_id ORDER BY min(rank)) AS nearness
    FROM found SEMI JOIN products USING (parent_asin) GROUP BY query_id, parent_asin
),
lists AS (
    SELECT query_id, 'bayesian' AS ranking, parent_asin, min(rank) AS place FROM {top_five("found")} GROUP BY ALL
    UNION ALL
    SELECT query_id, 'nearest', parent_asin, nearness FROM keys WHERE nearness <= 5
)
SELECT query_id, ranking, count(grade) AS relevant_products, count(nearness) AS relevant_candidates,
    count(place) AS relevant_listed,
    coalesce(sum(grade / log2(place + 1)), 0) / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 5) AS ndcg
FROM (SELECT query_id, unnest(['bayesian', 'nearest']) AS ranking FROM judged_queries WHERE text <> '')
LEFT JOIN grades USING (query_id)
LEFT JOIN keys USING (query_id, parent_asin)
LEFT JOIN lists USING (query_id, ranking, parent_asin)
GROUP BY query_id, ranking
"""

REFRESH_FROM_DELIVERIES_SQL = f"""
WITH merged AS ({MERGE_REVIEW_DELIVERY_SQL}),
kept AS (
    SELECT review_id, embedding
    FROM {usable("review_vectors")} JOIN reviews USING (review_id) JOIN merged USING (review_id)
    WHERE reviews.text IS NOT DISTINCT FROM merged.text
),
vectors AS (
    SELECT review_id, parent_asin, embedding, action FROM merged JOIN kept USING (review_id)
    UNION ALL
    SELECT review_id, parent_asin, embedding, action FROM {encoded("merged ANTI JOIN kept USING (review_id)")}
),
found AS {hits(_TEXT_QUERIES, "vectors")}
SELECT query_id, best.rank, parent_asin, bayes_average_rating, count(*) AS hit_count,
    count(*) FILTER (action = 'inserted') AS new_hits
FROM {top_five("found", f"({UPSERT_PRODUCTS_SQL})")} best JOIN found USING (query_id, parent_asin)
GROUP BY ALL
"""

SWITCH_STORE_ENCODER_SQL = f"""
WITH unit_tokens AS (
    SELECT token, list_transform(embedding, lambda x: x / if(norm > 0, norm, 1))::FLOAT[] AS embedding
    FROM (SELECT *, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm FROM encoder_tokens)
)
SELECT 'before' AS stage, 'old' AS encoder, query_id, rank, false AS refused, parent_asin, bayes_average_rating
FROM {top_five(hits(_TEXT_QUERIES, encoded("reviews")))}
UNION ALL
SELECT 'after', 'new', query_id, rank, false, parent_asin, bayes_average_rating
FROM {top_five(hits(encoded("search_queries", "unit_tokens"), encoded("reviews", "unit_tokens")))}
UNION ALL
SELECT stage, encoder, query_id, 0, true, NULL, NULL
FROM search_queries, (VALUES ('before', 'new'), ('after', 'old')) AS refusals(stage, encoder) WHERE text <> ''
"""
