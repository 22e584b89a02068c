"""DuckDB reference SQL for the final output of the streaming jobs, after all input is processed."""

from shelfrank.plans._sql import (
    PRODUCT_COLUMNS,
    RATED,
    REVIEW_COLUMNS,
    REVIEW_MONTH,
    WORDS,
    hits,
    ranked,
    with_bayesian_score,
    top_five,
)
from shelfrank.plans.ingest_sql import ACCEPTED_REVIEWS, LATEST_PRODUCTS
from shelfrank.plans.recommend_sql import RECOMMEND_REQUEST_LOG_SQL
from shelfrank.plans.vectors_sql import EMBED_REVIEWS_SQL

STREAM_INGEST_REVIEWS_SQL = f"SELECT line_id, {REVIEW_COLUMNS} FROM {ACCEPTED_REVIEWS}"

STREAM_EMBED_REVIEWS_SQL = EMBED_REVIEWS_SQL

STREAM_UPSERT_PRODUCTS_SQL = f"""
WITH winners AS {LATEST_PRODUCTS}
SELECT * FROM winners
UNION ALL
SELECT NULL, {PRODUCT_COLUMNS} FROM products ANTI JOIN winners USING (parent_asin)
"""

STREAM_STANDING_SEARCHES_SQL = f"""
WITH found AS {hits()}
SELECT * FROM {top_five("found")}
JOIN (SELECT query_id, max(distance) AS cutoff_distance FROM found GROUP BY query_id) USING (query_id)
"""

STREAM_RECOMMEND_REQUESTS_SQL = RECOMMEND_REQUEST_LOG_SQL

STREAM_PRODUCT_SCORES_SQL = f"""
WITH figures AS (
    SELECT parent_asin, count(*) AS rating_number, avg(rating) AS average_rating
    FROM reviews WHERE {RATED} GROUP BY ALL
)
SELECT parent_asin, rating_number, average_rating, bayes_average_rating FROM {with_bayesian_score("figures")}
"""

STREAM_MONTHLY_LEADERS_SQL = f"""
WITH figures AS (
    SELECT {REVIEW_MONTH} AS review_month, parent_asin, count(*) AS rating_number, avg(rating) AS average_rating
    FROM reviews WHERE {RATED} AND posted_at IS NOT NULL GROUP BY ALL
)
SELECT review_month, rank, parent_asin, rating_number, average_rating, bayes_average_rating
FROM {ranked("figures", "review_month")} WHERE rank <= 5
"""

STREAM_POPULAR_SEARCHES_SQL = f"""
WITH counts AS (
    SELECT strftime(make_timestamp(epoch_us(asked_at)), '%Y-%m-%d') AS request_day,
        array_to_string({WORDS}, ' ') AS phrase, count(DISTINCT request_id) AS requests
    FROM search_requests WHERE phrase <> '' GROUP BY ALL
)
SELECT request_day, row_number() OVER (PARTITION BY request_day ORDER BY requests DESC, phrase)::INT AS rank,
    phrase, requests
FROM counts QUALIFY rank <= 10
"""
