"""DuckDB reference SQL for the ranking queries."""

from shelfrank.plans._sql import FINITE_RATING, RATED, REVIEW_MONTH, ranked

RANK_CATALOG_SQL = f"""
SELECT rank, parent_asin, bayes_average_rating, prior_rating, prior_weight FROM {ranked("products")}
"""

RANK_WITHIN_CATEGORY_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS candidates
    FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM products)
    WHERE parent_asin IS NOT NULL AND category <> ''
)
SELECT category, rank, parent_asin, bayes_average_rating, candidates
FROM {ranked("members", "category")} WHERE rank <= 5
"""

RANK_STORES_SQL = f"""
WITH stores AS (
    SELECT name AS store, sum(votes)::BIGINT AS rating_number, sum(stars * votes) / sum(votes) AS average_rating
    FROM (SELECT trim(lower(store), ' ') AS name, average_rating AS stars, rating_number AS votes FROM products)
    WHERE name <> '' AND isfinite(stars) AND votes > 0
    GROUP BY name
)
SELECT store, rank, rating_number, average_rating, bayes_average_rating FROM {ranked("stores", tie="store")}
"""

RANK_FROM_REVIEW_RATINGS_SQL = f"""
WITH votes AS (
    SELECT * FROM reviews WHERE {RATED}
    QUALIFY user_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY user_id, parent_asin ORDER BY posted_at DESC NULLS LAST, review_id DESC
    )
),
figures AS (SELECT parent_asin, count(*) AS rating_number, avg(rating) AS average_rating FROM votes GROUP BY ALL)
SELECT parent_asin, rank, rating_number, average_rating, bayes_average_rating FROM {ranked("figures")}
"""

MONTHLY_PRODUCT_SCORES_SQL = f"""
WITH history AS (
    SELECT DISTINCT parent_asin, review_month, count(*) OVER so_far AS rating_number,
        avg(rating) OVER so_far AS average_rating
    FROM (SELECT *, {REVIEW_MONTH} AS review_month FROM reviews WHERE {RATED} AND posted_at IS NOT NULL)
    WINDOW so_far AS (PARTITION BY parent_asin ORDER BY review_month)
),
priors AS (
    SELECT quantile_cont({FINITE_RATING}, 0.25) AS c, quantile_cont(rating_number::DOUBLE, 0.5) AS m
    FROM products
)
SELECT history.*, (average_rating * rating_number + c * m) / nullif(rating_number + m, 0) AS bayes_average_rating
FROM history, priors
"""
