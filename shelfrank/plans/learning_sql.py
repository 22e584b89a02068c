"""DuckDB reference SQL for the model queries that have an exact definition."""

from shelfrank.plans._sql import RATED

_OFFSET_STEPS = ",".join(f"""
    products_{step} AS MATERIALIZED (
        SELECT parent_asin, sum(rating - g - shift) / (count(*) + 5) AS shift
        FROM signed JOIN users_{step - 1} USING (user_id) GROUP BY parent_asin
    ),
    users_{step} AS MATERIALIZED (
        SELECT user_id, sum(rating - g - shift) / (count(*) + 5) AS shift
        FROM signed JOIN products_{step} USING (parent_asin) GROUP BY user_id
    )""" for step in range(1, 11))

REVIEWER_ADJUSTED_RATINGS_SQL = f"""
WITH signed AS (
    SELECT user_id, parent_asin, rating, avg(rating) OVER () AS g
    FROM reviews WHERE {RATED} AND user_id IS NOT NULL
),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM signed),
{_OFFSET_STEPS}
SELECT parent_asin, count(*) AS review_count, avg(rating) AS mean_rating, max(g + shift) AS adjusted_rating
FROM signed JOIN products_10 USING (parent_asin) GROUP BY parent_asin
"""

FIT_PRIOR_WEIGHT_SQL = f"""
WITH rated AS (
    SELECT parent_asin, rating, posted_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AS later
    FROM reviews WHERE {RATED}
),
earlier AS (SELECT parent_asin, count(*) AS v, avg(rating) AS r FROM rated WHERE NOT later GROUP BY ALL),
priors AS (
    SELECT 0.25::DOUBLE AS prior_quantile, quantile_cont(r, 0.25) AS c FROM earlier
    UNION ALL SELECT 0.5, quantile_cont(r, 0.5) FROM earlier
),
errors AS (
    SELECT prior_quantile, m AS prior_weight, c AS prior_rating,
        sqrt(avg(pow(coalesce((r * v + c * m) / (v + m), c) - rating, 2))) AS rmse
    FROM rated LEFT JOIN earlier USING (parent_asin), priors, (SELECT unnest([0, 1, 2, 5, 10, 20, 50, 100]) AS m)
    WHERE later AND c IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), prior_weight, prior_quantile) = 1 AS best FROM errors
"""
