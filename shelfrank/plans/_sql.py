"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is a simple brute-force reference implementation for validating query results on small tables.
Spark never runs it.
"""

PRODUCT_COLUMNS = """average_rating, categories, description, details, features, images, main_category,
    parent_asin, price, rating_number, store, title, videos"""

REVIEW_COLUMNS = "rating, title, text, images, asin, parent_asin, user_id, posted_ms, helpful_vote, verified_purchase"

FLAT_PRODUCT_COLUMNS = """
    average_rating,
    array_to_string(list_transform(categories, lambda s: coalesce(s, '')), ',') AS categories,
    array_to_string(list_transform(description, lambda s: coalesce(s, '')), ',') AS description,
    replace(details, chr(10), '') AS details,
    array_to_string(list_transform(features, lambda s: coalesce(s, '')), ',') AS features,
    to_json(images)::VARCHAR AS images,
    main_category, parent_asin, price, rating_number, store, title,
    to_json(videos)::VARCHAR AS videos"""

BATCH = "floor(review_id / 50000)::BIGINT"
RATED = "parent_asin IS NOT NULL AND rating BETWEEN 1 AND 5"
REVIEW_MONTH = "strftime(make_timestamp(epoch_us(posted_at)), '%Y-%m')"
WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}]+')"
USABLE = "coalesce(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384, false)"
FINITE_RATING = "CASE WHEN isfinite(average_rating) THEN average_rating END"
SCORE_DESC_ORDER = "round(bayes_average_rating, 9) DESC NULLS LAST"


def usable(source: str) -> str:
    """Build a subquery that filters ``source`` to valid embeddings and adds a double-precision copy as ``v``."""
    return f"(SELECT *, embedding::DOUBLE[] AS v FROM {source} WHERE {USABLE})"


def encoded(source: str, token_weights: str = "encoder_tokens") -> str:
    """Build a subquery that adds an ``embedding`` of the ``text`` column to each row of ``source``."""
    return f"""(
        WITH input AS (SELECT *, md5_number(text) AS text_id FROM {source}),
        tokens AS (
            SELECT text_id, unnest(['<start>'] || {WORDS}) AS token
            FROM (SELECT DISTINCT text_id, text FROM input WHERE text <> '')
        ),
        weights AS (
            SELECT token, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS weight
            FROM {token_weights}
        ),
        sums AS (SELECT text_id, i, sum(weight) AS total FROM tokens JOIN weights USING (token) GROUP BY ALL),
        lengths AS (
            SELECT text_id, list(total ORDER BY i) AS totals, sqrt(sum(total * total)) AS norm
            FROM sums GROUP BY text_id HAVING norm > 0
        )
        SELECT input.* EXCLUDE (text_id), list_transform(totals, lambda x: x / norm)::FLOAT[] AS embedding
        FROM input LEFT JOIN lengths USING (text_id)
    )"""


def distance(left: str, right: str) -> str:
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


def distances(queries: str, items: str) -> str:
    """Build a subquery returning ``query_id``, item columns and ``distance`` for every valid query-item pair."""
    return f"""(
        SELECT q.query_id, i.* EXCLUDE (embedding, v), {distance("q.v", "i.v")} AS distance
        FROM {usable(queries)} q, {usable(items)} i
    )"""


def nearest(pairs: str, k: int = 100, tie: str = "review_id") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, {tie})::INT AS rank
        FROM {pairs} QUALIFY rank <= {k}
    )"""


def hits(
    queries: str = "query_vectors", items: str = "review_vectors", k: int = 100
) -> str:
    return nearest(distances(queries, items), k)


def with_bayesian_score(source: str, partition_by: str = "") -> str:
    """Build a subquery that adds per-group priors and the Bayesian average to each row of ``source``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
        SELECT *,
            ({FINITE_RATING} * rating_number + prior_rating * prior_weight)
                / nullif(rating_number + prior_weight, 0) AS bayes_average_rating
        FROM (
            SELECT *,
                quantile_cont({FINITE_RATING}, 0.25) OVER ({partition_clause}) AS prior_rating,
                quantile_cont(rating_number::DOUBLE, 0.5) OVER ({partition_clause}) AS prior_weight
            FROM {source}
        )
    )"""


def ranked(
    source: str, partition_by: str = "", tie: str = "parent_asin NULLS LAST"
) -> str:
    """Extend :func:`with_bayesian_score` with a ``rank``: INT within groups, BIGINT over a whole table."""
    partition_clause, rank_type = (
        (f"PARTITION BY {partition_by}", "INT") if partition_by else ("", "BIGINT")
    )
    rank = f"row_number() OVER ({partition_clause} ORDER BY {SCORE_DESC_ORDER}, {tie})::{rank_type}"
    return (
        f"(SELECT *, {rank} AS rank FROM {with_bayesian_score(source, partition_by)})"
    )


def candidates(search_hits: str, products: str = "products") -> str:
    """Build a subquery that joins the distinct query-product pairs in ``search_hits`` to the catalog."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT query_id, parent_asin FROM {search_hits}) JOIN {products} USING (parent_asin)
    )"""


def top_five(search_hits: str, products: str = "products") -> str:
    return f"""(
        SELECT query_id, rank, parent_asin, bayes_average_rating
        FROM {ranked(candidates(search_hits, products), "query_id")} WHERE rank <= 5
    )"""
