"""Default recommender parameters. Each can be overridden through job arguments."""

# Search and ranking.
DIMENSION = 384  # review embedding dimension
NEIGHBORS = 100  # reviews retrieved per query
TOP_PRODUCTS = 5  # products recommended per query
PRIOR_QUANTILE = 0.25  # quantile of candidate ratings used as the prior rating

# Storage layout.
SHARD_ROWS = 7_000_000  # consecutive reviews per staged shard
EXPORT_SHARDS = 3  # shards per export
BATCH_ROWS = 50_000  # consecutive review ids per vector batch
SCHEMA_SAMPLE_RECORDS = 150_000  # leading records sampled for schema inference
