"""Test DataFrame builders and brute-force reference implementations."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank import schemas
from shelfrank.encoders.tokens import START_TOKEN, TokenEncoder

NAN, INF = float("nan"), float("inf")


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create review vectors from ``(review_id, parent_asin, embedding)`` tuples."""
    return table(spark, schemas.REVIEW_VECTORS, rows)


def query_vectors(spark: SparkSession, embeddings: Iterable) -> DataFrame:
    """Create query vectors with sequential IDs starting at 0."""
    return table(spark, schemas.QUERY_VECTORS, enumerate(embeddings))


def products(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create products from ``(parent_asin, average_rating, rating_number[, title])`` tuples."""
    columns = ("parent_asin", "average_rating", "rating_number", "title")
    return table(spark, schemas.PRODUCTS, [dict(zip(columns, row)) for row in rows])


def reviews(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create reviews with the space-separated ``columns`` populated. ``review_id`` defaults to the 0-based index."""
    records = [
        {"review_id": i, **dict(zip(columns.split(), row))}
        for i, row in enumerate(rows)
    ]
    return table(spark, schemas.REVIEWS, records)


def lines(
    spark: SparkSession,
    records: Sequence[Any],
    file_of: Callable[[int], str] = lambda _: "a",
) -> DataFrame:
    """Create raw input lines with IDs 0, 10, 20, etc. Strings are used as is; other records are JSON-encoded."""
    raw_lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return table(
        spark,
        schemas.LINES,
        [(10 * i, file_of(i), line) for i, line in enumerate(raw_lines)],
    )


def make_toy_encoder(spark: SparkSession) -> TokenEncoder:
    """Create a 3-dimensional encoder with axes for the start token, "soap" and "comb".

    The embedding of "void" is the negation of the start token's.
    """
    weights = {
        START_TOKEN: [1, 0, 0],
        "soap": [0, 2, 0],
        "comb": [0, 0, 2],
        "void": [-1, 0, 0],
        "é1": [0, 1, 1],
    }
    return TokenEncoder(
        table(spark, schemas.ENCODER_TOKENS, weights.items()), dimension=3
    )


def unit(*values: float) -> list[float]:
    return (np.array(values) / np.linalg.norm(values)).tolist()


def read_valid_vectors(path: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Read the Parquet rows with finite 384-dimensional embeddings, returning their columns and embedding matrix."""
    pdf = pq.read_table(path).to_pandas()
    pdf = pdf[
        pdf.embedding.map(
            lambda v: v is not None and len(v) == 384 and np.isfinite(v).all()
        )
    ]
    return {name: pdf[name].to_numpy() for name in pdf}, np.stack(pdf.embedding).astype(
        float
    )


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array(
        [
            ((np.asarray(right, float) - row) ** 2).sum(axis=1)
            for row in np.asarray(left, float)
        ]
    )


def brute_force_hits(queries: np.ndarray, items: np.ndarray, k: int) -> list[tuple]:
    """Return exact k-NN hits as ``(query_id, rank, review_id, distance)``, using 0-based row indices as IDs."""
    return [
        (query_id, rank, int(review_id), float(distances[review_id]))
        for query_id, distances in enumerate(pairwise_squared_distances(queries, items))
        for rank, review_id in enumerate(
            np.argsort(distances, kind="stable")[:k], start=1
        )
    ]


def make_clustered_points(
    num_points: int, dimension: int = 8, seed: int = 0
) -> np.ndarray:
    """Sample points from Gaussian clusters around twelve fixed centroids."""
    centroids = np.random.default_rng(99).normal(size=(12, dimension))
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(12, size=num_points)]
        + rng.normal(0, 0.3, (num_points, dimension))
    ).astype("f4")
