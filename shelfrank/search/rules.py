"""Parameters and match criteria for a vector search."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.defaults import DIMENSION, NEIGHBORS

# Takes a table of queries and a table of items; returns a boolean mask of shape (queries, items).
PairFilter = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for a search by squared Euclidean distance.

    Attributes:
        k: Number of hits per query, or ``None`` for no limit.
        radius: Maximum distance of a hit.
        item_id: Item column that breaks ties in distance, in ascending order.
        one_per: Item column to deduplicate on; each query keeps only the nearest item per value.
        differ_in: Column on both sides; items with the same value as the query are excluded.
        allowed: Additional predicate on query-item pairs, applied before the top ``k`` are selected.
        keep_vectors: Whether hits include the item's packed ``embedding``.
        dimension: Query and item vectors without exactly this many finite values are ignored.
    """

    k: int | None = NEIGHBORS
    radius: float = math.inf
    item_id: str = "review_id"
    one_per: str | None = None
    differ_in: str | None = None
    allowed: PairFilter | None = None
    keep_vectors: bool = False
    dimension: int = DIMENSION

    def __post_init__(self) -> None:
        if self.k is not None and self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")
        if self.k is None and (self.radius == math.inf or self.one_per):
            raise ValueError(
                "A search without k needs a radius, and cannot use one_per"
            )
