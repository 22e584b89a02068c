"""Tests for mean pooling of vectors by key with bounded memory."""

import numpy as np
import pyarrow as pa

from shelfrank.blocks import to_list_array, to_block
from shelfrank.operators.pooling import unit_mean_vectors
from tests.builders import make_clustered_points, vectors
from tests.helpers import measure_rows_and_peak_mb
from tests.recall import normalized_mean_vectors


def test_pooling_large_high_cardinality_batches_uses_bounded_memory(
    spark, task_functions
):
    unit_mean_vectors(vectors(spark, []), "review_id")
    sum_by_key, merge = task_functions
    points = make_clustered_points(30_000, dimension=384)
    keys = np.arange(30_000)
    keys[::7] = 0
    rows = pa.table(
        {
            "review_id": keys,
            "vector_count": np.ones_like(keys),
            "embedding": to_list_array(points),
        }
    )
    partial_sums = pa.Table.from_batches(sum_by_key(rows.to_batches(10_000))).sort_by(
        "review_id"
    )

    assert measure_rows_and_peak_mb(sum_by_key(rows.to_batches(10_000)))[1] < 64
    assert measure_rows_and_peak_mb(merge(partial_sums.to_batches(10_000)))[1] < 32
    pooled = to_block(
        pa.Table.from_batches(merge(partial_sums.to_batches(10_000))), 384
    )
    expected = np.unique(keys, return_counts=True)
    assert np.array_equal(
        [pooled.column("review_id"), pooled.column("vector_count")], expected
    )
    assert np.allclose(
        pooled.matrix, normalized_mean_vectors(keys, points), rtol=0, atol=1e-7
    )
