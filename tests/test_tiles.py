"""Tests for shuffle behavior in nearest-neighbor joins between two large tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from shelfrank.blocks import Block
from shelfrank.jobs.similarity import related_reviews
from shelfrank.search import layout, neighbors, tiles
from shelfrank.search.rules import SearchSpec
from tests.builders import (
    brute_force_hits,
    make_clustered_points,
    query_vectors,
    vectors,
)
from tests.helpers import assert_rows, to_sorted_rows


def make_vector_df(spark, points):
    return vectors(
        spark, [(i, f"p{i % 50}", point) for i, point in enumerate(points.tolist())]
    )


def test_items_are_not_reshuffled_per_query_block(spark, monkeypatch, no_broadcast):
    dataframe_cls = type(spark.range(0))
    shuffle_sizes = []
    original_repartition = dataframe_cls.repartitionById

    def measure_and_repartition(df, *args):
        shuffle_sizes.append(df.agg(F.sum(length(to_json(struct("*"))))).first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", measure_and_repartition)
    item_points = make_clustered_points(600)
    query_points = make_clustered_points(200, seed=1)
    queries_df = query_vectors(spark, query_points.tolist())
    items_df = make_vector_df(spark, item_points)
    for block_size in (200, 10):
        monkeypatch.setattr(neighbors, "_TASK_QUERIES", block_size)
        hits_df = neighbors.nearest_neighbors(
            queries_df, items_df, SearchSpec(k=3, dimension=8)
        )
        assert_rows(
            hits_df.drop("parent_asin"), brute_force_hits(query_points, item_points, 3)
        )
    one_block_shuffle_size, twenty_block_shuffle_size = shuffle_sizes
    assert twenty_block_shuffle_size < 2 * one_block_shuffle_size


def test_zone_size_does_not_affect_related_reviews(spark, monkeypatch, no_broadcast):
    vectors_df = make_vector_df(spark, make_clustered_points(1600))
    single_zone_result = to_sorted_rows(related_reviews(vectors_df, dimension=8))
    monkeypatch.setattr(layout, "_ZONE_ROWS", 50)
    assert layout.choose_join_zone_rows(1600) == 200
    assert (
        to_sorted_rows(related_reviews(vectors_df, dimension=8)) == single_zone_result
    )


@pytest.mark.parametrize("precision", ["f4", "f8"])
@pytest.mark.parametrize("count", [1, 50])
def test_block_serialization_round_trip_is_bit_exact(precision, count):
    matrix = np.random.default_rng(0).normal(size=(count, 3)).astype(precision)
    matrix[0] = -0.0, np.finfo(precision).max, np.finfo(precision).smallest_subnormal
    rows = pa.table(
        {"key": pa.nulls(count, pa.string()), "cells": [[i, 7] for i in range(count)]}
    )
    deserialized = tiles._deserialize_block(
        tiles._serialize_block(Block(rows, matrix)), 3
    )
    assert (
        deserialized.rows.equals(rows)
        and deserialized.matrix.tobytes() == matrix.tobytes()
    )
