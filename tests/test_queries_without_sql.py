"""Tests for named queries with no SQL equivalent: check schemas and compare rows with NumPy or pandas references."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.encoders.tokens import START_TOKEN
from shelfrank.plans._sql import WORDS
from shelfrank.plans.registry import named_queries
from tests.awkward_tables import write_tables
from tests.builders import pairwise_squared_distances, unit, read_valid_vectors
from tests.helpers import assert_rows, to_sorted_rows, run_sql
from tests.onnx_model import write_model
from tests.recall import (
    related_ground_truth,
    recall_at_k,
    suggestion_ground_truth,
    normalized_mean_vectors,
)


@pytest.fixture(scope="module")
def stored(data_dir):
    columns, matrix = read_valid_vectors(f"{data_dir}/review_vectors.parquet")
    order = np.argsort(columns["review_id"])
    return columns["review_id"][order], columns["parent_asin"][order], matrix[order]


@pytest.fixture
def run(spark, data_dir):
    def run_and_check_schema(name, expected_schema, input_dir=data_dir):
        result = named_queries()[name](spark, str(input_dir))
        assert ", ".join(map(" ".join, result.dtypes)) == expected_schema
        return result

    return run_and_check_schema


def test_feedback_refines_each_query_for_three_iterations(run, data_dir, stored):
    (ids, keys, matrix), (query_columns, queries) = stored, read_valid_vectors(
        f"{data_dir}/query_vectors.parquet"
    )
    refined = queries
    for _ in range(3):
        refined = (
            queries / 2
            + matrix[
                pairwise_squared_distances(refined, matrix).argsort(kind="stable")[
                    :, :16
                ]
            ].mean(axis=1)
            / 2
        )
    expected = [
        (query, rank, ids[hit], keys[hit], distances[hit])
        for query, distances in zip(
            query_columns["query_id"], pairwise_squared_distances(refined, matrix)
        )
        for rank, hit in enumerate(distances.argsort(kind="stable")[:100], start=1)
    ]
    schema = "query_id bigint, rank int, review_id bigint, parent_asin string, distance double"
    assert_rows(run("refine_queries_by_feedback", schema), expected)


def test_diversification_selects_dissimilar_products_from_top_100_hits(
    run, data_dir, stored
):
    (ids, keys, matrix), (query_columns, queries) = stored, read_valid_vectors(
        f"{data_dir}/query_vectors.parquet"
    )
    expected = []
    for query, distances in zip(
        query_columns["query_id"], pairwise_squared_distances(queries, matrix)
    ):
        remaining = [hit for hit in distances.argsort(kind="stable")[:100] if keys[hit]]
        selected = remaining[:1]
        while len(selected) < 5 and (
            remaining := sorted(
                hit for hit in remaining if keys[hit] != keys[selected[-1]]
            )
        ):
            selected.append(
                remaining[
                    (
                        pairwise_squared_distances(
                            matrix[selected], matrix[remaining]
                        ).min(axis=0)
                        - distances[remaining]
                    ).argmax()
                ]
            )
        expected += [
            (query, rank, keys[hit], ids[hit], distances[hit])
            for rank, hit in enumerate(selected, start=1)
        ]
    schema = "query_id bigint, rank int, parent_asin string, review_id bigint, distance double"
    assert_rows(run("diversify_recommendations", schema), expected)


def test_approx_reviewer_counts_are_within_tolerance(run, data_dir):
    expected = (
        pd.read_parquet(f"{data_dir}/reviews.parquet")
        .groupby("parent_asin")
        .user_id.agg(["size", "nunique"])
    )
    actual = to_sorted_rows(
        run(
            "approx_reviewer_counts",
            "parent_asin string, review_count bigint, reviewers bigint",
        )
    )
    assert actual == [
        (key, size, pytest.approx(users, rel=0.05, abs=1))
        for key, size, users in expected.itertuples()
    ]


def test_similar_products_and_suggestions_meet_recall_threshold(run, data_dir, stored):
    products = normalized_mean_vectors(*stored[1:])
    similar = run(
        "similar_products",
        "parent_asin string, rank int, similar_asin string, distance double",
    )
    assert (
        recall_at_k(
            similar, related_ground_truth(products.index, products.index, products), 10
        ).mean()
        >= 0.9
    )
    suggested = run(
        "recommend_for_reviewers",
        "user_id string, rank int, parent_asin string, distance double",
    )
    ground_truth = suggestion_ground_truth(
        pd.read_parquet(f"{data_dir}/reviews.parquet"), *stored
    )
    assert recall_at_k(suggested, ground_truth, 5).mean() >= 0.9


def test_related_reviews_meet_recall_threshold_when_probing_few_cells(run, data_root):
    columns, matrix = read_valid_vectors(f"{data_root}/sf0.1/review_vectors.parquet")
    has_key = pd.notna(columns["parent_asin"])
    ids = columns["review_id"][has_key]
    keys = columns["parent_asin"][has_key]
    matrix = matrix[has_key]
    schema = "review_id bigint, rank int, related_review_id bigint, related_asin string, distance double"
    related = run("related_reviews", schema, data_root / "sf0.1").drop("related_asin")
    assert related.count() == 5 * len(ids)
    distances = np.where(
        keys[::80, None] != keys,
        pairwise_squared_distances(matrix[::80], matrix),
        np.inf,
    )
    sampled = related.where(related.review_id.isin(ids[::80].tolist()))
    assert (
        recall_at_k(sampled, pd.DataFrame(distances, ids[::80], ids), 5).mean() >= 0.9
    )


def test_trained_encoder_vocabulary_covers_all_review_words(run, data_dir):
    weights = dict(
        to_sorted_rows(
            run("train_review_encoder", "token string, embedding array<float>")
        )
    )
    words = (
        run_sql(f"SELECT DISTINCT unnest({WORDS}) FROM reviews", data_dir)
        .column(0)
        .to_pylist()
    )
    assert set(weights) == {START_TOKEN, *words}
    assert (
        np.linalg.norm(
            np.array(list(weights.values())).reshape(len(weights), 384), axis=1
        )
        > 0
    ).all()


def test_embeds_reviews_with_sentence_model_from_data_dir(run, tmp_path):
    (tmp_path / "sentence_model").mkdir()
    write_model(tmp_path / "sentence_model", width=384)
    write_tables(
        tmp_path,
        {
            "reviews": [
                {"review_id": 1, "parent_asin": "a", "text": "soap"},
                {"review_id": 50_000},
            ]
        },
    )
    schema = (
        "review_id bigint, parent_asin string, batch bigint, embedding array<float>"
    )
    expected = [(1, "a", 0, unit(0, 1, 1, *[0] * 381)), (50_000, None, 1, None)]
    assert_rows(run("embed_reviews_pretrained", schema, tmp_path), expected)
