"""Tests for model training and prediction error on held-out data."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from shelfrank import schemas
from shelfrank.jobs import learning as jobs
from shelfrank.models.linear import LinearMap, fit_principal_directions
from shelfrank.models.offsets import OffsetModel
from shelfrank.models.vector_models import RIDGE_PENALTY, CategoryModel
from shelfrank.plans import learning, rankings
from tests.builders import (
    make_clustered_points,
    reviews,
    table,
    read_valid_vectors,
    vectors,
)
from tests.helpers import assert_rows, to_sorted_rows

EARLY = datetime(2022, 12, 31, 23, 59, tzinfo=UTC)
LATE = datetime(2023, 1, 1, tzinfo=UTC)


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def test_vector_rating_model_beats_mean_baseline(spark, data_dir):
    scored = learning.predict_rating_from_vector(spark, data_dir).toPandas()
    train, test = (scored[scored.role == split] for split in ("train", "test"))
    assert scored.predicted_rating.between(1, 5).all() and scored.review_id.is_unique
    assert rmse(test.predicted_rating, test.rating) <= 0.75 * rmse(
        train.rating.mean(), test.rating
    )


def test_rating_model_trains_only_on_valid_ratings_before_cutoff(spark, tmp_path):
    rows = [
        (2.0, EARLY),
        (5.0, LATE),
        (0.0, EARLY),
        (5.0, None),
        (5.0, EARLY),
        (5.0, EARLY),
    ]
    vectors_df = vectors(
        spark,
        [(review_id, "p", [review_id, 1]) for review_id in (0, 1, 2, 3, 9)]
        + [(4, "p", [1])],
    )
    scored = jobs.predict_stars(
        reviews(spark, "rating posted_at", rows), vectors_df, str(tmp_path), dimension=2
    )
    assert_rows(
        scored,
        [
            (0, "train", 2.0, 2.0),
            (1, "test", 5.0, 2.0),
            (2, "other", 0.0, 2.0),
            (3, "other", 5.0, 2.0),
        ],
    )


def test_category_model_meets_accuracy_threshold_on_held_out_products(spark, data_dir):
    scored = (
        learning.predict_main_category(spark, data_dir)
        .toPandas()
        .sort_values("parent_asin")
    )
    labelled = scored[scored.main_category.notna()]
    assert labelled.role.tolist() == [
        "test" if i % 5 == 4 else "train" for i in range(len(labelled))
    ]
    test = labelled[labelled.role == "test"]
    assert (test.predicted_category == test.main_category).mean() >= 0.75


@pytest.mark.parametrize(("label", "role"), [("Hair", "train"), (None, "unlabelled")])
def test_predicts_only_categories_seen_in_training(spark, tmp_path, label, role):
    rows = [
        ("a", label),
        ("a", None),
        ("b", None),
        ("no vectors", "Face"),
        (None, "Face"),
    ]
    catalog = table(
        spark,
        schemas.PRODUCTS,
        [{"parent_asin": asin, "main_category": name} for asin, name in rows],
    )
    vectors_df = vectors(
        spark,
        [
            (0, "a", [1, 0]),
            (1, "b", [0, 1]),
            (2, "unlisted", [0, 1]),
            (3, None, [0, 1]),
        ],
    )
    scored = jobs.predict_categories(catalog, vectors_df, str(tmp_path), dimension=2)
    assert_rows(scored, [("a", role, label, label), ("b", "unlabelled", None, label)])


def test_personalized_ratings_beat_mean_baseline(spark, data_dir):
    ratings_df = pd.read_parquet(f"{data_dir}/reviews.parquet").dropna(
        subset=["user_id", "parent_asin", "posted_at"]
    )
    ratings_df = ratings_df[ratings_df.rating.between(1, 5)]
    scored = learning.predict_user_ratings(spark, data_dir).toPandas()
    assert sorted(scored.review_id) == sorted(
        ratings_df.review_id[ratings_df.posted_at >= LATE]
    )
    baseline = ratings_df.rating[ratings_df.posted_at < LATE].mean()
    assert rmse(scored.predicted_rating, scored.rating) <= 0.98 * rmse(
        baseline, scored.rating
    )


def test_held_out_ratings_do_not_leak_into_personalized_predictions(spark, tmp_path):
    def predict_ratings(train_rows, test_rating):
        test_rows = [
            (user, asin, test_rating, LATE)
            for user, asin in (("u", "a"), ("u", "b"), ("new", "new"))
        ]
        reviews_df = reviews(
            spark, "user_id parent_asin rating posted_at", test_rows + train_rows
        )
        model_dir = str(tmp_path / f"{len(train_rows)}-{test_rating}")
        return [
            row[-1]
            for row in to_sorted_rows(
                jobs.predict_personal_ratings(reviews_df, model_dir)
            )
        ]

    train_rows = [("u", "a", 5.0, EARLY), ("v", "b", 1.0, EARLY)]
    liked_score, disliked_score, cold_start_score = predict_ratings(train_rows, 1.0)
    assert liked_score > disliked_score and cold_start_score == 3.0
    assert predict_ratings(train_rows, 5.0) == [
        liked_score,
        disliked_score,
        cold_start_score,
    ]
    assert predict_ratings([], 5.0) == [None] * 3


def test_pca_retains_variance_of_top_64_components(spark, data_dir):
    columns, matrix = read_valid_vectors(f"{data_dir}/review_vectors.parquet")
    centred = matrix - matrix.mean(axis=0)
    actual = (
        learning.reduce_vector_dimensions(spark, data_dir)
        .toPandas()
        .set_index("review_id")
    )
    assert len(actual) == len(matrix)
    actual = actual.loc[columns["review_id"]]
    reduced = np.stack(actual.reduced).astype(float)
    assert np.allclose(actual.centered_square, (centred**2).sum(axis=1))
    assert np.abs(reduced.mean(axis=0)).max() < 1e-6
    assert (reduced**2).sum() == pytest.approx(
        (np.linalg.svdvals(centred)[:64] ** 2).sum()
    )
    assert len(np.unique(reduced, axis=0)) == len(np.unique(matrix, axis=0))


def test_saved_projection_is_orthonormal_and_round_trips(spark, tmp_path, either_plan):
    vectors_df = vectors(
        spark,
        [(i, "p", point) for i, point in enumerate(make_clustered_points(50).tolist())],
    )
    fitted = fit_principal_directions(vectors_df, 3, dimension=8)
    fitted.save(spark, str(tmp_path))
    loaded = LinearMap.load(spark, str(tmp_path))
    assert np.allclose(loaded.weights.T @ loaded.weights, np.eye(3))
    assert np.allclose(
        loaded.centre, make_clustered_points(50).mean(axis=0, dtype=float)
    )
    assert np.array_equal(loaded.apply(np.eye(8)), fitted.apply(np.eye(8)))


def test_approximate_priors_have_rank_error_within_one_percent(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    catalog = pd.read_parquet(dataset_dir / "products.parquet").fillna(
        {"main_category": "none"}
    )
    priors = to_sorted_rows(rankings.approx_category_priors(spark, str(dataset_dir)))
    assert len(priors) == catalog.main_category.nunique()
    for category, n_ratings, n_counts, prior_rating, prior_weight in priors:
        df = catalog[catalog.main_category == (category or "none")]
        cases = [
            (df.average_rating, n_ratings, prior_rating, 0.25),
            (df.rating_number, n_counts, prior_weight, 0.5),
        ]
        for values, count, estimate, p in cases:
            assert count == values.count()
            assert (
                values.quantile(p - 0.01, "lower")
                <= estimate
                <= values.quantile(p + 0.01, "higher")
            )


def test_category_model_matches_ridge_regression_with_hundreds_of_classes(
    spark, either_plan
):
    rng = np.random.default_rng(3)
    labels = np.concatenate([np.arange(380).repeat(3), rng.integers(380, size=300)])
    points = (np.eye(384)[labels] + rng.normal(0, 0.01, (len(labels), 384))).astype(
        "f4"
    )
    df = table(
        spark,
        "main_category string, embedding array<float>",
        zip(map(str, labels), points.tolist()),
    )
    queries = np.vstack([np.eye(384)[:380], rng.normal(0, 0.05, (200, 384))]).astype(
        "f4"
    )
    actual = CategoryModel.fit(df).predict(
        table(spark, schemas.QUERY_VECTORS, enumerate(queries.tolist())), "query_id"
    )

    mean = points.mean(axis=0, dtype=float)
    targets = np.eye(380)[labels]
    centred = points - mean
    weights = np.linalg.solve(
        centred.T @ centred + RIDGE_PENALTY * np.eye(384), centred.T @ targets
    )
    expected = ((queries - mean) @ weights + targets.mean(axis=0)).argmax(axis=1)
    assert expected[:380].tolist() == list(range(380))
    assert_rows(actual, list(enumerate(map(str, expected))))


def test_offset_model_converges_to_closed_form_solution(spark):
    rows = [(f"u{i // 6}", f"p{(i + 3) // 6}", 1.0 + i // 3 % 5) for i in range(30)]
    ratings_df = reviews(spark, "user_id parent_asin rating", rows)
    keys = sorted({key for row in rows for key in row[:2]})
    design = np.array([[key in row for key in keys] for row in rows], float)
    ratings = [row[2] for row in rows]
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(keys)),
        design.T @ (ratings - np.mean(ratings)),
    )
    model = OffsetModel.fit(ratings_df, iterations=None, tolerance=1e-6)
    assert np.allclose(
        [row[-1] for row in to_sorted_rows(model.products)], expected[:6], atol=2e-3
    )
