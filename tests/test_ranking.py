"""Tests for Bayesian ranking of whole tables and per-query candidates."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators import candidates, figures, review_ratings
from shelfrank.operators.candidates import (
    Candidates,
    compare_rankings,
    recommend,
    recommend_catalog_rows,
)
from shelfrank.operators.ranking import SCORE, top_products_per_group, rank_table
from tests import builders
from tests.builders import NAN, products, table
from tests.helpers import assert_rows, get_query_plan, to_sorted_rows

SAMPLE_PRODUCTS = [("a", 5.0, 1), ("b", 4.5, 200), ("c", 4.0, 50), ("d", 3.0, 10)]
EXPECTED_RANKING = [
    (1, "b", 1012.5 / 230),
    (2, "c", 3.90625),
    (3, "a", 117.5 / 31),
    (4, "d", 3.5625),
]


def make_hits_df(spark, *keys_per_query):
    schema = (
        "query_id long, rank int, review_id long, parent_asin string, distance double"
    )
    rows = [
        (q, r + 1, r, key, r / 10)
        for q, keys in enumerate(keys_per_query)
        for r, key in enumerate(keys)
    ]
    return table(spark, schema, rows)


def rank_with_pandas(rows):
    pdf = pd.DataFrame(rows, columns=["key", "rating", "votes"]).astype(
        {"rating": float, "votes": float}
    )
    prior = pdf.rating.quantile(0.25)
    weight = pdf.votes.median()
    pdf["score"] = prior + (pdf.rating - prior) * pdf.votes / (pdf.votes + weight)
    ordered = pdf.assign(compared=-pdf.score.round(9)).sort_values(["compared", "key"])
    scores = [None if np.isnan(score) else score for score in ordered.score]
    return list(zip(range(1, len(rows) + 1), ordered.key, scores))


@pytest.fixture
def messy_catalog():
    """Return skewed catalog rows: a third share one hot key, and many of those are exact duplicates."""
    rng = np.random.default_rng(2)
    ratings = [1.0, 3.3, 4.1, 4.8, NAN, None]
    votes = [0, 1, 7, 250, None]
    keys = ["hot" if i % 3 == 0 else f"p{i % 40}" for i in range(150)]
    return [(key, ratings[rng.integers(6)], votes[rng.integers(5)]) for key in keys]


@pytest.fixture(params=[False, True], ids=["gathered", "crowded"])
def either_ranking(request, monkeypatch):
    """Run a test twice: with the default thresholds, and with every repeated key treated as a hot key."""
    if request.param:
        monkeypatch.setattr(candidates, "FEW_PAIRS", 0)
        monkeypatch.setattr(candidates, "FEW_ROWS_PER_KEY", 1)


def test_single_five_star_rating_does_not_rank_first(spark):
    ranked = rank_table(products(spark, SAMPLE_PRODUCTS))
    assert_rows(ranked.select("rank", "parent_asin", SCORE), EXPECTED_RANKING)
    assert_rows(
        ranked.select("prior_rating", "prior_weight").distinct(), [(3.75, 30.0)]
    )


def test_column_names_are_lowercased(spark):
    catalog = table(
        spark,
        "PARENT_ASIN string, AVERAGE_RATING double, Rating_Number long",
        SAMPLE_PRODUCTS,
    )
    for ranked in (
        rank_table(catalog),
        recommend_catalog_rows(make_hits_df(spark, "abcd"), catalog),
    ):
        assert all(name.islower() for name in ranked.columns)
        assert_rows(ranked.select("rank", "parent_asin", SCORE), EXPECTED_RANKING)


def test_missing_rating_ranks_last_but_counts_toward_prior_weight(spark):
    ranked = rank_table(
        products(spark, [(None, None, 100), ("a", NAN, 100), ("b", 4.0, 2)])
    )
    result = ranked.select("rank", "parent_asin", SCORE, "prior_weight")
    assert_rows(
        result, [(1, "b", 4.0, 100.0), (2, "a", None, 100.0), (3, None, None, 100.0)]
    )


def test_scores_are_null_when_all_rating_counts_are_zero(spark):
    assert_rows(
        rank_table(products(spark, [("a", 4.0, 0), ("b", 5.0, 0)])).select(SCORE),
        [(None,), (None,)],
    )


def test_table_ranking_matches_pandas(spark, messy_catalog):
    ranked = rank_table(products(spark, messy_catalog).repartition(3))
    assert_rows(
        ranked.select("rank", "parent_asin", SCORE), rank_with_pandas(messy_catalog)
    )


def test_candidate_ranking_matches_pandas(
    spark, messy_catalog, either_plan, either_ranking
):
    titled_rows = [(*row, f"title {i}") for i, row in enumerate(messy_catalog)]
    catalog = products(spark, titled_rows)
    keys = ["hot", "p1", "hot", None, "unlisted", "p2", "p4"]
    hits = make_hits_df(spark, keys)
    expected = rank_with_pandas([row for row in messy_catalog if row[0] in keys])

    all_ranked = recommend_catalog_rows(hits, catalog, n=None)
    top_five = recommend_catalog_rows(hits, catalog)
    assert_rows(all_ranked.select("rank", "parent_asin", SCORE), expected)
    assert_rows(
        all_ranked.select("title"), [row[3:] for row in titled_rows if row[0] in keys]
    )
    assert_rows(top_five.select("rank", "parent_asin", SCORE), expected[:5])
    assert len(set(to_sorted_rows(top_five.select("title")))) == 5
    assert_rows(recommend(hits, catalog).drop("query_id"), expected[:5])


@pytest.mark.parametrize("fewest_votes", [0, -1, -200])
def test_catalog_pruning_preserves_recommendations(spark, monkeypatch, fewest_votes):
    rng = np.random.default_rng(6)

    def make_rows(key, count):
        ratings = rng.choice([*np.arange(10, 51) / 10, NAN, None], count)
        return [
            (key, *stats)
            for stats in zip(
                ratings, rng.choice([*range(fewest_votes, 90), None], count)
            )
        ]

    rows_per_key = {"hot": 6000, "warm": 70, **{f"p{i}": 1 + i % 4 for i in range(30)}}
    catalog = products(
        spark,
        [row for key, count in rows_per_key.items() for row in make_rows(key, count)],
    )
    weighted_keys = ["hot"] * 10 + ["warm"] * 10 + list(rows_per_key)
    hits = make_hits_df(
        spark,
        *(rng.choice(weighted_keys, rng.integers(1, 9)).tolist() for _ in range(200)),
    )

    expected = to_sorted_rows(recommend(hits, catalog))
    monkeypatch.setattr(candidates, "FEW_PAIRS", 0)
    pruned = Candidates.of(hits, catalog)
    assert_rows(pruned.ranked().select(*candidates.RECOMMENDATION_COLUMNS), expected)
    hot_row_count = (
        pruned.rows.where("parent_asin = 'hot'")
        .groupBy("query_id")
        .count()
        .first()["count"]
    )
    assert (hot_row_count < 300) == (fewest_votes > -200)


def test_hot_keys_are_ranked_without_shuffling_all_rows_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(candidates, "FEW_PAIRS", 0)
    monkeypatch.setattr(figures, "ROWS_PER_SALT", 1000)
    rng = np.random.default_rng(8)
    keys = [("hot", "hotter", f"p{i}")[i % 3] for i in range(30_000)]
    rows = list(
        zip(
            keys,
            rng.uniform(1, 5, len(keys)).tolist(),
            rng.permutation(len(keys)).tolist(),
        )
    )
    keys_per_query = [["hot", "p2", "p5"], ["hot", "hotter"]]
    candidate_set = Candidates.of(
        make_hits_df(spark, *keys_per_query), products(spark, rows)
    )
    ranked = candidate_set.ranked().select(*candidates.RECOMMENDATION_COLUMNS)

    plan = get_query_plan(ranked)
    assert candidate_set.is_crowded and "percentile" not in plan
    assert plan.index("Exchange hashpartitioning(query_id") < plan.index(
        "row_number(), 5, Partial"
    )
    for query, query_keys in enumerate(keys_per_query):
        expected = rank_with_pandas([row for row in rows if row[0] in query_keys])[:5]
        assert_rows(ranked.where(ranked.query_id == query).drop("query_id"), expected)


def test_priors_are_computed_from_per_query_candidates(spark):
    result = recommend(
        make_hits_df(spark, "abcd", "aaa", [None, "unlisted"]),
        products(spark, SAMPLE_PRODUCTS),
        n=1,
    )
    assert_rows(result, [(0, *EXPECTED_RANKING[0]), (1, 1, "a", 5.0)])


def test_prior_quantile_is_configurable(spark):
    result = recommend(
        make_hits_df(spark, "abcd"), products(spark, SAMPLE_PRODUCTS), n=1, quantile=1.0
    )
    assert_rows(result, [(0, 1, "a", 5.0)])


def test_no_candidates_returns_empty_result_with_all_columns(spark):
    catalog = products(spark, SAMPLE_PRODUCTS)
    result = recommend_catalog_rows(make_hits_df(spark, ["unlisted"]), catalog, n=None)
    assert (
        result.columns == ["query_id", "rank", SCORE, *catalog.columns]
        and result.count() == 0
    )


def test_priors_are_computed_per_group(spark, either_plan):
    rows = [("all", *row) for row in SAMPLE_PRODUCTS] + [
        ("one", *SAMPLE_PRODUCTS[0]),
        ("unrated", "e", None, None),
    ]
    df = table(
        spark,
        "label string, parent_asin string, average_rating double, rating_number long",
        rows,
    )
    result = top_products_per_group(df, "label", n=2).select(
        "label", "rank", "parent_asin", SCORE
    )
    assert_rows(
        result,
        [("all", *row) for row in EXPECTED_RANKING[:2]]
        + [("one", 1, "a", 5.0), ("unrated", 1, "e", None)],
    )


def test_compare_rankings_uses_best_rank_per_key(spark):
    result = compare_rankings(
        make_hits_df(spark, "abbc"), make_hits_df(spark, "adb")
    ).drop("query_id")
    expected = [
        ("a", 1, 1, "same"),
        ("b", 2, 3, "moved"),
        ("c", 4, None, "left"),
        ("d", None, 2, "entered"),
    ]
    assert_rows(result, expected)


def test_deduplicates_ratings_per_user_and_keeps_all_anonymous_ratings(spark):
    early = datetime(2020, 1, 1, tzinfo=UTC)
    late = datetime(2021, 1, 1, tzinfo=UTC)
    rows = [
        ("p", "u", 1.0, late),
        ("p", "u", 2.0, late),
        ("p", "u", 3.0, early),
        ("p", "u", 4.0, None),
        ("p", "u", 0.0, late),
        ("p", None, 5.0, early),
        ("p", None, 5.0, early),
        (None, "u", 5.0, early),
    ]
    ratings = review_ratings.deduplicate_user_ratings(
        builders.reviews(spark, "parent_asin user_id rating posted_at", rows)
    )
    assert_rows(ratings, [("p", 2.0), ("p", 5.0), ("p", 5.0)])


def test_repeat_users_do_not_inflate_distinct_count_estimate(spark):
    rows = [("p", f"u{n % 3000}") for n in range(9000)] + [
        ("q", None),
        ("r", ""),
        ("r", ""),
        (None, "u"),
    ]
    sketches = review_ratings.user_sketches(
        builders.reviews(spark, "parent_asin user_id", rows), batch_rows=1000
    )
    repeat_users_row, null_user_row, empty_user_row = to_sorted_rows(
        review_ratings.merge_user_sketches(sketches)
    )
    assert repeat_users_row == ("p", 9000, pytest.approx(3000, rel=0.03))
    assert (null_user_row, empty_user_row) == (("q", 1, 0), ("r", 2, 1))
