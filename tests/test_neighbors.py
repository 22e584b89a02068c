"""Tests for exact nearest-neighbor search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfrank import schemas
from shelfrank.blocks import Block
from shelfrank.operators.packing import pack_vectors
from shelfrank.search import neighbors, shortlist, tiles
from shelfrank.search.filters import filtered_hits, recommend_filtered
from shelfrank.search.layout import CellLayout
from shelfrank.search.neighbors import nearest_neighbors, neighbors_within_radius
from shelfrank.search.pruning import ExactSearch
from shelfrank.search.refinement import select_diverse_products, refine_by_feedback
from shelfrank.search.rules import SearchSpec
from shelfrank.search.shortlist import find_hits
from tests.builders import (
    NAN,
    pairwise_squared_distances,
    brute_force_hits,
    make_clustered_points,
    query_vectors,
    table,
    vectors,
)
from tests.helpers import assert_rows, measure_rows_and_peak_mb, to_sorted_rows

SAMPLE_VECTORS = [
    (0, "a", [1, 0]),
    (1, "a", [0.5, 0.75]),
    (2, "b", [0, 1]),
    (3, None, [0, -1]),
    (4, "d", [-1, 0]),
    (5, "d", None),
    (6, "d", [1]),
    (7, "d", [NAN, 0]),
    (8, "d", [1, None]),
]


def make_vector_df(spark, points, key_fn=lambda i: "p"):
    return vectors(
        spark, [(i, key_fn(i), point) for i, point in enumerate(points.tolist())]
    )


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(neighbors, "_TASK_QUERIES", 7)
    monkeypatch.setattr(tiles, "_MAX_SLICE_ITEMS", 200)


def test_breaks_ties_by_lowest_id_and_skips_invalid_vectors(spark, either_plan):
    queries = query_vectors(spark, [[1, 0], None, [1], [NAN, 0]])
    hits = nearest_neighbors(
        queries, vectors(spark, SAMPLE_VECTORS), SearchSpec(dimension=2)
    )
    nearest = [
        (0, "a", 0.0),
        (1, "a", 0.8125),
        (2, "b", 2.0),
        (3, None, 2.0),
        (4, "d", 4.0),
    ]
    assert hits.columns == ["query_id", "rank", "review_id", "parent_asin", "distance"]
    assert_rows(hits, [(0, rank, *hit) for rank, hit in enumerate(nearest, start=1)])


def test_queries_are_not_normalized(spark):
    hits = nearest_neighbors(
        query_vectors(spark, [[3, 0]]),
        vectors(spark, SAMPLE_VECTORS),
        SearchSpec(k=1, dimension=2),
    )
    assert_rows(hits, [(0, 1, 0, "a", 4.0)])


def test_empty_queries_or_store_return_no_hits(spark, either_plan):
    spec = SearchSpec(dimension=2)
    assert (
        nearest_neighbors(
            query_vectors(spark, []), vectors(spark, SAMPLE_VECTORS), spec
        ).count()
        == 0
    )
    assert (
        nearest_neighbors(
            query_vectors(spark, [[1, 0]]), vectors(spark, []), spec
        ).count()
        == 0
    )


@pytest.mark.parametrize("plan", ["broadcast", "tiles", "packed"])
def test_search_is_exact_with_duplicate_vectors(spark, request, plan):
    if plan == "tiles":
        request.getfixturevalue("tiny_tiles")
    items = make_clustered_points(900)
    queries = make_clustered_points(30, seed=1)
    items[::3] = queries[0] = items[0]
    store = make_vector_df(spark, items).repartition(5)
    store = pack_vectors(store, 8) if plan == "packed" else store
    hits = nearest_neighbors(
        query_vectors(spark, queries.tolist()), store, SearchSpec(k=12, dimension=8)
    )
    assert_rows(hits.drop("parent_asin"), brute_force_hits(queries, items, 12))


@pytest.mark.parametrize("k", [3, 400])
def test_cell_pruning_matches_brute_force(spark, either_plan, k):
    rng = np.random.default_rng(7)
    items = np.vstack([make_clustered_points(1200), rng.normal(0, 2, (300, 8))]).astype(
        "f4"
    )
    queries = np.vstack(
        [make_clustered_points(60, seed=1), rng.normal(0, 2, (60, 8))]
    ).astype("f4")
    items[::3] = queries[0] = items[0]
    hits = ExactSearch(make_vector_df(spark, items), 8).pruned(
        query_vectors(spark, [*queries.tolist(), None]), k
    )
    assert_rows(hits.drop("parent_asin"), brute_force_hits(queries, items, k))


def test_large_query_batch_uses_bounded_memory():
    items = Block(
        pa.table({"review_id": np.arange(16_384)}), make_clustered_points(16_384)
    )
    queries = Block(
        pa.table({"query_id": np.arange(10_000)}), make_clustered_points(10_000, seed=1)
    )
    hit_count, peak_mb = measure_rows_and_peak_mb(
        find_hits(queries, [items], SearchSpec(k=100, dimension=8))
    )
    assert hit_count == 100 * len(queries) and peak_mb < 64


def test_flushing_hits_early_preserves_nearest_neighbors(monkeypatch):
    monkeypatch.setattr(shortlist, "_HITS_PER_SHORTLIST", 35)
    monkeypatch.setattr(shortlist, "_MAX_HELD_HITS", 50)
    points = make_clustered_points(900)
    query_points = make_clustered_points(30, seed=1)
    points[::3] = query_points[0] = points[0]
    items = Block(
        pa.table({"review_id": np.arange(900), "cell": np.arange(900) % 2}), points
    )
    blocks = [items.slice(start, start + 100) for start in range(800, -1, -100)]
    queries = Block(pa.table({"cells": [[0, 1]] * 30}), query_points)
    hits = pa.concat_tables(
        find_hits(queries, blocks, SearchSpec(k=5, dimension=8))
    ).to_pandas()
    top_hits = (
        hits.sort_values(["_query", "distance", "review_id"]).groupby("_query").head(5)
    )
    assert len(hits) > len(top_hits)
    assert top_hits.review_id.tolist() == [
        item for _, _, item, _ in brute_force_hits(query_points, points, 5)
    ]


def test_second_pruned_search_reuses_cell_layout(spark, monkeypatch):
    items = make_clustered_points(200)
    search = ExactSearch(make_vector_df(spark, items), 8)
    search.pruned(query_vectors(spark, items[:2].tolist()), 3)
    monkeypatch.delattr(CellLayout, "train")
    hits = search.pruned(query_vectors(spark, items[2:4].tolist()), 3)
    assert_rows(hits.drop("parent_asin"), brute_force_hits(items[2:4], items, 3))


FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False) | st.sampled_from(
    [0.0, 1.0, 4096.0, 4096.5]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    items=arrays("f4", st.tuples(st.integers(1, 40), st.just(3)), elements=FLOATS),
    queries=arrays("f4", st.tuples(st.integers(1, 4), st.just(3)), elements=FLOATS),
    k=st.integers(1, 6),
    block_rows=st.integers(1, 40),
)
def test_rounding_error_drops_no_hits_at_any_magnitude(items, queries, k, block_rows):
    store = Block(pa.table({"review_id": range(len(items))}), items).take(
        np.arange(len(items))[::-1]
    )
    blocks = [
        store.slice(start, start + block_rows)
        for start in range(0, len(items), block_rows)
    ]
    (hits,) = find_hits(
        Block(pa.table({"query_id": range(len(queries))}), queries),
        blocks,
        SearchSpec(k=k, dimension=3),
    )
    actual = list(zip(hits["_query"].to_pylist(), hits["review_id"].to_pylist()))
    assert actual == [
        (query, item) for query, _, item, _ in brute_force_hits(queries, items, k)
    ]


def test_ranking_resolves_differences_below_single_precision(spark):
    items = (1000 + np.random.default_rng(3).normal(0, 1e-3, (400, 8))).astype("f4")
    hits = nearest_neighbors(
        query_vectors(spark, items[:3].tolist()),
        make_vector_df(spark, items),
        SearchSpec(k=5, dimension=8),
    )
    assert_rows(hits.drop("parent_asin"), brute_force_hits(items[:3], items, 5))


def test_radius_search_is_inclusive_and_has_no_hit_limit(spark, either_plan):
    store = vectors(spark, SAMPLE_VECTORS + [(i, "e", [1, 0]) for i in range(10, 310)])
    hits = neighbors_within_radius(
        query_vectors(spark, [[1, 0], [9, 9]]), store, 2.0, dimension=2
    )
    assert_rows(
        hits.select("query_id", "review_id"),
        [(0, i) for i in (0, 1, 2, 3, *range(10, 310))],
    )


@pytest.mark.parametrize("in_tiles", [False, True])
def test_deduplicates_hits_by_product_with_hot_key(spark, request, in_tiles):
    if in_tiles:
        request.getfixturevalue("tiny_tiles")
    items = make_clustered_points(600)
    queries = make_clustered_points(10, seed=1)
    keys = ["hot" if i % 3 else f"p{i % 50}" for i in range(600)]
    spec = SearchSpec(k=6, one_per="parent_asin", dimension=8)
    hits = nearest_neighbors(
        query_vectors(spark, queries.tolist()),
        make_vector_df(spark, items, keys.__getitem__),
        spec,
    )

    expected = []
    for query, distances in enumerate(pairwise_squared_distances(queries, items)):
        nearest_by_key = {}
        for item in np.argsort(distances):
            nearest_by_key.setdefault(keys[item], int(item))
        expected += [
            (query, rank, item)
            for rank, item in enumerate(list(nearest_by_key.values())[:6], start=1)
        ]
    assert_rows(hits.select("query_id", "rank", "review_id"), expected)


def test_returns_top_k_remaining_items_after_exclusions(spark, either_plan):
    items = make_clustered_points(100)
    queries = make_clustered_points(5, seed=1)
    ranked = brute_force_hits(queries, items, 100)
    excluded = table(
        spark,
        "query_id long, review_id long",
        [(q, r) for q, rank, r, _ in ranked if rank <= 33 * q],
    )
    query_df = query_vectors(spark, queries.tolist())
    store = make_vector_df(spark, items)
    hits = nearest_neighbors(query_df, store, SearchSpec(k=3, dimension=8), excluded)
    expected = [
        (q, rank - 33 * q, r, distance)
        for q, rank, r, distance in ranked
        if 0 < rank - 33 * q <= 3
    ]
    assert_rows(hits.drop("parent_asin"), expected)


@pytest.mark.parametrize(
    "rules",
    [{"k": 0}, {"k": None}, {"k": None, "radius": 1.0, "one_per": "parent_asin"}],
)
def test_rejects_invalid_search_spec(rules):
    with pytest.raises(ValueError):
        SearchSpec(**rules)


def test_filters_apply_before_search_and_must_match_same_catalog_row(
    spark, either_plan
):
    offers = [
        ("a", "Hair", 30.0),
        ("a", "Face", 5.0),
        ("b", "Hair", NAN),
        ("d", "Hair", 9.0),
        ("d", None, 1.0),
    ]
    columns = (
        "parent_asin",
        "main_category",
        "price",
        "average_rating",
        "rating_number",
    )
    catalog = table(
        spark,
        schemas.PRODUCTS,
        [dict(zip(columns, (*offer, 4.0, 1))) for offer in offers],
    )
    filters = [
        (None, None),
        ("Hair", None),
        ("Hair", 10.0),
        (None, 2.0),
        ("Garden", None),
        ("Face", NAN),
    ]
    schema = (
        "query_id long, main_category string, max_price double, embedding array<float>"
    )
    queries = table(
        spark,
        schema,
        [(i, *filter_values, [1, 0]) for i, filter_values in enumerate(filters)],
    )
    store = vectors(spark, SAMPLE_VECTORS)

    hits = filtered_hits(queries, store, catalog, k=3, dimension=2)
    expected = {0: [0, 1, 2], 1: [0, 1, 2], 2: [4], 3: [4], 5: [0, 1]}
    assert_rows(
        hits.select("query_id", "review_id"),
        [(q, r) for q, review_ids in expected.items() for r in review_ids],
    )
    recommendations = recommend_filtered(queries, store, catalog, k=3, dimension=2)
    expected = {0: "aab", 1: "ab", 2: "d", 3: "d", 5: "a"}
    assert_rows(
        recommendations.select("query_id", "parent_asin"),
        [(q, key) for q, keys in expected.items() for key in keys],
    )


def test_feedback_refinement_matches_numpy_reference(spark, either_plan):
    items = make_clustered_points(200)
    queries = make_clustered_points(3, seed=1)
    expected_queries = queries.astype(float)
    for _ in range(3):
        nearest = np.argsort(
            pairwise_squared_distances(expected_queries, items), axis=1
        )[:, :16]
        expected_queries = queries / 2 + items.astype(float)[nearest].mean(axis=1) / 2

    store = make_vector_df(spark, items)
    refined = refine_by_feedback(
        query_vectors(spark, [*queries.tolist(), None]), store, dimension=8
    )
    hits = nearest_neighbors(refined, store, SearchSpec(k=20, dimension=8))
    assert_rows(hits.drop("parent_asin"), brute_force_hits(expected_queries, items, 20))


def test_diverse_selection_matches_numpy_reference(spark):
    items = make_clustered_points(300)
    queries = make_clustered_points(4, seed=1)
    items[1::7] = items[0]
    keys = [None if i % 11 == 0 else f"p{i % 9}" for i in range(300)]
    item_distances = pairwise_squared_distances(items, items)
    expected = []
    for query, distances in enumerate(pairwise_squared_distances(queries, items)):
        remaining = [
            item
            for item in np.argsort(distances, kind="stable")[:30].tolist()
            if keys[item]
        ]
        selected = [remaining[0]]
        while len(selected) < 5 and (
            remaining := [
                item for item in remaining if keys[item] != keys[selected[-1]]
            ]
        ):
            selected.append(
                max(
                    remaining,
                    key=lambda item: (
                        item_distances[item, selected].min() - distances[item],
                        -item,
                    ),
                )
            )
        expected += [
            (query, rank, keys[item], item, distances[item])
            for rank, item in enumerate(selected, start=1)
        ]

    store = make_vector_df(spark, items, keys.__getitem__)
    assert_rows(
        select_diverse_products(
            query_vectors(spark, queries.tolist()), store, k=30, dimension=8
        ),
        expected,
    )


def test_diverse_selection_stops_when_no_products_remain(spark):
    selected = select_diverse_products(
        query_vectors(spark, [[1, 0]]), vectors(spark, SAMPLE_VECTORS), dimension=2
    )
    assert [row[2] for row in to_sorted_rows(selected)] == ["a", "b", "d"]
