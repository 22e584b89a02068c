"""Tests for clustering, the vector index, compression and similarity search against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, octet_length

from shelfrank.jobs import similarity
from shelfrank.plans import approximate, recommend
from shelfrank.search import layout
from shelfrank.search.clustering import (
    assign_cells,
    first_distinct_vectors,
    refine_centres,
)
from shelfrank.search.compression import CompressedStore
from shelfrank.search.index import VectorIndex
from tests.builders import (
    NAN,
    pairwise_squared_distances,
    brute_force_hits,
    make_clustered_points,
    query_vectors,
    reviews,
    read_valid_vectors,
    vectors,
)
from tests.helpers import assert_rows, list_data_files, to_sorted_rows
from tests.recall import (
    related_ground_truth,
    recall_at_k,
    suggestion_ground_truth,
    normalized_mean_vectors,
)


@pytest.fixture(scope="module")
def stored(data_dir):
    return read_valid_vectors(f"{data_dir}/review_vectors.parquet")


@pytest.fixture(scope="module")
def true_distances(data_dir, stored):
    queries, matrix = read_valid_vectors(f"{data_dir}/query_vectors.parquet")
    return pd.DataFrame(
        pairwise_squared_distances(matrix, stored[1]),
        queries["query_id"],
        stored[0]["review_id"],
    )


@pytest.fixture(scope="module")
def plain_centres(stored):
    columns, matrix = stored
    centroids = (
        pd.DataFrame(matrix[np.argsort(columns["review_id"])])
        .drop_duplicates()[:32]
        .to_numpy(copy=True)
    )
    for _ in range(10):
        cells = pairwise_squared_distances(centroids, matrix).argmin(axis=0)
        for cell in set(cells):
            centroids[cell] = matrix[cells == cell].mean(axis=0)
    return centroids


def test_clustering_matches_reference_kmeans(spark, data_dir, stored, plain_centres):
    centroid_distances = pairwise_squared_distances(plain_centres, stored[1])
    expected = zip(
        stored[0]["review_id"],
        centroid_distances.argmin(axis=0),
        centroid_distances.min(axis=0),
    )
    assert_rows(approximate.cluster_review_vectors(spark, data_dir), list(expected))


def test_probe_recall_matches_brute_force(
    spark, data_dir, stored, plain_centres, true_distances
):
    cells = pairwise_squared_distances(plain_centres, stored[1]).argmin(axis=0)
    probe_orders = pairwise_squared_distances(
        read_valid_vectors(f"{data_dir}/query_vectors.parquet")[1], plain_centres
    ).argsort(axis=1)
    expected = []
    for (query_id, distances), probe_order in zip(
        true_distances.iterrows(), probe_orders
    ):
        hits = np.lexsort([distances.index, distances])[:100]
        for num_probes in (1, 2, 4, 8):
            is_scanned = np.isin(cells, probe_order[:num_probes])
            expected.append(
                (query_id, num_probes, is_scanned.sum(), is_scanned[hits].sum(), 100)
            )
    assert_rows(approximate.cell_probe_recall(spark, data_dir), expected)


def test_clustering_initializes_from_distinct_vectors_and_breaks_ties_by_lowest_cell(
    spark,
):
    rows = [
        (5, "a", [1, 0]),
        (1, "a", [0, 0]),
        (2, "a", [-0.0, 0]),
        (0, "a", [NAN, 0]),
        (3, "a", [2, 0]),
    ]
    vectors_df = vectors(spark, rows).repartition(3)
    assert first_distinct_vectors(vectors_df, col("review_id"), 9, 2).tolist() == [
        [0, 0],
        [2, 0],
        [1, 0],
    ]
    centroids = refine_centres(
        vectors_df, np.array([[0.0, 0], [2, 0], [50, 0]]), iterations=1
    )
    assert centroids.tolist() == [[1 / 3, 0], [2, 0], [50, 0]]
    assert_rows(
        assign_cells(vectors_df, centroids).select("review_id", "cell"),
        [(1, 0), (2, 0), (3, 1), (5, 0)],
    )


def test_index_search_has_high_recall(spark, data_dir, true_distances):
    recalls = recall_at_k(
        approximate.approx_nearest_reviews(spark, data_dir).drop("parent_asin"),
        true_distances,
        100,
    )
    assert recalls.mean() >= 0.95 and recalls.min() >= 0.7
    report_pdf = approximate.index_recall(spark, data_dir).toPandas()
    assert report_pdf.shared_hits.sum() / report_pdf.hit_count.sum() == pytest.approx(
        recalls.mean(), abs=0.005
    )


def test_extended_index_includes_late_reviews_and_excludes_deleted_reviews(
    spark, data_dir, true_distances
):
    review_ids = pd.read_parquet(
        f"{data_dir}/reviews.parquet", columns=["review_id"]
    ).review_id
    ground_truth = true_distances.loc[:, true_distances.columns.isin(review_ids)]
    assert (
        recall_at_k(
            approximate.extend_search_index(spark, data_dir).drop("parent_asin"),
            ground_truth,
            100,
        ).mean()
        >= 0.95
    )


def test_index_add_and_remove_are_append_only(spark, tmp_path):
    points = [*make_clustered_points(400).tolist(), None]
    vectors_df = vectors(
        spark, [(review_id, "p", point) for review_id, point in enumerate(points)]
    )
    index = VectorIndex.build(
        vectors_df.where("review_id < 300"), str(tmp_path), dimension=8
    )
    initial_files = set(list_data_files(tmp_path))

    def assert_indexed_ids(expected_ids):
        assert_rows(
            VectorIndex(spark, str(tmp_path)).entries().select("review_id"),
            list(zip(expected_ids)),
        )

    for _ in range(2):
        index.add(vectors_df.where("review_id >= 250"))
        assert_indexed_ids(range(400))
    index.remove(spark.range(10).toDF("review_id"))
    assert_indexed_ids(range(10, 400))
    index.add(vectors_df.where("review_id = 0"))
    assert_indexed_ids([0, *range(10, 400)])
    assert initial_files <= set(list_data_files(tmp_path))


def test_falls_back_to_exact_search_when_probed_cells_are_too_small(
    spark, tmp_path, either_plan
):
    points = make_clustered_points(400)
    queries = make_clustered_points(5, seed=1)
    vectors_df = vectors(
        spark,
        [(review_id, "p", point) for review_id, point in enumerate(points.tolist())],
    )
    hits_df = VectorIndex.build(vectors_df, str(tmp_path), 8).search(
        query_vectors(spark, queries.tolist()), k=200, probes=1
    )
    assert_rows(hits_df.drop("parent_asin"), brute_force_hits(queries, points, 200))


def test_approximate_recommendations_are_close_to_exact(spark, data_dir):
    def get_max_scores(query_fn):
        return (
            query_fn(spark, data_dir)
            .toPandas()
            .groupby(["request_id", "parent_asin"])
            .bayes_average_rating.max()
        )

    exact_scores = get_max_scores(recommend.recommend_request_log)
    approx_scores = get_max_scores(approximate.approx_recommend)
    common_keys = exact_scores.index.intersection(approx_scores.index)
    assert len(common_keys) >= 0.9 * len(exact_scores)
    assert (
        np.isclose(
            exact_scores[common_keys],
            approx_scores[common_keys],
            rtol=0,
            atol=0.1,
            equal_nan=True,
        ).mean()
        >= 0.95
    )


def test_compressed_search_has_high_recall(spark, data_dir, true_distances):
    hits_pdf = approximate.search_compressed_vectors(spark, data_dir).toPandas()
    exact_distances = true_distances.stack()[
        list(zip(hits_pdf.query_id, hits_pdf.review_id))
    ].to_numpy()
    kth_distances = true_distances.apply(lambda row: np.sort(row)[99], axis=1)[
        hits_pdf.query_id
    ].to_numpy()
    assert (
        len(hits_pdf) == 100 * len(true_distances)
        and (exact_distances <= kth_distances).mean() >= 0.9
    )
    assert np.abs(exact_distances - hits_pdf.estimated_distance).mean() <= 0.03


def test_codes_have_configured_size_and_low_quantization_error(spark, tmp_path):
    points = make_clustered_points(200)
    rows = [
        (review_id, None, point) for review_id, point in enumerate(points.tolist())
    ] + [(999, "p", [1.0])]
    store = CompressedStore.build(
        vectors(spark, rows), str(tmp_path), code_bytes=16, dimension=8
    )
    assert_rows(store.codes().groupBy(octet_length("code")).count(), [(16, 200)])
    hits = to_sorted_rows(
        CompressedStore(spark, str(tmp_path)).search(
            query_vectors(spark, points.tolist()), k=1
        )
    )
    assert [
        (query_id, review_id)
        for query_id, _, review_id, _, distance in hits
        if distance < 0.01
    ] == [(n, n) for n in range(200)]


@pytest.mark.parametrize(
    ("exact", "least"), [(True, 1.0), (False, 0.95)], ids=["exact", "by cells"]
)
def test_similarity_jobs_meet_minimum_recall_on_sample_tables(
    spark, data_dir, stored, exact, least
):
    (review_ids, product_ids), matrix = (
        stored[0][name] for name in ("review_id", "parent_asin")
    ), stored[1]
    vectors_df, reviews_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("review_vectors", "reviews")
    )

    related_df = similarity.related_reviews(vectors_df, exact=exact).drop(
        "related_asin"
    )
    assert (
        recall_at_k(
            related_df, related_ground_truth(review_ids, product_ids, matrix), 5
        ).mean()
        >= least
    )
    product_vectors = normalized_mean_vectors(product_ids, matrix)
    similar_df = similarity.similar_products(vectors_df, exact=exact)
    assert (
        recall_at_k(
            similar_df,
            related_ground_truth(
                product_vectors.index, product_vectors.index, product_vectors
            ),
            10,
        ).mean()
        >= least
    )
    recommendations_df = similarity.recommend_for_users(
        reviews_df, vectors_df, exact=exact
    )
    ground_truth = suggestion_ground_truth(
        pd.read_parquet(f"{data_dir}/reviews.parquet"), review_ids, product_ids, matrix
    )
    assert recall_at_k(recommendations_df, ground_truth, 5).mean() >= least


def test_top_k_results_are_complete_with_skewed_products_vectors_and_users(
    spark, no_broadcast
):
    review_ids = np.arange(1500)
    matrix = make_clustered_points(1500)
    matrix[::3] = matrix[0]
    matrix[1::3] += 40
    product_ids = [
        "hot" if review_id % 3 == 1 or review_id < 30 else f"p{review_id % 700}"
        for review_id in review_ids
    ]
    user_ids = [
        "heavy" if review_id >= 1000 else f"u{review_id % 400}"
        for review_id in review_ids
    ]
    vectors_df = vectors(spark, zip(review_ids.tolist(), product_ids, matrix.tolist()))
    reviews_df = reviews(
        spark,
        "parent_asin user_id rating",
        [
            (product_id, user_id, 5.0)
            for product_id, user_id in zip(product_ids, user_ids)
        ],
    )

    related_df = similarity.related_reviews(vectors_df, dimension=8).drop(
        "related_asin"
    )
    assert (
        recall_at_k(
            related_df, related_ground_truth(review_ids, product_ids, matrix), 5
        ).mean()
        >= 0.9
    )
    recommendations_df = similarity.recommend_for_users(
        reviews_df, vectors_df, dimension=8
    )
    assert (
        recall_at_k(
            recommendations_df,
            suggestion_ground_truth(
                reviews_df.toPandas(), review_ids, product_ids, matrix
            ),
            5,
        ).mean()
        >= 0.9
    )


def test_candidate_pair_count_grows_subquadratically():
    def estimate_pairs(num_rows):
        num_cells = layout.choose_num_cells(num_rows)
        return num_rows * layout.choose_num_probes(num_cells, 5) * num_rows / num_cells

    assert all(
        estimate_pairs(100 * num_rows) < 100**1.3 * estimate_pairs(num_rows)
        for num_rows in (10**7, 10**9, 10**11)
    )


def test_index_cells_stay_small_when_centroids_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "CELL_ROWS", 25)
    monkeypatch.setattr(layout, "BROADCAST_CELLS", 100)
    points = make_clustered_points(25_000, dimension=4)
    queries = make_clustered_points(40, dimension=4, seed=1)
    vectors_df = vectors(
        spark,
        [(review_id, "p", point) for review_id, point in enumerate(points.tolist())],
    )
    VectorIndex.build(vectors_df, str(tmp_path), dimension=4)

    index = VectorIndex(spark, str(tmp_path))
    cell_sizes = [
        count for _, count in index.entries().groupBy("cell").count().collect()
    ]
    assert (
        index.layout.depth == 1
        and sum(cell_sizes) == len(points)
        and len(cell_sizes) > 800
        and max(cell_sizes) < 125
    )
    hits_df = index.search(query_vectors(spark, queries.tolist()), k=10).drop(
        "parent_asin"
    )
    assert (
        recall_at_k(
            hits_df, pd.DataFrame(pairwise_squared_distances(queries, points)), 10
        ).mean()
        >= 0.95
    )
