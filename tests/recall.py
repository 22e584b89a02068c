"""Helpers for measuring approximate search recall against brute-force ground truth."""

import numpy as np
import pandas as pd

from tests.builders import pairwise_squared_distances


def recall_at_k(results_df, ground_truth, k):
    """Validate (query, rank, item, distance) results and return recall@k for each query.

    ``ground_truth`` holds the distance from every query to every item, with infinity for excluded pairs.
    """
    results_pdf = (
        results_df.toDF("query", "rank", "item", "distance")
        .toPandas()
        .sort_values(["distance", "item"])
    )
    assert set(results_pdf["query"]) == set(
        ground_truth.index[np.isfinite(ground_truth).any(axis=1)]
    )
    recalls = []
    for query, hits in results_pdf.groupby("query"):
        top_k_distances = np.sort(ground_truth.loc[query][np.isfinite].to_numpy())[:k]
        assert (
            hits["rank"].tolist() == list(range(1, len(top_k_distances) + 1))
            and hits["item"].is_unique
        )
        assert np.allclose(
            hits["distance"], ground_truth.loc[query][hits["item"]], rtol=0, atol=1e-6
        )
        recalls.append((hits["distance"] <= top_k_distances[-1] + 1e-6).mean())
    return np.array(recalls)


def normalized_mean_vectors(group_keys, matrix):
    means = (
        pd.DataFrame(matrix, dtype=float).groupby(np.asarray(group_keys, object)).mean()
    )
    return means.div(np.maximum(np.linalg.norm(means, axis=1), 1e-300), axis=0)


def related_ground_truth(item_ids, product_ids, matrix):
    product_ids = np.asarray(product_ids, object)
    is_eligible = (
        (product_ids[:, None] != product_ids)
        & pd.notna(product_ids)
        & pd.notna(product_ids)[:, None]
    )
    return pd.DataFrame(
        np.where(is_eligible, pairwise_squared_distances(matrix, matrix), np.inf),
        item_ids,
        item_ids,
    )


def suggestion_ground_truth(reviews_pdf, review_ids, product_ids, matrix):
    positive_reviewer_ids = (
        reviews_pdf[reviews_pdf.rating.between(4, 5)]
        .set_index("review_id")
        .user_id.reindex(review_ids)
    )
    user_vectors = normalized_mean_vectors(positive_reviewer_ids, matrix)
    product_vectors = normalized_mean_vectors(product_ids, matrix)
    distances = pd.DataFrame(
        pairwise_squared_distances(user_vectors, product_vectors),
        user_vectors.index,
        product_vectors.index,
    )
    already_reviewed = (
        pd.crosstab(reviews_pdf.user_id, reviews_pdf.parent_asin).reindex_like(
            distances
        )
        > 0
    )
    return distances.mask(already_reviewed, np.inf)
