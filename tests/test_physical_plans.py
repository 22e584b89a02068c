"""Tests for the scans and shuffles in physical plans, which determine how jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from shelfrank.plans import catalog, recommend, search, vectors
from shelfrank.session import get_shared_dir
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.vector_store import VectorStore
from tests.helpers import get_query_plan


def find_operators(df, name):
    """Return the formatted plan's detail section for each operator with the given name."""
    return re.findall(
        rf"^\(\d+\) {name}\b.*?\n\n",
        get_query_plan(df, "formatted"),
        re.DOTALL | re.MULTILINE,
    )


@pytest.fixture
def steps_of(spark, data_dir, monkeypatch):
    """Provide a function that runs a query and returns each DataFrame it checkpoints, followed by its result."""
    dataframe_cls, steps = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: steps.append(df.select("*")) or checkpoint(df),
    )

    def run_query(query):
        result = query(spark, data_dir)
        return [*steps, result]

    return run_query


def find_all_operators(steps, name):
    return [operator for step in steps for operator in find_operators(step, name)]


@pytest.mark.parametrize(
    "query",
    [
        search.nearest_reviews,
        search.nearest_distinct_products,
        recommend.recommend_by_vector,
        recommend.recommend_with_filters,
        recommend.recommend_from_positive_reviews,
        catalog.catalog_coverage,
        vectors.vector_store_audit,
    ],
)
def test_vector_store_is_scanned_once_and_embeddings_are_not_shuffled(steps_of, query):
    steps = steps_of(query)
    assert (
        sum(
            "review_vectors" in scan
            for scan in find_all_operators(steps, "Scan parquet")
        )
        == 1
    )
    shuffles = find_all_operators(steps, "Exchange")
    assert shuffles and not any(
        "embedding" in shuffle or "SinglePartition" in shuffle for shuffle in shuffles
    )
    assert not any(
        re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(step)
        )
        for step in steps
    )


def test_recommendation_shuffles_hits_once_and_prunes_catalog_columns(steps_of):
    steps = steps_of(recommend.recommend_by_vector)
    hits_shuffle, candidates_shuffle = find_all_operators(steps, "Exchange")
    assert "review_id" in hits_shuffle and "review_id" not in candidates_shuffle
    (scan,) = [
        scan for scan in find_all_operators(steps, "Scan parquet") if "products" in scan
    ]
    assert (
        "struct<average_rating:double,parent_asin:string,rating_number:bigint>" in scan
    )


@pytest.mark.parametrize(
    "query", [recommend.recommend_from_table, recommend.recommend_from_files]
)
def test_catalog_is_scanned_once_with_hit_key_filter_pushed_down(steps_of, query):
    (scan,) = [
        scan
        for scan in find_all_operators(steps_of(query), "Scan parquet")
        if "rating_number" in scan
    ]
    assert "PushedFilters: [In(parent_asin, [" in scan


def test_radius_search_and_flattening_do_not_shuffle(spark, data_dir):
    for query in (search.reviews_within_radius, catalog.flatten_products):
        assert not find_operators(query(spark, data_dir), "Exchange")


def test_review_batch_filter_is_pushed_down(spark, data_dir, tmp_path):
    batch_df = VectorStore(spark, str(tmp_path)).rows_for(
        Dataset(spark, data_dir)["reviews"], [10]
    )
    assert (
        "GreaterThanOrEqual(review_id,500000), LessThan(review_id,550000)"
        in get_query_plan(batch_df, "formatted")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
