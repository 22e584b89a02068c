"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfrank.operators import candidates
from shelfrank.plans.registry import named_queries
from shelfrank.search import pruning
from shelfrank.session import session_settings
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.helpers import NO_BROADCAST, assert_same_table, run_sql

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), f"{name.upper()}_SQL", None)
        if find_spec(module)
        else None
    )


WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_selected_queries(request, spark, input_dir):
    """Run each query whose test uses the requesting fixture and return (actual, expected) futures by name.

    Queries run concurrently because they spend most of their time waiting on tables this small.
    """

    def run_query(name):
        return QUERIES[name](spark, input_dir).toArrow(), run_sql(
            get_reference_sql(name), input_dir
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, data_root):
    return run_selected_queries(request, spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        return run_selected_queries(request, spark, input_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(sample_outcomes, name):
    assert_same_table(*sample_outcomes[name].result())


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast(awkward_outcomes, name):
    result, expected = awkward_outcomes[name].result()
    assert expected.num_rows > 0
    assert_same_table(result, expected)


def test_request_log_with_pruning_matches_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pruning, "MIN_QUERIES", 1)
    monkeypatch.setattr(pruning, "MIN_VECTORS", 1)
    monkeypatch.setattr(candidates, "FEW_ROWS_PER_KEY", 1)
    monkeypatch.setattr(candidates, "FEW_PAIRS", 0)
    name = "recommend_request_log"
    input_dir = write_tables(tmp_path, make_edge_case_tables(seed=1))
    assert_same_table(
        QUERIES[name](spark, input_dir), run_sql(get_reference_sql(name), input_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "ranking_priors",
        "recommend_with_filters",
        "recommend_distance_weighted",
        "neighbor_count_sweep",
    ],
)
def test_hot_key_plans_match_sql(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(candidates, "FEW_ROWS_PER_KEY", 1)
    monkeypatch.setattr(candidates, "FEW_PAIRS", 0)
    input_dir = write_tables(tmp_path, make_edge_case_tables(seed=2))
    assert_same_table(
        QUERIES[name](spark, input_dir), run_sql(get_reference_sql(name), input_dir)
    )
