"""Tests for streaming jobs with late, duplicate and out-of-order data, and recovery from a mid-run crash."""

from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank import schemas
from shelfrank.jobs.recommend import Recommender
from shelfrank.sources import partitioned
from shelfrank.sources.vector_store import VectorStore
from shelfrank.streaming.intake import (
    CatalogIngestJob,
    ReviewIngestJob,
    VectorIngestJob,
)
from shelfrank.streaming.leaderboards import (
    MonthlyLeaderboardJob,
    PopularSearchesJob,
    ProductScoresJob,
)
from shelfrank.streaming.runner import read_parquet_stream, run_stream
from shelfrank.streaming.searches import SearchRequestJob, SavedSearchJob
from tests.builders import (
    lines,
    products,
    query_vectors,
    reviews,
    table,
    make_toy_encoder,
    unit,
    vectors,
)
from tests.helpers import assert_rows, list_data_files

JANUARY = datetime(2020, 1, 31, 23, 59, tzinfo=UTC)
JUNE = datetime(2023, 6, 1, tzinfo=UTC)
RATING_COLUMNS = "parent_asin rating posted_at"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job on new input. With ``crash``, the query fails after writing its output and is restarted."""

    def run(job, df, crash=False):
        def process_available():
            stream = read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)
            run_stream(job.writer(stream), str(tmp_path / "checkpoint"))

        def process_and_crash(batch_df, batch_id, process=job.process):
            process(batch_df, batch_id)
            raise InterruptedError

        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(job, "process", process_and_crash)
                process_available()
        process_available()
        return job.result()

    return run


def test_review_lines_are_stored_once(spark, target, deliver):
    job = ReviewIngestJob(spark, target)
    lines_df = lines(spark, [{"title": "x"}, "[]", {"title": "x"}, {"title": 1}])
    deliver(job, lines_df.filter("line_id >= 20"))
    stored_df = deliver(job, lines_df.filter("line_id < 20"), crash=True)
    assert_rows(stored_df.select("line_id", "title"), [(0, "x"), (20, "x")])
    assert_rows(
        job.rejected.read().select("line_id", "reason"),
        [(10, "not_object"), (30, "wrong_type")],
    )


def test_reviews_are_encoded_once(spark, target, deliver):
    job = VectorIngestJob(
        make_toy_encoder(spark), VectorStore(spark, target, batch_rows=10)
    )
    deliver(job, reviews(spark, "review_id text", [(12, "soap")]))
    stored_df = deliver(
        job, reviews(spark, "review_id text", [(11, "comb"), (3, None)]), crash=True
    )
    assert_rows(
        stored_df.drop("parent_asin"),
        [(3, 0, None), (11, 1, unit(1, 0, 2)), (12, 1, unit(1, 2, 0))],
    )


def test_older_catalog_line_never_overwrites_newer_one(spark, target, deliver):
    initial_df = products(
        spark,
        [("a", 1.0, 1, "first"), ("a", 1.0, 1, "first"), (None, 1.0, 1, "keyless")],
    )
    records = [
        {"parent_asin": key, "title": title}
        for key, title in (("a", "old"), ("b", "old"), ("a", "new"))
    ]
    job = CatalogIngestJob(spark, target, initial_df)
    lines_df = lines(spark, [*records, {"parent_asin": "b"}, {}])
    deliver(job, lines_df.filter("line_id IN (10, 20)"))
    stored_df = deliver(
        CatalogIngestJob(spark, target, initial_df),
        lines_df.filter("line_id NOT IN (10, 20)"),
        crash=True,
    )
    expected = [(20, "a", "new"), (30, "b", None), (None, None, "keyless")]
    assert_rows(stored_df.select("line_id", "parent_asin", "title"), expected)
    assert_rows(job.rejected.read().select("line_id", "reason"), [(40, "no_key")])


def test_product_scores_count_every_review_once(spark, target, deliver):
    job = ProductScoresJob(spark, target)
    assert job.result().count() == 0
    assert_rows(
        deliver(job, reviews(spark, RATING_COLUMNS, [("a", 5.0, JUNE)])),
        [("a", 1, 5.0, 5.0)],
    )
    late_df = reviews(
        spark,
        RATING_COLUMNS,
        [("a", 3.0, None), ("b", 2.0, JANUARY), ("b", 0.0, JUNE), (None, 5.0, JUNE)],
    )
    assert_rows(
        deliver(job, late_df, crash=True),
        [("a", 2, 4.0, 11.75 / 3.5), ("b", 1, 2.0, 5.75 / 2.5)],
    )


def test_late_review_updates_only_its_own_month(spark, target, deliver):
    job = MonthlyLeaderboardJob(spark, target, n=1)
    deliver(
        job,
        reviews(
            spark,
            RATING_COLUMNS,
            [("a", 5.0, JANUARY), ("b", 4.0, JANUARY), ("c", 3.0, JUNE)],
        ),
    )
    leaders_df = deliver(
        job,
        reviews(spark, RATING_COLUMNS, [("a", 1.0, JANUARY), ("d", 5.0, None)]),
        crash=True,
    )
    assert_rows(
        leaders_df,
        [("2020-01", 1, "b", 1, 4.0, 8.875 / 2.5), ("2023-06", 1, "c", 1, 3.0, 3.0)],
    )
    written_df = spark.read.option("recursiveFileLookup", "true").parquet(
        job.leaders.path
    )
    assert written_df.filter("review_month = '2023-06'").count() == 1


def test_redelivered_search_is_counted_once(spark, target, deliver):
    def make_requests(*rows):
        return table(
            spark,
            schemas.SEARCH_REQUESTS,
            [(id_, None, text, timestamp) for id_, text, timestamp in rows],
        )

    job = PopularSearchesJob(spark, target, n=1)
    deliver(
        job,
        make_requests(
            (1, "comb", JANUARY),
            (2, " Mild  SOAP!", JANUARY),
            (3, "comb", JUNE),
            (4, "?", JUNE),
        ),
    )
    late_df = make_requests(
        (1, "comb", JANUARY),
        (5, "mild soap", JANUARY),
        (5, "mild soap", JANUARY),
        (6, None, JUNE),
    )
    assert_rows(
        deliver(job, late_df, crash=True),
        [("2020-01-31", 1, "mild soap", 2), ("2023-06-01", 1, "comb", 1)],
    )


def test_redelivered_request_is_answered_once(spark, target, deliver):
    def make_requests(*rows):
        return table(
            spark,
            schemas.SEARCH_REQUESTS,
            [(id_, None, text, JUNE) for id_, text in rows],
        )

    vectors_df = vectors(
        spark, [(0, "bar", unit(1, 2, 0)), (1, "brush", unit(1, 0, 2))]
    )
    catalog_df = products(spark, [("bar", 4.0, 1), ("brush", 3.0, 1)])
    job = SearchRequestJob(
        Recommender(make_toy_encoder(spark), vectors_df, k=1), catalog_df, target
    )
    deliver(job, make_requests((1, "soap"), (1, "soap"), (2, "")))
    results_df = deliver(
        job, make_requests((1, "soap"), (3, "comb"), (4, "soap")), crash=True
    )
    assert_rows(
        results_df, [(1, 1, "bar", 4.0), (3, 1, "brush", 3.0), (4, 1, "bar", 4.0)]
    )


def test_saved_searches_keep_nearest_neighbors_across_micro_batches(
    spark, target, deliver
):
    catalog_df = products(
        spark, [("near", 3.0, 1), ("nearer", 3.0, 1), ("far", 5.0, 1)]
    )
    job = SavedSearchJob(
        query_vectors(spark, [[0, 0], None]), catalog_df, target, k=2, dimension=2
    )
    first_df = deliver(job, vectors(spark, [(5, "far", [3, 0]), (6, "near", [2, 0])]))
    assert_rows(first_df, [(0, 1, "far", 4.25, 9.0), (0, 2, "near", 3.25, 9.0)])
    second_df = deliver(
        job,
        vectors(spark, [(1, "nearer", [1, 0]), (7, "far", [0, 2]), (2, "far", [0])]),
        crash=True,
    )
    assert_rows(second_df, [(0, 1, "near", 3.0, 4.0), (0, 2, "nearer", 3.0, 4.0)])


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that reading any of them fails inside the ``with`` block."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in contents:
        file.write_text("not Parquet")
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def test_micro_batch_reads_only_affected_month_partitions(
    spark, target, deliver, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PENDING_CHANGES", 0)
    job = MonthlyLeaderboardJob(spark, target)
    deliver(
        job, reviews(spark, RATING_COLUMNS, [("a", 5.0, JANUARY), ("c", 3.0, JUNE)])
    )
    with unreadable(
        file for file in list_data_files(target) if file.parent.name == "part=202306"
    ):
        deliver(job, reviews(spark, RATING_COLUMNS, [("b", 1.0, JANUARY)]))
    result_df = job.result().select("review_month", "rank", "parent_asin")
    assert_rows(
        result_df, [("2020-01", 1, "a"), ("2020-01", 2, "b"), ("2023-06", 1, "c")]
    )


def test_catalog_ingest_reads_only_affected_bucket_even_during_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PENDING_CHANGES", 2)
    job = CatalogIngestJob(
        spark, target, products(spark, [(f"p{i}", 1.0, 0) for i in range(50)])
    )
    _, (bucket,) = job.table.materialize_with_parts(products(spark, [("p7",)]))
    lines_df = lines(
        spark, [{"parent_asin": "p7", "rating_number": count} for count in (1, 2, 3)]
    )
    with unreadable(
        file for file in list_data_files(target) if file.parent.name != f"part={bucket}"
    ):
        for batch_id in range(3):
            job.process(lines_df.filter(f"line_id = {10 * batch_id}"), batch_id)
            assert_rows(
                job.table.read([bucket]).groupBy().sum("rating_number"),
                [(batch_id + 1,)],
            )
    assert_rows(job.result().groupBy("rating_number").count(), [(0, 49), (3, 1)])
