"""Tests for executor-side code under output backpressure and task retries."""

import time

import pyarrow as pa
import pytest
from pyspark import TaskContext

from shelfrank import tasks
from shelfrank.jobs.embedding import embed_all
from shelfrank.operators.ranking import rank_table
from shelfrank.sources.vector_store import VectorStore
from tests.builders import products, reviews, make_toy_encoder
from tests.helpers import assert_rows

BATCHES = [pa.array([i] * 10) for i in range(20)]


@pytest.fixture
def impatient(monkeypatch):
    monkeypatch.setattr(tasks, "_PATIENCE_SECONDS", 0.01)
    monkeypatch.setattr(tasks, "_MAX_AHEAD_BYTES", 5 * BATCHES[0].nbytes)


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_input_is_not_read_ahead_without_backpressure():
    source = iter(BATCHES)
    outputs = tasks.run_with_read_ahead(lambda batches: batches, source)
    assert [next(outputs), next(outputs), next(source)] == BATCHES[:3]


def test_backpressure_triggers_bounded_read_ahead(impatient):
    consumed = []
    outputs = tasks.run_with_read_ahead(
        lambda batches: batches, (consumed.append(batch) or batch for batch in BATCHES)
    )
    first = next(outputs)
    time.sleep(1)
    assert len(consumed) == 1 + 5
    assert [first, *outputs] == BATCHES


def test_read_ahead_error_fails_task(impatient):
    def failing_source():
        yield BATCHES[0]
        raise ConnectionError

    outputs = tasks.run_with_read_ahead(lambda batches: batches, failing_source())
    next(outputs)
    time.sleep(0.2)
    with pytest.raises(ConnectionError):
        next(outputs)


def test_retried_tasks_store_and_count_every_row_once(spark, tmp_path):
    class FailingEncoder:
        fingerprint = None

        def encode(self, df):
            return fail_first_attempt(make_toy_encoder(spark).encode(df))

    store = VectorStore(spark, str(tmp_path), batch_rows=5)
    assert (
        embed_all(reviews(spark, "text", [("soap",)] * 40), FailingEncoder(), store)
        == 40
    )
    assert_rows(store.manifest().select("files", "stored_rows"), [(1, 5)] * 8)


def test_retried_tasks_assign_distinct_ranks_to_duplicates(spark):
    duplicates_df = products(spark, [("a", 4.0, 1)] * 50).select(
        "parent_asin", "average_rating", "rating_number"
    )
    ranked_df = fail_first_attempt(
        rank_table(fail_first_attempt(duplicates_df.repartition(3)))
    )
    assert_rows(ranked_df.select("rank"), list(zip(range(1, 51))))
