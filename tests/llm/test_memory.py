"""Tests for peak memory usage and memory release in corpus tasks."""

from unittest.mock import Mock

import pyarrow as pa

from shelfrank.llm.packing import pack_documents
from shelfrank.tasks import map_batches
from tests.helpers import measure_rows_and_peak_mb
from tests.llm.corpus import generate_prose


def test_tokenizing_large_batch_uses_bounded_memory(spark, task_functions):
    # The texts are synthetic test data.
    docs = pa.table(
        {
            "doc_id": range(6000),
            "text": [generate_prose(seed, 200) for seed in range(20)] * 300,
        }
    )
    pack_documents(spark.createDataFrame(docs[:1]))
    tokenize_batches = task_functions[0]
    list(tokenize_batches(docs[:1].to_batches()))
    num_chunks, peak_mb = measure_rows_and_peak_mb(tokenize_batches(docs.to_batches()))
    assert num_chunks == len(docs) and peak_mb < 12


def test_task_releases_unused_memory_on_completion(spark, task_functions, monkeypatch):
    map_batches(spark.range(1), lambda batches: batches, "id long")
    pool = Mock()
    batches = [pa.record_batch({"id": [1]})]
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert list(task_functions[0](iter(batches))) == batches
    pool.release_unused.assert_called_once()
