"""Tests for populating, resuming, repairing and compacting the vector store."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from shelfrank.encoders.base import EncoderMismatch, ModelEncoder
from shelfrank.jobs import embedding
from shelfrank.operators import pooling
from shelfrank.operators.joins import Lookup
from shelfrank.operators.vector_health import audit_store, validity_by_batch
from shelfrank.sources import filesystem
from shelfrank.sources.vector_store import (
    VectorStore,
    read_vectors,
    read_encoder_fingerprint,
    read_vectors_for_encoder,
)
from tests.builders import (
    INF,
    NAN,
    make_clustered_points,
    reviews,
    make_toy_encoder,
    unit,
    vectors,
)
from tests.helpers import assert_rows, list_data_files, to_sorted_rows

SOAP = unit(1, 2, 0)
COMB = unit(1, 0, 2)
OLD = [0.0, 0.0, 7.0]
COLUMNS = "review_id parent_asin text"


@pytest.fixture
def store(spark, tmp_path):
    return VectorStore(spark, str(tmp_path), batch_rows=10)


def files_by_id_range(store):
    partition_dirs = sorted(Path(store.path).glob("id_range=*"))
    return {
        path.name.removeprefix("id_range="): list_data_files(path)
        for path in partition_dirs
    }


def find_rewritten_ranges(store, files_before):
    return {
        id_range
        for id_range, files in files_by_id_range(store).items()
        if files != files_before.get(id_range)
    }


def test_each_batch_is_one_file_in_its_id_range_partition(spark, store):
    rows = [
        (-1, "a", "soap"),
        (0, None, "comb"),
        (9, "a", None),
        (30, "b", ""),
        (31, "b", "soap"),
    ]
    assert (
        embedding.embed_all(
            reviews(spark, COLUMNS, rows).repartition(3), make_toy_encoder(spark), store
        )
        == 5
    )
    assert {
        id_range: len(files) for id_range, files in files_by_id_range(store).items()
    } == {"-10_-1": 1, "0_9": 1, "30_39": 1}
    expected = [
        (-1, "a", -1, SOAP),
        (0, None, 0, COMB),
        (9, "a", 0, None),
        (30, "b", 3, None),
        (31, "b", 3, SOAP),
    ]
    assert_rows(store.read(), expected)


def test_reopening_store_with_different_batch_size_fails(spark, store):
    store.append(vectors(spark, [(0, "a", OLD)]))
    with pytest.raises(ValueError, match="batches of 10, not 20"):
        VectorStore(spark, store.path, batch_rows=20)


def test_append_ignores_uncommitted_output_from_killed_job(spark, store):
    vectors_df = vectors(spark, [(1, "a", OLD)])
    # Completed task output is staged at this path until the job commits.
    vectors_df.write.parquet(
        f"{store.path}/_temporary/0/task_202401010000_0001_m_000007/id_range=0_9"
    )
    store.append(vectors_df)
    assert_rows(store.read(), [(1, "a", 0, OLD)])


def test_embed_batches_rewrites_only_requested_batches(spark, store):
    store.append(
        vectors(
            spark, [(1, "a", [NAN]), (11, "a", OLD), (12, "a", OLD), (21, "a", OLD)]
        )
    )
    files_before = files_by_id_range(store)
    reviews_df = reviews(
        spark, COLUMNS, [(1, "a", "soap"), (12, "b", "comb"), (35, "b", "comb")]
    )
    for batches in ([1, 2], [1, 2, 7, 8, 9]):
        assert (
            embedding.embed_batches(reviews_df, make_toy_encoder(spark), store, batches)
            == 1
        )
        assert_rows(store.read(), [(1, "a", 0, [NAN]), (12, "b", 1, COMB)])
    assert find_rewritten_ranges(store, files_before) == {"10_19", "20_29"}


def test_load_validates_only_dimension_and_reads_only_requested_batches(spark, store):
    store.append(
        vectors(
            spark,
            [(1, None, [NAN, None, 0]), (2, "a", [1]), (3, "a", None), (31, "a", OLD)],
        )
    )
    # Corrupt this file so the test fails if its partition is not pruned.
    files_by_id_range(store)["30_39"][0].write_text("not Parquet")
    observation = Observation()
    assert_rows(
        embedding.load_batches(store, range(3), 3, observation),
        [(1, None, 0, [NAN, None, 0.0])],
    )
    assert observation.get == {"valid_rows": 1, "dimension": 3}
    assert_rows(
        store.read_listed(Lookup(spark.range(3).toDF("batch"))).select("review_id"),
        [(1,), (2,), (3,)],
    )


def test_resume_rebuilds_batches_with_mismatched_ids(spark, store):
    store.append(
        vectors(spark, [(1, "a", None), (11, "a", OLD), (21, "a", OLD), (41, "a", OLD)])
    )
    files_before = files_by_id_range(store)
    reviews_df = reviews(
        spark,
        COLUMNS,
        [(1, "a", "x"), (11, "a", "x"), (12, "a", ""), (22, "a", "x"), (31, "a", "x")],
    )

    report_df = embedding.resume_embedding(
        reviews_df, make_toy_encoder(spark), store
    ).drop("first_id", "last_id")
    expected = [
        (0, False, 1, 1, 1),
        (1, True, 1, 2, 1),
        (2, True, 1, 1, 0),
        (3, True, 0, 1, 0),
        (4, True, 1, 0, 0),
    ]
    assert_rows(report_df, expected)
    assert "0_9" not in find_rewritten_ranges(store, files_before)

    files_after = files_by_id_range(store)
    assert (
        embedding.resume_embedding(reviews_df, make_toy_encoder(spark), store)
        .filter("rebuilt")
        .count()
        == 0
    )
    assert files_by_id_range(store) == files_after


def test_repair_encodes_only_invalid_or_missing_vectors_and_rewrites_only_changed_batches(
    spark, store, either_plan
):
    def model(texts):
        if "reused" in texts:
            raise ValueError("A reused review was encoded")
        return np.tile([0, 3, 4], (len(texts), 1))

    stored_rows = [
        (1, "a", OLD),
        (2, "a", None),
        (11, "a", OLD),
        (12, "a", [1]),
        (13, "a", OLD),
        (21, "a", OLD),
    ]
    store.append(vectors(spark, stored_rows))
    files_before = files_by_id_range(store)
    rows = [
        (1, "a", "reused"),
        (2, "a", ""),
        (11, None, "reused"),
        (12, "a", "x"),
        (13, "a", None),
        (31, "b", "x"),
    ]
    reviews_df = reviews(spark, COLUMNS, rows)
    encoder = ModelEncoder(lambda: model, dimension=3)

    assert_rows(
        embedding.repair_store(reviews_df, encoder, store), [(2,), (12,), (31,)]
    )
    new_vector = [0.0, 0.6, 0.8]
    expected = [
        (1, "a", OLD),
        (2, "a", None),
        (11, None, OLD),
        (12, "a", new_vector),
        (13, "a", OLD),
        (31, "b", new_vector),
    ]
    assert_rows(store.read().drop("batch"), expected)
    assert find_rewritten_ranges(store, files_before) == {"10_19", "20_29", "30_39"}

    files_after = files_by_id_range(store)
    embedding.repair_store(reviews_df, encoder, store)
    assert files_by_id_range(store) == files_after


@pytest.fixture
def scattered(spark, store):
    store.append(vectors(spark, [(1, "a", [NAN, None]), (11, "a", OLD)]))
    store.append(vectors(spark, [(2, None, None)]))
    return store


def test_compaction_rewrites_files_and_preserves_rows(scattered):
    files_before = files_by_id_range(scattered)
    rows = to_sorted_rows(scattered.read())
    assert_rows(
        embedding.compact_store(scattered),
        [(0, "0_9", 1, 2, 1, 1, 2), (1, "10_19", 1, 1, 0, 11, 11)],
    )
    assert_rows(scattered.read(), rows)
    assert find_rewritten_ranges(scattered, files_before) == {"0_9"}


def test_compaction_keeps_original_files_on_row_count_mismatch(scattered, monkeypatch):
    files_before = files_by_id_range(scattered)
    monkeypatch.setattr(
        VectorStore, "gather", lambda self, df: df.filter(col("review_id") != 2)
    )
    with pytest.raises(RuntimeError, match="other row counts"):
        embedding.compact_store(scattered)
    assert files_by_id_range(scattered) == files_before


@pytest.fixture
def stop_at_rename(monkeypatch):
    """Return a runner that interrupts a job just before the directory rename with the given zero-based index."""

    def run(job, rename_index):
        countdown = iter(range(rename_index, -1, -1))
        original_rename = filesystem.rename

        def rename_or_fail(spark, source, target):
            if filesystem.is_directory(spark, source) and not next(countdown):
                raise InterruptedError
            original_rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "rename", rename_or_fail)
            job()

    return run


def test_interrupted_compaction_recovers_validated_files_without_data_loss(
    spark, scattered, stop_at_rename
):
    rows = to_sorted_rows(scattered.read())
    stop_at_rename(lambda: embedding.compact_store(scattered), 2)
    (validated_file,) = list_data_files(f"{scattered.path}.work/ready_batches")
    with pytest.raises(RuntimeError, match="compaction"):
        read_vectors(spark, scattered.path)
    assert_rows(VectorStore(spark, scattered.path, batch_rows=10).read(), rows)
    assert [file.name for file in files_by_id_range(scattered)["0_9"]] == [
        validated_file.name
    ]


def test_embed_all_drops_deleted_reviews_but_add_batches_keeps_them(spark, store):
    reviews_df = reviews(
        spark, COLUMNS, [(1, "a", "soap"), (11, "a", "soap"), (21, "a", "comb")]
    )
    embedding.embed_all(
        reviews_df.filter("review_id < 20"), make_toy_encoder(spark), store
    )
    assert (
        embedding.add_batches(
            reviews_df.filter("review_id > 20"), make_toy_encoder(spark), store
        )
        == 1
    )
    assert store.read().count() == 3
    assert (
        embedding.embed_all(
            reviews_df.filter("review_id = 11"), make_toy_encoder(spark), store
        )
        == 1
    )
    assert_rows(store.read(), [(11, "a", 1, SOAP)])


@pytest.mark.parametrize(("stop", "switched"), [(0, False), (1, True), (2, True)])
def test_interrupted_encoder_switch_keeps_store_consistent(
    spark, store, stop_at_rename, stop, switched
):
    reviews_df = reviews(spark, COLUMNS, [(1, "a", "soap"), (11, "a", "soap")])
    old_encoder = make_toy_encoder(spark)
    new_encoder = ModelEncoder(
        lambda: lambda texts: np.tile([0, 0, 1], (len(texts), 1)), 3, "other"
    )
    embedding.embed_all(reviews_df, old_encoder, store)
    stop_at_rename(lambda: embedding.embed_all(reviews_df, new_encoder, store), stop)

    active_encoder, wrong_encoder, vector = (
        (new_encoder, old_encoder, [0.0, 0.0, 1.0])
        if switched
        else (old_encoder, new_encoder, SOAP)
    )
    assert_rows(
        read_vectors_for_encoder(active_encoder, spark, store.path),
        [(1, "a", vector), (11, "a", vector)],
    )
    for operation in (embedding.add_batches, embedding.repair_store):
        with pytest.raises(EncoderMismatch):
            operation(reviews_df, wrong_encoder, store)
    with pytest.raises(EncoderMismatch):
        read_vectors_for_encoder(wrong_encoder, spark, store.path)


def test_store_without_fingerprint_accepts_any_encoder_without_recording_it(
    spark, scattered
):
    embedding.add_batches(
        reviews(spark, COLUMNS, [(21, "a", "soap")]), make_toy_encoder(spark), scattered
    )
    assert read_encoder_fingerprint(spark, scattered.path) is None
    assert_rows(
        read_vectors_for_encoder(make_toy_encoder(spark), spark, scattered.path),
        to_sorted_rows(read_vectors(spark, scattered.path)),
    )


def test_invalid_vector_is_counted_under_first_failed_check(spark):
    cases = [
        None,
        [],
        [NAN],
        [INF, 0],
        [None, 1],
        [0, 0],
        [0, 1.02],
        [0, 1.009],
        [0.6, 0.8],
    ]
    vectors_df = vectors(spark, [(i, "a", vector) for i, vector in enumerate(cases)])
    assert_rows(validity_by_batch(vectors_df, dimension=2), [(0, 9, 1, 2, 2, 2, 2)])


def test_audit_reports_all_issues_per_review(spark):
    reviews_df = reviews(
        spark, COLUMNS, [(1, "a", "x"), (3, None, " "), (4, "a", ""), (5, None, None)]
    )
    vectors_df = vectors(
        spark, [(2, "a", OLD), (3, "a", None), (4, "a", []), (5, None, None)]
    )
    expected = [
        (1, "missing"),
        (2, "orphan"),
        (3, "wrong_product"),
        (3, "unusable"),
        (4, "unexpected"),
    ]
    assert_rows(
        audit_store(reviews_df, vectors_df, dimension=3).drop("batch"), expected
    )


def test_pooling_aggregates_across_blocks_and_tasks(spark):
    points = make_clustered_points(60_000, dimension=2)
    keys = np.where(np.arange(60_000) % 3 == 0, 0, np.arange(60_000) % 19_999)
    vectors_df = vectors(
        spark, zip(range(60_000), map(str, keys), points.tolist())
    ).repartition(2)
    sums = np.column_stack([np.bincount(keys, axis) for axis in points.T])
    expected = [
        (str(key), count, unit(*sums[key]))
        for key, count in enumerate(np.bincount(keys).tolist())
    ]
    assert_rows(
        pooling.unit_mean_vectors(vectors_df, "parent_asin", dimension=2), expected
    )


def test_pooling_and_representative_selection_handle_zero_means_ties_and_invalid_vectors(
    spark, either_plan
):
    rows = [
        (2, "a", [1, 0]),
        (1, "a", [-1, 0]),
        (0, "a", [NAN, 0]),
        (3, "b", [0, 2]),
        (4, None, [1, 1]),
        (5, "c", [1]),
    ]
    vectors_df = vectors(spark, rows)
    assert_rows(
        pooling.unit_mean_vectors(vectors_df, "parent_asin", 2),
        [("a", 2, [0.0, 0.0]), ("b", 1, [0.0, 1.0])],
    )
    assert_rows(
        pooling.find_representatives_and_outliers(vectors_df, "parent_asin", 2),
        [("a", 2, 1, 1, 1.0), ("b", 1, 3, 3, 0.0)],
    )
