"""Tests for strict parsing, staging and resumable ingestion. All records, including malformed ones, are synthetic."""

import gzip
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from shelfrank.jobs import ingest, resumable_ingest
from shelfrank.jobs.resumable_ingest import ResumableIngest
from shelfrank.operators.records import conformance_report, parse_and_validate_lines
from shelfrank.operators.schema_profile import infer_schema, profile_paths, schema_drift
from shelfrank.schemas import PRODUCTS, REVIEW_RECORD
from shelfrank.session import session_settings
from shelfrank.sources.lines import read_delivery
from shelfrank.sources.parquet import build_staging_writer
from tests.builders import lines, reviews, table
from tests.helpers import assert_rows, list_data_files, to_sorted_rows

VALID_LINES = [
    "{}",
    ' {"rating": 4, "helpful_vote": -0} \r',
    '{"rating": 1e0, "title": null, "images": [null, {}, {"url": null, "size": 3}]}',
    '{"timestamp": 9223372036854775807, "Rating": "five", "extra": {"deep": [1, "a"]}}',
    '{"\\u0074itle": "caf\\u00e9"}',
]
WRONG_TYPE_LINES = [
    '{"rating": "4.0"}',
    '{"rating": true}',
    '{"title": 10}',
    '{"text": {"a": 1}}',
    '{"helpful_vote": 1.0}',
    '{"helpful_vote": 1e2}',
    '{"timestamp": 9223372036854775808}',
    '{"verified_purchase": 1}',
    '{"verified_purchase": "true"}',
    '{"images": {"url": "u"}}',
    '{"images": "[]"}',
    '{"images": ["u"]}',
    '{"images": [[]]}',
    '{"images": [{"url": "u"}, {"variant": 2}]}',
]
NON_OBJECT_LINES = [
    "",
    "  ",
    "null",
    "7",
    '[{"rating": 4}]',
    '{"rating": 4',
    '{"rating": 4} x',
    '{"rating": 4}{"rating": 5}',
    '{"rating": 4},{"rating": 5}',
    '{"rating": 4}]',
    '{"rating": 4},0]',
    '{"rating": 4,}',
    '{"rating": NaN}',
    '{"rating": 04}',
    "{'rating': 4}",
    '{"title": "raw\ttab"}',
]


def make_partly_malformed_lines(count):
    return ["broken" if i % 4 == 1 else {"helpful_vote": i} for i in range(count)]


def test_accepts_only_single_json_objects_matching_schema(spark):
    parsed_df = parse_and_validate_lines(
        lines(spark, VALID_LINES + WRONG_TYPE_LINES + NON_OBJECT_LINES), REVIEW_RECORD
    )
    reasons = [
        reason for _, reason in to_sorted_rows(parsed_df.select("line_id", "reason"))
    ]
    expected = dict.fromkeys(VALID_LINES) | dict.fromkeys(
        WRONG_TYPE_LINES, "wrong_type"
    )
    expected |= dict.fromkeys(NON_OBJECT_LINES, "not_object")
    assert dict(zip(expected, reasons, strict=True)) == expected


def test_staging_preserves_product_values(spark, tmp_path):
    record = {
        "price": 12,
        "title": " Crème\n",
        "features": ["b", None, "a"],
        "categories": [],
        "details": "{}",
    }
    records = [
        {**record, "videos": [None, {"url": "u", "length": 3}], "badge": 1}
    ] * 2 + [{"price": "1"}]
    assert ingest.stage_products(lines(spark, records), str(tmp_path)) == (2, 1)

    actual = (
        ingest.read_staged_products(spark, str(tmp_path))
        .select(PRODUCTS.names)
        .toArrow()
        .to_pylist()
    )
    assert (
        actual
        == [
            dict.fromkeys(PRODUCTS.names)
            | record
            | {"videos": [None, {"title": None, "url": "u"}]}
        ]
        * 2
    )
    assert_rows(
        ingest.read_rejected_lines(spark, str(tmp_path)),
        [(20, "a", '{"price": "1"}', "wrong_type")],
    )


def test_shards_are_contiguous_and_overwritten_on_rerun(spark, tmp_path):
    def list_partitions():
        return sorted(
            {file.parent.name for file in list_data_files(tmp_path / "accepted")}
        )

    lines_df = lines(spark, make_partly_malformed_lines(33)).repartition(5)
    assert ingest.stage_reviews(lines_df, str(tmp_path), shard_rows=10) == (25, 8)
    staged_df = ingest.read_staged_reviews(spark, str(tmp_path)).select(
        "row_id", "shard", "helpful_vote"
    )
    valid_indices = [i for i in range(33) if i % 4 != 1]
    assert_rows(
        staged_df,
        [
            (row_id, row_id // 10, line_index)
            for row_id, line_index in enumerate(valid_indices)
        ],
    )
    assert list_partitions() == ["row_range=0_10", "row_range=10_20", "row_range=20_30"]

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert ingest.stage_reviews(
            lines(spark, ["broken"]), str(tmp_path), shard_rows=10
        ) == (0, 1)
    assert (
        list_partitions() == []
        and ingest.read_staged_reviews(spark, str(tmp_path)).count() == 0
    )


def test_staged_files_use_zstd_and_bounded_row_groups(spark, tmp_path):
    build_staging_writer(spark.range(0, 250_000, numPartitions=1)).save(
        str(tmp_path / "out")
    )
    (file,) = list_data_files(tmp_path)
    footer = pq.read_metadata(file)
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [100_000, 100_000, 50_000]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


@pytest.mark.parametrize("split_bytes", ["64", "1m"])
def test_line_ids_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    raw_lines = [json.dumps({"helpful_vote": i}) if i % 9 else "" for i in range(1, 41)]
    (tmp_path / "1.jsonl").write_text("\n".join(raw_lines[:25]) + "\n")
    (tmp_path / "2.jsonl.gz").write_bytes(
        gzip.compress("\n".join(raw_lines[25:30]).encode())
    )
    (tmp_path / "3.jsonl").write_text("\n".join(raw_lines[30:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(
            read_delivery(spark, str(tmp_path)).drop("source_file"),
            list(enumerate(raw_lines)),
        )


@pytest.mark.parametrize(
    "from_files, from_lines",
    [
        (ingest.stage_review_files, ingest.stage_reviews),
        (ingest.stage_product_files, ingest.stage_products),
    ],
)
def test_files_are_staged_without_a_raw_copy(
    spark, tmp_path, monkeypatch, either_plan, from_files, from_lines
):
    # Every fourth line is deliberately truncated, and one file has no valid lines.
    raw_lines = [
        "{" if i % 4 == 1 or 40 <= i < 45 else f'{{"title": "t{i}"}}' for i in range(90)
    ]
    source_dir, direct_dir, copied_dir = (
        tmp_path / name for name in ("raw", "direct", "copied")
    )
    source_dir.mkdir()
    for name, file_lines in enumerate(
        (raw_lines[:40], raw_lines[40:45], raw_lines[45:])
    ):
        (source_dir / f"{name}.jsonl").write_text("\n".join(file_lines))
    counts = from_lines(read_delivery(spark, str(source_dir)), str(copied_dir))
    monkeypatch.delattr(ingest, "read_delivery")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert from_files(spark, str(source_dir), str(direct_dir)) == counts
    for name in ("accepted", "rejected"):
        actual, expected = (
            spark.read.parquet(str(output_dir / name))
            for output_dir in (direct_dir, copied_dir)
        )
        assert actual.dtypes == expected.dtypes and to_sorted_rows(
            actual
        ) == to_sorted_rows(expected)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_review_schema_is_enforced_for_columnar_formats(spark, tmp_path, file_format):
    source_df = table(
        spark,
        "rating int, text string, channel string",
        [(5, "b\n", "app"), (None, "a", None)],
    )
    source_df.coalesce(1).write.save(str(tmp_path / "raw"), file_format)
    ingest.stage_reviews(
        read_delivery(spark, str(tmp_path / "raw"), file_format), str(tmp_path)
    )
    staged_df = ingest.read_staged_reviews(spark, str(tmp_path)).select(
        "row_id", "rating", "text", "title"
    )
    assert_rows(staged_df, [(0, 5.0, "b\n", None), (1, None, "a", None)])


def test_resumed_ingest_reprocesses_only_incomplete_parts(spark, tmp_path, monkeypatch):
    lines_df = lines(
        spark,
        make_partly_malformed_lines(24),
        file_of=lambda i: "late" if i > 9 else "early",
    )
    job = ResumableIngest(spark, str(tmp_path))
    assert job.accepted().count() == 0
    assert not job.run(lines_df, parts=3, max_parts=1)
    first_part_files = list_data_files(tmp_path)
    first_part_rows = to_sorted_rows(job.accepted())

    def stage_and_crash(*args):
        ingest.stage_review_range(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable_ingest, "stage_review_range", stage_and_crash)
        job.run(lines_df)
    assert (
        len(list_data_files(tmp_path)) > len(first_part_files)
        and to_sorted_rows(job.accepted()) == first_part_rows
    )

    assert job.run(lines_df)
    assert set(first_part_files) <= set(list_data_files(tmp_path))
    valid_indices = [i for i in range(24) if i % 4 != 1]
    assert_rows(
        job.accepted().select("row_id", "helpful_vote"), list(enumerate(valid_indices))
    )
    assert_rows(job.account_by_file(), [("early", 7, 3, 0, 6), ("late", 11, 3, 7, 17)])
    with pytest.raises(ValueError, match="another delivery"):
        job.run(lines_df.filter(col("line_id") > 0))


@pytest.mark.parametrize(
    ("ids", "shards"),
    [
        ([9, -4, 70, 2], [(0, 0, 2, "0_2", 2, -4, 2), (1, 2, 4, "2_4", 2, 9, 70)]),
        (
            range(7),
            [
                (0, 0, 3, "0_3", 3, 0, 2),
                (1, 3, 6, "3_6", 3, 3, 5),
                (2, 6, 9, "6_9", 1, 6, 6),
            ],
        ),
        ([], []),
    ],
)
def test_export_writes_no_empty_shards(spark, tmp_path, ids, shards):
    assert_rows(
        ingest.export_shards(reviews(spark, "review_id", zip(ids)), str(tmp_path)),
        shards,
    )
    assert len({file.parent for file in list_data_files(tmp_path)}) == len(shards)


def test_paths_are_profiled_at_any_depth(spark):
    records = [
        {"a": [[{"b": [1, 2.5]}]], "n": None, "c": 1},
        "[]",
        {"a": [None, "x"], "c": 2**63, "C": True},
    ]
    expected = [
        ("a", "array", "array", 2),
        ("a[]", "conflict", "array,string", 2),
        ("a[][]", "object", "object", 1),
        ("a[][].b", "array", "array", 1),
        ("a[][].b[]", "float", "float,integer", 1),
        ("n", "null", "", 0),
        ("c", "float", "float,integer", 2),
        ("C", "boolean", "boolean", 1),
    ]
    assert_rows(profile_paths(lines(spark, records)), expected)


def test_sample_size_counts_json_objects_not_lines(spark):
    lines_df = lines(
        spark, [{"a": 1}, *["broken"] * 6, {"b": 1}, {"late": 1}]
    ).repartition(3)
    assert_rows(profile_paths(lines_df, count=2).select("path"), [("a",), ("b",)])


def test_ingest_accepts_inferred_schema(spark, tmp_path):
    records = [
        {"price": 1, "tags": [{"x": "a"}], "none": None},
        {"price": 2.5, "tags": []},
        {"price": "3"},
    ]
    schema = infer_schema(lines(spark, records))
    assert (
        schema.simpleString()
        == "struct<none:string,price:double,tags:array<struct<x:string>>>"
    )
    assert ingest.stage_products(lines(spark, records), str(tmp_path), schema) == (2, 1)


def test_schema_drift_uses_file_with_first_json_object_as_baseline(spark):
    records = [
        "broken",
        {"a": 1},
        {"a": "x", "b": None},
        {"a": "x"},
        {"a": "y", "c": []},
        {"a": 2},
        {},
    ]
    files = ["no objects", "first", "first", "second", "second", "second", "bare"]
    expected = {
        "first": [(2, "integer", False), (0, None, False), (0, None, False)],
        "second": [(3, "string", True), (0, None, False), (1, "array", True)],
        "bare": [(0, None, True), (0, None, False), (0, None, False)],
    }
    expected_rows = [
        (file, field, *row)
        for file, fields in expected.items()
        for field, row in zip("abc", fields)
    ]
    assert_rows(schema_drift(lines(spark, records, files.__getitem__)), expected_rows)


def test_conformance_outcomes(spark):
    records = [
        {"price": 1, "Price": None},
        "",
        {"price": None},
        {"price": "1"},
        {},
        {},
        "[]",
    ]
    report = conformance_report(lines(spark, records), PRODUCTS[8:9])
    price_outcomes = [
        ("ok", 1, 0),
        ("null", 1, 20),
        ("wrong_type", 1, 30),
        ("missing", 2, 40),
    ]
    other_rows = [("Price", "unknown", 1, 0), ("", "not_object", 2, 10)]
    assert_rows(
        report, [("price", *outcome) for outcome in price_outcomes] + other_rows
    )


def test_profiling_handles_unpaired_surrogates_in_field_names(spark):
    lines_df = lines(spark, ['{"k\\ud83d": {"\\udc00": 1}}'])
    assert_rows(
        profile_paths(lines_df),
        [("k?", "object", "object", 1), ("k?.?", "integer", "integer", 1)],
    )


def test_schema_inference_scans_all_records_and_sampling_reports_dropped_paths(
    spark, tmp_path
):
    line_col = when(col("id") == 150_000, '{"late": [1]}').otherwise('{"a": 1}')
    lines_df = (
        spark.range(150_001)
        .select("id", lit("f"), line_col)
        .toDF("line_id", "source_file", "line")
    )
    assert infer_schema(lines_df).names == ["a", "late"]
    ingest.stage_inferred_products(
        lines_df.filter("line_id > 149990"), str(tmp_path), schema_records=2
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/dropped").select("path"),
        [("late",), ("late[]",)],
    )
