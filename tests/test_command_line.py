"""End-to-end tests of chained CLI commands, using synthetic input data."""

import json
import logging

import pytest

from shelfrank import schemas
from shelfrank.cli import main
from shelfrank.encoders.base import EncoderMismatch
from shelfrank.jobs import end_to_end
from shelfrank.plans.registry import named_queries
from shelfrank.session import unique_name
from shelfrank.sources.versioned import VersionedTable
from tests.builders import lines, query_vectors, reviews, table, make_toy_encoder
from tests.helpers import assert_rows, list_data_files

REVIEWS = [
    {"parent_asin": "bar", "user_id": "u", "text": "soap"},
    {"parent_asin": "brush", "user_id": "u", "text": "comb"},
    {"parent_asin": "bar", "user_id": "v", "text": ""},
]
PRODUCTS = [
    {
        "parent_asin": "bar",
        "average_rating": 4.0,
        "rating_number": 2,
        "features": ["mild", "plain"],
    },
    {"parent_asin": "brush", "average_rating": 3.0, "rating_number": 9},
]
EXPECTED_RANKING = [(1, 1, "bar", 4.0), (2, 1, "brush", 3.0)]
SEARCH_ARGS = "--text soap comb --token-weights @weights --neighbors 1"


@pytest.fixture
def run(spark, tmp_path):
    """Write the sample inputs and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    for name, records in (("reviews", REVIEWS), ("products", PRODUCTS)):
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join([*map(json.dumps, records), "broken"])
        )
    padding_expr = "concat(embedding, array_repeat(0F, 381)) AS embedding"
    make_toy_encoder(spark).weights.selectExpr("token", padding_expr).write.parquet(
        str(tmp_path / "weights")
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def ranking(df, id_col="query_id"):
    return df.select(id_col, "rank", "parent_asin", "bayes_average_rating")


def test_pipeline_from_json_files_to_recommendations(spark, run, read, caplog):
    table_name = unique_name("products")
    run("ingest-reviews --source @reviews.jsonl --target @reviews --shard-rows 2")
    run("ingest-products --source @products.jsonl --target @products")
    run(
        "embed --source @reviews/accepted --target @vectors --token-weights @weights --batch-rows 2"
    )
    with caplog.at_level(logging.INFO, "shelfrank"):
        run(
            f"recommend {SEARCH_ARGS} --vectors @vectors --products @products/accepted --output @from_files"
        )
    assert "Searched 2 usable vectors of dimension 384" in caplog.messages
    assert_rows(ranking(read("from_files")), EXPECTED_RANKING)

    run(f"publish-products --source @products/accepted --table {table_name}")
    run("index --vectors @vectors --target @index")
    run(
        f"recommend-from-table {SEARCH_ARGS} --vectors @index --indexed --table {table_name} --output @from_table"
    )
    assert_rows(ranking(read("from_table")), EXPECTED_RANKING)
    assert_rows(read("from_table").select("features"), [("mild,plain",), (None,)])


def test_restarted_run_skips_completed_stages(run, read, tmp_path, monkeypatch):
    def crash(*args):
        raise InterruptedError

    input_args = "--reviews @reviews.jsonl --products @products.jsonl"
    command = f"run-all {input_args} {SEARCH_ARGS} --target @run --table {unique_name('products')} --output @best"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "embed_all", crash)
        run(command)
    staged_files = set(list_data_files(tmp_path / "run"))
    run(command)
    assert staged_files and staged_files < set(list_data_files(tmp_path / "run"))
    assert_rows(ranking(read("best")), EXPECTED_RANKING)


def test_vector_store_and_index_update_incrementally(spark, run, read, tmp_path):
    store_args = "--target @vectors --batch-rows 2"
    (tmp_path / "more.jsonl").write_text(
        json.dumps({"parent_asin": "kit", "text": "soap comb"})
    )
    run("ingest-reviews --source @reviews.jsonl --target @reviews --parts 2")
    run(
        f"embed --source @reviews/accepted {store_args} --token-weights @weights --batch 0"
    )
    run("index --vectors @vectors --target @index")
    run(
        f"resume-embedding --source @reviews/accepted {store_args} --token-weights @weights --output @resumed"
    )
    assert_rows(read("resumed").select("batch", "rebuilt"), [(0, False), (1, True)])

    run(
        "merge-reviews --source @more.jsonl --target @merged --initial @reviews/accepted --report @report"
    )
    run(f"repair-store --source @merged {store_args} --token-weights @weights")
    run(f"compact-store {store_args} --output @manifest")
    assert_rows(
        read("manifest").select("label", "files", "stored_rows"),
        [("0_1", 1, 2), ("2_3", 1, 2)],
    )
    run("index --vectors @vectors --target @index")
    assert_rows(
        read("index/entries").select("review_id", "parent_asin"),
        [(0, "bar"), (1, "brush"), (3, "kit")],
    )
    run("export-reviews --source @merged --target @export --shards 2 --output @shards")
    assert_rows(read("shards").select("label"), [("0_2",), ("2_4",)])


def test_embed_rejects_incomplete_ingest(run, tmp_path):
    run("ingest-reviews --source @reviews.jsonl --target @reviews --parts 2")
    (tmp_path / "reviews/progress/part-1.json").unlink()
    with pytest.raises(RuntimeError, match="unfinished"):
        run(
            "embed --source @reviews/accepted --target @vectors --token-weights @weights"
        )


def test_search_filters_by_batch_range_and_rejects_encoder_mismatch(
    spark, run, read, tmp_path
):
    run("ingest-reviews --source @reviews.jsonl --target @reviews")
    run("ingest-products --source @products.jsonl --target @products")
    run(
        "embed --source @reviews/accepted --target @vectors --token-weights @weights --batch-rows 1"
    )
    run(
        f"search {SEARCH_ARGS} --vectors @vectors --wording @reviews/accepted --output @hits"
    )
    assert_rows(
        read("hits").select("query_id", "review_id", "text"),
        [(1, 0, "soap"), (2, 1, "comb")],
    )
    for command in ("search", "recommend --products @products/accepted"):
        run(
            f"{command} {SEARCH_ARGS} --vectors @vectors --batch-range 1 2 --output @{command[:6]}"
        )
        assert_rows(read(command[:6]).select("parent_asin"), [("brush",), ("brush",)])

    read("weights").filter("token != 'void'").write.parquet(str(tmp_path / "other"))
    run("index --vectors @vectors --target @index")
    for vector_args in ("@vectors", "@index --indexed"):
        with pytest.raises(EncoderMismatch):
            run(f"search --text soap --token-weights @other --vectors {vector_args}")
    run(
        "embed --source @reviews/accepted --target @vectors --token-weights @other --batch-rows 1"
    )
    with pytest.raises(EncoderMismatch):
        run("index --vectors @vectors --target @index")


def test_refresh_recovers_from_crash_and_rerun_preserves_vectors(
    run, read, tmp_path, monkeypatch, capsys
):
    def crash(*args):
        raise InterruptedError

    updates = [
        REVIEWS[1] | {"text": "soap soap"},
        {"parent_asin": "bar", "user_id": "w", "text": "comb"},
    ]
    (tmp_path / "more.jsonl").write_text("\n".join(map(json.dumps, updates)))
    catalog_args = f"--table {unique_name('products')} --location @table"
    run("ingest-reviews --source @reviews.jsonl --target @reviews")
    run("ingest-products --source @reviews.jsonl --target @products")
    run(f"publish-products --source @products/accepted {catalog_args}")
    run(
        "embed --source @reviews/accepted --target @vectors --token-weights @weights --batch-rows 1"
    )
    unchanged_files = list_data_files(tmp_path / "vectors/id_range=0_0")

    store_args = f"--target @merged --initial @reviews/accepted --vectors @vectors --batch-rows 1 {catalog_args}"
    command = f"refresh --reviews @more.jsonl --products @products.jsonl {store_args} --report @report {SEARCH_ARGS}"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", crash)
        run(command)
    run(command)
    assert_rows(
        read("report/answers"), [(1, 1, "bar", 4.0, 1, 0), (2, 1, "bar", 4.0, 1, 1)]
    )
    files = list_data_files(tmp_path / "vectors")
    run(command)
    assert list_data_files(tmp_path / "vectors") == files and set(
        unchanged_files
    ) < set(files)

    capsys.readouterr()
    run("list-superseded --target @table")
    assert len(capsys.readouterr().out.split()) == 3


def test_catalog_commands(spark, run, read):
    catalog_args = f"--table {unique_name('products')} --location @table"
    run("ingest-products --source @products.jsonl --target @inferred --infer-schema")
    assert read("inferred/accepted").columns[2:] == [
        "average_rating",
        "features",
        "parent_asin",
        "rating_number",
    ]
    run("ingest-products --source @reviews.jsonl --target @products")
    run(f"publish-products --source @products/accepted {catalog_args}")
    run(f"merge-products --source @products.jsonl {catalog_args} --report @report")
    assert_rows(
        spark.table(catalog_args.split()[1]).select("parent_asin", "rating_number"),
        [("bar", 2), ("brush", 9)],
    )


def test_stream_commands(spark, run, read, tmp_path):
    def run_stream(command, inbox, options=""):
        run(
            f"stream-{command} --inbox @{inbox} --target @{command} --checkpoint @saved/{command} {options}"
        )

    stream_inputs = {
        "lines": lines(spark, PRODUCTS),
        "new_reviews": reviews(
            spark,
            "parent_asin text rating",
            [("bar", "soap", 5.0), ("brush", "comb", None)],
        ),
        "requests": table(
            spark, schemas.SEARCH_REQUESTS, [(1, None, "soap"), (2, None, "comb")]
        ),
        "saved_searches": query_vectors(spark, [[0, 1] + [0] * 382]),
    }
    for name, df in stream_inputs.items():
        df.write.parquet(str(tmp_path / name))
    run("ingest-products --source @lines --format lines --target @catalog")
    catalog = "--products @catalog/accepted"

    run_stream("reviews", "lines")
    assert read("reviews/accepted").count() == 2
    run_stream("vectors", "new_reviews", "--token-weights @weights")
    run_stream(
        "answers",
        "requests",
        f"--vectors @vectors {catalog} --token-weights @weights --neighbors 1 --output @a",
    )
    assert_rows(ranking(read("a"), "request_id"), EXPECTED_RANKING)
    run_stream(
        "standing-searches",
        "vectors",
        f"--query-vectors @saved_searches {catalog} --neighbors 1 --output @b",
    )
    assert_rows(ranking(read("b")), [(0, 1, "bar", 4.0)])
    run_stream("product-scores", "new_reviews", "--output @c")
    assert_rows(read("c"), [("bar", 1, 5.0, 5.0)])


def test_named_queries_are_listed_and_run(run, data_dir, capsys):
    run("list-queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(named_queries())
        and "None" not in descriptions.values()
    )
    run(f"query vector_validity_report --data {data_dir}")
    assert "wrong_length" in capsys.readouterr().out
