"""Command-line interface with one subcommand per schedulable job, plus one for running named queries."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank import defaults, schemas
from shelfrank.encoders.base import Encoder
from shelfrank.encoders.pretrained import pretrained_encoder
from shelfrank.encoders.tokens import TokenEncoder
from shelfrank.jobs import deliveries, embedding, ingest
from shelfrank.jobs.deliveries import read_reviews
from shelfrank.jobs.end_to_end import recommend_from_deliveries
from shelfrank.jobs.recommend import Recommender, recommend_from_files
from shelfrank.jobs.refresh import refresh
from shelfrank.jobs.resumable_ingest import ResumableIngest
from shelfrank.operators.joins import fetch_columns
from shelfrank.plans.registry import named_queries
from shelfrank.search.index import VectorIndex
from shelfrank.session import build_session
from shelfrank.sources.lines import read_delivery
from shelfrank.sources.parquet import write_table
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.vector_store import (
    VectorStore,
    read_vectors,
    read_encoder_fingerprint,
    read_vectors_for_encoder,
)
from shelfrank.sources.versioned import VersionedTable
from shelfrank.streaming import intake, leaderboards, searches
from shelfrank.streaming.runner import StreamJob, read_parquet_stream, run_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_OPTIONS = {
    "--source": dict(required=True, help="input file or folder"),
    "--target": dict(required=True, help="output folder"),
    "--format": dict(
        default="jsonl",
        help="jsonl, lines (a Parquet table of them), or a format such as parquet",
    ),
    "--shard-rows": dict(type=int, default=defaults.SHARD_ROWS, help="rows per shard"),
    "--shards": dict(type=int, default=defaults.EXPORT_SHARDS, help="number of shards"),
    "--parts": dict(
        type=int, help="work in this many parts, and resume after the last finished one"
    ),
    "--infer-schema": dict(
        action="store_true", help="take the schema from the records"
    ),
    "--schema-records": dict(
        type=int,
        help="infer it from only this many, and list the fields that this drops",
    ),
    "--table": dict(required=True, help="name of the SQL table"),
    "--location": dict(help="folder of the SQL table's files"),
    "--report": dict(required=True, help="folder for the lines that are set aside"),
    "--initial": dict(help="reviews that the table starts from, if it is new"),
    "--changes-only": dict(action="store_true", help="write only the changed rows"),
    "--reviews": dict(required=True, help="review delivery"),
    "--products": dict(required=True, help="catalog"),
    "--vectors": dict(required=True, help="vector store"),
    "--query-vectors": dict(
        required=True, help="Parquet table of query_id and embedding"
    ),
    "--batch-rows": dict(
        type=int, default=defaults.BATCH_ROWS, help="review ids per vector batch"
    ),
    "--batch": dict(type=int, nargs="+", help="only these batch numbers"),
    "--add": dict(
        action="store_true", help="keep the batches that the source has no review in"
    ),
    "--batch-range": dict(
        type=int, nargs=2, metavar=("FIRST", "LAST"), help="search only these batches"
    ),
    "--wording": dict(help="reviews from which to show each hit's stars and text"),
    "--indexed": dict(action="store_true", help="--vectors names an index"),
    "--text": dict(required=True, nargs="+", help="query texts"),
    "--neighbors": dict(
        type=int, default=defaults.NEIGHBORS, help="reviews retrieved per query"
    ),
    "--results": dict(
        type=int, default=defaults.TOP_PRODUCTS, help="products per query"
    ),
    "--all-candidates": dict(action="store_true", help="rank every candidate instead"),
    "--inbox": dict(required=True, help="folder in which Parquet files arrive"),
    "--checkpoint": dict(required=True, help="folder of the stream's saved progress"),
    "--interval": dict(
        help="keep running and look for files this often, such as '1 minute'"
    ),
    "--data": dict(required=True, help="folder of input tables"),
    "--output": dict(
        help="new folder for the result as Parquet; without it the first rows are printed"
    ),
    "name": dict(
        choices=named_queries(), metavar="name", help="see the list-queries command"
    ),
}
_MAX_DISPLAY_ROWS = 50
_ENCODER = "encoder"  # placeholder for the mutually exclusive --model and --token-weights options
_STREAM_OPTIONS = ("--inbox", "--target", "--checkpoint", "--interval")
_DELIVERY_OPTIONS = ("--reviews", "--products", "--format")
_STORAGE_OPTIONS = (
    "--target",
    "--initial",
    "--vectors",
    "--batch-rows",
    "--table",
    "--location",
)
_RANKING_OPTIONS = ("--neighbors", "--results", "--output")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, options
        return handler

    return register


@_command("--source", "--format", "--target", "--shard-rows", "--parts")
def _ingest_reviews(spark: SparkSession, args: Namespace) -> None:
    """Stage a review delivery as Parquet shards."""
    if args.parts:
        ResumableIngest(spark, args.target).run(
            _read_source_lines(spark, args), args.parts, args.shard_rows
        )
    else:
        ingest.stage_review_files(
            spark, args.source, args.target, args.format, args.shard_rows
        )


@_command("--source", "--format", "--target", "--infer-schema", "--schema-records")
def _ingest_products(spark: SparkSession, args: Namespace) -> None:
    """Stage a catalog delivery as Parquet."""
    if args.infer_schema or args.schema_records:
        ingest.stage_inferred_products(
            _read_source_lines(spark, args), args.target, args.schema_records
        )
    else:
        ingest.stage_product_files(spark, args.source, args.target, args.format)


@_command("--source", "--target", "--shards", "--output")
def _export_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export reviews as contiguous shards of equal size."""
    return ingest.export_shards(
        read_reviews(spark, args.source), args.target, args.shards
    )


@_command("--source", "--format", "--target", "--initial", "--report", "--changes-only")
def _merge_reviews(spark: SparkSession, args: Namespace) -> None:
    """Merge a review delivery into a review table."""
    table = deliveries.open_review_table(
        spark, args.target, args.initial and read_reviews(spark, args.initial)
    )
    deliveries.merge_reviews(
        table,
        _read_source_lines(spark, args),
        args.report,
        compact=not args.changes_only,
    )


@_command("--source", "--table", "--location")
def _publish_products(spark: SparkSession, args: Namespace) -> None:
    """Publish a staged catalog as a SQL table."""
    _open_product_table(spark, args).publish(spark.read.parquet(args.source))


@_command("--source", "--format", "--table", "--location", "--report")
def _merge_products(spark: SparkSession, args: Namespace) -> None:
    """Merge a catalog delivery into a published table."""
    deliveries.merge_products(
        _open_product_table(spark, args), _read_source_lines(spark, args), args.report
    )


@_command("--source", "--target", "--batch-rows", "--batch", "--add", _ENCODER)
def _embed(spark: SparkSession, args: Namespace) -> None:
    """Embed reviews with the given encoder, overwriting a vector store or writing only some of its batches."""
    inputs = (
        read_reviews(spark, args.source),
        _encoder(spark, args),
        _open_vector_store(spark, args),
    )
    if args.batch:
        embedding.embed_batches(*inputs, args.batch)
    elif args.add:
        embedding.add_batches(*inputs)
    else:
        embedding.embed_all(*inputs)


@_command("--source", "--target", "--batch-rows", _ENCODER, "--output")
def _resume_embedding(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode missing, incomplete or stale batches."""
    reviews = read_reviews(spark, args.source)
    return embedding.resume_embedding(
        reviews, _encoder(spark, args), _open_vector_store(spark, args)
    )


@_command("--source", "--target", "--batch-rows", _ENCODER)
def _repair_store(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a vector store with the reviews at row level."""
    embedding.repair_store(
        read_reviews(spark, args.source),
        _encoder(spark, args),
        _open_vector_store(spark, args),
    )


@_command("--target", "--batch-rows", "--output")
def _compact_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a vector store to one file per batch."""
    return embedding.compact_store(_open_vector_store(spark, args))


@_command("--vectors", "--target")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build an approximate nearest neighbor index over a vector store, or sync an existing index with the store."""
    vectors = read_vectors(spark, args.vectors)
    index = VectorIndex(spark, args.target)
    fingerprint = read_encoder_fingerprint(spark, args.vectors)
    if index.exists():
        index.add(vectors, fingerprint)
        index.remove(
            index.entries().select("review_id").join(vectors, "review_id", "left_anti")
        )
    else:
        VectorIndex.build(vectors, args.target, encoder=fingerprint)


@_command(
    "--text",
    "--vectors",
    "--indexed",
    "--batch-range",
    "--wording",
    _ENCODER,
    "--neighbors",
    "--output",
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the reviews nearest to query texts."""
    hits = _build_recommender(spark, args, _batch_range(args)).search(
        _build_queries(spark, args)
    )
    if not args.wording:
        return hits
    return fetch_columns(
        hits,
        read_reviews(spark, args.wording).select("review_id", "rating", "text"),
        "review_id",
    )


@_command(
    "--text",
    "--vectors",
    "--batch-range",
    "--products",
    _ENCODER,
    *_RANKING_OPTIONS,
    "--all-candidates",
)
def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend products for query texts, from a vector store and a staged catalog."""
    inputs = (
        _build_queries(spark, args),
        _encoder(spark, args),
        args.vectors,
        args.products,
    )
    return recommend_from_files(
        *inputs, args.neighbors, _count(args), _batch_range(args)
    )


@_command(
    "--text",
    "--vectors",
    "--indexed",
    "--table",
    "--location",
    _ENCODER,
    *_RANKING_OPTIONS,
    "--all-candidates",
)
def _recommend_from_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend products for query texts, with flattened columns from a SQL table."""
    queries = _build_queries(spark, args)
    table = _open_product_table(spark, args)
    return _build_recommender(spark, args).recommend_from_table(
        queries, table, _count(args)
    )


@_command(
    "--source", "--vectors", "--indexed", "--products", _ENCODER, *_RANKING_OPTIONS
)
def _answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a search request log as a batch."""
    requests = spark.read.parquet(args.source)
    products = spark.read.parquet(args.products)
    return _build_recommender(spark, args).answer(requests, products, args.results)


@_command(
    *_DELIVERY_OPTIONS, "--text", "--target", "--table", _ENCODER, *_RANKING_OPTIONS
)
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from raw deliveries to recommendations, skipping completed stages."""
    reviews, products = (
        read_delivery(spark, path, args.format)
        for path in (args.reviews, args.products)
    )
    queries = _build_queries(spark, args)
    encoder = _encoder(spark, args)
    return recommend_from_deliveries(
        reviews,
        products,
        queries,
        encoder,
        args.target,
        args.table,
        args.neighbors,
        args.results,
    )


@_command(
    *_DELIVERY_OPTIONS,
    *_STORAGE_OPTIONS,
    "--report",
    "--text",
    _ENCODER,
    *_RANKING_OPTIONS,
)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge two deliveries into the review table at --target, its vectors and the SQL table, then recommend."""
    reviews = deliveries.open_review_table(
        spark, args.target, args.initial and read_reviews(spark, args.initial)
    )
    targets = (
        reviews,
        VectorStore(spark, args.vectors, args.batch_rows),
        _open_product_table(spark, args),
    )
    sources = (
        read_delivery(spark, path, args.format)
        for path in (args.reviews, args.products)
    )
    queries = _build_queries(spark, args)
    encoder = _encoder(spark, args)
    return refresh(
        *targets, *sources, queries, encoder, args.report, args.neighbors, args.results
    )


@_command("--target")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a versioned table that no new reader uses, for a retention job to remove."""
    print(*VersionedTable(spark, args.target).superseded(), sep="\n")


@_command(*_STREAM_OPTIONS)
def _stream_reviews(spark: SparkSession, args: Namespace) -> None:
    """Stage a stream of raw review lines."""
    _run_streaming_job(
        spark, args, schemas.LINES, intake.ReviewIngestJob(spark, args.target)
    )


@_command(*_STREAM_OPTIONS, "--products")
def _stream_products(spark: SparkSession, args: Namespace) -> None:
    """Merge a stream of raw catalog lines into a table initialized from --products."""
    job = intake.CatalogIngestJob(spark, args.target, spark.read.parquet(args.products))
    _run_streaming_job(spark, args, schemas.LINES, job)


@_command(*_STREAM_OPTIONS, "--batch-rows", _ENCODER)
def _stream_vectors(spark: SparkSession, args: Namespace) -> None:
    """Encode a stream of reviews into a vector store."""
    _run_streaming_job(
        spark,
        args,
        schemas.REVIEWS,
        intake.VectorIngestJob(_encoder(spark, args), _open_vector_store(spark, args)),
    )


@_command(
    *_STREAM_OPTIONS,
    "--vectors",
    "--indexed",
    "--products",
    _ENCODER,
    *_RANKING_OPTIONS,
)
def _stream_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a stream of search requests."""
    products = spark.read.parquet(args.products)
    job = searches.SearchRequestJob(
        _build_recommender(spark, args), products, args.target, args.results
    )
    return _run_streaming_job(spark, args, schemas.SEARCH_REQUESTS, job)


@_command(*_STREAM_OPTIONS, "--query-vectors", "--products", *_RANKING_OPTIONS)
def _stream_standing_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update saved search results as review vectors arrive."""
    queries = spark.read.parquet(args.query_vectors)
    products = spark.read.parquet(args.products)
    job = searches.SavedSearchJob(
        queries, products, args.target, args.neighbors, args.results
    )
    return _run_streaming_job(spark, args, schemas.REVIEW_VECTORS, job)


@_command(*_STREAM_OPTIONS, "--output")
def _stream_product_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update product scores as reviews arrive."""
    return _run_streaming_job(
        spark, args, schemas.REVIEWS, leaderboards.ProductScoresJob(spark, args.target)
    )


@_command(*_STREAM_OPTIONS, "--output")
def _stream_monthly_leaders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the top products per month as reviews arrive."""
    return _run_streaming_job(
        spark,
        args,
        schemas.REVIEWS,
        leaderboards.MonthlyLeaderboardJob(spark, args.target),
    )


@_command(*_STREAM_OPTIONS, "--output")
def _stream_popular_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the most frequent searches per day as requests arrive."""
    return _run_streaming_job(
        spark,
        args,
        schemas.SEARCH_REQUESTS,
        leaderboards.PopularSearchesJob(spark, args.target),
    )


@_command("name", "--data", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return named_queries()[args.name](spark, args.data)


def _read_source_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_delivery(spark, args.source, args.format)


def _open_product_table(spark: SparkSession, args: Namespace) -> ProductTable:
    return ProductTable(spark, args.table, args.location)


def _open_vector_store(spark: SparkSession, args: Namespace) -> VectorStore:
    return VectorStore(spark, args.target, args.batch_rows)


def _encoder(spark: SparkSession, args: Namespace) -> Encoder:
    if args.model:
        return pretrained_encoder(spark, args.model)
    return TokenEncoder(spark.read.parquet(args.token_weights))


def _build_recommender(
    spark: SparkSession, args: Namespace, batches: range | None = None
) -> Recommender:
    if args.indexed and batches is not None:
        raise ValueError("An index is not divided into batches")
    encoder = _encoder(spark, args)
    vectors = (
        VectorIndex(spark, args.vectors)
        if args.indexed
        else read_vectors_for_encoder(encoder, spark, args.vectors, batches)
    )
    return Recommender(encoder, vectors, args.neighbors)


def _batch_range(args: Namespace) -> range | None:
    return args.batch_range and range(args.batch_range[0], args.batch_range[1] + 1)


def _build_queries(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(args.text, start=1)), "query_id bigint, text string"
    )


def _count(args: Namespace) -> int | None:
    return None if args.all_candidates else args.results


def _run_streaming_job(
    spark: SparkSession, args: Namespace, schema: StructType, job: StreamJob
) -> DataFrame:
    run_stream(
        job.writer(read_parquet_stream(spark, args.inbox, schema)),
        args.checkpoint,
        args.interval,
    )
    return job.result()


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """If there is a ``rank`` column, sort by the grouping columns that precede it and then by rank."""
    columns = df.columns
    return df.orderBy(columns[: columns.index("rank") + 1]) if "rank" in columns else df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Review search and product ranking."
    )
    parser.add_argument("--master", help="Spark master, if not the configured one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list-queries", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            if option == _ENCODER:
                encoder_group = subparser.add_mutually_exclusive_group(required=True)
                encoder_group.add_argument(
                    "--model", help="folder of an ONNX sentence model"
                )
                encoder_group.add_argument(
                    "--token-weights", help="Parquet table of token weights"
                )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = _COMMANDS[args.command][0](spark, args)
    if result is not None and args.output:
        write_table(result, args.output)
    elif result is not None:
        _sort_by_rank(result).show(_MAX_DISPLAY_ROWS, truncate=40)
