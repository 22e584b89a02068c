"""Queries that apply the corpus operators to the full ``documents`` or ``pages`` table in a dataset folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    sha2,
    size,
    transform,
)

from shelfrank.execution import spread
from shelfrank.llm import pii, quality
from shelfrank.llm.jaccard_join import _node_id
from shelfrank.llm.language_id import identify_languages, train_language_model
from shelfrank.llm.mixing import CorpusMixture, cyclic_weights
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.substrings import remove_repeated_passages
from shelfrank.llm.url_filter import ALLOW, BLOCK, filter_urls
from shelfrank.llm.words import split_words
from shelfrank.sources.dataset import Dataset

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).path(name))


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    is_held_out = (
        (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    documents = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out, "text", "lang"
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(spread(documents.drop("lang")), model).drop("text")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's plain PII spans, plus all ``spans``, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: span.plain)
    spans_df = pii.find_personal_data(spread(_read_document_texts(spark, folder)))
    digest = sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_plain_spans, pii.PII_TYPES),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails the base rules, and whether it passes the full cascade."""
    evaluated_df = quality.evaluate_quality(
        _read_document_texts(spark, folder), report=REPORTED_MEASURES
    )
    base_failed = greatest(*(rule.rejects(col) for rule in quality.BASE_RULES)).alias(
        "base_failed"
    )
    return evaluated_df.select("doc_id", *REPORTED_MEASURES, base_failed, "kept")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in an earlier document, and hash the remaining text."""
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256).alias("kept_sha256")
    return remove_repeated_passages(spread(_read_document_texts(spark, folder))).select(
        "doc_id", "n_words", "n_removed", digest
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(spread(_read_document_texts(spark, folder)))


def classify_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the words in its hostname."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    classified_df = filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rules_df
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document when ``SOURCE_WEIGHTS`` are assigned to sources round-robin."""
    mixture = CorpusMixture(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mixture.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def cluster_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return _node_id(spread(_read_document_texts(spark, folder))).classes()


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
