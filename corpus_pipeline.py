"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns and recompute ``n_chars`` if they modify the text. Every stage accepts an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.execution import spread
from shelfrank.llm.frames import store
from shelfrank.llm.jaccard_join import _node_id
from shelfrank.llm.mixing import CorpusMixture, cyclic_weights
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.pii import redact_personal_data
from shelfrank.llm.quality import filter_by_quality
from shelfrank.llm.queries import SOURCE_WEIGHTS, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null or empty text is dropped; other columns may be null."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words never count as duplicates."""
    return _node_id(spread(docs)).survivors()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. All rows are kept, and null text stays null."""
    return _with_char_count(redact_personal_data(spread(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole or partial documents by source weight, up to three times each, keeping their original ids.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return _with_char_count(
        CorpusMixture(docs, cyclic_weights(SOURCE_WEIGHTS)).mixed_documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and position in 2,048-token sequences. Null text is treated as empty."""
    return pack_documents(spread(docs), with_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
