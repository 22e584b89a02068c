"""Tests for the named corpus queries, run on the sample tables."""

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from shelfrank.llm import queries, queries_sql
from tests.helpers import assert_same_table, get_query_plan

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower()
    for name in vars(queries_sql)
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries_sql, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir), expected)


def test_language_prediction_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predict_document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)


def test_quality_rules_reject_documents_labelled_low_quality(spark, data_dir):
    report_df = queries.quality_report(spark, data_dir)
    assert not any(
        node in get_query_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )
    labelled_df = report_df.filter(~col("base_failed")).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
