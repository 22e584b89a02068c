from collections import Counter

import pytest

import corpus_pipeline
from shelfrank.llm.frames import store
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    split_words,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address and low-quality texts are synthetic test data.
    rows = [(doc_id, generate_prose(doc_id, 100), "en", "b") for doc_id in range(20)]
    rows += [
        (30, f"{generate_prose(30, 99)} jane@example.org", None, "a"),
        (31, f"{generate_prose(1, 100)} more", "en", "b"),
        rows[2],
    ]
    rows += [(40, None, "en", "b"), (41, "", None, None), (42, "$$$ " * 50, "en", "b")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, "unused"), name)
        results[name] = docs_df.collect()
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            assert all(row.n_chars == len(row.text) for row in results[name])
            assert_conflicting_columns_preserved(results[name])

    assert sorted(row.doc_id for row in results["quality_rules"]) == sorted(
        [*range(20), 2, 30, 31]
    )
    assert sorted(row.doc_id for row in results["near_duplicates"]) == [*range(20), 30]
    redacted_texts = {row.text for row in results["personal_data"]}
    assert redacted_texts == {row[1] for row in rows[:20]} | {
        f"{generate_prose(30, 99)} [EMAIL]"
    }
    word_counts = Counter(
        row.source for row in results["source_mix"] for _ in split_words(row.text)
    )
    assert word_counts == {"a": 300, "b": 1800}
    assert Counter(row.doc_id for row in results["packing"]) == Counter(
        row.doc_id for row in results["source_mix"]
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 3),
        ("near_duplicates", 4),
        ("personal_data", 5),
        ("source_mix", 3),
        ("packing", 5),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, count):
    rows = [
        (None, None),
        (1, ""),
        (2, generate_prose(2, 30)),
        (2, generate_prose(2, 30)),
        (None, generate_prose(3, 50_000)),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(documents(spark, rows)), "unused"
    )
    assert (
        result_df.filter("piece = 0") if name == "packing" else result_df
    ).count() == count


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
