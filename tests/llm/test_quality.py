import random
import re
from collections import Counter

from pyspark.sql.functions import col

from shelfrank.llm.quality import (
    RULES,
    Rule,
    estimate_rules,
    filter_by_quality,
    evaluate_quality,
)
from shelfrank.llm.queries import REPORTED_MEASURES
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    split_words,
    with_conflicting_columns,
)

GOOD_TEXT = generate_prose(0, 100)
# Deliberately corrupted synthetic texts, keyed by the quality rule that each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 19),
    "repeated_passages": f"{GOOD_TEXT} {generate_prose(2, 40)} {generate_prose(2, 40)}",
    "repeated_lines": GOOD_TEXT + "\nmenu" * 4,
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "word_length": GOOD_TEXT.replace(" ", "x" * 20 + " "),
    "shouting": GOOD_TEXT.upper(),
    "digits": GOOD_TEXT.replace(" ", "123456 "),
    "letterless_words": GOOD_TEXT.replace(" ", " -- "),
    "small_vocabulary": " ".join(
        random.Random(0).choices(GOOD_TEXT.split()[:12], k=200)
    ),
}


def measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "😀\xa0é\x0bx\x1c#\r\n😀\r\n😀\r",
        generate_prose(1, 60_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(5, 200, 3)
    ]
    rows = evaluate_quality(
        documents(spark, enumerate(texts)), report=REPORTED_MEASURES
    ).collect()
    assert [tuple(row[name] for name in REPORTED_MEASURES) for row in rows] == list(
        map(measures, texts)
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in RULES}
    rows = evaluate_quality(
        documents(spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()]))
    ).collect()
    assert [(row.kept, row.rejected_by) for row in rows] == [
        (True, None),
        *((False, name) for name in LOW_QUALITY_TEXTS),
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        Rule("dear_and_idle", lambda measure: measure("n_repeat_words") < 0),
        Rule("dear", lambda measure: measure("n_repeat_words") > 3000),
        Rule("cheap", lambda measure: measure("n_words") > 3000),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 1000 + doc_id % 2 * 1000)} " * 2)
            for doc_id in range(200)
        ],
    )
    estimates = estimate_rules(docs_df, rules)
    assert [estimate.rule.name for estimate in estimates] == [
        "cheap",
        "dear",
        "dear_and_idle",
    ]
    assert [round(estimate.selectivity, 1) for estimate in estimates] == [0.5, 0.5, 0]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (None, GOOD_TEXT), (3, GOOD_TEXT), (3, GOOD_TEXT)],
        ),
        "kept",
        "trace",
    )
    assert [row.kept for row in evaluate_quality(docs_df).collect()] == [
        False,
        False,
        True,
        True,
        True,
    ]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.collect() == docs_df.filter(col("text") == GOOD_TEXT).collect()
    assert_conflicting_columns_preserved(filtered_df.collect())
    assert evaluate_quality(documents(spark, [])).collect() == []
