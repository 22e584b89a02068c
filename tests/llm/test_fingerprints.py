import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfrank.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
    split_paragraphs,
)
from tests.llm.corpus import generate_prose, table, with_conflicting_columns


def lines(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def compared(spark, pairs):
    old, new = col("old"), col("new")
    versions_df = with_conflicting_columns(
        table(spark, pairs, {"old": pa.string(), "new": pa.string()})
    )
    fingerprints_df = versions_df.withColumns(
        {"first": fingerprint(old), "second": fingerprint(new)}
    )
    fingerprint_diff = compare_fingerprints(col("first"), col("second"))
    return fingerprints_df.withColumns(
        {"direct": compare_versions(old, new), "stored": fingerprint_diff}
    ).collect()


def test_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [
        (lines(range(size)), lines(range(shift, size + 2 * shift)))
        for size in (0, 7, 400)
        for shift in range(40)
    ]
    for row in compared(
        spark, [*pairs, ("a\na\na\nb", "b\na"), (lines(range(30_000)), "other")]
    ):
        old, new = (
            set(paragraph_digests(text.encode())) for text in (row.old, row.new)
        )
        assert (row.direct.removed, row.direct.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.direct.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert row.stored == (
            row.direct[:4] if row.direct.cells == DEFAULT_NUM_CELLS else None
        )
        assert (row.first, row.second) == (
            row.direct.old_fingerprint,
            row.direct.new_fingerprint,
        )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = lines(range(50_000))
    edited, rewritten = compared(
        spark,
        [
            (long_text, long_text + "\nmore"),
            (lines(range(100)), lines(range(100, 200))),
        ],
    )
    assert edited.direct.cells == DEFAULT_NUM_CELLS and len(edited.first) == len(
        rewritten.first
    )
    assert 200 < rewritten.direct.cells <= 1024 and rewritten.stored is None


@pytest.mark.parametrize("stop", [". ", "。"])
def test_edit_in_single_line_text_changes_only_affected_paragraph(spark, stop):
    sentences = [generate_prose(seed, 9) + stop for seed in range(300)]
    old = "".join(sentences)
    new = "".join([*sentences[:100], f"Inserted{stop}", *sentences[100:]])
    assert (
        b"".join(split_paragraphs(old.encode())).replace(b" ", b"")
        == old.replace(" ", "").encode()
    )
    (row,) = compared(spark, [(old, new)])
    assert (
        len(row.stored.removed) <= 1 <= len(row.stored.added) <= 2
        and row.stored.likeness > 0.95
    )


def test_short_and_unpunctuated_lines_are_not_split():
    short_line = b". ".join(b"%d" % i for i in range(50))
    unpunctuated_line = b"word " * 10_000 + b"end"
    assert list(split_paragraphs(b" %b\r\n\n%b" % (short_line, unpunctuated_line))) == [
        short_line,
        unpunctuated_line,
    ]


def test_null_is_treated_as_empty_and_equal_texts_have_equal_fingerprints(spark):
    rows = compared(
        spark,
        [(None, ""), (None, " \n"), ("é\nb", "é\nb"), ("é\nb", "é\nb"), (None, "a")],
    )
    assert [row.first == row.second for row in rows] == [True, True, True, True, False]
    assert [row.direct.likeness for row in rows] == [1, 1, 1, 1, 0]
    assert compared(spark, []) == []
