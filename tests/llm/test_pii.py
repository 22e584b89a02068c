"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.pii import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from shelfrank.llm.queries import personal_data_report, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"ab@@..._-+ (\n017é😀１\u200b",
    *"4111111111111111,255, at , dot ,[at],one ,x.y,+1 555".split(","),
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            digit * 2 - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": pii_type == "ip"
            and all(int(octet) <= 255 for octet in candidate.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[pii_type]

    matches = (
        (pii_type, match)
        for pii_type in PII_TYPES
        for match in re.finditer(PATTERNS[pii_type], text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_are_leftmost_matches_and_all_spans_are_in_bounds(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane.doe42 at example.org"),
        ("email", "jane @ example.org"),
        ("email", "jаnе＠еxаmplе．оrg"),
        ("email", "ja\u200bne@exam­ple.org"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "４１１１ １１１１ １１１１ 𝟏𝟏𝟏𝟏"),
        ("card", "four one one one 1111 1111 eins eins uno un"),
        ("phone", "plus one 202 dash five five five dash 0143"),
        ("phone", "+1 202‑555‑0143"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguised):
    text = f"😀 ﬁrst\u200b write: {disguised}, thanks"
    assert [
        (pii_type, text[start:end])
        for pii_type, start, end, is_plain in find_pii_spans(text)
        if not is_plain
    ] == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "one or two dot patterns",
        "4111111111111112",
        "1.2.3.456",
        "meet at 5.30",
        "2 @ 3.50",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_detects_all_adjacent_identifiers():
    text = "+1 (202) 555-0143 192.0.2.169 4111111111111111 5555555555554444"
    detected = {text[start:end] for _, start, end, _ in find_pii_spans(text)}
    assert detected == {
        "+1 (202) 555-0143",
        "192.0.2.169",
        "4111111111111111",
        "5555555555554444",
    }


@pytest.mark.parametrize("filler", ["a", "1", "1.", "a@", "+1", "one ", " at a.", "( "])
def test_detects_pii_at_end_of_long_adversarial_text(filler):
    text = filler * 100_000 + "\njane@example.org"
    assert ("email", len(text) - 16, len(text), True) in find_pii_spans(text)


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.cd, a [at] b.cd"),
        (4, "x@192.0.2.1 y"),
        (4, "x@192.0.2.1 y"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans")
    assert [len(row.spans) for row in find_personal_data(docs_df).collect()] == [
        0,
        0,
        2,
        2,
        2,
    ]
    redacted_rows = redact_personal_data(docs_df).collect()
    assert [row.text for row in redacted_rows] == [
        None,
        "",
        "é [EMAIL], [EMAIL]",
        "[EMAIL] y",
        "[EMAIL] y",
    ]
    assert_conflicting_columns_preserved(redacted_rows)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_matches_regex_reference(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_report(spark, data_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
