"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Plain identifiers are matched in the raw text. Transducers then reverse homoglyph, spelled-out digit and at/dot
obfuscation, the normalised text is searched, and its matches are mapped back to source offsets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfrank.blocks import pieces
from shelfrank.llm.transducers import DEOBFUSCATION, NormalisedText
from shelfrank.tasks import map_column

PII_TYPES = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, plain boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PII_PATTERNS = {
    # Starting only at a number's first digit keeps the search linear.
    "ip": re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CONTIGUOUS_CARD_PATTERN = re.compile(r"[0-9](?<![\w.].)[0-9]{12,18}(?!\w)")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each identifier in ``text``, ordered by kind and start.

    Offsets are in code points of the source text, with exclusive ends. A span is ``plain`` if it is a leftmost match
    in the raw text that passes validation for its kind; the others were obfuscated or merged with an adjacent match.
    Spans may overlap. A null or empty text has no spans, and runtime is linear in the text length. Rows are
    processed independently. Other columns pass through, but an existing ``spans`` is overwritten.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[row_slice] for batch in batches for row_slice in pieces(len(batch))
        ):
            yield pa.array(
                [find_pii_spans(text or "") for text in texts.to_pylist()],
                _SPANS_ARROW_TYPE,
            )

    return documents.withColumn(
        "spans", map_column(col("text"), scan_batches, _SPANS_SCHEMA)
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder like ``[EMAIL]``, preserving nulls and other columns.

    A span that starts inside another is removed without its own placeholder.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[row_slice] for batch in batches for row_slice in pieces(len(batch))
        ):
            yield pa.array(
                [_redact_text(text or "") for text in texts.to_pylist()], pa.string()
            )

    return documents.withColumn(
        "text", coalesce(map_column(col("text"), redact_batches, "string"), "text")
    )


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in :func:`find_personal_data`."""
    normalised = NormalisedText(text, DEOBFUSCATION)
    masked_text, spans = normalised.text, []
    for pii_type in PII_TYPES:
        plain_spans = _find_matches(pii_type, text)
        normalised_spans = (
            plain_spans if masked_text is text else _find_matches(pii_type, masked_text)
        )
        masked_text = _mask_spans(masked_text, normalised_spans)
        if pii_type == "card":
            contiguous_spans = [
                match.span()
                for match in _CONTIGUOUS_CARD_PATTERN.finditer(masked_text)
                if _is_valid(pii_type, match[0])
            ]
            masked_text, normalised_spans = (
                _mask_spans(masked_text, contiguous_spans),
                normalised_spans + contiguous_spans,
            )
        source_spans = (normalised.source_span(*span) for span in normalised_spans)
        is_plain_by_span = {
            span: False for span in source_spans if not _is_covered(span, plain_spans)
        } | dict.fromkeys(plain_spans, True)
        spans += [
            (pii_type, *span, is_plain)
            for span, is_plain in sorted(is_plain_by_span.items())
        ]
    return spans


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or ``None`` if it has no PII, to avoid sending unchanged text back to the JVM."""
    parts, cursor = [], 0
    for pii_type, start, end, _ in sorted(
        find_pii_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _find_matches(pii_type: str, text: str) -> list[Span]:
    if pii_type == "email":
        return list(_find_emails(text))
    return [
        match.span()
        for match in _NUMERIC_PII_PATTERNS[pii_type].finditer(text)
        if _is_valid(pii_type, match[0])
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from ``@``, as a left-to-right search is quadratic on long runs of letters."""
    cursor = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain_match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain_match.start()
        if start < cursor:
            cursor = domain_match.end()
            yield start, cursor


def _is_valid(pii_type: str, candidate: str) -> bool:
    if pii_type == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split(".")
        )
    digits = [int(character) for character in candidate if character.isdigit()]
    if pii_type == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask the sorted ``spans`` with newlines so their digits cannot become part of an adjacent match."""
    if not spans:
        return text
    ends = [0, *(end for _, end in spans)]
    masked_parts = (
        text[prev_end:start] + "\n" * (end - start)
        for prev_end, (start, end) in zip(ends, spans)
    )
    return "".join(masked_parts) + text[ends[-1] :]


def _is_covered(span: Span, sorted_spans: list[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and sorted_spans[index - 1][1] >= span[1]
