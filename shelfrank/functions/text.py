"""Column expressions for tokenizing text and serializing nested values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    to_json,
    unhex,
    when,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"


def has_text(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Returns null for null or empty text."""
    return when(has_text(text), regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of a string or binary value, for use as a fixed-length key."""
    return unhex(sha2(text, 256))


def isin_strings(column: str, strings: Iterable[str | None]) -> Column:
    """Like ``isin``, but faster to build for long lists. Strings are hex-encoded to prevent SQL injection."""
    in_list = ", ".join(
        f"string(X'{string.encode().hex()}')"
        for string in sorted(set(strings) - {None})
    )
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)


def comma_joined(strings: Column) -> Column:
    """Join an array with commas, without escaping. Null elements become empty strings."""
    return array_join(strings, ",", "")


def without_line_feeds(text: Column) -> Column:
    """Remove line feed characters from ``text``."""
    return replace(text, lit("\n"), lit(""))


def compact_json(value: Column) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
