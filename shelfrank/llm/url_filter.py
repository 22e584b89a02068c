"""Filter URLs against allowlists and blocklists of any size, without joining the pages to the lists.

Each URL is expanded into a few candidate lookup keys, and a Bloom filter cascade runs an exact membership test
on each key.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfrank.functions.ranges import integer_array_literal
from shelfrank.llm.bloom_cascade import with_matched_keys
from shelfrank.llm.frames import evaluate_once

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate pornography, gambling, pharmacy spam, piracy, spam and advertising.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "escorts", "porn", "porno", "xxx"),
    *("bets", "betting", "casino", "casinos", "gambling", "jackpot", "poker"),
    *("cialis", "pills", "viagra"),
    *("keygen", "malware", "phishing", "warez"),
    *("ads", "adserver", "spam"),
)

_WORD = "word"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``blocked_word`` and ``verdict`` columns for each ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence; ties go to block
    rules, then to the last in code point order. If no rule matches, a host is blocked when one of its words is in
    ``blocked_words``.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. A null rule path is treated as
    empty, and rules without a host or a valid verdict are ignored. Rows are evaluated independently. Other columns
    pass through, unless an output column of the same name overwrites them.
    """
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    words_df = pages.sparkSession.range(1).select(
        explode(lit(list(blocked_words)).cast("array<string>"))
    )
    rule_keys = rules.select(
        _build_rule_key(col("verdict"), col("host"), col("path")).alias("key")
    ).union(
        words_df.select(_build_rule_key(lit(_WORD), _ascii_lower(col("col")), lit("")))
    )
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    host_depths, path_lengths = rules.agg(
        collect_set(size(_split_host_labels(col("host")))),
        collect_set(F.length("path")),
    ).first()

    url = coalesce("url", lit(""))
    parsed_df = pages.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    candidate_keys = concat(
        _candidate_rule_keys(col("host"), col("path"), host_depths, path_lengths),
        _word_keys(col("host")),
    )
    matched_df = with_matched_keys(
        parsed_df.withColumn("keys", candidate_keys), rule_keys
    ).withColumn("found", transform("found", _parse_rule_key))
    best_rule = array_max(F.filter("found", lambda entry: entry.kind != _WORD))
    blocked_word = array_min(
        F.filter("found", lambda entry: entry.kind == _WORD).target
    )
    result = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", best_rule.target)
        .withField("blocked_word", blocked_word)
        .withField(
            "verdict",
            coalesce(
                best_rule.kind, when(blocked_word.isNull(), ALLOW).otherwise(BLOCK)
            ),
        )
    )
    return matched_df.select(result.alias("row")).select("row.*")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _build_rule_key(kind: Column, host: Column, path: Column) -> Column:
    """Join the key parts with ``#``, which cannot appear in a host or path."""
    return concat_ws("#", kind, host, path)


def _parse_rule_key(key: Column) -> Column:
    """Parse a key into a struct ordered so that the highest-precedence rule is the maximum."""
    parts = split(key, "#")
    target = concat(parts[1], parts[2])
    return struct(F.length(target), parts[0].alias("kind"), target.alias("target"))


def _candidate_rule_keys(
    host: Column, path: Column, host_depths: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Return the key of every rule that could match, limited to the given host depths and path lengths."""

    def filter_at_most(values: Sequence[int], limit: Column) -> Column:
        values_array = integer_array_literal(values or [1]).cast("array<int>")
        return evaluate_once(
            limit,
            lambda max_value: F.filter(values_array, lambda value: value <= max_value),
        )

    def build_suffix_keys(suffix: Column) -> Column:
        def build_verdict_keys(length: Column) -> Column:
            return array(
                *(
                    _build_rule_key(lit(verdict), suffix, left(path, length))
                    for verdict in (ALLOW, BLOCK)
                )
            )

        return flatten(
            transform(filter_at_most(path_lengths, F.length(path)), build_verdict_keys)
        )

    valid_depths = filter_at_most(host_depths, size(_split_host_labels(host)))
    suffixes = transform(
        valid_depths,
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    return flatten(transform(suffixes, build_suffix_keys))


def _word_keys(host: Column) -> Column:
    words = array_distinct(regexp_extract_all(host, lit(r"\p{L}+"), 0))
    return transform(words, lambda word: _build_rule_key(lit(_WORD), word, lit("")))
