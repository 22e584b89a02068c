"""Tests for URL filtering. All hostnames are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import array, col, explode

from shelfrank.llm.bloom_cascade import build_cascade, with_matched_keys
from shelfrank.llm.queries import URL_RULES
from shelfrank.llm.url_filter import filter_urls
from shelfrank.session import MAX_BROADCAST_SETTING, session_settings
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def run_url_filter(spark, urls, rules):
    pages_df = with_conflicting_columns(
        table(spark, [(url,) for url in urls], {"url": pa.string()}),
        "host",
        "verdict",
        "flags",
    )
    return filter_urls(
        pages_df,
        table(spark, rules, dict.fromkeys(("verdict", "host", "path"), pa.string())),
    )


def keys(spark, *range_args):
    return spark.range(*range_args).select(col("id").cast("string").alias("key"))


def test_multilevel_bloom_cascade_is_compact_and_exact(spark):
    members_df = keys(spark, 0, 150_000, 7)
    universe_df = keys(spark, 100_000)
    filters = build_cascade(members_df, universe_df, 100_000)
    assert (
        len(filters) >= 3
        and sum(bloom.words.nbytes for bloom in filters) < 2 * 150_000 / 7
    )
    for broadcast_limit in ("1000000", "30000"):
        with session_settings(spark, {MAX_BROADCAST_SETTING: broadcast_limit}):
            result_df = with_matched_keys(
                universe_df.select(array("key").alias("keys")), members_df
            )
        assert sorted(
            int(key) for (key,) in result_df.select(explode("found")).collect()
        ) == [*range(0, 100_000, 7)]


def test_large_rule_set_matches_brute_force_without_join(spark):
    rng = random.Random(0)

    def generate_host_path(num_labels, path_length):
        return (
            ".".join(rng.choices("abc", k=num_labels)),
            ("/" + "".join(rng.choices("xy/", k=5)))[:path_length],
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_path(rng.randint(1, 3), rng.randint(2, 5)),
        )
        for _ in range(200)
    ]
    host_paths = [
        generate_host_path(rng.randint(1, 4), rng.randint(0, 6)) for _ in range(1500)
    ]
    result_df = run_url_filter(
        spark, [f"http://{host}{path}?q" for host, path in host_paths], rules
    )
    assert "Join" not in get_query_plan(result_df) and "Exchange" not in get_query_plan(
        result_df
    )
    for row, (host, path) in zip(result_df.collect(), host_paths, strict=True):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        longest_match = max(
            (
                (len(domain + prefix), verdict, domain + prefix)
                for verdict, domain, prefix in matching_rules
            ),
            default=None,
        )
        assert (row.verdict, row.rule) == (
            longest_match[1:] if longest_match else ("allow", None)
        )


def test_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "com"
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://WWW.Éxample.ORG/Es/?u=http://x.com/de/",
            "www.Éxample.org",
            "/Es/",
            "org/",
            "allow",
        ),
        ("http://example.org", "example.org", "", None, "allow"),
        (
            "http://example.org/en/12#x",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/12#x",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://top-casino.example.com/fr/",
            "top-casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "http://top-casino.example.com/en/",
            "top-casino.example.com",
            "/en/",
            None,
            "block",
        ),
        ("http://roads.example.com/en/", "roads.example.com", "/en/", None, "allow"),
        (f"http://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        (None, "com", "/"),
        ("block", None, "/"),
        ("block", "net", None),
    ]
    rows = run_url_filter(spark, [case[0] for case in cases], rules).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases
    assert_conflicting_columns_preserved(rows)
    assert run_url_filter(spark, [], rules).collect() == []
    assert run_url_filter(spark, ["http://a.org/"], []).first().verdict == "allow"
