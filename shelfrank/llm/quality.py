"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL functions.

A document is dropped if any rule rejects it, so rule order affects only the cost. Each rule's cost and selectivity
are measured on a sample, and the rules with the most rejections per nanosecond are evaluated first. The cascade is
a single ``CASE`` expression, which stops at the first rejection. There is no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.llm.frames import evaluate_once
from shelfrank.llm.words import WORD, split_words

REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000

_NON_ALPHA_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(
        values, lambda array: size(array) - size(array_distinct(array))
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by repeatedly doubling the width. The window size must be a power of two."""

    def double_width(hashes: Column, width: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return shiftleft(left, width).bitwiseXOR(right)

        return evaluate_once(
            hashes,
            lambda array: zip_with(
                array, F.slice(array, width + 1, size(array)), combine_hashes
            ),
        )

    widths = [2**power for power in range(REPEAT_WINDOW.bit_length() - 1)]
    return array_compact(
        reduce(double_width, widths, transform(words, lambda word: xxhash64(word)))
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by windows that occur at least twice, in O(n log n) time.

    A hash check rules out most texts. For the rest, the windows themselves are sorted so duplicates are adjacent.
    """

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("run"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return (get(sorted_windows, index - 1).run == window.run) | (
                get(sorted_windows, index + 1).run == window.run
            )

        return sort_array(F.filter(sorted_windows, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    windows = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_window)
    has_no_duplicates = (size(words) <= REPEAT_WINDOW) | (
        _count_duplicates(_window_hashes(words)) == 0
    )
    return when(has_no_duplicates, 0).otherwise(
        evaluate_once(
            evaluate_once(sort_array(windows), find_duplicate_starts),
            count_covered_words,
        )
    )


# Metrics available to the rules, each computed from a non-null text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: F.length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_digits": lambda text, words: regexp_count(text, lit("[0-9]")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_distinct_words": lambda text, words: size(array_distinct(words)),
    "n_letterless_words": lambda text, words: regexp_count(
        text, lit(_NON_ALPHA_WORD_PATTERN)
    ),
    "n_repeat_words": lambda text, words: _count_repeated_window_words(words),
}

MetricLookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` builds its rejection predicate from a function that looks up ``METRICS`` by name."""

    name: str
    rejects: Callable[[MetricLookup], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """The fraction of sampled documents that a rule rejects, and its mean cost per document."""

    rule: Rule
    selectivity: float
    nanoseconds: float

    @property
    def rejections_per_nanosecond(self) -> float:
        return self.selectivity / self.nanoseconds


BASE_RULES = (
    Rule("too_short", lambda metric: metric("n_words") < 20),
    Rule(
        "repeated_passages",
        lambda metric: 100 * metric("n_repeat_words") > 30 * metric("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "repeated_lines", lambda metric: 2 * metric("n_dup_lines") > metric("n_lines")
    ),
    Rule("symbols", lambda metric: 5 * metric("n_symbols") > metric("n_words")),
    Rule(
        "word_length",
        lambda metric: ~try_divide(metric("word_chars"), metric("n_words")).between(
            2.5, 15
        ),
    ),
    Rule(
        "shouting", lambda metric: 5 * metric("n_capitals") > 2 * metric("word_chars")
    ),
    Rule("digits", lambda metric: 5 * metric("n_digits") > 2 * metric("word_chars")),
    Rule(
        "letterless_words",
        lambda metric: 5 * metric("n_letterless_words") > 2 * metric("n_words"),
    ),
    # The vocabulary of prose grows faster than the square root of its length.
    Rule(
        "small_vocabulary",
        lambda metric: metric("n_distinct_words") < 2 * sqrt(metric("n_words")),
    ),
)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile ``rules`` on about ``sample_rows`` random documents and return their estimates in cascade order.

    A single pass evaluates every rule on every sampled text and reads the JVM clock between rules. The
    ``precomputed`` metrics are needed anyway, so they do not count towards a rule's cost. Selectivities are smoothed
    so that rules with no rejections are ordered by cost. Empty input preserves the given order.
    """

    def time_rules(metric: MetricLookup) -> Column:
        predicates = [lit(False), *(rule.rejects(metric) for rule in rules)]
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        return F.array(
            *(
                struct(predicate.alias("rejects"), nano_time.alias("done"))
                for predicate in predicates
            )
        )

    sample_df = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    trace = col("trace")
    aggregations = [
        struct(
            (count_if(trace[step].rejects) + 0.5) / (count("*") + 1),
            greatest(avg(trace[step].done - trace[step - 1].done), lit(1.0)),
        )
        for step in range(1, len(rules) + 1)
    ]
    rule_stats = (
        sample_df.select(_with_metrics(precomputed, time_rules).alias("trace"))
        .agg(F.array(*aggregations))
        .first()[0]
    )
    estimates = [RuleEstimate(rule, *stats) for rule, stats in zip(rules, rule_stats)]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_nanosecond)


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report``, all computed from the full ``text``.

    ``rejected_by`` names the first rule in the cascade that rejects the row, and is null for a kept row. If several
    rules would reject it, the value depends on measured timings; ``kept`` is always deterministic. A null text is
    treated as empty, and both are too short. Rows are evaluated independently, so duplicates get the same result.
    Other columns pass through, unless they share a name with an output column.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(documents, rules, report)
    ]

    def build_result(metric: MetricLookup) -> Column:
        return struct(
            *(metric(name).alias(name) for name in report),
            _first_rejecting_rule(ordered_rules, metric).alias("rule")
        )

    result = col("kept")
    output_columns = {
        **{name: result[name] for name in report},
        "rejected_by": result.rule,
        "kept": result.rule.isNull(),
    }
    # Using a generator (explode) computes the struct once, no matter how many fields a downstream filter reads.
    return documents.withColumn(
        "kept", explode(F.array(_with_metrics(report, build_result)))
    ).withColumns(output_columns)


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with their columns unchanged."""
    ordered_rules = [estimate.rule for estimate in estimate_rules(documents, rules)]
    return documents.filter(
        _with_metrics(
            (), lambda metric: _first_rejecting_rule(ordered_rules, metric)
        ).isNull()
    )


def _first_rejecting_rule(rules: Sequence[Rule], metric: MetricLookup) -> Column:
    empty_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.rejects(metric), rule.name), rules, empty_case
    )


def _with_metrics(
    precomputed: Sequence[str], build_expr: Callable[[MetricLookup], Column]
) -> Column:
    """Apply ``build_expr`` to the metrics of the ``text`` column.

    The words and the ``precomputed`` metrics are evaluated once; other metrics are evaluated on demand.
    """
    text = coalesce("text", lit(""))

    def bind_metrics(
        words: Column, bound_metrics: Mapping[str, Column], remaining: Sequence[str]
    ) -> Column:
        def get_metric(name: str) -> Column:
            return (
                bound_metrics[name]
                if name in bound_metrics
                else METRICS[name](text, words).cast("long")
            )

        if not remaining:
            return build_expr(get_metric)
        return evaluate_once(
            get_metric(remaining[0]),
            lambda value: bind_metrics(
                words, {**bound_metrics, remaining[0]: value}, remaining[1:]
            ),
        )

    return evaluate_once(
        split_words(text), lambda words: bind_metrics(words, {}, precomputed)
    )
