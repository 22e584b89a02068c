import random

import numpy as np
import pytest

from shelfrank.llm import census
from shelfrank.llm.substrings import merge_windows, remove_repeated_passages
from shelfrank.llm.words import window_hashes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    split_words,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sorted(results, key=str)


def assert_equals_brute_force(spark, rows, window_size):
    deduplicated_rows = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "n_words", "cut"), window_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_rows
    ]
    assert sorted(actual, key=str) == brute_force_deduplicate(rows, window_size)
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_window_hash_is_position_independent():
    hashes = window_hashes(b"a b c x a b c b a c".split(), 3).T.tolist()
    assert hashes[0] == hashes[4] and len(set(map(tuple, hashes))) == len(hashes) - 1


def test_merges_overlapping_and_adjacent_windows():
    assert merge_windows(np.array([0, 1, 4, 8]), 3) == [(0, 7), (8, 11)]


@pytest.mark.parametrize("window", [1, 6, 13])
def test_matches_brute_force_on_random_texts_across_many_buckets(
    spark, monkeypatch, window
):
    monkeypatch.setattr(census, "HASHES_PER_BUCKET", 100)
    monkeypatch.setattr(census, "_PORTION_BYTES", 500)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "A\n", "a\t"], k=rng.randrange(80)))
        for _ in range(150)
    ]
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(-500, 500), 150), texts)), window
    )


def test_matches_brute_force_on_edge_cases_frequent_passages_and_long_text(spark):
    passage = generate_prose(0, 60)
    long_text = generate_prose(1, 200_000)
    rows = [
        (doc_id, f"{generate_prose(doc_id, 9)} {passage} é")
        for doc_id in range(10, 400)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, passage),
        (5, long_text),
        (2**62, f"{long_text} end"),
        (7, passage),
        (7, passage),
    ]
    assert_equals_brute_force(spark, [*rows, (399, generate_prose(2, 30))], 13)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "x y z"), (2, " a\n\nx y z b\tc x y z"), (3, None)]
    _, second, third = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert (second.text, list(map(tuple, second.removed))) == (
        " a\n\nb\tc ",
        [(1, 4), (6, 9)],
    )
    assert third.text is None


def test_hot_key_is_distributed_across_buckets():
    skewed_hashes = np.full(8000, 42)
    blocks = census._combine(
        skewed_hashes, skewed_hashes, np.arange(8000), 8, spare_first=True
    )
    assert max(map(len, blocks["settled"].to_pylist())) < 1200
