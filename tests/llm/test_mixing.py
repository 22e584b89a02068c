import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from shelfrank.llm.mixing import (
    CorpusMixture,
    permute_index,
    weights_by_name,
    cyclic_weights,
)
from shelfrank.llm.queries import source_mix
from tests.helpers import get_query_plan, to_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    split_words,
    with_conflicting_columns,
)

WEIGHTS = cyclic_weights([5, 2, 1])


def numbered_text(doc_id: int, num_words: int) -> str:
    return "".join(f"{doc_id}:{i}" + " \n"[i % 2] for i in range(num_words))


def assert_targets_met(rows) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)
    }, {}
    while weights:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            name: 3 * sizes[name]
            for name, weight in weights.items()
            if weight * scale > 3 * sizes[name]
        }
        targets |= capped_targets or {
            name: weight * scale for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "hot", "é", "", None], [1, 4, 30, 12, 5, 5], k=400)
    rows = [
        (doc_id, numbered_text(doc_id, rng.randrange(90)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (500, None, None, "a"),
        (501, " ", None, "empty"),
        (None, "no id", None, "Z"),
        *[(502, "x y", "", "Z")] * 3,
    ]
    return with_conflicting_columns(
        documents(
            spark, [*rows, *edge_cases, (503, numbered_text(503, 20_000), "en", "hot")]
        ),
        "cuts",
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return CorpusMixture(corpus, WEIGHTS, block_words=16, shard_blocks=100)


def test_permutations_are_valid_for_any_size_and_uncorrelated_across_keys(spark):
    sizes_df = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 500) for key in (0, 1)],
        "size long, key long",
    )
    size = col("size")
    permutations_df = sizes_df.select(
        transform(
            sequence(lit(0), size - 1), lambda i: permute_index(i, size, col("key"))
        )
    )
    permutations = [permutation for (permutation,) in permutations_df.collect()]
    assert all(
        sorted(permutation) == [*range(len(permutation))]
        for permutation in permutations
    )
    assert (
        np.abs(np.corrcoef([range(500), *permutations[-2:]]) - np.eye(3)).max() < 0.15
    )


def test_each_source_meets_target_word_count(corpus, mix):
    assert "Python" not in get_query_plan(mix.documents())
    rows = mix.documents().collect()
    assert len(rows) == corpus.count()
    assert_targets_met(rows)


def test_mixture_is_deterministic_regardless_of_partitioning(corpus, mix):
    repartitioned_mix = CorpusMixture(
        corpus.repartition(5), WEIGHTS, block_words=16, shard_blocks=100
    )
    assert to_sorted_rows(repartitioned_mix.documents()) == to_sorted_rows(
        mix.documents()
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    counts = mix.shard_counts().collect()
    last_shard = max(row.shard for row in counts)
    assert {
        sum(row.blocks for row in counts if row.shard == shard)
        for shard in range(last_shard)
    } == {100}
    hot_counts = np.array(
        [row.blocks for row in counts if row.source == "hot" and row.shard < last_shard]
    )
    assert (
        0.4 < hot_counts.var() / (hot_counts.mean() * (1 - hot_counts.mean() / 100)) < 2
    )


def test_blocks_and_mixed_documents_contain_sampled_words(corpus, mix):
    blocks = mix.blocks().collect()
    mixed_docs = mix.mixed_documents().collect()
    words_by_block = [
        [word for part in block.parts for word in split_words(part.text)]
        for block in blocks
    ]
    assert Counter(word for words in words_by_block for word in words) == Counter(
        word for row in mixed_docs for word in split_words(row.text)
    )
    assert (
        max(map(len, words_by_block)) == 16
        and sum(len(words) < 16 for words in words_by_block) <= 18
    )
    expected_counts = Counter()
    actual_counts = Counter()
    for row in mix.documents().collect():
        expected_counts[row.doc_id] += row.taken
    for row in mixed_docs:
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == expected_counts
    assert {row for row in mixed_docs if row.source == "Z"} == set(
        corpus.filter("source = 'Z' AND text != ''").collect()
    )
    assert_conflicting_columns_preserved(mixed_docs)


def test_weights_by_name_excludes_unlisted_sources(spark):
    docs_df = documents(
        spark,
        [(i, numbered_text(i, 100), None, source) for i, source in enumerate("abc")],
    )
    mix = CorpusMixture(docs_df, weights_by_name({"a": 4, "b": 1}), scale=0.5)
    assert to_sorted_rows(mix.documents().select("source", "taken")) == [
        ("a", 120),
        ("b", 30),
        ("c", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    mix = CorpusMixture(documents(spark, rows), WEIGHTS)
    assert to_sorted_rows(mix.documents()) == [(1, None, 0, 0, 0.0, 0)] * len(rows)
    assert mix.mixed_documents().collect() == []


def test_sample_corpus_meets_target_word_counts(spark, data_dir):
    assert_targets_met(source_mix(spark, data_dir).collect())
