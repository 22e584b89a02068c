import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import array_remove, col, lit, sequence

from shelfrank.llm import token_groups
from shelfrank.llm.components import connected_components
from shelfrank.llm.jaccard_join import _node_id
from tests.helpers import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_jaccard_join(
    texts: list[str | None], width: int = 5
) -> tuple[list[tuple], list[tuple]]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 4 * len(shingle_sets[i] & shingle_sets[j])
        >= 3 * len(shingle_sets[i] | shingle_sets[j])
    ]
    labels = list(range(len(shingle_sets)))
    for i, j, _ in edges:
        min_label, max_label = sorted((labels[i], labels[j]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ], edges


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicate_clusters_chains_and_boilerplate_match_brute_force(
    spark, either_plan
):
    base_text = generate_prose(0, 120)
    chain_words = generate_prose(1, 400).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_prose(seed, seed % 30)} {generate_prose(2, 50)}"
        for seed in range(100, 160)
    ]
    texts += [base_text] * 20 + [
        base_text.upper(),
        None,
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    assert_rows(
        _node_id(documents(spark, enumerate(texts)), group_size=16).classes(),
        brute_force_jaccard_join(texts)[0],
    )


def test_dense_small_sets_yield_each_pair_once_with_inclusive_threshold(spark):
    rng = random.Random(3)
    texts = sorted(
        {
            " ".join(sorted(rng.sample("abcdefghijklmn", rng.randint(1, 9))))
            for _ in range(200)
        }
    )
    expected_clusters, expected_pairs = brute_force_jaccard_join(texts, width=1)
    assert any(similarity == 0.75 for _, _, similarity in expected_pairs)
    join = _node_id(documents(spark, enumerate(texts)), shingle_words=1, group_size=8)
    assert_rows(join.pairs(), expected_pairs)
    assert_rows(join.classes(), expected_clusters)


def test_handles_edge_case_rows(spark):
    text_a = generate_prose(0, 50)
    text_b = generate_prose(1, 50)
    long_text = generate_prose(2, 150_000)
    rows = [
        (3, text_a),
        (3, text_a),
        (9, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, None),
        (5, None),
        (6, None),
    ]
    join = _node_id(
        with_conflicting_columns(
            documents(
                spark,
                [*rows, (7, long_text), (8, apply_random_edits(long_text, 0, 500))],
            ),
            "stays",
        )
    )
    expected_labels = [
        (3, 3),
        (3, 3),
        (9, 3),
        (None, 3),
        (None, None),
        (None, None),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 7),
    ]
    assert_rows(join.classes().drop("n_shingles"), [*expected_labels, (8, 7)])
    assert_rows(join.membership().drop("n_shingles"), [*expected_labels, (8, 8)])
    deduplicated_rows = join.survivors().collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 3, 5, 6, 7]
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert _node_id(documents(spark, [])).classes().collect() == []


def test_candidate_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = token_groups.TokenGroups.links

    def spy_on_links(matrix, candidates, spanning):
        candidate_counts.append(candidates.count())
        return original_links(matrix, candidates, spanning)

    monkeypatch.setattr(token_groups.TokenGroups, "links", spy_on_links)
    tokens = array_remove(sequence(lit(0), lit(59)).cast("array<long>"), col("id") % 60)
    token_sets_df = (
        spark.range(100, 3300)
        .select("id", lit(60).cast("long"), tokens)
        .toDF("node", "size", "tokens")
    )
    components_df = connected_components(
        token_groups.find_spanning_edges(token_sets_df, Fraction(3, 4), group_size=32)
    )
    assert components_df.groupBy("root").count().collect() == [(100, 3199)]
    assert sum(candidate_counts) < 300


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(1, 10**6), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (-1, -2), (-5, -5)], "node long, other long"
    )
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)]
    assert_rows(connected_components(edges_df), [*expected, (-1, -2)])
