import random

import numpy as np
import pytest

from shelfrank.llm.language_id import (
    Landmarks,
    identify_languages,
    hash_char_ngrams,
    train_language_model,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ru"],
    "bb": ["ak", "it", "om", "ur"],
    "cc": ["жа", "ло", "ми", "ще"],
}


def generate_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 600 + ["bb"] * 40 + ["cc"] * 2
    rows = [
        (doc_id, generate_text(lang, doc_id), lang) for doc_id, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
        rows[0],
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + edge_cases), "hash", "rank"),
        max_rows=90,
        landmarks=30,
    )


def test_kernel_matches_cosine_similarity_of_char_ngram_sets():
    texts = ["Banana  bread", "bandana", "ärger"]
    padded = [f" {' '.join(text.lower().split())} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngrams]
        for left in ngrams
    ]
    ngram_hashes = [hash_char_ngrams(text, 3) for text in texts]
    assert np.allclose(Landmarks(ngram_hashes).kernel(ngram_hashes), expected)


def test_sampling_retains_rare_language_and_model_classifies_short_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = [
        (seed, generate_text(lang, seed, 1 + seed % 5).upper(), lang)
        for lang in SYLLABLES
        for seed in range(900, 940)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    text = "0" * 2_200_000 + " " + generate_text("cc", 1)
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ½"),
        (None, generate_text("bb", 1), "aa"),
        (None, generate_text("bb", 1)),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "bb", "bb"]
    assert [row.score for row in predictions] == [
        0,
        0,
        0,
        predictions[3].score,
        predictions[3].score,
    ]
    assert_conflicting_columns_preserved(predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    assert train_language_model(documents(spark, [])) is None
    assert (
        identify_languages(documents(spark, [(1, "word")]), None).first().lang_pred
        == "und"
    )
