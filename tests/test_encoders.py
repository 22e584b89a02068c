"""Tests for text embedding encoders."""

import os

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, reverse

from shelfrank import schemas
from shelfrank.encoders.base import ModelEncoder
from shelfrank.encoders.pretrained import pretrained_encoder
from shelfrank.encoders.tokens import START_TOKEN, TokenEncoder
from shelfrank.encoders.training import train_token_weights
from shelfrank.session import session_settings
from shelfrank.sources.dataset import Dataset
from tests.builders import reviews, table, make_toy_encoder, unit
from tests.helpers import NO_BROADCAST, assert_rows, get_query_plan, to_sorted_rows
from tests.onnx_model import write_model


def make_text_df(spark, texts):
    return table(spark, "id long, text string", enumerate(texts))


def assert_encodes(spark, encoder, expected):
    assert_rows(
        encoder.encode(make_text_df(spark, expected).coalesce(1)),
        list(enumerate(expected.values())),
    )


def test_token_weights_are_summed_over_the_whole_text(spark, either_plan):
    expected = {
        None: None,
        "": None,
        " ": unit(1, 0, 0),
        "unknown 👍": unit(1, 0, 0),
        "SOAP, soap_comb": unit(1, 4, 2),
        "comb soap soap": unit(1, 4, 2),
        "É1": unit(1, 1, 1),
        "e\N{COMBINING ACUTE ACCENT}1": unit(1, 0, 0),
        "void": None,
        "filler " * 20_000 + "comb": unit(1, 0, 2),
    }
    assert_encodes(spark, make_toy_encoder(spark), expected)


def test_embeddings_are_identical_regardless_of_word_order(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(40)]
    weights = [
        (token, (rng.normal(size=5) * 10.0 ** rng.integers(-9, 9)).tolist())
        for token in words
    ]
    encoder = TokenEncoder(
        table(spark, schemas.ENCODER_TOKENS, [*weights, (START_TOKEN, [1] * 5)]), 5
    )
    encoded_df = encoder.encode(
        make_text_df(spark, [" ".join(rng.permutation(words)) for _ in range(50)])
    )
    assert encoded_df.select("embedding").distinct().count() == 1


def test_rejects_invalid_token_weights(spark, either_plan):
    encoder = TokenEncoder(
        table(spark, schemas.ENCODER_TOKENS, [(START_TOKEN, [1, 0]), ("soap", [1])]), 2
    )
    with pytest.raises(ValueError, match="2 finite weights"):
        encoder.encode(make_text_df(spark, ["soap"]))


def test_word_counts_include_duplicates(spark):
    counts = make_toy_encoder(spark).count_words(
        make_text_df(spark, [None, "", "?", "Soap x x soap start"]), "id"
    )
    assert_rows(counts, [(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 5, 3)])


def test_filter_on_embedding_does_not_duplicate_udf_evaluation(spark):
    encoded_df = make_toy_encoder(spark).encode(make_text_df(spark, ["soap"]))
    assert (
        get_query_plan(encoded_df.where(col("embedding").isNotNull())).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_model_receives_deduplicated_non_empty_texts(spark):
    def model(texts):
        if not all(texts) or len(set(texts)) < len(texts):
            raise ValueError(texts)
        return np.array([[text.count("a"), text.count(" ")] for text in texts])

    actual = ModelEncoder(lambda: model, 2).encode(
        make_text_df(spark, ["a a", None, "", " ", "x", "a a"]).coalesce(1)
    )
    assert_rows(
        actual, list(enumerate([unit(2, 1), None, None, unit(0, 1), None, unit(2, 1)]))
    )


def test_rejects_model_output_with_wrong_dimension(spark):
    encoder = ModelEncoder(lambda: lambda texts: np.ones((len(texts), 3)), dimension=2)
    with pytest.raises(PythonException, match="gave shape"):
        encoder.encode(make_text_df(spark, ["soap"])).collect()


def test_pretrained_encoder_splits_long_texts_into_windows_and_ignores_padding(
    spark, tmp_path
):
    write_model(tmp_path)
    expected = {
        None: None,
        " ": unit(0, 1, 0, 0),
        "soap what": unit(1, 1, 1, 0),
        "soap " * 8 + "comb": unit(0, 3, 8, 1),
    }
    assert_encodes(
        spark,
        pretrained_encoder(spark, str(tmp_path), dimension=4, window_tokens=5),
        expected,
    )


def test_trained_weights_cluster_held_out_reviews_by_category(spark, data_dir):
    data = Dataset(spark, data_dir)
    categories = (
        data["products"]
        .groupBy("parent_asin")
        .agg(F.min("main_category").alias("category"))
        .dropna()
    )
    is_test = col("review_id") >= 500_000
    encoder = TokenEncoder(train_token_weights(data["reviews"].where(~is_test)))

    test_df = (
        data["reviews"]
        .where(is_test)
        .join(categories, "parent_asin")
        .select("parent_asin", "category", "text")
    )
    encoded = encoder.encode(test_df).dropna().toPandas()
    matrix = np.stack(encoded.embedding)
    asins = encoded.parent_asin.to_numpy()
    labels = encoded.category.to_numpy()
    cross_product_neighbors = np.where(
        asins[:, None] == asins, -1, matrix @ matrix.T
    ).argmax(axis=1)
    baseline_accuracy = (encoded.category.value_counts(normalize=True) ** 2).sum()
    assert (labels[cross_product_neighbors] == labels).mean() >= 3 * baseline_accuracy


def test_trained_weights_cluster_held_out_texts_by_topic(spark):
    rng = np.random.default_rng(5)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in ("hair", "skin", "nail")]
    texts = [" ".join(["the", *rng.choice(topics[i % 3], 5)]) for i in range(300)]
    weights = train_token_weights(
        reviews(spark, "text", zip([*texts, None, "", "once"])), dimension=4
    )
    assert {token for token, _ in to_sorted_rows(weights)} == {
        START_TOKEN,
        "the",
        "once",
        *sum(topics, []),
    }

    # The two held-out texts for each topic share no tokens.
    held_out = [
        " ".join(words[start : start + 2]) for words in topics for start in (0, 6)
    ]
    encoded = to_sorted_rows(
        TokenEncoder(weights, 4).encode(make_text_df(spark, held_out))
    )
    matrix = np.array([vector for _, vector in encoded])
    assert (matrix @ matrix.T - 2 * np.eye(6)).argmax(axis=1).tolist() == [
        1,
        0,
        3,
        2,
        5,
        4,
    ]


def test_all_tokens_embed_near_their_topic_with_few_anchors(spark):
    texts = [
        " ".join([("hair", "skin")[i % 2], *(f"w{i}x{j}" for j in range(100))])
        for i in range(400)
    ]
    weights = dict(
        to_sorted_rows(
            train_token_weights(
                reviews(spark, "text", zip(texts)), dimension=3, anchors=3
            )
        )
    )
    assert len(weights) == 40_003
    rare_token_vectors = np.array(
        [weights[f"w{i}x{j}"] for i in range(400) for j in range(100)]
    )
    topic_vectors = np.array([weights["hair"], weights["skin"]])
    assert (
        (rare_token_vectors @ topic_vectors.T).argmax(axis=1)
        == np.arange(40_000) // 100 % 2
    ).all()


def test_fingerprint_depends_only_on_tokens_and_weights(spark):
    weights = make_toy_encoder(spark).weights
    with session_settings(spark, NO_BROADCAST):
        reordered_fingerprint = TokenEncoder(
            weights.orderBy(desc("token")), 3
        ).fingerprint
    modified_weights = (
        weights.replace("soap", "suds"),
        weights.withColumn("embedding", reverse("embedding")),
    )
    assert make_toy_encoder(spark).fingerprint == reordered_fingerprint
    assert reordered_fingerprint not in {
        TokenEncoder(df, 3).fingerprint for df in modified_weights
    }


def test_model_is_loaded_once_per_worker(spark):
    def load_model():
        load_signature = [os.getpid(), np.random.default_rng().uniform(1, 10**5), 10**4]
        return lambda texts: np.tile(load_signature, (len(texts), 1))

    text_df = spark.range(0, 40, 1, 40).select(lit("soap").alias("text"))
    signatures = to_sorted_rows(ModelEncoder(load_model, 3).encode(text_df).distinct())
    assert (
        len(signatures)
        == len({round(pid / scale * 10**4) for ((pid, _, scale),) in signatures})
        < 40
    )
