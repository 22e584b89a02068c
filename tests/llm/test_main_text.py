"""Tests for main text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.dom import Page
from shelfrank.llm.main_text import extract_main_text, label_by_markup, train_extractor
from shelfrank.llm.queries import read_table
from shelfrank.llm.tree_crf import Forest, Tree
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_prose,
    table,
    with_conflicting_columns,
)

COLUMNS = {"html": pa.string(), "main_text": pa.string()}


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    blocks = [
        generate_prose(seed, 5),
        *(
            f"{generate_prose(seed * 99 + i, rng.randint(2, 60))}."
            for i in range(rng.randint(1, 6))
        ),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    menu = (
        "<ul>"
        + "".join(
            f"<li><a href=/>{word}</a>" for word in generate_prose(-seed, 4).split()
        )
        + "</ul>"
    )
    boilerplate = [
        f"<div class={name}><p>{generate_prose(seed + 7, 40)}.</div>"
        for name in ("comments", "sidebar", "ad")
    ]
    wrapper = rng.choice(["article", "div"])
    return (
        f"{menu}<{wrapper}>{article}</{wrapper}>{rng.choice(boilerplate)}<div>© {generate_prose(1, 6)}</div>",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    return train_extractor(
        table(spark, [*map(page, range(1, 200)), (None, "x"), ("<p>x", None)], COLUMNS),
        150,
    )


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in Page(html).nodes if node.text]


def test_sum_product_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 1, 1, 3, 2])
    depths = np.array([0, 1, 1, 2, 2, 3, 2])
    features = rng.normal(size=(7, 3))
    weights = rng.normal(size=(3, 2))
    unary_scores, pairwise_scores = (features @ weights).T
    states = np.array(list(product([0, 1], repeat=7)))
    edge_states = states * states[:, parents] * (depths > 0)
    potentials = np.exp(states @ unary_scores + edge_states @ pairwise_scores)
    posterior = Forest([Tree(parents, depths, features)] * 2).posterior(weights)
    assert np.allclose(
        posterior.content, np.tile(potentials @ states / potentials.sum(), 2)
    )
    assert np.allclose(
        posterior.with_parent, np.tile(potentials @ edge_states / potentials.sum(), 2)
    )
    assert np.isclose(posterior.log_partition, 2 * np.log(potentials.sum()))


def test_malformed_html_is_parsed_into_clean_text_blocks():
    html = (
        "<head><title>t</title><script>a='</p>'</script><p> a\n <b>b</b>&amp;&#233;&nbsp;c<p>d<br>e</i></div>"
        "<!-- x --><![odd]><div hidden><p>x</div><table><tr><td>f<td>g<tr><td>h</table><ul><li>i<ul><li>j</ul>k"
    )
    assert extract_text_blocks(html) == ["a b&é c", *"defghijk"]


def test_exact_match_accuracy_on_held_out_pages(spark, weights):
    rows = extract_main_text(
        table(spark, map(page, range(1000, 1200)), COLUMNS), weights
    ).collect()
    assert sum(row.text == row.main_text for row in rows) >= 196


def test_extractor_trains_on_labels_from_article_markup(spark, data_dir):
    pages_df = read_table(spark, data_dir, "pages")
    rows = extract_main_text(
        pages_df, train_extractor(label_by_markup(pages_df, 40))
    ).collect()
    assert all(
        row.text.split("\n") == extract_text_blocks(row.html.split("article>")[1][:-2])
        for row in rows
    )


def test_handles_edge_case_rows(spark, weights):
    blocks = [f"{generate_prose(seed, 30)}." for seed in range(12_000)]
    long_html = "<article><h1>Title</h1><p>" + "<p>".join(blocks)
    nested_html = (
        "<article><h1>Title</h1><p>" + "<b>" * 5000 + blocks[0] + "<div>" * 5000
    )
    rows = [
        (None, ""),
        ("", ""),
        ("<nav>menu", ""),
        page(1),
        page(1),
        (nested_html, f"Title\n{blocks[0]}"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [*rows, (long_html, "\n".join(["Title", *blocks]))], COLUMNS),
        "text",
    )
    extracted_rows = extract_main_text(pages_df, weights).collect()
    assert [row.text == row.main_text for row in extracted_rows] == [True] * 7
    assert_conflicting_columns_preserved(extracted_rows)
    assert extract_main_text(table(spark, [], COLUMNS), weights).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(table(spark, [], COLUMNS))
