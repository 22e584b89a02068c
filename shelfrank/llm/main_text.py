"""Main text extraction from web pages, using a tree-structured CRF over the DOM.

Every element and text block is labelled as content or boilerplate, with pairwise potentials linking it to its
parent. Context therefore matters: a short line inside the article is kept, while a long one in a sidebar is
dropped. An element counts as content if any block inside it does.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from shelfrank.llm.dom import Page
from shelfrank.llm.frames import bounded_sample
from shelfrank.llm.tree_crf import Forest, Tree
from shelfrank.tasks import map_batches, map_column

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_NODES = 500_000

_NODES_PER_FOREST = 20_000
_TRAINING_TASKS = 8
_EXAMPLE_SCHEMA = "lot long, parents array<long>, depths array<long>, features binary, labels array<boolean>"


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Return weakly labelled (html, main_text) rows for sampled pages with ``article`` or ``main`` markup."""

    def extract_marked_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            yield pa.array(
                [
                    "\n".join(Page(html).marked_blocks())
                    for html in html_batch.to_pylist()
                ],
                pa.string(),
            )

    sample_df = bounded_sample(pages.select("html").dropna(), max_pages)
    return sample_df.withColumn(
        "main_text", map_column(col("html"), extract_marked_text, "string")
    ).filter(col("main_text") != "")


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
    penalty: float = 0.2,
) -> np.ndarray:
    """Fit the model weights on pages with ``html`` and ``main_text`` (one block per line).

    Uses a deterministic sample of at most ``max_pages`` whole pages, with at most ``max_nodes`` nodes in total.
    Rows with a null in either column are ignored. Raises ``ValueError`` if no rows remain.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_build_training_example(**row) for row in batch.to_pylist()]
            )

    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    examples_df = map_batches(
        sample_df.withColumn("lot", xxhash64("*")).repartition(_TRAINING_TASKS),
        build_examples,
        _EXAMPLE_SCHEMA,
    )
    cumulative_nodes = F.sum(size("parents")).over(
        Window.partitionBy(lit(0)).orderBy("lot")
    )
    table = (
        examples_df.withColumn("nodes", cumulative_nodes)
        .filter(col("nodes") <= max_nodes)
        .toArrow()
        .sort_by("lot")
    )
    if not table.num_rows:
        raise ValueError("There is no labelled page to learn from")
    trees = [
        Tree(
            np.array(parents),
            np.array(depths),
            np.frombuffer(features, np.float32).reshape(len(parents), -1),
        )
        for parents, depths, features in zip(
            *(table[name].to_pylist() for name in Tree._fields)
        )
    ]
    return Forest(trees).fit(np.concatenate(table["labels"].to_pylist()), penalty)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text``: the blocks of the full ``html`` with a content probability above 0.5, one per line.

    Character references are decoded, and whitespace inside a block is collapsed to one space. Null or empty HTML
    and pages without content produce an empty string. Malformed markup and arbitrarily deep nesting are supported.
    Rows are processed independently. Other columns pass through, but an existing ``text`` is overwritten.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            yield pa.array(
                [
                    text
                    for page_batch in _parse_page_batches(html_batch)
                    for text in _predict_main_texts(page_batch, weights)
                ],
                pa.string(),
            )

    return pages.withColumn("text", map_column(col("html"), extract_batches, "string"))


def _parse_page_batches(html_batch: pa.Array) -> Iterator[list[Page]]:
    """Yield parsed pages in batches of roughly ``_NODES_PER_FOREST`` nodes."""
    pages, node_count = [], 0
    for html in html_batch:
        if node_count > _NODES_PER_FOREST:
            yield pages
            pages, node_count = [], 0
        pages.append(Page(html.as_py() or ""))
        node_count += len(pages[-1].nodes)
    yield pages


def _page_to_tree(page: Page) -> Tree:
    return Tree(
        *np.array([(node.parent, node.depth) for node in page.nodes]).T, page.features()
    )


def _predict_main_texts(pages: list[Page], weights: np.ndarray) -> Iterator[str]:
    forest = Forest([_page_to_tree(page) for page in pages])
    for page, content_mask in zip(
        pages, np.split(forest.posterior(weights).content > 0.5, forest.firsts[1:])
    ):
        yield "\n".join(
            node.text
            for node, is_content in zip(page.nodes, content_mask)
            if is_content and node.text
        )


def _build_training_example(html: str, main_text: str, lot: int) -> dict:
    page = Page(html)
    content_blocks = set(main_text.split("\n")) - {""}
    parents, depths, features = _page_to_tree(page)
    labels = [node.text in content_blocks for node in page.nodes]
    for node_index in reversed(range(len(labels))):
        labels[parents[node_index]] |= labels[node_index]
    return {
        "lot": lot,
        "parents": parents,
        "depths": depths,
        "features": features.tobytes(),
        "labels": labels,
    }
