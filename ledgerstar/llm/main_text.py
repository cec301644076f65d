"""Main text extraction (boilerplate removal) for web pages, using a graphical model over the DOM tree.

Each node is labelled by whether it is or contains main text. Parent-child potentials learned from labelled pages
propagate evidence through the tree, so a one-word paragraph inside an article is kept and a long comment is dropped
along with its section. The output consists of the text nodes with a marginal probability of at least 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, length, xxhash64

from ledgerstar.llm.dom import parse_page
from ledgerstar.llm.node_features import N_FEATURES, NodeBatch
from ledgerstar.llm.texts import decode_utf8, encode_utf8
from ledgerstar.llm.tree_model import (
    Forest,
    fit_weights,
    compute_marginals,
    compute_potentials,
)

MAX_PAGES = 2_000
RIDGE = 1.0

_NODE_BATCH_SIZE = 20_000
_LABELLED_NODE_SCHEMA = (
    "back_to_parent bigint, depth bigint, label boolean, features array<smallint>"
)


@dataclass(frozen=True)
class MainTextModel:
    weights: np.ndarray

    def chances(self, nodes: NodeBatch) -> np.ndarray:
        """Return the marginal probability that each node is or contains main text."""
        return compute_marginals(
            nodes.forest, compute_potentials(self.weights, nodes.features())
        )[0].sum(axis=0)

    def main_texts(self, pages: Iterable[str]) -> Iterator[str]:
        for nodes in _parse_node_batches(pages):
            is_main_text = nodes.is_text & (self.chances(nodes) >= 0.5)
            for start, end in pairwise(nodes.starts):
                yield " ".join(
                    compress(nodes.texts[start:end], is_main_text[start:end])
                )


def train_main_text(
    labelled_df: DataFrame,
    *,
    max_pages: int = MAX_PAGES,
    ridge: float = RIDGE,
    html_column: str = "html",
) -> MainTextModel:
    """Train a main text model on at most ``max_pages`` labelled pages, sampled by hash.

    Null pages are ignored. Raises ``ValueError`` if no pages remain.

    To label a page, set ``data-main="yes"`` on the block elements that contain its main text, and ``data-main="no"``
    on any nested elements to exclude. The attribute is never used as a feature.
    """
    pages_df = labelled_df.filter(isnotnull(html_column)).select(
        encode_utf8(html_column).alias("html")
    )
    nodes = (
        pages_df.orderBy(xxhash64("html"))
        .limit(max_pages)
        .mapInArrow(_extract_labelled_nodes, _LABELLED_NODE_SCHEMA)
        .toArrow()
    )
    if not len(nodes):
        raise ValueError("there is no labelled page to learn from")
    forest = Forest(
        np.arange(len(nodes)) - nodes["back_to_parent"].to_numpy(),
        nodes["depth"].to_numpy(),
    )
    features = (
        nodes["features"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    return MainTextModel(
        fit_weights(forest, features, nodes["label"].to_numpy(), N_FEATURES, ridge)
    )


def extract_main_text(
    pages_df: DataFrame, model: MainTextModel, *, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` (the main text of the full page) and ``n_chars`` (its length in code points).

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a single space in document order.
    Null, empty or boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis, with
    no limit on page length or nesting depth. All rows are preserved, including duplicates, and empty input produces
    empty output. Does not trigger a shuffle.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(model.main_texts(decode_utf8(html)), pa.string())

    text = arrow_udf(extract, "string")(encode_utf8(html_column))
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for nodes in _parse_node_batches(
        page for batch in batches for page in decode_utf8(batch["html"])
    ):
        features = nodes.features().astype(np.int16)
        columns = {
            "back_to_parent": np.arange(len(features)) - nodes.forest.parents,
            "depth": nodes.depths,
            "label": nodes.forest.totals(nodes.is_labelled_main) > 0,
            "features": pa.ListArray.from_arrays(
                np.arange(0, features.size + 1, features.shape[1]), features.ravel()
            ),
        }
        yield pa.record_batch(columns)


def _parse_node_batches(pages: Iterable[str]) -> Iterator[NodeBatch]:
    """Parse pages and yield their nodes in size-limited batches, never splitting a page across batches."""
    batch, n_nodes = [], 0
    for page in map(parse_page, pages):
        batch.append(page)
        n_nodes += len(page.nodes)
        if n_nodes >= _NODE_BATCH_SIZE:
            yield NodeBatch(batch)
            batch, n_nodes = [], 0
    if batch:
        yield NodeBatch(batch)
