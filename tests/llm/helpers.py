"""Synthetic text generators, small DataFrame builders and reference implementations for the operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from ledgerstar.session import create_local_df

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "id row node block cell member count copies size draw place fewest cumulative digest total _salt".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing and er on st ou wh".split(),
    "bb": "sch ung ein ü keit ge tz ach".split(),
    "cc": "ción ñ os ue que ado í ll".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_word(rng: random.Random, text: str) -> str:
    """Return the text with one randomly chosen word replaced."""
    words = text.split()
    words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, an unhashable, non-comparable map, and a dotted column name."""
    extra_columns = {
        name: lit("own") for name in _INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "notes": create_map(lit("a"), lit(1)), "a.b": lit(1)}
    )


def connected_component_labels(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to its connected component by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in ids}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
