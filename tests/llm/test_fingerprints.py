"""Tests that SimHash similarity tracks term overlap and the hash tables find exactly the pairs within the radius."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerstar.llm import fingerprints
from ledgerstar.llm.fingerprints import (
    FINGERPRINT_TYPE,
    as_hex,
    fingerprint,
    hamming_similarity,
    find_near_pairs,
    table_masks,
    weighted_simhash,
    with_neighbour_counts,
)
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import (
    make_documents,
    replace_random_word,
    generate_text,
    with_clashing_columns,
)

SCHEMA = f"doc_id bigint, fingerprint {FINGERPRINT_TYPE}"


def distance(a: tuple, b: tuple) -> int:
    return sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    """Generate fingerprints within 5 bits of one of 20 cluster centres, with a third in the first cluster."""
    rng = np.random.default_rng(0)
    bits = rng.integers(2, size=(20, 128), dtype=np.uint8)[
        [0] * 100 + list(rng.integers(20, size=200))
    ]
    for row in bits:
        row[rng.choice(128, rng.integers(6), replace=False)] ^= 1
    return list(map(tuple, np.packbits(bits, axis=1).view(np.int64).tolist()))


def test_similarity_tracks_text_overlap(spark):
    rng = random.Random(0)
    first, second, unrelated = (generate_text(rng, 300) for _ in range(3))
    text = f"{first} {second}"
    docs = make_documents(
        spark,
        [
            text.upper().replace(" ", "\n"),
            replace_random_word(rng, text),
            f"{first} {unrelated}",
            unrelated,
        ],
    )
    scores = dict(
        rows(
            docs.select(
                "doc_id",
                hamming_similarity(fingerprint("text"), fingerprint(lit(text))),
            )
        )
    )
    assert 1 == scores[0] > scores[1] > 0.9 > scores[2] > 0.6 > scores[3] > 0.35


def test_simhash_weights_by_term_frequency_and_does_not_truncate_long_text():
    assert weighted_simhash("a " * 30 + "b c") == weighted_simhash("a a")
    prefix, suffix = (
        " ".join(map(str, range(start, stop)))
        for start, stop in ((0, 5_000), (5_000, 400_000))
    )
    assert (
        distance(weighted_simhash(f"{prefix} {suffix}"), weighted_simhash(suffix)) < 16
    )


def test_null_and_blank_texts_have_zero_fingerprint(spark):
    actual = rows(
        make_documents(spark, [None, "", " \n", "word"]).select(
            as_hex(fingerprint("text"))
        )
    )
    assert (
        actual[:3] == [("0" * 32,)] * 3
        and len(actual[3][0]) == 32
        and int(actual[3][0], 16)
    )


@pytest.mark.parametrize(
    ("as_if", "tile_rows", "radius"),
    [(300, 1_024, 6), (300, 9, 6), (10**9, 20, 6), (300, 9, 2)],
)
def test_pairs_and_neighbour_counts_match_brute_force(
    spark, values, monkeypatch, as_if, tile_rows, radius
):
    monkeypatch.setattr(
        fingerprints, "table_masks", lambda bits, size: table_masks(bits, as_if)
    )
    df = create_local_df(spark, list(enumerate(values)), SCHEMA)
    pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if distance(a, b) <= radius
    ]
    assert rows(find_near_pairs(df, radius, tile_rows=tile_rows)) == pairs != []
    counts = [sum(distance(a, b) <= radius for b in values) - 1 for a in values]
    result_df = with_neighbour_counts(df, radius, tile_rows=tile_rows)
    assert rows(result_df, "doc_id", "n_near") == list(enumerate(counts))


def test_larger_corpus_uses_more_tables_with_longer_keys():
    layouts = [table_masks(6, size) for size in (10**6, 10**10, 10**13)]
    assert [len(masks) for masks in layouts] == [7, 28, 84]
    assert [np.bitwise_count(masks).sum(axis=1).min() for masks in layouts] == [
        18,
        32,
        42,
    ]


def test_handles_null_fingerprints_duplicate_rows_and_empty_input(spark, as_if_large):
    df = with_clashing_columns(
        create_local_df(
            spark, [(None, None), (1, None), (2, (0, 1)), (2, (0, 1))], SCHEMA
        )
    )
    result_df = with_neighbour_counts(df.withColumn("n_near", lit("own")))
    assert rows(result_df, "doc_id", "n_near", "row") == [
        (None, 0, "own"),
        (1, 0, "own"),
        (2, 1, "own"),
        (2, 1, "own"),
    ]
    assert rows(find_near_pairs(df)) == rows(with_neighbour_counts(df.limit(0))) == []
