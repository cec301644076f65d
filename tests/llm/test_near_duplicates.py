"""Tests that the tiled near-duplicate search exactly matches a brute-force fingerprint comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from ledgerstar.llm import near_duplicates
from ledgerstar.llm.near_duplicates import (
    drop_near_duplicates,
    majority_bits,
    find_near_duplicate_groups,
)
from ledgerstar.llm.tiles import build_tile_pairs, union_components
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import (
    make_documents,
    replace_random_word,
    connected_component_labels,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "one two",
    "École\x0bÉTÉ x  y\r\nz",
    "a a a a a b",
    "a b c d",
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowercased.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(texts, radius: int = 3) -> list[tuple]:
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    )
    return [
        (i, f"{fingerprints[i]:016x}", label)
        for i, label in connected_component_labels(fingerprints, edges).items()
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate edit chains with dissimilar endpoints, plus duplicates of one text that make up a third of the rows."""
    rng = random.Random(0)
    samples = list(EDGE_CASE_TEXTS)
    for _ in range(8):
        samples.append(generate_text(rng, 250))
        for _ in range(20):
            samples.append(replace_random_word(rng, samples[-1]))
    return rng.sample(samples + samples[-1:] * 90, len(samples) + 90)


@pytest.mark.parametrize(
    ("segments", "tile_rows", "radius"),
    [(1, 8_192, 3), (1, 5, 3), (2, 4, 5), (8, 2, 3)],
)
def test_groups_match_brute_force(
    spark, texts, monkeypatch, segments, tile_rows, radius
):
    monkeypatch.setattr(near_duplicates, "_segments_for", lambda *args: segments)
    expected = reference_groups(texts, radius)
    assert (
        rows(
            find_near_duplicate_groups(
                make_documents(spark, texts), radius=radius, tile_rows=tile_rows
            )
        )
        == expected
    )
    assert 8 < len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2


@pytest.mark.parametrize("stripes", [1, 2, 3, 4])
@pytest.mark.parametrize(("n_left", "radius"), [(600, 3), (250, 3), (250, 1), (600, 5)])
def test_subtile_pruning_preserves_connected_components(
    monkeypatch, stripes, n_left, radius
):
    monkeypatch.setattr(near_duplicates, "_PAIRS_FOR_A_STRIPE", (0,) * (stripes - 1))
    rng = random.Random(stripes)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(98))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    rng.shuffle(fingerprints)
    candidate_pairs = (
        pair
        for pair in combinations(range(600), 2)
        if n_left == 600 or pair[0] < n_left <= pair[1]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    roots = near_duplicates._build_spanning_forest(
        np.array(fingerprints, np.uint64), n_left, radius
    )
    assert edges and dict(enumerate(roots)) == connected_component_labels(
        range(600), edges
    )


def test_prunes_most_pairs_between_two_full_tiles():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=1_400_000, dtype=np.uint64
    )
    left, right = (
        fingerprints[np.bitwise_count(fingerprints) == popcount][:65_536]
        for popcount in (32, 33)
    )
    subtiles = near_duplicates._iter_candidate_subtiles(
        np.concatenate([left, right]), len(left), 3
    )
    assert sum(
        len(queries) * len(candidates) for queries, candidates in subtiles
    ) < 0.15 * len(left) * len(right)


def test_groups_are_correct_with_broadcast_disabled(spark, texts, as_if_large):
    assert rows(
        find_near_duplicate_groups(with_clashing_columns(make_documents(spark, texts)))
    ) == reference_groups(texts)


def test_fingerprint_does_not_truncate_long_text():
    prefix, suffix = "x y z " * 30_000, "u " * 100_000
    assert (
        majority_bits(prefix + suffix, 3)
        == majority_bits(suffix, 3)
        != majority_bits(prefix, 3)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    records = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    records += [(8, None), (9, "")]
    docs = with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (3, "A  b"),
        (3, "d"),
        (8, None),
    ]
    assert rows(
        find_near_duplicate_groups(docs).filter("doc_id IS NULL"), "component_id"
    ) == [(None,), (None,), (3,)]


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(find_near_duplicate_groups(make_documents(spark, [])))
        == rows(drop_near_duplicates(make_documents(spark, [])))
        == []
    )


def test_tiles_are_bounded_cover_each_pair_once_and_skip_distant_cells(spark):
    cells = [0] * 60 + [1] * 5 + [3] * 5
    members_df = create_local_df(
        spark, list(enumerate(cells)), "member bigint, cell bigint"
    ).withColumn("block", lit(0))
    pairs = []
    for _, left, right in build_tile_pairs(
        members_df, steps=[1], tile_rows=10
    ).collect():
        assert len(left) <= 20
        pairs += (
            combinations(left, 2)
            if right is None
            else [(a, b) for a in left for b in right]
        )
    assert sorted(map(sorted, pairs)) == [
        [a, b] for a, b in combinations(range(70), 2) if cells[b] - cells[a] <= 1
    ]


def test_union_components_uses_minimum_index_as_root():
    edges = np.random.default_rng(0).integers(300, size=(2, 280))
    roots = np.arange(300)
    for batch in np.split(edges, 4, axis=1):
        union_components(roots, *batch)
    assert dict(enumerate(roots)) == connected_component_labels(range(300), edges.T)
