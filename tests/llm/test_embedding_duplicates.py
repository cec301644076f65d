"""Tests that collision counting matches a brute-force vector comparison at the calibrated recall."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgerstar.llm.embedding_duplicates import (
    CollisionSearch,
    find_embedding_duplicate_groups,
)
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import connected_component_labels, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("tile_rows", [2_048, 12], ids=["one tile", "cells and tiles"])
def test_degrees_and_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    # A third of the vectors form one cluster, with cosines on both sides of the threshold. Some are exact duplicates.
    centres = rng.normal(size=(60, 24))[
        np.concatenate([np.zeros(150, int), rng.integers(60, size=280)])
    ]
    vectors = (
        normalize_vectors(centres) + rng.normal(scale=0.03, size=centres.shape)
    ) * rng.uniform(0.1, 9, (430, 1))
    vectors = np.concatenate([vectors, vectors[::20]])
    labels = np.arange(452) % 2
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_component_labels(range(452), edges)

    df = create_local_df(
        spark, list(zip(range(452), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result_df = find_embedding_duplicate_groups(
        df, recall=0.999_999, tile_rows=tile_rows
    )
    assert rows(result_df) == [
        (i, degrees[i], components[i], components[i] == i) for i in range(452)
    ]
    assert len(edges) > 1_000


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(1)
    first = normalize_vectors(rng.normal(size=(3_000, 64)))
    noise = rng.normal(size=(3_000, 64))
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * normalize_vectors(
        noise - (noise * first).sum(axis=1, keepdims=True) * first
    )
    search = CollisionSearch.calibrated(0.98, recall, projections=32)
    a, b = map(
        np.concatenate,
        zip(*search.candidates(search.project(first), search.project(second))),
    )
    assert (a == b).sum() >= recall * 3_000 and (a != b).sum() < 10


@pytest.mark.parametrize("sizes", [(1, 1), (40, 255), (3, 256), (700, 600)])
def test_candidates_match_brute_force_collision_counting(sizes):
    rng = np.random.default_rng(2)
    search = CollisionSearch.calibrated(0.98, 0.999, projections=32)
    queries, targets = (search.project(rng.normal(size=(size, 3))) for size in sizes)
    gate_diffs, window_diffs = np.split(
        np.abs(queries[:, :, None] - targets[:, None]), [-search.projections]
    )
    expected = (gate_diffs <= search.gate).all(axis=0) & (
        (window_diffs <= search.window).sum(axis=0) >= search.needed
    )
    actual = np.concatenate(
        [np.stack(pairs, axis=1) for pairs in search.candidates(queries, targets)]
    )
    assert sorted(actual.tolist()) == np.argwhere(expected).tolist()


def test_invalid_or_incomparable_vectors_are_singletons_and_duplicates_are_grouped(
    spark, as_if_large
):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    )
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    df = with_clashing_columns(
        create_local_df(
            spark, [(None, [1.0, 2.0], 1), *singletons, *duplicates], SCHEMA
        )
    )
    assert rows(find_embedding_duplicate_groups(df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates),
    ]


def test_supports_no_label_column_and_empty_input(spark):
    df = create_local_df(spark, [(1, [1.0], None), (2, [3.0], 2)], SCHEMA)
    assert rows(find_embedding_duplicate_groups(df, label_column=None)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert rows(find_embedding_duplicate_groups(df.limit(0))) == []
