"""Detect near-duplicate texts by exact, tiled comparison of their 64-bit SimHash fingerprints.

If two fingerprints are within Hamming distance ``radius``, their popcounts differ by at most ``radius``. Distinct
fingerprints are therefore tiled by popcount. Tile pairs whose popcounts are further apart are pruned, and the rest are
compared exhaustively using XOR and popcount.

The same bound holds for the summed popcount differences of a fingerprint's halves, quarters or bytes, which leave 21%,
4% and 0.2% of all pairs as candidates instead of 46%. Corpora large enough to fill these finer tiles use them, with
identical results. Within a task, large tile pairs are split again by the popcounts of every second, third or fourth
bit, which prunes up to 90% of the remaining pairs without another shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    lpad,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from ledgerstar.llm.texts import per_text, shingle_hashes
from ledgerstar.llm.tiles import (
    build_tile_pairs,
    union_components,
    with_component_min_id,
)
from ledgerstar.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 65_536

_BITS = 64
_HASH_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 65_536
# Pair-count thresholds at which splitting a tile pair by one more stripe saves more time than it costs.
_PAIRS_FOR_A_STRIPE = (2**21, 2**25, 2**29)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts are never truncated, and a tied vote leaves the bit unset. Null or blank texts have fingerprint zero and are
    matched like any other. Rows with a null id are also matched, but ``component_id`` is null only if the component has
    no other id. Duplicate rows are preserved, and empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    return _assign_components(texts, shingle_words, radius, tile_rows).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("lowest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the lowest id (nulls last).

    Groups match ``find_near_duplicate_groups``, so all null and blank texts are deduplicated to one row, as are exact
    duplicates. Ties on id are broken arbitrarily but deterministically.
    """
    # These both rank the rows and act as non-null keys, so the window and the join share one shuffle of the texts.
    id_string = concat_ws("", id_column).alias("name")
    text_hash = xxhash64(text_column).alias("digest")
    sort_key = struct(
        isnull(id_column), col(id_column).alias("number"), id_string, text_hash
    ).alias("id")
    components_df = _assign_components(
        docs.select(sort_key, col(text_column).alias("text")),
        shingle_words,
        radius,
        tile_rows,
    )
    canonical_keys_df = components_df.filter(col("id") == col("lowest")).select(
        "id.name", "id.digest"
    )

    keyed_df = docs.select(id_string, text_hash, struct("*").alias("row"))
    dedup_window = Window.partitionBy(*canonical_keys_df.columns).orderBy(
        to_json(col("row").dropFields(text_column))
    )
    deduplicated_df = keyed_df.withColumn(
        "place", row_number().over(dedup_window)
    ).filter(col("place") == 1)
    return deduplicated_df.join(
        canonical_keys_df, canonical_keys_df.columns, "semi"
    ).select("row.*")


def majority_bits(text: str, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_spanning_links(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``radius`` bits."""
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1}")
    distinct_df = materialize(
        fingerprints.toDF("member").dropna().distinct(), "distinct-fingerprints"
    )
    n_segments = _segments_for(distinct_df.count(), tile_rows)
    cells_df = distinct_df.select(
        lit(0).alias("block"), _cell_id("member", n_segments).alias("cell"), "member"
    )
    tile_pairs_df = build_tile_pairs(
        cells_df, _neighbour_cell_offsets(radius, n_segments), tile_rows
    )
    return tile_pairs_df.mapInArrow(
        partial(_link_tiles, radius=radius), "a bigint, b bigint"
    )


def _assign_components(
    texts: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return ``id``, ``node`` (the fingerprint) and ``lowest`` (the component's minimum id). Duplicates share a node."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = per_text(
        partial(majority_bits, shingle_words=shingle_words), "bigint", "text"
    )
    fingerprints_df = materialize(
        texts.select("id", fingerprint.alias("node")), "fingerprints"
    )
    return with_component_min_id(
        fingerprints_df,
        find_spanning_links(fingerprints_df.select("node"), radius, tile_rows),
    )


def _segments_for(n_fingerprints: int, tile_rows: int) -> int:
    """Return the smallest segment count for which the largest cell is expected to fit in one tile."""
    for n_segments in (1, 2, 4):
        width = _BITS // n_segments
        largest_cell_fraction = (math.comb(width, width // 2) / 2**width) ** n_segments
        if n_fingerprints * largest_cell_fraction <= tile_rows:
            return n_segments
    return 8


def _cell_place_values(n_segments: int) -> list[int]:
    """Return the place values of a cell id: one digit per segment, in a base large enough for signed differences."""
    return [(2 * _BITS // n_segments + 1) ** segment for segment in range(n_segments)]


def _cell_id(fingerprint: str, n_segments: int) -> Column:
    width = _BITS // n_segments
    weighted_popcounts = (
        bit_count(
            shiftrightunsigned(shiftleft(fingerprint, segment * width), _BITS - width)
        ).cast("bigint")
        * place_value
        for segment, place_value in enumerate(_cell_place_values(n_segments))
    )
    return reduce(add, weighted_popcounts)


def _neighbour_cell_offsets(radius: int, n_segments: int) -> list[int]:
    """Return the positive id offsets between cells whose segment popcounts are within L1 distance ``radius``."""
    max_delta = min(radius, _BITS // n_segments)
    distance_by_offset = {0: 0}
    for place_value in _cell_place_values(n_segments):
        distance_by_offset = {
            offset + delta * place_value: distance + abs(delta)
            for offset, distance in distance_by_offset.items()
            for delta in range(-max_delta, max_delta + 1)
            if distance + abs(delta) <= radius
        }
    return sorted(offset for offset in distance_by_offset if offset > 0)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            fingerprints = np.concatenate(
                [tile.values.to_numpy() for tile in (left, right) if tile.is_valid]
            )
            roots = _build_spanning_forest(
                fingerprints.view(np.uint64), len(left), radius
            )
            is_non_root = roots != np.arange(len(fingerprints))
            if is_non_root.any():
                yield pa.record_batch(
                    {
                        "a": fingerprints[is_non_root],
                        "b": fingerprints[roots[is_non_root]],
                    }
                )


def _build_spanning_forest(
    fingerprints: np.ndarray, n_left: int, radius: int
) -> np.ndarray:
    """Union the fingerprints within ``radius`` bits of each other and return each one's root index.

    The first ``n_left`` fingerprints are compared with the rest, or with each other if there are no others.
    """
    roots = np.arange(len(fingerprints))
    for left_indices, right_indices in _iter_candidate_subtiles(
        fingerprints, n_left, radius
    ):
        candidates = fingerprints[right_indices]
        batch_size = max(1, _PAIR_BATCH_SIZE // len(right_indices))
        for start in range(0, len(left_indices), batch_size):
            batch_indices = left_indices[start : start + batch_size]
            if len(
                matches := np.flatnonzero(
                    np.bitwise_count(fingerprints[batch_indices, None] ^ candidates)
                    <= radius
                )
            ):
                a, b = np.divmod(matches, len(right_indices))
                union_components(roots, batch_indices[a], right_indices[b])
    return roots


def _iter_candidate_subtiles(
    fingerprints: np.ndarray, n_left: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each left subtile's indices with those of all right subtiles whose popcounts are within ``radius``."""
    right_start = n_left % len(fingerprints)
    n_stripes = 1 + bisect(
        _PAIRS_FOR_A_STRIPE, n_left * (len(fingerprints) - right_start)
    )
    if n_stripes == 1:
        yield np.arange(n_left), np.arange(right_start, len(fingerprints))
        return
    left_order, left_popcounts, left_sizes = _split_into_subtiles(
        fingerprints[:n_left], n_stripes
    )
    right_order, right_popcounts, right_sizes = _split_into_subtiles(
        fingerprints[right_start:], n_stripes
    )
    for subtile, left_indices in enumerate(
        np.split(left_order, np.cumsum(left_sizes)[:-1])
    ):
        is_candidate = (
            np.abs(right_popcounts - left_popcounts[:, subtile, None]).sum(axis=0)
            <= radius
        )
        # When comparing a tile with itself, skip earlier subtiles because those pairs were already compared.
        is_candidate[: 0 if right_start else subtile] = False
        if is_candidate.any():
            yield left_indices, right_start + right_order[
                is_candidate.repeat(right_sizes)
            ]


def _split_into_subtiles(
    tile: np.ndarray, n_stripes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by the popcounts of interleaved bit stripes. Return the sort order and each group's popcounts and size."""
    masks = np.array(
        [
            sum(1 << bit for bit in range(stripe, _BITS, n_stripes))
            for stripe in range(n_stripes)
        ],
        np.uint64,
    )
    popcounts = np.bitwise_count(masks[:, None] & tile).astype(np.int64)
    group_keys = _BITS ** np.arange(n_stripes) @ popcounts
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    return (
        order,
        popcounts.take(order[group_starts], axis=1),
        np.diff(group_starts, append=len(tile)),
    )
