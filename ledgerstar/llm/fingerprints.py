"""128-bit SimHash fingerprints and Hamming radius search using permuted block tables (Manku et al., 2007).

A text's terms are its word bigrams, weighted by log-scaled term frequency. Each term adds its weight to the bits set in
its hash and subtracts it from the others. No corpus statistics are used, so fingerprints can be stored and compared
with those of later crawls.

The search splits the bits into ``radius + k`` blocks. Fingerprints within the radius match on at least ``k`` blocks, so
they share a bucket in the table keyed on those blocks. Larger corpora use a larger ``k``, which keeps buckets small
without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    lpad,
    posexplode,
    struct,
    xxhash64,
)

from ledgerstar.llm.texts import per_text, splitmix64, shingle_hashes
from ledgerstar.llm.tiles import build_tile_pairs
from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize

BITS = 128
RADIUS = 6
TILE_ROWS = 1_024
FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"

_HALVES = ("high", "low")
_WORDS_PER_TERM = 2
_BUCKET_LOAD = 16
_MAX_LEADING_BLOCKS = 3
# Weights are integers, and a batch of this size sums exactly in float32, so results are identical on any machine.
_TERM_BATCH_SIZE = 4_096
_WEIGHT_UNIT = 16


def fingerprint(text: str | Column) -> Column:
    """Compute the SimHash fingerprint of the full text, ignoring ASCII case and whitespace type.

    Null or blank text produces zero. A bit is left unset when its weights are tied.
    """
    return per_text(weighted_simhash, FINGERPRINT_TYPE, text)


def weighted_simhash(text: str) -> tuple[int, int]:
    """Return the text's fingerprint as two signed 64-bit integers."""
    terms, counts = np.unique(shingle_hashes(text, _WORDS_PER_TERM), return_counts=True)
    hashes = np.stack([terms, splitmix64(terms)], axis=1)
    weights = np.rint(_WEIGHT_UNIT * (1 + np.log(counts))).astype(np.float32)
    set_weights = np.zeros(BITS)
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        set_weights += weights[batch] @ np.unpackbits(
            hashes[batch].view(np.uint8)
        ).reshape(-1, BITS).astype(np.float32)
    unset_weights = weights.sum(dtype=np.float64) - set_weights
    return tuple(np.packbits(set_weights > unset_weights).view(np.int64).tolist())


def as_hex(value: Column) -> Column:
    """Format a fingerprint as 32 lowercase hex digits."""
    return F.lower(concat(*(lpad(F.hex(value[half]), 16, "0") for half in _HALVES)))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    high, low = (bit_count(a[half].bitwiseXOR(b[half])) for half in _HALVES)
    return 1 - (high + low) / BITS


def find_near_pairs(
    rows: DataFrame,
    radius: int = RADIUS,
    *,
    tile_rows: int = TILE_ROWS,
    column: str = "fingerprint",
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, as ``a`` < ``b`` with their ``distance``.

    Fingerprints are deduplicated and nulls are dropped. Join on the fingerprint to recover the original rows.
    """
    tile_pairs_df, masks = _tables(
        _count_by_fingerprint(rows, column), radius, tile_rows
    )

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _concat_tile_members(batch)
            fingerprints = members.field("fingerprint")
            for a, b, distance in _iter_near_matches(batch, members, masks, radius):
                yield pa.record_batch(
                    {
                        "a": fingerprints.take(a),
                        "b": fingerprints.take(b),
                        "distance": distance,
                    }
                )

    pairs_df = tile_pairs_df.mapInArrow(
        emit_pairs, f"a {FINGERPRINT_TYPE}, b {FINGERPRINT_TYPE}, distance int"
    )
    return pairs_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "distance"
    )


def with_neighbour_counts(
    rows: DataFrame,
    radius: int = RADIUS,
    *,
    tile_rows: int = TILE_ROWS,
    column: str = "fingerprint",
) -> DataFrame:
    """Add or replace ``n_near``, the number of other rows with a fingerprint within ``radius`` bits.

    Pairs are counted within each task and never materialized, so a large duplicate group costs one row per member.
    Duplicate rows count as neighbours, null fingerprints have no neighbours, and empty input produces empty output.
    Other columns pass through unchanged but are written to the shared scratch directory, so drop large ones first.
    """
    keyed_df = materialize(
        rows.select(col(column).alias("fingerprint"), struct("*").alias("row")),
        "fingerprinted",
    )
    distinct_df = _count_by_fingerprint(keyed_df, "fingerprint")
    tile_pairs_df, masks = _tables(distinct_df, radius, tile_rows)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _concat_tile_members(batch)
            row_counts = members.field("copies").to_numpy()
            n_near = np.zeros(len(members), np.int64)
            for a, b, _ in _iter_near_matches(batch, members, masks, radius):
                np.add.at(n_near, a, row_counts[b])
                np.add.at(n_near, b, row_counts[a])
            yield pa.record_batch(
                {"fingerprint": members.field("fingerprint"), "near": n_near}
            ).filter(n_near > 0)

    exact_counts_df = distinct_df.filter("copies > 1").select(
        "fingerprint", col("copies") - 1
    )
    counts_df = tile_pairs_df.mapInArrow(
        count_pairs, f"fingerprint {FINGERPRINT_TYPE}, near bigint"
    ).union(exact_counts_df)
    counts_df = materialize(
        counts_df.groupBy("fingerprint").agg(F.sum("near").alias("near")),
        "neighbour-counts",
    )
    row_with_count = col("row").withField("n_near", coalesce("near", lit(0)))
    return (
        lookup_join(keyed_df, counts_df, "fingerprint")
        .select(row_with_count.alias("row"))
        .select("row.*")
    )


def table_masks(radius: int, n_fingerprints: int) -> np.ndarray:
    """Return the bitmask of each table's leading blocks, as high and low 64-bit halves."""
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1}")
    n_leading = 1
    while n_leading < _MAX_LEADING_BLOCKS and n_fingerprints > _BUCKET_LOAD * 2 ** (
        BITS * n_leading // (radius + n_leading)
    ):
        n_leading += 1
    boundaries = [
        BITS * block // (radius + n_leading) for block in range(radius + n_leading + 1)
    ]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return np.array(
        [divmod(sum(subset), 2**64) for subset in combinations(block_masks, n_leading)],
        np.uint64,
    )


def _count_by_fingerprint(rows: DataFrame, column: str) -> DataFrame:
    non_null_df = rows.select(col(column).alias("fingerprint")).filter(
        isnotnull("fingerprint")
    )
    return materialize(
        non_null_df.groupBy("fingerprint").agg(count("*").alias("copies")),
        "distinct-fingerprints",
    )


def _tables(
    distinct_df: DataFrame, radius: int, tile_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the tile pairs for all hash table buckets (``block`` is the table index) and the table masks."""
    masks = table_masks(radius, distinct_df.count())
    high, low = (col("fingerprint")[half] for half in _HALVES)
    keys = [
        xxhash64(high.bitwiseAND(upper), low.bitwiseAND(lower))
        for upper, lower in masks.view(np.int64).tolist()
    ]
    entries_df = distinct_df.select(
        posexplode(array(*keys)).alias("block", "cell"), struct("*").alias("member")
    )
    return build_tile_pairs(entries_df, [], tile_rows), masks


def _concat_tile_members(tiles: pa.RecordBatch) -> pa.StructArray:
    return pa.concat_arrays([tiles["left"].flatten(), tiles["right"].flatten()])


def _iter_near_matches(
    tiles: pa.RecordBatch, members: pa.StructArray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indexes and Hamming distances of member pairs within ``radius`` bits.

    To avoid duplicates, a pair is emitted only for the first table in which it shares a bucket. The scan is vectorized
    across buckets: each iteration compares every left member with its next remaining candidate.
    """
    bits = np.stack(
        [half.to_numpy() for half in members.field("fingerprint").flatten()], axis=1
    ).view(np.uint64)
    n_left, n_right = (
        tiles[side].value_lengths().fill_null(0).to_numpy()
        for side in ("left", "right")
    )
    tile_idx = np.repeat(np.arange(len(tiles)), n_left)
    table_idx = tiles["block"].to_numpy()[tile_idx]
    a = np.arange(len(tile_idx))
    has_right = n_right[tile_idx] > 0
    end = np.where(
        has_right,
        len(tile_idx) + np.cumsum(n_right)[tile_idx],
        np.cumsum(n_left)[tile_idx],
    )
    b = np.where(has_right, end - n_right[tile_idx], a + 1)
    while (has_next := b < end).any():
        a = a[has_next]
        b = b[has_next]
        end = end[has_next]
        diff_bits = bits[a] ^ bits[b]
        distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int32)
        matches = np.flatnonzero(distance <= radius)
        first_table = (diff_bits[matches, None] & masks).any(axis=2).argmin(axis=1)
        if len(matches := matches[first_table == table_idx[a[matches]]]):
            yield a[matches], b[matches], distance[matches]
        b = b + 1
