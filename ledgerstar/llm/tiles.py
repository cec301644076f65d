"""Blocking for pairwise comparisons, using tiles of bounded size.

A search assigns each row to a numbered cell, such that its candidate matches are in the same cell or at known offsets.
Oversized cells are split into several tiles, which spreads their comparisons across tasks without missing any pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from ledgerstar.operators.components import connected_components
from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize
from ledgerstar.session import shuffle_partitions

_CELL_KEY = ["block", "cell"]


def build_tile_pairs(df: DataFrame, steps: Sequence[int], tile_rows: int) -> DataFrame:
    """Return one row per pair of tiles to compare, with ``block`` and the member arrays ``left`` and ``right``.

    ``df`` must have columns ``block``, ``cell`` and ``member``, have no duplicates within a cell, and be cheap to scan.
    Cells in a block are neighbours if their numbers differ by one of the positive ``steps``. A tile holds up to roughly
    ``tile_rows`` members. ``right`` is null when a tile is compared with itself.
    """
    slice_counts = df.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    oversized_cells = materialize(
        slice_counts.filter(col("slices") > 1), "crowded-cells"
    )
    salt = coalesce(pmod(xxhash64("member"), "slices"), lit(0)).alias("part")
    tiles = (
        lookup_join(df, oversized_cells, _CELL_KEY)
        .groupBy(*_CELL_KEY, "slices", salt)
        .agg(collect_list("member").alias("left"))
    )
    needs_pairing = lit(bool(steps)) | isnotnull("slices")
    tiles = materialize(tiles.filter(needs_pairing | (size("left") > 1)), "tiles")

    cross_tile_pairs = _pair_distinct_tiles(tiles.filter(needs_pairing), steps)
    return cross_tile_pairs.unionByName(
        tiles.select("block", "left"), allowMissingColumns=True
    )


def _pair_distinct_tiles(tiles: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Pair tiles using only their keys, then join the member arrays onto each pair."""
    left_key = ["block", "cell", "part"]
    right_key = ["block", "other_cell", "other_part"]
    right_tiles = tiles.select(*left_key, "left").toDF(*right_key, "right")
    key_pairs = (
        tiles.select(
            *left_key, explode(lit(np.array([0, *steps], np.int64))).alias("step")
        )
        .withColumn("other_cell", col("cell") + col("step"))
        .join(right_tiles.select(*right_key), ["block", "other_cell"])
        .filter((col("step") > 0) | (col("part") < col("other_part")))
    )
    # Repartition explicitly: Spark sizes partitions by bytes, a poor estimate of the downstream comparison cost.
    left_tiles = key_pairs.join(tiles, left_key).repartition(
        shuffle_partitions(tiles.sparkSession), *right_key
    )
    return left_tiles.join(right_tiles.hint("shuffle_hash"), right_key).select(
        "block", "left", "right"
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges in place to a union-find forest, where ``roots[i]`` is the lowest index connected to ``i``.

    Tasks emit this forest instead of their edges, so a dense component produces one row per member, not per pair.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_min_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum ``id`` in the connected component of each row's ``node``.

    ``edges`` has the columns ``a`` and ``b``. A row with a null node forms its own component.
    """
    components = materialize(
        connected_components(edges).select("node", "component"), "components"
    )
    members = lookup_join(df, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    members = materialize(members, "members")
    min_ids = members.groupBy("component").agg(F.min("id").alias("lowest"))
    return (
        lookup_join(members, min_ids, "component")
        .withColumn("lowest", coalesce("lowest", "id"))
        .drop("component")
    )
