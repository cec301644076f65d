"""Modularity-based community detection on weighted graphs.

Implements the Louvain method (Blondel et al., 2008) as joins and aggregations over the edge table. Each iteration finds
every node's best community and simultaneously moves a fraction of the nodes with a positive gain. If the moves conflict
and modularity doesn't improve, the iteration is retried with half the fraction. Once node moves converge, whole
communities are moved in the same way, and the two phases alternate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, size, struct, when, xxhash64

from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize
from ledgerstar.session import pickle_by_value

# Assignments have converged when the total modularity gain of all nodes' best moves is at most this value.
TOLERANCE = 0.001

_BLOCK_ROWS = 2_048
_MAX_MOVE_FRACTION = 0.8
# Decimal sums, unlike floating-point sums, don't depend on summation order.
_EXACT_DECIMAL_TYPE = "decimal(18,16)"


def count_co_occurrences(df: DataFrame) -> DataFrame:
    """Return edges in both directions, whose ``weight`` counts the ``nodes`` arrays containing both ``a`` and ``b``.

    Each array must hold distinct nodes. Tasks compute the Gram matrix of the array-by-node incidence matrix in
    blocks, which avoids exploding each array into one row per pair.
    """
    node_lists = df.filter(size("nodes") > 1).select("nodes")
    partial_counts = node_lists.mapInArrow(
        pickle_by_value(_compute_gram_blocks), "a long, b long, weight long"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of a ``count_co_occurrences`` graph to a ``community``, labelled by its minimum node id."""
    edges = materialize(edges, "graph")
    seeds = count()
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    assignments = _init_singleton_communities(edges)
    while True:
        assignments, _ = _run_local_moves(edges, assignments, total_weight, seeds)
        community_edges = materialize(
            _aggregate_community_edges(edges, assignments), "communities"
        )
        merged, has_merged = _run_local_moves(
            community_edges,
            _init_singleton_communities(community_edges),
            total_weight,
            seeds,
        )
        if not has_merged:
            break
        joined = lookup_join(
            assignments,
            merged.select("a", "community").toDF("community", "merged"),
            "community",
        )
        assignments = joined.select("a", "strength", col("merged").alias("community"))
    min_node_ids = assignments.groupBy("community").agg(F.min("a").alias("lowest"))
    return (
        lookup_join(assignments, min_node_ids, "community")
        .select("a", "lowest")
        .toDF("node", "community")
    )


class _CandidateMoves(NamedTuple):
    """The best available moves for the current community assignments.

    ``nodes`` holds the assignments with each node's best ``target`` and its ``gain``. ``modularity`` is the current
    modularity, ``gains`` is the sum of all gains, and ``keenest`` is the node with the largest gain.
    """

    nodes: DataFrame
    modularity: float
    gains: float
    keenest: int


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy("a").agg(F.sum("weight").alias("strength"))
    return materialize(nodes.withColumn("community", col("a")), "nodes")


def _aggregate_community_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    relabelled = edges
    # Each pass maps one endpoint to its community and reverses the edge, so two passes relabel both endpoints.
    for _ in range(2):
        joined = lookup_join(
            relabelled, assignments.select("a", "community"), "a", sample_from=edges
        )
        relabelled = joined.select("b", "community", "weight").toDF("a", "b", "weight")
    return relabelled.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _run_local_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int, seeds: Iterator[int]
) -> tuple[DataFrame, bool]:
    """Move nodes until convergence, and return the assignments and whether any node moved.

    The node with the largest gain always moves, so a small enough move fraction is guaranteed to increase modularity.
    """
    current = initial = _evaluate_moves(edges, assignments, total_weight, next(seeds))
    move_fraction = _MAX_MOVE_FRACTION
    while (current.gains or 0) > TOLERANCE:
        seed = next(seeds)
        is_sampled = pmod(xxhash64("a", lit(seed)), 2**31) < int(move_fraction * 2**31)
        should_move = (col("gain") > 0) & (is_sampled | (col("a") == current.keenest))
        proposed = current.nodes.withColumn(
            "community", when(should_move, col("target")).otherwise(col("community"))
        )
        if (
            candidate := _evaluate_moves(edges, proposed, total_weight, seed)
        ).modularity > current.modularity:
            current = candidate
            move_fraction = min(1.5 * move_fraction, _MAX_MOVE_FRACTION)
        else:
            move_fraction /= 2
    return current.nodes.select("a", "strength", "community"), current is not initial


def _evaluate_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int, seed: int
) -> _CandidateMoves:
    """Find each node's best target community and the modularity gain from moving there.

    ``pull`` is the modularity contributed by a node's pairs with the other members of a community.
    """
    nodes = assignments.select("a", "strength", "community")
    targets = nodes.select("a", "community", "strength").toDF("b", "target", "strength")
    community_strengths = targets.groupBy("target").agg(F.sum("strength").alias("size"))
    target_weights = (
        lookup_join(edges, targets, "b")
        .filter(col("a") != col("b"))
        .select("a", "target", "weight")
    )
    target_weights = (
        target_weights.union(nodes.select("a", "community", lit(0)))
        .groupBy("a", "target")
        .agg(F.sum("weight").alias("tie"))
    )

    is_current = col("target") == col("community")
    strength = col("strength")
    other_strength = col("size") - when(is_current, strength).otherwise(0)
    contribution = (
        col("tie") / total_weight
        - strength / total_weight * (other_strength / total_weight)
    ).cast(_EXACT_DECIMAL_TYPE)
    singleton_move = struct(
        lit(0).cast(_EXACT_DECIMAL_TYPE).alias("pull"),
        xxhash64(lit(seed), "a").alias("target"),
    )
    best_move = greatest(
        F.max(struct(contribution.alias("pull"), "target")), singleton_move
    )
    current_contribution = F.max(when(is_current, contribution))
    candidate_moves = materialize(
        lookup_join(target_weights, community_strengths, "target", sample_from=targets)
        .join(nodes, "a")
        .groupBy(*nodes.columns)
        .agg(
            current_contribution.alias("held"),
            best_move["target"].alias("target"),
            (2 * (best_move["pull"] - current_contribution)).alias("gain"),
        ),
        "prospects",
    )
    summary = candidate_moves.agg(
        F.sum("held"), F.sum("gain"), F.max(struct("gain", "a"))["a"]
    )
    return _CandidateMoves(candidate_moves, *summary.first())


def _compute_gram_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCK_ROWS):
            node_lists = batch.column(0).slice(offset, _BLOCK_ROWS)
            nodes, column_indices = np.unique(
                node_lists.flatten().to_numpy(), return_inverse=True
            )
            incidence = np.zeros((len(node_lists), len(nodes)), np.float32)
            incidence[
                np.repeat(
                    np.arange(len(node_lists)), node_lists.value_lengths().to_numpy()
                ),
                column_indices,
            ] = 1
            for start in range(0, len(nodes), _BLOCK_ROWS):
                gram = incidence[:, start : start + _BLOCK_ROWS].T @ incidence
                np.fill_diagonal(gram[:, start:], 0)
                a, b = np.nonzero(gram)
                yield pa.record_batch(
                    [nodes[start + a], nodes[b], gram[a, b].astype(np.int64)],
                    ["a", "b", "weight"],
                )
