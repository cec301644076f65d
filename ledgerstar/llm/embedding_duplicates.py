"""Near-duplicate embedding detection by collision counting on sorted random projections (Huang et al., QALSH, 2015).

For unit vectors at distance d, the difference of their Gaussian projections is N(0, d²). Each projection is sorted,
and a vector collides with those inside a window centred on it. Pairs with enough collisions are verified by exact
cosine similarity. The minimum collision count is derived from the binomial distribution and the target recall.

Additional grid projections act as a prefilter: their windows are wide enough to require a collision on all of them.
Vectors are partitioned into grid cells along these projections to prune tile pairs that cannot contain a match. Large
label groups are partitioned along more grid projections, which does not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    lpad,
    struct,
    when,
    xxhash64,
)

from ledgerstar.llm.tiles import (
    build_tile_pairs,
    union_components,
    with_component_min_id,
)
from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize

THRESHOLD = 0.98
RECALL = 0.999
PROJECTIONS = 32
TILE_ROWS = 2_048

_GRID_PROJECTIONS = 8
_CELL_BASE = 32
_CELLS_PER_PROJECTION = 4
_WINDOW_STDDEVS = 2.0
_PAIR_BATCH_SIZE = 262_144
_ELEMENT_BATCH_SIZE = 1_048_576


@dataclass(frozen=True)
class CollisionSearch:
    """Collision-counting LSH search for similar vectors.

    ``window`` and ``gate`` are the window half-widths for the counting and grid projections, respectively.
    ``needed`` is the minimum number of collisions for a candidate pair.
    """

    threshold: float
    projections: int
    window: float
    gate: float
    needed: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int, seed: int = 0
    ) -> CollisionSearch:
        """Create a search that finds pairs at or above the threshold with probability at least ``recall``."""
        if not (-1 <= threshold <= 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "the threshold is a cosine, recall lies between 0 and 1, and projections from 1 to 255"
            )
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        # Split the allowed false negative rate evenly between the grid prefilter and the collision count.
        miss_rate = (1 - recall) / 2
        p_hit = 2 * NormalDist().cdf(_WINDOW_STDDEVS) - 1
        pmf = (
            math.comb(projections, n) * p_hit**n * (1 - p_hit) ** (projections - n)
            for n in range(projections)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        grid_half_width = distance * NormalDist().inv_cdf(
            1 - miss_rate / _GRID_PROJECTIONS / 2
        )
        return cls(
            threshold,
            projections,
            distance * _WINDOW_STDDEVS,
            grid_half_width,
            min_collisions,
            seed,
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project the L2-normalized vectors, returning one row per projection with the grid projections first."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (_GRID_PROJECTIONS + self.projections, vectors.shape[1])
        )
        return directions @ vectors.T / np.linalg.norm(vectors, axis=1)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs that pass the grid prefilter and reach the minimum collision count.

        Both inputs are projected vectors. They are scanned in order of the first grid projection, so each query batch
        is compared only with the targets in its windows. Collisions are counted only for pairs that also collide on
        the remaining grid projections.
        """
        query_order = np.argsort(queries[0])
        target_order = np.argsort(targets[0])
        windows = self._windows(
            queries.take(query_order, axis=1), targets.take(target_order, axis=1)
        )
        ranks, starts, lengths = (
            np.ascontiguousarray(part[_GRID_PROJECTIONS:].T) for part in windows
        )
        for a, b in _iter_colliding_pairs(
            *(part[:_GRID_PROJECTIONS] for part in windows)
        ):
            collides = ranks.take(b, axis=0) - starts.take(a, axis=0) < lengths.take(
                a, axis=0
            )
            is_candidate = np.einsum("ij->i", collides.view(np.uint8)) >= self.needed
            yield query_order[a[is_candidate]], target_order[b[is_candidate]]

    def _windows(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target ranks and each query window's start rank and length, per projection.

        The arrays are unsigned, so a rank below the window wraps around and ``rank - start < length`` checks both bounds.
        """
        rank_dtype = np.min_scalar_type(targets.shape[1])
        ranks, (starts, ends) = np.empty(targets.shape, rank_dtype), np.empty(
            (2, *queries.shape), rank_dtype
        )
        for row, half_width in enumerate(
            [self.gate] * _GRID_PROJECTIONS + [self.window] * self.projections
        ):
            query_order = np.argsort(queries[row])
            target_order = np.argsort(targets[row])
            centres = queries[row][query_order]
            positions = targets[row][target_order]
            ranks[row][target_order] = np.arange(len(positions))
            starts[row][query_order] = np.searchsorted(
                positions, centres - half_width, "left"
            )
            ends[row][query_order] = np.searchsorted(
                positions, centres + half_width, "right"
            )
        return ranks, starts, ends - starts

    def links(
        self, vectors: np.ndarray, n_left: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs whose exact cosine similarity meets the threshold.

        The first ``n_left`` vectors are compared with the remaining ones, or with each other if none remain.
        """
        offset = n_left % len(vectors)
        projected = self.project(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        batch_size = max(1, _ELEMENT_BATCH_SIZE // vectors.shape[1])
        for query_idx, target_idx in self.candidates(
            projected[:, :n_left], projected[:, offset:]
        ):
            pairs = np.stack([query_idx, target_idx + offset])[
                :, query_idx < target_idx + offset
            ]
            for start in range(0, pairs.shape[1], batch_size):
                a, b = pairs[:, start : start + batch_size]
                is_match = (
                    np.einsum("ij,ij->i", vectors[a], vectors[b])
                    / (norms[a] * norms[b])
                    >= self.threshold
                )
                yield a[is_match], b[is_match]


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    *,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    projections: int = PROJECTIONS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Rows are linked if they have the same label and dimension and their double-precision cosine similarity is at least
    ``threshold``. If ``label_column`` is None, labels are ignored. Pairs below the threshold are never linked.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite element. Duplicate rows are preserved and linked to each other. Empty input produces empty output.
    Other columns are ignored.
    """
    search = CollisionSearch.calibrated(threshold, recall, projections, seed)
    keyed_df = vectors.select(
        col(id_column).alias("id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        col(vector_column).alias("vector"),
    ).withColumn("node", _vector_digest())
    block_key = struct("label", F.size("vector").alias("dimensions")).alias("block")
    distinct_df = (
        keyed_df.filter(isnotnull("node"))
        .groupBy("node", block_key, "vector")
        .agg(count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")

    links_df = materialize(
        _search_tile_pairs(distinct_df, search, tile_rows), "vector-links"
    )
    exact_links_df = distinct_df.filter("copies > 1").select(
        "node", (col("copies") - 1).alias("links")
    )
    degrees_df = (
        links_df.select("node", "links")
        .union(exact_links_df)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    edges_df = (
        links_df.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    members_df = materialize(keyed_df.select("id", "node"), "vector-nodes")
    return lookup_join(
        with_component_min_id(members_df, edges_df),
        degrees_df,
        "node",
        sample_from=members_df,
    ).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        col("lowest").alias("component_id"),
        col("id").eqNullSafe(col("lowest")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null for a row that cannot be linked."""
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        isnotnull("id")
        & isnotnull("label")
        & is_finite
        & exists("vector", lambda x: x != 0)
    )
    halves = (
        lpad(F.hex(xxhash64(lit(salt), "label", "vector")), 16, "0")
        for salt in range(2)
    )
    return when(is_valid, concat(*halves))


def _search_tile_pairs(
    distinct_df: DataFrame, search: CollisionSearch, tile_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile pair, with its local component ``root`` and linked row count (``links``)."""
    max_block_size = (
        distinct_df.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    )
    grid_dims = min(
        _GRID_PROJECTIONS,
        int(math.log(max(max_block_size / tile_rows, 1), _CELLS_PER_PROJECTION)),
    )
    strides = _CELL_BASE ** np.arange(grid_dims)

    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        cell_ids = np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes):
            projected = search.project(
                _to_scaled_matrix(vectors.filter(sizes == size))
            )[:grid_dims]
            cell_ids[sizes == size] = strides @ np.floor(
                projected / search.gate
            ).astype(np.int64)
        return pa.array(cell_ids)

    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                members = pa.concat_arrays(
                    [tile.values for tile in (left, right) if tile.is_valid]
                )
                yield _summarize_links(
                    members,
                    search.links(_to_scaled_matrix(members.field("vector")), len(left)),
                )

    cell_id = arrow_udf(compute_cell_ids, "bigint")("vector") if grid_dims else lit(0)
    cells_df = distinct_df.select(
        "block",
        cell_id.alias("cell"),
        struct("node", "copies", "vector").alias("member"),
    )
    neighbour_offsets = [
        int(np.dot(strides, deltas)) for deltas in product((-1, 0, 1), repeat=grid_dims)
    ]
    tile_pairs_df = build_tile_pairs(
        cells_df, [offset for offset in neighbour_offsets if offset > 0], tile_rows
    )
    return tile_pairs_df.select("left", "right").mapInArrow(
        find_tile_links, "node string, root string, links bigint"
    )


def _iter_colliding_pairs(
    ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of index pairs that collide on every projection. Both sides must be sorted by the first one."""
    batch_size = max(1, _PAIR_BATCH_SIZE // ranks.shape[1])
    for i in range(0, starts.shape[1], batch_size):
        batch_starts = starts[:, i : i + batch_size, None]
        batch_lengths = lengths[:, i : i + batch_size, None]
        start = int(batch_starts[0].min())
        stop = int((batch_starts[0] + batch_lengths[0]).max())
        in_window = np.ones((batch_starts.shape[1], stop - start), bool)
        for row in range(len(ranks)):
            in_window &= ranks[row, start:stop] - batch_starts[row] < batch_lengths[row]
        a, b = np.divmod(np.flatnonzero(in_window), stop - start)
        yield a + i, b + start


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares don't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _summarize_links(
    members: pa.StructArray, links: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    nodes = members.field("node")
    row_counts = members.field("copies").to_numpy()
    roots = np.arange(len(members))
    degrees = np.zeros(len(members), np.int64)
    for a, b in links:
        union_components(roots, a, b)
        np.add.at(degrees, a, row_counts[b])
        np.add.at(degrees, b, row_counts[a])
    linked = np.flatnonzero(degrees)
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": degrees[linked],
        }
    )
