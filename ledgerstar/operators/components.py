"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative, the node with the lowest hash among itself and its
neighbours, and relabels the edges to match. This removes a constant fraction of the nodes, so a chain of
any length converges in O(log n) iterations, each over a smaller graph than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node's component, identified by its minimum node, and the size of that component.

    Each input edge connects ``a`` to a different node ``b``. Output columns are ``node``, ``component`` and ``size``.
    """
    edges = materialize(_symmetrize_edges(edges_df), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = _pick_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        relabeled = edges
        # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
        for _ in range(2):
            relabeled = (
                lookup_join(relabeled, mapping, "a", sample_from=edges)
                .select("b", "name")
                .toDF("a", "b")
            )
        edges = materialize(relabeled.filter(col("a") != col("b")).distinct(), "edges")

    # Compose the mappings from the smallest graph backwards, so each join is bounded by that iteration's size.
    labels = mappings.pop()
    while mappings:
        next_labels = labels.select(
            col("a").alias("name"), col("name").alias("last_name")
        )
        labels = lookup_join(mappings.pop(), next_labels, "name").select(
            "a", coalesce("last_name", "name").alias("name")
        )
    labels = materialize(labels, "components")
    components = labels.groupBy("name").agg(
        F.min("a").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "name").select(
        col("a").alias("node"), "component", "size"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    return edges.select(inline(array(struct(a, b), struct(b.alias("a"), a.alias("b")))))


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    return edges.groupBy("a").agg(
        F.min(least(sort_key("a"), sort_key("b")))["node"].alias("name")
    )
