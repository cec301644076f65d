"""Entity resolution: find customer records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from ledgerstar.functions.text import normalize_name
from ledgerstar.operators.components import connected_components
from ledgerstar.operators.edit_distance import find_similar_pairs
from ledgerstar.operators.joins import (
    join_many_to_many,
    lookup_join,
    materialize_if_large,
)
from ledgerstar.scratch import materialize
from ledgerstar.sources.catalog import Sources


def similar_customer_names(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return all pairs of customers with the same city and age whose names are within edit distance 2.

    Matching ignores case and spacing but is accent-sensitive. Names are deduplicated before comparison.
    """
    blocking_keys = ["city_id", "age"]
    customers = Sources.open(spark, source).read("src_customer")
    customers = customers.select(
        "customer_id", *blocking_keys, normalize_name("customer_name").alias("text")
    )
    customers = materialize(customers, "names").dropna()
    name_counts = materialize_if_large(
        customers.groupBy(*blocking_keys, "text").count()
    )
    exact_matches = name_counts.filter(col("count") > 1).select(
        *blocking_keys, "text", "text", lit(0)
    )
    pairs = find_similar_pairs(name_counts.drop("count"), blocking_keys).union(
        exact_matches
    )
    for side in ("a", "b"):
        side_customers = customers.withColumnsRenamed(
            {"customer_id": side, "text": f"text_{side}"}
        )
        pairs = join_many_to_many(
            materialize_if_large(pairs),
            side_customers,
            [*blocking_keys, f"text_{side}"],
        )
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("customer_a"),
        greatest("a", "b").alias("customer_b"),
        "distance",
    )


def customer_identity_clusters(
    spark: SparkSession, source: Sources | str, max_holders: int = 20
) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email, or a shared name and address.

    Identifiers shared by more than ``max_holders`` customers are treated as placeholders and ignored. For
    the rest, each customer is linked to the lowest customer ID with that identifier, rather than pairwise.
    """
    customers = Sources.open(spark, source).read("src_customer")
    # Email identifiers use an empty address as a sentinel, since a normalized address is never empty.
    identifiers = array(
        struct(normalize_name("email").alias("value"), lit("").alias("address")),
        struct(
            normalize_name("customer_name").alias("value"),
            normalize_name("address").alias("address"),
        ),
    )
    exploded = customers.select("customer_id", inline(identifiers)).dropna()
    shared = exploded.groupBy("value", "address").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("holders")
    )
    shared = materialize_if_large(shared.filter(col("holders").between(2, max_holders)))
    edges = lookup_join(exploded, shared, ["value", "address"], "inner").filter(
        col("customer_id") != col("lowest")
    )
    clusters = connected_components(
        edges.select(col("customer_id").alias("a"), col("lowest").alias("b"))
    )
    return customers.join(clusters, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
