"""Unsupervised clustering of customers into segments and branches into service areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    log1p,
)

from ledgerstar.functions.money import is_deposit, zero_if_null
from ledgerstar.operators.clustering import fit_k_means
from ledgerstar.operators.communities import count_co_occurrences, find_communities
from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.scratch import materialize


def customer_segments(
    spark: SparkSession, source: StarLocation, segments: int = 5
) -> DataFrame:
    """Cluster customers that have transactions by frequency, average amount and deposit share, using k-means."""
    star = Star.open(spark, source)
    row_count = F.sum("rows")
    account_stats = (
        star.transactions()
        .groupBy("AccountID")
        .agg(
            count("*").alias("rows"),
            F.sum(F.abs("Amount")).alias("volume"),
            count_if(is_deposit()).alias("deposits"),
        )
    )
    profiles = (
        account_stats.join(star.accounts("AccountID", "CustomerID"), "AccountID")
        .groupBy("CustomerID")
        .agg(
            log1p(row_count).alias("frequency"),
            log1p(zero_if_null(F.sum("volume")).cast("double") / row_count).alias(
                "magnitude"
            ),
            (F.sum("deposits") / row_count).alias("deposit_share"),
        )
        .join(star.customers("CustomerID"), "CustomerID", "semi")
        .withColumnRenamed("CustomerID", "customer_id")
    )
    profiles = materialize(profiles, "profiles")
    return profiles.withColumn(
        "segment",
        fit_k_means(profiles, ["frequency", "magnitude", "deposit_share"], segments),
    )


def branch_communities(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Detect branch communities (service areas) such that accounts mostly use branches within one community.

    The edge weight between two branches is the number of accounts that use both. Each community is
    identified by its lowest branch ID. A branch with no shared accounts forms its own community.
    """
    transactions = Star.open(spark, source).transactions()
    # Each collected set is bounded by the number of branches, regardless of the account's transaction count.
    branch_sets = materialize_if_large(
        transactions.groupBy("AccountID")
        .agg(collect_set("BranchID").alias("nodes"))
        .drop("AccountID")
    )
    branches = (
        branch_sets.select(explode("nodes").alias("node"))
        .groupBy("node")
        .agg(count("*").alias("accounts"))
    )
    return lookup_join(
        branches, find_communities(count_co_occurrences(branch_sets)), "node"
    ).select(
        col("node").alias("branch_id"),
        coalesce("community", "node").alias("community_id"),
        "accounts",
    )
