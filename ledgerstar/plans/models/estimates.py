"""Approximate aggregates from mergeable sketches. Each scans the fact table once and shuffles only the sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    when,
)

from ledgerstar.model import Table
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.session import shuffle_partitions
from ledgerstar.sources.warehouse import Warehouse

ACCOUNT_SKETCHES = Table("ActiveAccountSketch", key=("month", "branch_id"))

# 2^13 registers take 4 KB per sketch and give a standard error of 1.2%.
HLL_PRECISION = 13
PERCENTILES = (50, 90, 99)
QUANTILE_ACCURACY = 5_000
MAX_SKETCHES_PER_TASK = 1_000


def approx_active_accounts(
    spark: SparkSession, source: StarLocation, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Store an HLL sketch of active accounts per branch and month, and return estimates at each rollup level."""
    sketches = (
        Star.open(spark, source)
        .transactions()
        .groupBy(
            col("TransactionMonth").alias("month"), col("BranchID").alias("branch_id")
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("AccountID", HLL_PRECISION).alias("accounts"),
        )
    )
    return estimate_active_accounts(
        Warehouse.open(spark, warehouse).replace(ACCOUNT_SKETCHES, sketches)
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per branch and month, per month and overall, from any subset of stored sketches."""
    grouping_id = F.grouping_id()
    return (
        sketches.rollup("month", "branch_id")
        .agg(
            when(grouping_id == 0, "branch_month")
            .when(grouping_id == 1, "month")
            .otherwise("all")
            .alias("level"),
            F.sum("rows").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
        .select("level", "month", "branch_id", "transactions", "active_accounts")
    )


def approx_amount_quantiles(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Estimate the median and tail amounts per month and type. Each result is an observed amount with a
    relative rank error of at most ``1 / QUANTILE_ACCURACY`` within its group."""
    quantiles = percentile_approx(
        "Amount", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    group_stats = (
        Star.open(spark, source)
        .transactions()
        .filter(isnotnull("Amount"))
        .groupBy(
            col("TransactionMonth").alias("month"),
            col("TransactionType").alias("transaction_type"),
        )
        .agg(count("*").alias("group_rows"), quantiles.alias("amounts"))
    )
    percentile = get(lit(list(PERCENTILES)), "place").alias("percentile")
    return group_stats.select(
        "*", posexplode("amounts").alias("place", "amount")
    ).select("month", "transaction_type", percentile, "group_rows", "amount")


def approx_heavy_accounts(
    spark: SparkSession, source: StarLocation, one_in: int = 5_000
) -> DataFrame:
    """Return heavy hitters: all accounts with at least ``1 / one_in`` of transactions, and none below half that.

    A frequent-items sketch never undercounts, and with ``8 * one_in`` counters it overcounts by less than
    half the threshold, regardless of row order. Per-task sketches are merged in two stages.
    """
    num_counters = lit(8 * one_in)
    merge_bucket = pmod(
        spark_partition_id(), min(shuffle_partitions(spark), MAX_SKETCHES_PER_TASK)
    )
    sketch = call_function("approx_top_k_accumulate", "AccountID", num_counters)
    sketches = (
        Star.open(spark, source)
        .transactions("AccountID")
        .groupBy(merge_bucket.alias("part"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(2 * one_in))
    # A grouped aggregate, unlike a global one, returns no rows when there are no sketches to combine.
    heavy_hitters = sketches.groupBy(isnotnull("part")).agg(
        F.sum("rows").alias("total_rows"), top_k.alias("top")
    )
    accounts = heavy_hitters.select(
        inline("top").alias("account_id", "transactions"), "total_rows"
    )
    return accounts.filter(col("transactions") * one_in >= col("total_rows"))
