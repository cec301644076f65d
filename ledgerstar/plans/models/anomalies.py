"""Anomaly scores for each transaction relative to its account's history.

Account profiles consist of counts and sums, so leave-one-out statistics only require subtracting the
current transaction. Accounts with little history are smoothed toward a bank-wide prior.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    hour,
    ifnull,
    isnotnull,
    isnull,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from ledgerstar.functions.dates import day_of
from ledgerstar.functions.text import equals
from ledgerstar.model import TRANSACTION_TYPES
from ledgerstar.operators.joins import lookup_join
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.scratch import materialize
from ledgerstar.session import snapshot

# Weight of the bank-wide prior, as an equivalent number of the account's own transactions.
PRIOR_WEIGHT = 5
HOURS_PER_BAND = 4

# Cardinality of each categorical feature. The last "kind" covers all types other than the four known ones.
_CATEGORY_COUNTS = {"kind": len(TRANSACTION_TYPES) + 1, "band": 24 // HOURS_PER_BAND}
# Log amounts are stored as integer hundredths so that their sums don't depend on row order.
_STEPS = 100
_MOMENTS = ("rows", "sized", "sum", "squares")


def transaction_anomaly_scores(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Score each transaction by how unusual its amount, hour, type and branch are for its account.

    Each component is a negative log-likelihood: 0 is fully expected, and each additional 0.7 halves the
    likelihood. ``score`` is their sum and ``reason`` names the largest. ``account_issue`` flags accounts
    that are 'unknown' or were 'not_yet_open'.
    """
    star = Star.open(spark, source)
    transactions = star.transactions()
    type_index = coalesce(
        *(
            when(equals("TransactionType", name), i)
            for i, name in enumerate(TRANSACTION_TYPES)
        )
    )
    positive_amount = when(col("Amount") > 0, col("Amount").cast("double"))
    df = transactions.withColumns(
        {
            "kind": ifnull(type_index, lit(len(TRANSACTION_TYPES))),
            "band": floor(hour("TransactionDate") / HOURS_PER_BAND).cast("int"),
            "size": rint(_STEPS * log(positive_amount)).cast("bigint"),
        }
    )
    category_priors, branch_priors = _build_bank_profiles(df)
    df = df.join(broadcast(category_priors), list(_CATEGORY_COUNTS)).withColumn(
        "excess", col("size") - col("usual_size")
    )
    accounts = star.accounts("AccountID", "DateOpened").withColumn(
        "is_known", lit(True)
    )
    account_profiles = _build_account_profiles(df).join(accounts, "AccountID", "left")
    df = lookup_join(
        df, account_profiles, ["AccountID", "BranchID"], sample_from=transactions
    )
    df = lookup_join(df, branch_priors, "BranchID", sample_from=transactions)

    def neg_log_likelihood(observed_count: Column, prior_col: str) -> Column:
        return -log(
            (observed_count - 1 + PRIOR_WEIGHT * col(prior_col))
            / (col("rows") - 1 + PRIOR_WEIGHT)
        )

    components = {
        "amount": ifnull(_amount_anomaly_score(), -log("unsized_share")),
        "hour": neg_log_likelihood(get("bands", "band"), "band_share"),
        "type": neg_log_likelihood(get("kinds", "kind"), "kind_share"),
        "branch": neg_log_likelihood(col("branch_rows"), "branch_share"),
    }
    is_before_opening = day_of("TransactionDate") < col("DateOpened")
    scored = df.select(
        col("TransactionID").alias("transaction_id"),
        col("AccountID").alias("account_id"),
        when(isnull("is_known"), "unknown")
        .when(is_before_opening, "not_yet_open")
        .alias("account_issue"),
        *(
            greatest(component, lit(0.0)).alias(f"{name}_score")
            for name, component in components.items()
        ),
    )
    scores = {name: col(f"{name}_score") for name in components}
    max_score = greatest(*scores.values())
    reason = coalesce(
        *(when(score == max_score, name) for name, score in scores.items())
    )
    return scored.withColumns({"score": reduce(add, scores.values()), "reason": reason})


def _moment_aggregates(value: Column) -> list[Column]:
    aggregates = (F.count("*"), F.count(value), F.sum(value), F.sum(value * value))
    return [aggregate.alias(name) for name, aggregate in zip(_MOMENTS, aggregates)]


def _build_bank_profiles(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return bank-wide shares and log-amount statistics by type and hour band (at most 30 rows), and branch shares."""
    moments = materialize(
        df.groupBy("BranchID", *_CATEGORY_COUNTS).agg(*_moment_aggregates(col("size"))),
        "bank-habits",
    )
    category_moments = moments.groupBy(*_CATEGORY_COUNTS).agg(
        *(F.sum(name).alias(name) for name in _MOMENTS)
    )
    global_window, type_window, band_window = (
        Window.partitionBy(key) for key in (isnotnull("kind"), "kind", "band")
    )
    total_rows = F.sum("rows").over(global_window)
    amount_count = F.sum("sized").over(type_window)
    mean, mean_square = (
        try_divide(F.sum(name).over(type_window), amount_count)
        for name in ("sum", "squares")
    )
    category_priors = snapshot(
        category_moments.select(
            *_CATEGORY_COUNTS,
            total_rows.alias("bank_rows"),
            (F.sum("rows").over(type_window) / total_rows).alias("kind_share"),
            (F.sum("rows").over(band_window) / total_rows).alias("band_share"),
            (1 - F.sum("sized").over(global_window) / total_rows).alias(
                "unsized_share"
            ),
            rint(mean).cast("bigint").alias("usual_size"),
            greatest(mean_square - mean * mean, lit(1.0)).alias("usual_variance"),
        )
    )
    bank_rows = first_row.bank_rows if (first_row := category_priors.first()) else 1
    return category_priors, moments.groupBy("BranchID").agg(
        (F.sum("rows") / bank_rows).alias("branch_share")
    )


def _build_account_profiles(df: DataFrame) -> DataFrame:
    """Return the transaction count per account and branch, along with account-level statistics.

    Each window partition has one row per branch the account has used, regardless of its transaction count.
    """
    categories = (
        (feature, i)
        for feature, count in _CATEGORY_COUNTS.items()
        for i in range(count)
    )
    count_exprs = (
        count_if(col(feature) == i).alias(f"{feature}_{i}") for feature, i in categories
    )
    account_branch_stats = df.groupBy("AccountID", "BranchID").agg(
        *_moment_aggregates(col("excess")), *count_exprs
    )

    def sum_over_account(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("AccountID"))

    def build_histogram(name: str) -> Column:
        return array(
            *(sum_over_account(f"{name}_{i}") for i in range(_CATEGORY_COUNTS[name]))
        ).alias(f"{name}s")

    return account_branch_stats.select(
        "AccountID",
        "BranchID",
        col("rows").alias("branch_rows"),
        *(sum_over_account(name).alias(name) for name in _MOMENTS),
        *map(build_histogram, _CATEGORY_COUNTS),
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score against the account's other amounts, or null unless the amount is positive.

    Amounts are compared on a log scale, as residuals from the bank-wide mean for their transaction type.
    """
    residual = col("excess")
    other_count = col("sized") - 1
    other_sum = col("sum") - residual
    other_sum_sq = col("squares") - residual * residual
    mean = other_sum / (other_count + 1)
    variance = (
        other_sum_sq - mean * other_sum + PRIOR_WEIGHT * col("usual_variance")
    ) / (other_count + PRIOR_WEIGHT)
    return when(residual.isNotNull(), (residual - mean) ** 2 / (2 * variance))
