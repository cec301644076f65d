"""Activity reports: dormant accounts, top customers per branch, customer summaries and cohorts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    unix_date,
    when,
)

from ledgerstar.functions.bits import bit_mask
from ledgerstar.functions.dates import (
    as_date,
    day_of,
    month_of,
    calendar_months_between,
)
from ledgerstar.functions.money import as_total, signed_amount, zero_if_null, total
from ledgerstar.functions.text import equals
from ledgerstar.model import ACTIVE
from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.plans.star import Star, StarLocation


def transactions_with_customer(
    star: Star, *columns: str, how: str = "inner"
) -> DataFrame:
    """Return the fact table's ``columns`` with the ``CustomerID`` of each transaction's account."""
    return lookup_join(
        star.transactions("AccountID", *columns),
        star.accounts("AccountID", "CustomerID"),
        "AccountID",
        how,
    )


def dormant_accounts(
    spark: SparkSession,
    source: StarLocation,
    as_of: date | str = "2024-02-01",
    idle_days: int = 180,
) -> DataFrame:
    """Return accounts still marked active that had no transactions in the ``idle_days`` before ``as_of``.

    Accounts opened within that period are excluded. For an account that was never used, idle time is
    measured from its opening date.
    """
    star = Star.open(spark, source)
    as_of = as_date(as_of)
    cutoff_date = as_of - timedelta(days=idle_days)
    last_activity = (
        star.transactions()
        .filter(day_of("TransactionDate") < as_of)
        .groupBy("AccountID")
        .agg(F.max("TransactionDate").alias("last_transaction_at"))
    )
    last_activity_date = day_of("last_transaction_at")
    return (
        star.accounts()
        .filter(
            equals("Status", ACTIVE)
            & (isnull("DateOpened") | (col("DateOpened") < cutoff_date))
        )
        .join(last_activity, "AccountID", "left")
        .filter(last_activity_date.isNull() | (last_activity_date < cutoff_date))
        .select(
            col("AccountID").alias("account_id"),
            col("CustomerID").alias("customer_id"),
            col("Balance").alias("balance"),
            "last_transaction_at",
            datediff(lit(as_of), coalesce(last_activity_date, "DateOpened")).alias(
                "idle_days"
            ),
        )
    )


def top_customers_per_branch(
    spark: SparkSession, source: StarLocation, top: int = 5
) -> DataFrame:
    """Return each branch's top customers by transaction volume, with their share of its known customers' volume.

    Spark ranks within each task before the shuffle, so even a skewed branch shuffles only ``top`` rows per task.
    """
    star = Star.open(spark, source)
    customers = star.customers("CustomerID", "CustomerName")
    account_owners = lookup_join(
        star.accounts("AccountID", "CustomerID"),
        customers.select("CustomerID"),
        "CustomerID",
        "semi",
    )
    customer_volumes = materialize_if_large(
        lookup_join(
            star.transactions("AccountID", "BranchID", "Amount"),
            account_owners,
            "AccountID",
            "inner",
        )
        .groupBy("BranchID", "CustomerID")
        .agg(count("*").alias("transactions"), total(F.abs("Amount")).alias("volume"))
    )
    rank_window = Window.partitionBy("BranchID").orderBy(desc("volume"), "CustomerID")
    top_customers = customer_volumes.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top)
    branch_volumes = customer_volumes.groupBy("BranchID").agg(
        F.sum("volume").alias("branch_volume")
    )
    return (
        top_customers.join(branch_volumes, "BranchID")
        .join(customers, "CustomerID")
        .select(
            col("BranchID").alias("branch_id"),
            "position",
            col("CustomerID").alias("customer_id"),
            col("CustomerName").alias("customer_name"),
            "transactions",
            "volume",
            try_divide(
                col("volume").cast("double"), col("branch_volume").cast("double")
            ).alias("share"),
        )
    )


def customer_activity_summary(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return one row per customer with account counts, balances, activity and most used branch.

    A single pass over the fact table aggregates each customer by branch and by 64-day bucket, with a bitmap
    of active days. The size of these aggregates depends on branches and dates, not on the transaction count.
    """
    star = Star.open(spark, source)
    account_totals = (
        star.accounts()
        .groupBy("CustomerID")
        .agg(
            count("*").alias("accounts"),
            count_if(equals("Status", ACTIVE)).alias("active_accounts"),
            F.sum("Balance").alias("stored_balance"),
        )
    )
    epoch_day = unix_date(day_of("TransactionDate"))
    partial_aggregates = (
        transactions_with_customer(
            star, "TransactionDate", "Amount", "TransactionType", "BranchID"
        )
        .withColumns({"stretch": shiftright(epoch_day, 6), "change": signed_amount()})
        .groupingSets(
            [["CustomerID", "stretch"], ["CustomerID", "BranchID"]],
            "CustomerID",
            "stretch",
            "BranchID",
        )
        .agg(
            count("*").alias("rows"),
            F.sum("change").alias("change"),
            F.min("TransactionDate").alias("first_at"),
            F.max("TransactionDate").alias("last_at"),
            bit_or(bit_mask(epoch_day.bitwiseAND(63))).alias("days"),
        )
    )

    def sum_over_buckets(value: Column) -> Column:
        return F.sum(when(isnotnull("stretch"), value))

    branch_rank_key = when(isnotnull("BranchID"), struct(-col("rows"), "BranchID"))
    activity = partial_aggregates.groupBy("CustomerID").agg(
        sum_over_buckets(col("rows")).alias("transactions"),
        sum_over_buckets(col("change")).alias("net_change"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        sum_over_buckets(bit_count("days")).alias("active_days"),
        F.min(branch_rank_key)["BranchID"].alias("usual_branch_id"),
    )
    return (
        star.customers("CustomerID")
        .join(account_totals, "CustomerID", "left")
        .join(activity, "CustomerID", "left")
        .select(
            col("CustomerID").alias("customer_id"),
            zero_if_null("accounts").alias("accounts"),
            zero_if_null("active_accounts").alias("active_accounts"),
            as_total(zero_if_null("stored_balance")).alias("stored_balance"),
            zero_if_null("transactions").alias("transactions"),
            as_total(zero_if_null("net_change")).alias("net_change"),
            "first_at",
            "last_at",
            zero_if_null("active_days").alias("active_days"),
            "usual_branch_id",
        )
    )


def opening_cohort_activity(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return the share of accounts with a transaction, per opening-month cohort and activity month.

    A negative ``months_open`` indicates accounts that were used before they were opened.
    """
    star = Star.open(spark, source)
    cohorts = (
        star.accounts()
        .select("AccountID", month_of("DateOpened").alias("cohort"))
        .filter(isnotnull("cohort"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_accounts"))
    active_months = (
        star.transactions()
        .select("AccountID", col("TransactionMonth").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "AccountID")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort")
        .select(
            "cohort",
            "month",
            calendar_months_between(col("cohort"), col("month")).alias("months_open"),
            "cohort_accounts",
            "active_accounts",
            (col("active_accounts") / col("cohort_accounts")).alias("active_share"),
        )
    )
