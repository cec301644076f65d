"""Reports by calendar day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    lit,
    sequence,
    when,
)

from ledgerstar.functions.dates import as_date, day_of
from ledgerstar.functions.money import as_total, zero_if_null, total
from ledgerstar.functions.text import equals
from ledgerstar.model import DEPOSIT, PAYMENT, TRANSFER, WITHDRAWAL
from ledgerstar.operators.joins import lookup_join
from ledgerstar.plans.star import Star, StarLocation

_FLOW_COLUMNS = {
    DEPOSIT: "deposits",
    WITHDRAWAL: "withdrawals",
    TRANSFER: "transfers",
    PAYMENT: "payments",
}


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming fact rows into ``TotalTransactions`` and ``TotalAmount`` per ``Date``."""
    return transactions.groupBy(day_of("TransactionDate").alias("Date")).agg(
        count("*").alias("TotalTransactions"),
        as_total(F.sum("Amount")).alias("TotalAmount"),
    )


def daily_transaction(
    spark: SparkSession,
    source: StarLocation,
    start_date: date | str | None = "2024-01-18",
    end_date: date | str | None = "2024-01-22",
) -> DataFrame:
    """Report the transaction count and total amount for each day in the inclusive date range.

    Days without transactions are omitted. An inverted range or a null date returns no rows.
    """
    return daily_totals(
        Star.open(spark, source).transactions_between(start_date, end_date)
    ).orderBy("Date")


def daily_transaction_trend(
    spark: SparkSession,
    source: StarLocation,
    start_date: date | str = "2023-02-01",
    end_date: date | str = "2024-01-31",
) -> DataFrame:
    """Return zero-filled daily totals with rolling 7-day and month-to-date amounts and the count a week earlier.

    Each day's totals are exploded to the days whose lookback includes them, which avoids a window
    over the whole calendar. Lookbacks include data from before ``start_date``.
    """
    start = as_date(start_date)
    end = as_date(end_date)
    lookback_start = min(start.replace(day=1), start - timedelta(days=7))
    totals = daily_totals(
        Star.open(spark, source).transactions_between(lookback_start, end)
    )
    target_days = sequence("Date", greatest(date_add("Date", 7), last_day("Date")))
    calendar = spark.range(0, (end - start).days + 1, 1, 1).select(
        date_add(lit(start), col("id").cast("int")).alias("day")
    )
    exploded_totals = totals.withColumn("day", explode(target_days)).filter(
        col("day").between(start, end)
    )
    lag_days = datediff("day", "Date")

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("TotalTransactions"))))

    def sum_amount_where(condition: Column) -> Column:
        return total(when(condition, col("TotalAmount")))

    return (
        exploded_totals.unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count_where(lag_days == 0).alias("transactions"),
            sum_amount_where(lag_days == 0).alias("amount"),
            sum_amount_where(lag_days < 7).alias("amount_7_days"),
            sum_amount_where(col("day") <= last_day("Date")).alias(
                "amount_month_to_date"
            ),
            count_where(lag_days == 7).alias("transactions_week_before"),
        )
    )


def branch_daily_cash_flow(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return each branch's daily cash flow by transaction type, with ``net_flow`` as deposits minus all other types.

    Null and unknown types count as ``other_amount``. Rows are kept for branches that no longer exist.
    """
    star = Star.open(spark, source)
    known_flows = (
        when(equals("TransactionType", transaction_type), name)
        for transaction_type, name in _FLOW_COLUMNS.items()
    )
    flow = coalesce(*known_flows, lit("other_amount"))
    # Pre-aggregate with a single sum so that the pivot runs on far fewer rows.
    totals_by_flow = (
        star.transactions()
        .groupBy("BranchID", day_of("TransactionDate").alias("day"), flow.alias("flow"))
        .agg(count("*").alias("transactions"), F.sum("Amount").alias("amount"))
    )
    flow_columns = [*_FLOW_COLUMNS.values(), "other_amount"]
    amount = col("amount")
    daily_flows = totals_by_flow.groupBy("BranchID", "day").agg(
        F.sum("transactions").alias("transactions"),
        *(
            total(when(col("flow") == name, amount)).alias(name)
            for name in flow_columns
        ),
        total(when(col("flow") == "deposits", amount).otherwise(-amount)).alias(
            "net_flow"
        ),
    )
    return lookup_join(
        daily_flows, star.branches("BranchID", "BranchName"), "BranchID"
    ).select(
        col("BranchID").alias("branch_id"),
        "day",
        col("BranchName").alias("branch_name"),
        "transactions",
        *flow_columns,
        "net_flow",
    )
