"""Streaming reports over posted transactions.

Late rows are never dropped, so there is no watermark. Spark's state store holds only state bounded by the
number of days or accounts. State that grows with transaction volume is stored in warehouse tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from ledgerstar.functions.dates import floor_timestamp
from ledgerstar.functions.money import as_total, signed_amount, zero_if_null, total
from ledgerstar.functions.text import equals
from ledgerstar.model import ACTIVE, FACT, WITHDRAWAL, Monthly, Table
from ledgerstar.operators.pruning import in_months, get_month_partitions, prune_by_ids
from ledgerstar.plans.loads.upserts import upsert
from ledgerstar.plans.reports.daily import daily_totals
from ledgerstar.plans.star import Star, to_warehouse_columns
from ledgerstar.scratch import materialize
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Change, Warehouse
from ledgerstar.streaming.runner import run_stream

LIVE_DAILY = Table("LiveDailyTransaction", key=("Date",))
LIVE_BALANCES = Table("LiveAccountBalance", key=("account_id",))
WITHDRAWAL_COUNTS = Table("WithdrawalCount", monthly=Monthly("month", "step_start"))
VELOCITY_ALERTS = Table(
    "VelocityAlert",
    key=("account_id", "period_start"),
    monthly=Monthly("month", "period_start"),
)

# Alerts use a one-hour sliding window with a 15-minute slide.
STEP_MINUTES, STEPS_PER_PERIOD = 15, 4


def stream_daily_transaction(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the daily report for all days. Transactions count toward their event date, however late they arrive."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)

    def publish_totals(change: Change, totals_df: DataFrame) -> None:
        change.replace(LIVE_DAILY, totals_df)

    run_stream(
        "daily-transaction",
        daily_totals(_stream_posted_transactions(sources)),
        warehouse,
        publish_totals,
        every,
        "complete",
    )
    return warehouse.read(LIVE_DAILY)


def stream_account_balance(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the balance of each active account with transactions, using the balance report's formula.

    Each micro-batch rewrites only the affected key buckets. The last transaction is determined by event time,
    not arrival order.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    running_totals_df = (
        _stream_posted_transactions(sources)
        .groupBy("AccountID")
        .agg(
            count("*").alias("transactions"),
            F.sum(signed_amount()).alias("change"),
            F.max(struct("TransactionDate", "TransactionID")).alias("last"),
        )
    )
    active_accounts_df = (
        Star(sources)
        .accounts()
        .filter(equals("Status", ACTIVE))
        .select("AccountID", "Balance")
    )

    def upsert_balances(change: Change, updates_df: DataFrame) -> None:
        balances_df = (
            materialize(updates_df, "balances")
            .join(active_accounts_df, "AccountID")
            .select(
                col("AccountID").alias("account_id"),
                "transactions",
                as_total(col("Balance") - zero_if_null("change")).alias(
                    "current_balance"
                ),
                col("last.TransactionID").alias("last_transaction_id"),
                col("last.TransactionDate").alias("last_transaction_at"),
            )
        )
        upsert(change, LIVE_BALANCES, balances_df)

    run_stream(
        "account-balance",
        running_totals_df,
        warehouse,
        upsert_balances,
        every,
        "update",
    )
    return warehouse.read(LIVE_BALANCES)


def stream_velocity_alerts(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
    min_withdrawals: int = 5,
) -> DataFrame:
    """Maintain one alert per account and one-hour sliding window with at least ``min_withdrawals`` withdrawals.

    Each micro-batch appends its counts per account and 15-minute interval, reads the historical counts for its
    accounts and months, and rewrites only the month partitions with new or updated alerts.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    offsets = [
        timedelta(minutes=STEP_MINUTES * step) for step in range(STEPS_PER_PERIOD)
    ]

    def upsert_alerts(change: Change, batch_df: DataFrame) -> None:
        history_df = (
            change.read(WITHDRAWAL_COUNTS) if change.has(WITHDRAWAL_COUNTS) else None
        )
        new_counts_df = change.append(
            WITHDRAWAL_COUNTS,
            batch_df.groupBy(
                col("AccountID").alias("account_id"),
                floor_timestamp("TransactionDate", STEP_MINUTES).alias("step_start"),
            ).agg(count("*").alias("withdrawals"), F.sum("Amount").alias("amount")),
        )
        counts_df = new_counts_df.withColumn("is_fresh", lit(True))
        if history_df is not None:
            months = get_month_partitions(
                WITHDRAWAL_COUNTS, new_counts_df, margin=offsets[-1]
            )
            pruned_history_df = prune_by_ids(
                history_df.filter(in_months(WITHDRAWAL_COUNTS, months)),
                new_counts_df,
                "account_id",
            )
            counts_df = counts_df.unionByName(
                pruned_history_df.withColumn("is_fresh", lit(False))
            )
        # Shuffle before exploding each count into its four windows. Accounts have few counts per day, limiting skew.
        windows_df = (
            counts_df.repartition("account_id")
            .withColumn(
                "period_start",
                explode(
                    array(*(col("step_start") - lit(offset) for offset in offsets))
                ),
            )
            .groupBy("account_id", "period_start")
            .agg(
                F.sum("withdrawals").alias("withdrawals"),
                total("amount").alias("amount"),
                F.max("is_fresh").alias("moved"),
            )
        )
        alerts_df = windows_df.filter(
            col("moved") & (col("withdrawals") >= min_withdrawals)
        )
        upsert(change, VELOCITY_ALERTS, alerts_df.drop("moved"))

    withdrawals_df = _stream_posted_transactions(sources).filter(
        equals("TransactionType", WITHDRAWAL)
    )
    run_stream("velocity-alerts", withdrawals_df, warehouse, upsert_alerts, every)
    return warehouse.read(VELOCITY_ALERTS).drop("month")


def _stream_posted_transactions(sources: Sources) -> DataFrame:
    return to_warehouse_columns(sources.stream("posted_transaction"), FACT.columns)
