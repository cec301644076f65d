"""Per-transaction running balances.

These reports treat the stored balance as the opening balance. It is unioned in as each account's first row,
so the fact table is shuffled once and never joined, and a skewed account is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from ledgerstar.functions.money import as_total, signed_amount, zero_if_null
from ledgerstar.operators.joins import materialize_if_large
from ledgerstar.operators.sequences import Sequence, previous_non_null, running_sum
from ledgerstar.plans.star import Star, StarLocation

_LEDGER = Sequence(key=("AccountID",), order=("TransactionDate", "TransactionID"))


def account_running_balance(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Number each account's transactions chronologically and compute the running balance after each.

    The running balance is null if the stored balance is null. Transactions of unknown accounts are excluded.
    """
    return _running_balances(Star.open(spark, source)).select(
        col("TransactionID").alias("transaction_id"),
        col("AccountID").alias("account_id"),
        col("TransactionDate").alias("transaction_date"),
        "seq_no",
        col("change").alias("balance_change"),
        as_total(col("balance")).alias("running_balance"),
    )


def overdraft_episodes(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return each run of transactions that left an account overdrawn, with its start, length, lowest balance and recovery.

    A negative stored balance alone doesn't start an episode. Each slice of an account is first aggregated
    into partial episodes, and only those are merged across slices.
    """
    is_overdrawn = col("balance") < 0
    was_overdrawn = (col("seq_no") > 1) & (col("balance") < col("change"))
    start_id = when(is_overdrawn & ~was_overdrawn, col("TransactionID"))
    # Keep each episode's rows plus the transaction that clears the overdraft.
    episode_rows = _running_balances(Star.open(spark, source)).filter(
        is_overdrawn | was_overdrawn
    )
    # A partial episode is keyed by the episode's first transaction ID, or null if it started in an earlier slice.
    partial_episodes = (
        _LEDGER.measure_slices(episode_rows, started_by=previous_non_null(start_id))
        .groupBy(
            *_LEDGER.slice_key(episode_rows),
            coalesce(start_id, "started_by").alias("TransactionID"),
        )
        .agg(
            F.min("TransactionDate").alias("TransactionDate"),
            F.max(when(~is_overdrawn, col("TransactionDate"))).alias("recovered_at"),
            count_if(is_overdrawn).alias("transactions"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    return (
        _LEDGER.measure(
            materialize_if_large(partial_episodes),
            started_by=previous_non_null(col("TransactionID")),
        )
        .groupBy(
            col("AccountID").alias("account_id"),
            coalesce("TransactionID", "started_by").alias("first_transaction_id"),
        )
        .agg(
            F.min("TransactionDate").alias("started_at"),
            F.max("recovered_at").alias("recovered_at"),
            F.sum("transactions").alias("transactions"),
            as_total(F.min("lowest_balance")).alias("lowest_balance"),
        )
    )


def _running_balances(star: Star) -> DataFrame:
    """Return the transactions of known accounts with their ``seq_no``, ``change`` and resulting ``balance``."""
    opening_balances = star.accounts().select(
        "AccountID",
        col("Balance").alias("change"),
        isnotnull("Balance").alias("opens_with_balance"),
    )
    transactions = star.transactions().select(
        "AccountID",
        "TransactionDate",
        "TransactionID",
        zero_if_null(signed_amount()).alias("change"),
    )
    ledger_entries = _LEDGER.measure(
        _LEDGER.slice(
            transactions.unionByName(opening_balances, allowMissingColumns=True)
        ),
        rows_so_far=running_sum(lit(1)),
        balance=running_sum(col("change")),
        has_balance=previous_non_null(col("opens_with_balance")),
    )
    # Drop opening balance rows and unknown accounts' transactions: neither has a preceding opening balance row.
    return ledger_entries.filter(isnotnull("has_balance")).withColumns(
        {
            "seq_no": col("rows_so_far") - 1,
            "balance": when(col("has_balance"), col("balance")),
        }
    )
