"""The balance report, its underlying transactions, and its per-account reconciliation.

The report computes ``CurrentBalance = Balance - changes``, where deposits are positive changes and all
other types are negative. It therefore treats the stored balance as the latest and works backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from ledgerstar.functions.money import (
    as_total,
    signed_amount,
    inflow_amount,
    outflow_amount,
    zero_if_null,
    total,
)
from ledgerstar.functions.text import contains_like_pattern, equals, folded
from ledgerstar.model import ACTIVE
from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.operators.pruning import prune_by_ids
from ledgerstar.plans.star import Star, StarLocation

# The report's grouping key. Accounts with equal values merge into one row, even across customers with the same name.
REPORT_KEY = ("CustomerName", "AccountType", "Balance")


def balance_per_customer(
    spark: SparkSession,
    source: StarLocation,
    name: str | None = "shelly",
    *,
    sign: int = -1,
    ignore_case: bool = False,
) -> DataFrame:
    """Report the stored and current balances of the active accounts of customers matching ``name``.

    ``name`` is a case-insensitive substring of the customer name, with ``%`` and ``_`` as wildcards. An empty
    string matches all customers and null matches none. ``sign=1`` adds the changes to the stored balance instead
    of subtracting them. For ``ignore_case``, see ``balance_per_customer_ignoring_case``.
    """
    if sign not in (-1, 1):
        raise ValueError("sign must be -1 or 1")
    accounts, transactions = _select_report_inputs(
        Star.open(spark, source), name, ignore_case
    )
    net_changes = transactions.groupBy("AccountID").agg(
        F.sum(signed_amount(ignore_case)).alias("Change")
    )
    accounts_with_changes = accounts.join(net_changes, "AccountID", "left")
    current_balance = as_total(col("Balance") + sign * total("Change")).alias(
        "CurrentBalance"
    )
    if not ignore_case:
        return (
            accounts_with_changes.groupBy(*REPORT_KEY)
            .agg(current_balance)
            .orderBy("AccountType", "CustomerName", "Balance")
        )
    text_columns = ("AccountType", "CustomerName")
    report = accounts_with_changes.groupBy(*map(folded, text_columns), "Balance").agg(
        current_balance, *(F.min(column).alias(column) for column in text_columns)
    )
    return report.select(*REPORT_KEY, "CurrentBalance").orderBy(
        *map(folded, text_columns), "Balance"
    )


def balance_per_customer_ignoring_case(
    spark: SparkSession, source: StarLocation, name: str | None = "shelly"
) -> DataFrame:
    """Return the balance report, emulating a database collation that ignores case and trailing spaces.

    Values such as 'Active' and 'Deposit ' match. Names or account types that differ only in these ways are
    grouped into one row, which shows the spelling that sorts first.
    """
    return balance_per_customer(spark, source, name, ignore_case=True)


def balance_per_customer_all(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return the balance report for all customers."""
    return balance_per_customer(spark, source, "")


def customer_transaction_detail(
    spark: SparkSession,
    source: StarLocation,
    name: str | None = "shelly",
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the transactions underlying the balance report for ``name``, ordered by account type and date.

    An account without transactions appears as one row with null transaction columns.
    """
    accounts, transactions = _select_report_inputs(
        Star.open(spark, source), name, ignore_case
    )
    if name:
        transactions = materialize_if_large(transactions)
    matched_transactions = lookup_join(transactions, accounts, "AccountID", "inner")
    unmatched_accounts = accounts.join(
        transactions.select("AccountID").distinct(), "AccountID", "anti"
    )
    return (
        matched_transactions.unionByName(unmatched_accounts, allowMissingColumns=True)
        .orderBy("AccountType", "TransactionDate", "TransactionID", "AccountID")
        .select(
            "CustomerName",
            "AccountType",
            col("Balance").alias("InitialBalance"),
            "TransactionType",
            "Amount",
            signed_amount(ignore_case).alias("BalanceChange"),
        )
    )


def balance_per_account(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return each account's inflows and outflows, its report (backward) and ledger (forward) balances,
    and whether the report merges it with another account."""
    star = Star.open(spark, source)
    flows = (
        star.transactions()
        .groupBy("AccountID")
        .agg(
            count("*").alias("transactions"),
            F.sum(inflow_amount()).alias("deposits"),
            F.sum(outflow_amount()).alias("outgoings"),
        )
    )
    report_accounts = materialize_if_large(find_report_accounts(star))
    duplicate_keys = (
        report_accounts.groupBy(*REPORT_KEY)
        .count()
        .filter(col("count") > 1)
        .select(*REPORT_KEY)
    )
    merged_accounts = lookup_join(
        report_accounts,
        materialize_if_large(duplicate_keys),
        REPORT_KEY,
        "semi",
        null_safe=True,
    )
    deposits = zero_if_null("deposits")
    outflows = zero_if_null("outgoings")
    return (
        star.accounts("AccountID", "Balance")
        .join(flows, "AccountID", "left")
        .join(
            merged_accounts.select("AccountID", lit(True).alias("merged")),
            "AccountID",
            "left",
        )
        .select(
            col("AccountID").alias("account_id"),
            zero_if_null("transactions").alias("transactions"),
            as_total(deposits).alias("deposits"),
            as_total(outflows).alias("outgoings"),
            as_total(col("Balance") - deposits + outflows).alias("report_balance"),
            as_total(col("Balance") + deposits - outflows).alias("forward_balance"),
            isnotnull("merged").alias("merged_in_report"),
        )
    )


def find_report_accounts(
    star: Star, name: str | None = "", ignore_case: bool = False
) -> DataFrame:
    """Return the active accounts of customers matching ``name``, with their ``REPORT_KEY`` columns."""
    customers = star.customers("CustomerID", "CustomerName").filter(
        contains_like_pattern("CustomerName", name)
    )
    accounts = star.accounts().filter(equals("Status", ACTIVE, ignore_case))
    matched_accounts = lookup_join(
        accounts,
        materialize_if_large(customers) if name else customers,
        "CustomerID",
        "inner",
    )
    return matched_accounts.select("AccountID", *REPORT_KEY)


def _select_report_inputs(
    star: Star, name: str | None, ignore_case: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the accounts that the report covers and a superset of their fact rows.

    When ``name`` matches few accounts, other accounts' rows are pruned at the scan and never shuffled.
    """
    accounts = find_report_accounts(star, name, ignore_case)
    transactions = star.transactions(
        "TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType"
    )
    if not name:
        return accounts, transactions
    accounts = materialize_if_large(accounts)
    return accounts, prune_by_ids(transactions, accounts, "AccountID")
