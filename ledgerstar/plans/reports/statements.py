"""Periodic balance reports: monthly statements, average daily balances and interest accrual.

The stored balance is the opening balance before any transactions. The fact table is pre-aggregated by
account and period, so downstream rows per account are bounded by the number of periods even under skew.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    datediff,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from ledgerstar.functions.dates import (
    as_date,
    day_of,
    month_range,
    calendar_months_between,
)
from ledgerstar.functions.money import (
    as_total,
    signed_amount,
    inflow_amount,
    outflow_amount,
    zero_if_null,
)
from ledgerstar.functions.text import equals
from ledgerstar.model import ACTIVE, SAVING, Monthly, Table
from ledgerstar.operators.pruning import prune_by_ids
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.sources.warehouse import Warehouse

STATEMENTS = Table(
    "MonthlyStatement",
    key=("account_id", "month"),
    monthly=Monthly("StatementMonth", "month"),
)

# Periods are 0-based. These sentinels mark the opening balance and all activity before period 0.
_OPENING, _EARLIER = -2, -1
_WORKING_AMOUNT = "decimal(28,2)"
_RATE = "decimal(9,8)"


def account_monthly_statement(
    spark: SparkSession,
    source: StarLocation,
    warehouse: Warehouse | str | None = None,
    first_month: date | str = "2023-02-01",
    last_month: date | str = "2024-01-01",
) -> DataFrame:
    """Write and return monthly statements for every account, including months with no activity.

    Months that end before an account was opened are skipped. A rerun overwrites only the partitions
    for the requested months.
    """
    star = Star.open(spark, source)
    months = month_range(first_month, last_month)
    flows = _group_by_period(
        star.transactions(), _month_number(months[0]), len(months)
    ).agg(
        count("*").alias("transactions"),
        F.sum(inflow_amount()).alias("deposits"),
        F.sum(outflow_amount()).alias("outgoings"),
    )
    net_change = zero_if_null("deposits") - zero_if_null("outgoings")
    intervals = _balance_intervals(
        star.accounts("AccountID", "Balance", "DateOpened"),
        flows,
        net_change,
        len(months),
    )

    def zero_if_inactive(column: Column) -> Column:
        """Return the value in the month of the interval's activity, and zero in its other months."""
        return zero_if_null(when(col("month_no") == col("period"), column))

    month = add_months(lit(months[0]), col("month_no"))
    statements = (
        intervals.withColumn(
            "month_no", explode(sequence("holds_from", col("holds_until") - 1))
        )
        .filter(isnull("DateOpened") | (col("DateOpened") <= last_day(month)))
        .select(
            col("AccountID").alias("account_id"),
            month.alias("month"),
            zero_if_inactive(col("transactions")).alias("transactions"),
            as_total(col("closing") - zero_if_inactive(net_change)).alias(
                "opening_balance"
            ),
            as_total(zero_if_inactive(col("deposits"))).alias("deposits"),
            as_total(zero_if_inactive(col("outgoings"))).alias("outgoings"),
            as_total(col("closing")).alias("closing_balance"),
        )
    )
    with Warehouse.open(spark, warehouse).change() as txn:
        written_df = txn.replace_parts(STATEMENTS, statements, set(map(str, months)))
    return written_df.select(*statements.columns)


def average_daily_balance(
    spark: SparkSession,
    source: StarLocation,
    start_date: date | str = "2023-02-01",
    end_date: date | str = "2024-01-31",
) -> DataFrame:
    """Return each account's average, minimum and maximum end-of-day balance, and its days overdrawn.

    Each balance is weighted by its duration, so inactive days count without generating a row per day.
    Accounts with a null stored balance are excluded.
    """
    star = Star.open(spark, source)
    start = as_date(start_date)
    num_days = (as_date(end_date) - start).days + 1
    day_index = datediff(day_of("TransactionDate"), lit(start))
    flows = _group_by_period(star.transactions(), day_index, num_days).agg(
        F.sum(signed_amount()).alias("change")
    )
    accounts = star.accounts("AccountID", "Balance").filter(isnotnull("Balance"))
    days_held = col("holds_until") - col("holds_from")
    closing_balance = col("closing")
    return (
        _balance_intervals(accounts, flows, col("change"), num_days)
        .groupBy(col("AccountID").alias("account_id"))
        .agg(
            as_total(F.round(F.sum(closing_balance * days_held) / num_days, 2)).alias(
                "average_balance"
            ),
            as_total(F.min(closing_balance)).alias("lowest_balance"),
            as_total(F.max(closing_balance)).alias("highest_balance"),
            zero_if_null(F.sum(when(closing_balance < 0, days_held)))
            .cast("int")
            .alias("days_negative"),
        )
    )


def savings_interest_accrual(
    spark: SparkSession,
    source: StarLocation,
    first_month: date | str = "2023-02-01",
    last_month: date | str = "2024-01-01",
    monthly_rate: Decimal | str = "0.0025",
) -> DataFrame:
    """Compute monthly compound interest for active savings accounts.

    Each month's net change is applied first. A positive balance then earns interest, rounded to cents,
    and the total carries forward. Because each month depends on the previous one, months are pivoted
    into columns, one row per account, and evaluated in order.
    """
    star = Star.open(spark, source)
    months = month_range(first_month, last_month)
    is_eligible = (
        equals("AccountType", SAVING) & equals("Status", ACTIVE) & isnotnull("Balance")
    )
    accounts = star.accounts().filter(is_eligible).select("AccountID", "Balance")
    transactions = prune_by_ids(star.transactions(), accounts, "AccountID")
    pivot_columns = (
        when(col("period") == period, col("change"))
        for period in range(_EARLIER, len(months))
    )
    monthly_changes = (
        _group_by_period(transactions, _month_number(months[0]), len(months))
        .agg(F.sum(signed_amount()).alias("change"))
        .groupBy("AccountID")
        .agg(
            *(
                F.max(change).alias(f"change_{n}")
                for n, change in enumerate(pivot_columns)
            )
        )
    )
    rate = lit(str(monthly_rate)).cast(_RATE)
    df = accounts.join(monthly_changes, "AccountID", "left").withColumn(
        "closing_0", col("Balance") + zero_if_null("change_0")
    )
    accruals = []
    for n, month in enumerate(months, start=1):
        principal = (col(f"closing_{n - 1}") + zero_if_null(f"change_{n}")).cast(
            _WORKING_AMOUNT
        )
        interest = F.round(greatest(principal, lit(0)) * rate, 2)
        df = df.withColumns(
            {
                f"interest_{n}": interest,
                f"closing_{n}": (principal + interest).cast(_WORKING_AMOUNT),
            }
        )
        accruals.append(
            struct(
                lit(month).alias("month"),
                as_total(col(f"interest_{n}")).alias("interest"),
                as_total(col(f"closing_{n}")).alias("closing_balance"),
            )
        )
    return df.select(col("AccountID").alias("account_id"), inline(array(*accruals)))


def _month_number(first_month: date) -> Column:
    return calendar_months_between(lit(first_month), day_of("TransactionDate"))


def _group_by_period(
    transactions: DataFrame, period_index: Column, num_periods: int
) -> GroupedData:
    """Group by account and ``period``. Rows before the range share one period; rows after it are dropped."""
    period = greatest(period_index, lit(_EARLIER)).alias("period")
    return transactions.filter(period_index < num_periods).groupBy("AccountID", period)


def _balance_intervals(
    accounts: DataFrame, flows: DataFrame, net_change: Column, num_periods: int
) -> DataFrame:
    """Return each account's running ``closing`` balance as intervals, with the flow and account columns.

    A balance is valid from period ``holds_from`` (inclusive) to ``holds_until`` (exclusive). An account's
    intervals cover all periods with no gaps or overlaps.
    """
    df = flows.unionByName(
        accounts.withColumn("period", lit(_OPENING)), allowMissingColumns=True
    )
    account_window = Window.partitionBy("AccountID").orderBy("period")
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = df.withColumns(
        {
            **{
                name: first(name).over(running_window)
                for name in accounts.columns
                if name != "AccountID"
            },
            "first_period": first("period").over(running_window),
            "changes": F.sum(net_change).over(running_window),
            "holds_from": greatest("period", lit(0)),
            "holds_until": lead("period", 1, num_periods).over(account_window),
        }
    )
    return intervals.filter(
        (col("first_period") == _OPENING) & (col("holds_until") > col("holds_from"))
    ).withColumn("closing", col("Balance") + zero_if_null("changes"))
