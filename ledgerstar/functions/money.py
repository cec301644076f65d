"""Exact decimal arithmetic using the fact table's ``Amount`` and ``TransactionType`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerstar.functions.text import equals
from ledgerstar.model import DEPOSIT

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(38,2)"


def to_amount(number: Column) -> Column:
    """Round a float's decimal representation to cents, half away from zero, so 2.675 becomes 2.68.

    Return null for null, NaN, infinities and absolute values of 10^13 or more.
    """
    return number.try_cast(AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return coalesce(amount, lit(0).cast("tinyint"))


def as_total(amount: Column) -> Column:
    """Cast an amount to the decimal type used for totals."""
    return amount.cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are no non-null values."""
    return as_total(zero_if_null(F.sum(amount)))


def is_deposit(ignore_case: bool = False) -> Column:
    """Return whether a transaction is a deposit. All other types, including null, are treated as outflows."""
    return equals("TransactionType", DEPOSIT, ignore_case)


def signed_amount(ignore_case: bool = False) -> Column:
    """Return the amount for deposits and the negated amount otherwise. Null amounts stay null."""
    return when(is_deposit(ignore_case), col("Amount")).otherwise(-col("Amount"))


def inflow_amount() -> Column:
    """Return the amount for deposits, otherwise null."""
    return when(is_deposit(), col("Amount"))


def outflow_amount() -> Column:
    """Return the amount for non-deposit transactions, otherwise null."""
    return when(~is_deposit(), col("Amount"))
