"""The daily totals aggregate table, kept in sync by every job that writes to the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerstar.functions.dates import day_of
from ledgerstar.functions.money import total
from ledgerstar.model import FACT, Table
from ledgerstar.operators.pruning import in_months, get_month_partitions
from ledgerstar.plans.loads.upserts import upsert
from ledgerstar.scratch import materialize
from ledgerstar.sources.warehouse import Change

DAILY_TOTALS = Table("DailyTotals", key=("day",))


def totals_by_day(transactions: DataFrame) -> DataFrame:
    """Return the number of ``transactions`` and their total ``amount`` per ``day``."""
    return transactions.groupBy(day_of("TransactionDate").alias("day")).agg(
        count("*").alias("transactions"), total("Amount").alias("amount")
    )


def recompute_totals(change: Change) -> None:
    """Recompute the daily totals table, if it exists, after a full overwrite of the fact table."""
    if change.has(DAILY_TOTALS):
        change.replace(DAILY_TOTALS, totals_by_day(change.read(FACT)))


def update_totals(
    change: Change, existing_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
) -> DataFrame:
    """Store the totals of ``existing_df`` minus ``deletes_df`` plus ``inserts_df``, and return old and new per day.

    Only days that differ from the stored totals are written. The new totals are derived from the fact rows
    rather than the stored totals, so a rerun can't double-count.
    """
    if change.has(DAILY_TOTALS):
        changed_df = deletes_df.unionByName(inserts_df, allowMissingColumns=True)
        existing_df = existing_df.filter(
            in_months(FACT, get_month_partitions(FACT, changed_df))
        )
    weighted_totals = (
        totals_by_day(df).withColumns({"old": lit(old_weight), "new": lit(new_weight)})
        for df, old_weight, new_weight in (
            (existing_df, 1, 1),
            (deletes_df, 0, -1),
            (inserts_df, 0, 1),
        )
    )
    restated_df = (
        reduce(DataFrame.unionByName, weighted_totals)
        .groupBy("day")
        .agg(
            *(
                F.sum(col(version) * col("transactions")).alias(
                    f"{version}_transactions"
                )
                for version in ("old", "new")
            ),
            *(
                total(col(version) * col("amount")).alias(f"{version}_amount")
                for version in ("old", "new")
            ),
        )
    )
    restated_df = materialize(restated_df, "restated")
    new_totals = restated_df.select(
        "day",
        col("new_transactions").alias("transactions"),
        col("new_amount").alias("amount"),
    )
    if not change.has(DAILY_TOTALS):
        change.replace(DAILY_TOTALS, new_totals)
    elif not (
        changed_totals := new_totals.subtract(change.read(DAILY_TOTALS))
    ).isEmpty():
        upsert(change, DAILY_TOTALS, changed_totals)
    return restated_df
