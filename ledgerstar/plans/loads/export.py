"""Export the star schema as one denormalized table, for reporting tools that can't join.

The export lives in the warehouse's ``export`` directory, which contains only monthly partitions, so any Parquet reader
can use it. Partitions are written to a staging location, validated by row count, and then moved into place.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerstar.functions.dates import as_date
from ledgerstar.model import FACT, Table
from ledgerstar.operators.joins import lookup_join
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.session import run_concurrently
from ledgerstar.sources.table_files import WriteResult
from ledgerstar.sources.warehouse import DATA, Warehouse

EXPORT = "export"
STAR_EXPORT = Table("StarExport", key=FACT.key, monthly=FACT.monthly)

_EXPORT_COLUMNS = (
    *FACT.columns,
    "TransactionMonth",
    "AccountType",
    "Status",
    "CustomerID",
    "CustomerName",
    "CityName",
    "StateName",
    "BranchName",
)


class IncompleteExportError(RuntimeError):
    """The exported row count doesn't match the fact table's. Nothing was published."""


def star_export(
    spark: SparkSession,
    source: StarLocation,
    warehouse: Warehouse | str | None = None,
    month: date | str | None = None,
) -> DataFrame:
    """Export and return all transactions joined to their account, customer and branch, partitioned by month.

    If ``month`` is given, only that partition is exported and overwritten. Rows with an unmatched join key are kept,
    with null dimension columns. The export is published only if its row count matches the fact table's.
    """
    star = Star.open(spark, source)
    month_start = as_date(month).replace(day=1) if month else None
    if month_start:
        next_month = (month_start + timedelta(days=31)).replace(day=1)
        transactions = star.transactions_between(
            month_start, next_month - timedelta(days=1)
        )
    else:
        transactions = star.transactions()

    customers = star.customers("CustomerID", "CustomerName", "CityName", "StateName")
    accounts = lookup_join(
        star.accounts("AccountID", "AccountType", "Status", "CustomerID"),
        customers,
        "CustomerID",
    )
    wide_df = lookup_join(transactions, accounts, "AccountID")
    wide_df = lookup_join(
        wide_df,
        star.branches("BranchID", "BranchName"),
        "BranchID",
        sample_from=transactions,
    ).select(*_EXPORT_COLUMNS)

    warehouse = Warehouse.open(spark, warehouse)
    staged = warehouse.files.write(STAR_EXPORT, wide_df)
    actual_count, expected_count = run_concurrently(
        spark, [staged.rows.count, transactions.count]
    )
    if actual_count != expected_count:
        raise IncompleteExportError(
            f"wrote {actual_count} rows for {expected_count} transactions"
        )
    _swap_month_partitions(warehouse, staged, month_start)
    export_df = (
        spark.read.schema(staged.rows.schema)
        .parquet(warehouse.folder.path(EXPORT))
        .select(*_EXPORT_COLUMNS)
    )
    return (
        export_df.filter(col("TransactionMonth") == month_start)
        if month_start
        else export_df
    )


def _swap_month_partitions(
    warehouse: Warehouse, staged: WriteResult, target_month: date | None
) -> None:
    """Swap in the staged partitions one at a time. The old ones remain in the warehouse as unreferenced directories."""
    folder = warehouse.folder
    superseded_dir = f"{DATA}/superseded={uuid.uuid4().hex}"
    new_partitions = {
        path.rpartition("/")[2]: f"{DATA}/{path}" for path in staged.folders
    }
    old_partitions = {
        name
        for name in folder.names(EXPORT)
        if name.startswith(f"TransactionMonth={target_month or ''}")
    }
    folder.make(EXPORT)
    for name in sorted(old_partitions | new_partitions.keys()):
        if name in old_partitions:
            folder.move(f"{EXPORT}/{name}", f"{superseded_dir}/{name}")
        if name in new_partitions:
            folder.move(new_partitions[name], f"{EXPORT}/{name}")
