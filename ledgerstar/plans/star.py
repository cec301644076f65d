"""DataFrame access to the star schema, backed by a loaded warehouse or by the source extracts."""

from __future__ import annotations

from copy import copy
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from ledgerstar.functions.dates import as_date, day_of, month_of
from ledgerstar.functions.money import as_total
from ledgerstar.model import (
    CONTROL_COLUMNS,
    DIM_ACCOUNT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    FACT,
    Table,
)
from ledgerstar.operators.joins import lookup_join
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Warehouse

# Maps each warehouse column to its source column.
SOURCE_COLUMNS = {
    "BranchID": "branch_id",
    "BranchName": "branch_name",
    "BranchLocation": "branch_location",
    "AccountID": "account_id",
    "AccountType": "account_type",
    "Balance": "balance",
    "DateOpened": "date_opened",
    "Status": "status",
    "CustomerID": "customer_id",
    "CustomerName": "customer_name",
    "Address": "address",
    "CityName": "city_name",
    "StateName": "state_name",
    "Age": "age",
    "Gender": "gender",
    "Email": "email",
    "TransactionID": "transaction_id",
    "TransactionDate": "transaction_date",
    "Amount": "amount",
    "TransactionType": "transaction_type",
    "SourceFeed": "feed",
    "SourceRowNo": "row_no",
    "DateGuessed": "date_guessed",
}

# Customer columns stored in upper case in the warehouse. Email addresses keep their original case.
UPPER_CASED = ("CustomerName", "Address", "CityName", "StateName", "Gender")
_LOCATION_COLUMNS = ("CityName", "StateName")


def to_warehouse_columns(
    df: DataFrame, columns: list[str], *passthrough_columns: str
) -> DataFrame:
    """Map source columns to the given warehouse ``columns``, upper-casing those in ``UPPER_CASED``."""
    converters = {name: upper if name in UPPER_CASED else col for name in columns}
    return df.select(
        *(converters[name](SOURCE_COLUMNS[name]).alias(name) for name in columns),
        *passthrough_columns,
    )


def without_deleted(df: DataFrame) -> DataFrame:
    """Filter out the tombstones that a CDC-fed dimension keeps for deleted rows."""
    return (
        df.filter(~col("IsDeleted").eqNullSafe(True))
        if "IsDeleted" in df.columns
        else df
    )


def control_total(table: Table) -> Column:
    """Return an aggregate that sums the table's balance or amount column, or null if it has neither."""
    return as_total(
        F.sum(CONTROL_COLUMNS[table]) if table in CONTROL_COLUMNS else lit(None)
    )


def with_city_and_state(customers: DataFrame, sources: Sources) -> DataFrame:
    """Add ``city_name`` and ``state_name``. Customers with an unmatched city or state are kept, with nulls."""
    city_lookup = lookup_join(
        sources.read("src_city"), sources.read("src_state"), "state_id"
    )
    return lookup_join(customers, city_lookup, "city_id")


class Star:
    """Reader for the dimension and fact tables, using warehouse column names.

    When backed by extracts, the dimensions match what their loads would publish and the fact table is
    ``posted_transaction``. When backed by a warehouse, all reads use the snapshot taken when it was opened.
    """

    def __init__(self, source: Sources | Warehouse):
        self.spark = source.spark
        self.sources = source if isinstance(source, Sources) else None
        self.version = source.begin() if isinstance(source, Warehouse) else None
        self._given: dict[Table, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, location: Star | Sources | Warehouse | str
    ) -> Star:
        """Open a location. A path is treated as a warehouse if it has a published version, otherwise as sources."""
        if isinstance(location, Star):
            return location
        if isinstance(location, (Sources, Warehouse)):
            return cls(location)
        warehouse = Warehouse(spark, str(location))
        return cls(
            warehouse if warehouse.latest()[0] else Sources.open(spark, location)
        )

    def having(self, table: Table, df: DataFrame) -> Star:
        """Return a copy with ``table`` overridden by ``df``."""
        star = copy(self)
        star._given = {**self._given, table: df}
        return star

    def has(self, table: Table) -> bool:
        """Return whether a table is available. Always true when backed by extracts."""
        return table in self._given or self.version is None or self.version.has(table)

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns, or all declared ones by default. The fact table also exposes ``TransactionMonth``."""
        columns = list(columns) or table.columns
        if table in self._given:
            df = self._given[table]
        elif self.version:
            df = without_deleted(self.version.read(table))
        else:
            df = self._from_extract(table, columns)
        if table is FACT and "TransactionMonth" not in df.columns:
            df = df.withColumn("TransactionMonth", month_of("TransactionDate"))
        return df.select(*columns)

    def branches(self, *columns: str) -> DataFrame:
        return self.read(DIM_BRANCH, *columns)

    def accounts(self, *columns: str) -> DataFrame:
        return self.read(DIM_ACCOUNT, *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.read(DIM_CUSTOMER, *columns)

    def transactions(self, *columns: str) -> DataFrame:
        return self.read(FACT, *(columns or (*FACT.columns, "TransactionMonth")))

    def transactions_between(
        self, start_date: date | str | None, end_date: date | str | None
    ) -> DataFrame:
        """Return the transactions in an inclusive date range, or no rows if either bound is null.

        Warehouse reads are pruned to the matching month partitions.
        """
        start, end = (lit(as_date(day)).cast("date") for day in (start_date, end_date))
        df = self.transactions().filter(day_of("TransactionDate").between(start, end))
        return (
            df.filter(col("TransactionMonth").between(month_of(start), end))
            if self.version
            else df
        )

    def _from_extract(self, table: Table, columns: list[str]) -> DataFrame:
        if table is not DIM_CUSTOMER:
            name = {
                DIM_BRANCH: "src_branch",
                DIM_ACCOUNT: "src_account",
                FACT: "posted_transaction",
            }[table]
            return to_warehouse_columns(self.sources.read(name), table.columns)
        customer_columns = [
            SOURCE_COLUMNS[name] for name in columns if name not in _LOCATION_COLUMNS
        ]
        customers = self.sources.read("src_customer").select(
            "city_id", *customer_columns
        )
        # Spark can't optimize away an unused lookup join, so skip it unless location columns are requested.
        needs_join = any(name in columns for name in _LOCATION_COLUMNS)
        return to_warehouse_columns(
            with_city_and_state(customers, self.sources) if needs_join else customers,
            columns,
        )


# Types that a report accepts as its data source.
StarLocation = Star | Sources | Warehouse | str
