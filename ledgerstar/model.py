"""The warehouse's star schema: three dimension tables and one fact table, with their keys and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnull

from ledgerstar.functions.text import longer_than


@dataclass(frozen=True)
class Field:
    """A column definition. Data quality checks report nulls in ``required`` columns."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


class Monthly(NamedTuple):
    """Monthly partitioning: ``month`` is the partition column, derived from the date or timestamp column ``moment``."""

    month: str
    moment: str


@dataclass(frozen=True)
class Table:
    """A warehouse table with primary key ``key``. Only star schema tables declare ``fields``."""

    name: str
    key: tuple[str, ...] = ()
    fields: tuple[Field, ...] = ()
    monthly: Monthly | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def partition_columns(self) -> list[str]:
        return [self.monthly.month] if self.monthly else []

    @property
    def attributes(self) -> list[str]:
        """The declared non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each string column, in code points."""
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    def fits(self) -> Column:
        """Return a predicate that is true if every string column is within its maximum length. Nulls pass."""
        return reduce(
            and_,
            (
                ~longer_than(name, max_length)
                for name, max_length in self.limits.items()
            ),
        )

    def lacks_required(self) -> Column:
        """Return a predicate that is true if any required column is null."""
        return reduce(or_, map(isnull, self.required))


DIM_BRANCH = Table(
    "DimBranch",
    key=("BranchID",),
    fields=(
        Field("BranchID", "bigint"),
        Field("BranchName", "string", 100, required=True),
        Field("BranchLocation", "string", 200),
    ),
)

DIM_ACCOUNT = Table(
    "DimAccount",
    key=("AccountID",),
    fields=(
        Field("AccountID", "bigint"),
        Field("CustomerID", "bigint"),
        Field("AccountType", "string", 50, required=True),
        Field("Balance", "decimal(15,2)"),
        Field("DateOpened", "date"),
        Field("Status", "string", 20, required=True),
    ),
)

DIM_CUSTOMER = Table(
    "DimCustomer",
    key=("CustomerID",),
    fields=(
        Field("CustomerID", "bigint"),
        Field("CustomerName", "string", 100, required=True),
        Field("Address", "string", 200),
        Field("CityName", "string", 50),
        Field("StateName", "string", 50),
        Field("Age", "int"),
        Field("Gender", "string", 10),
        Field("Email", "string", 100, required=True),
    ),
)

FACT = Table(
    "FactTransaction",
    key=("TransactionID",),
    fields=(
        Field("TransactionID", "bigint"),
        Field("AccountID", "bigint"),
        Field("TransactionDate", "timestamp_ntz"),
        Field("Amount", "decimal(15,2)", required=True),
        Field("TransactionType", "string", 50, required=True),
        Field("BranchID", "bigint"),
    ),
    monthly=Monthly("TransactionMonth", "TransactionDate"),
)

DIMENSIONS = (DIM_BRANCH, DIM_ACCOUNT, DIM_CUSTOMER)
STAR_TABLES = (*DIMENSIONS, FACT)

# The fact table's foreign keys, and the columns summed as control totals for reconciliation.
FOREIGN_KEYS = {"AccountID": DIM_ACCOUNT, "BranchID": DIM_BRANCH}
CONTROL_COLUMNS = {DIM_ACCOUNT: "Balance", FACT: "Amount"}

# The account statuses, account type and transaction types that jobs check for, exactly as spelt in the source data.
ACTIVE, TERMINATED = "active", "terminated"
SAVING = "saving"
DEPOSIT, WITHDRAWAL, TRANSFER, PAYMENT = TRANSACTION_TYPES = (
    "Deposit",
    "Withdrawal",
    "Transfer",
    "Payment",
)
