"""The daily and balance reports as table-valued functions for SQL clients.

After ``register_procedures``::

    SELECT * FROM DailyTransaction(start_date => DATE '2024-01-18', end_date => DATE '2024-01-22')
    SELECT * FROM BalancePerCustomer(name => 'shelly')
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from textwrap import dedent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerstar.functions.money import as_total
from ledgerstar.model import (
    ACTIVE,
    DEPOSIT,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT,
    STAR_TABLES,
)
from ledgerstar.operators.pruning import MAX_BROADCAST_IDS
from ledgerstar.plans.loads.fact import load_fact
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Warehouse

DAILY = "DailyTransaction"
BALANCE = "BalancePerCustomer"

# chr(92) is the backslash, which is escaped so that LIKE matches it literally.
_MATCHING_ACCOUNTS_SQL = (
    f"DimAccount JOIN DimCustomer USING (CustomerID) WHERE Status = '{ACTIVE}' "
    "AND CustomerName LIKE '%' || replace(upper(name), chr(92), repeat(chr(92), 2)) || '%'"
)
_ACCOUNT_BUCKET_SQL = f"pmod(xxhash64(AccountID), {MAX_BROADCAST_IDS})"

_DEFINITIONS = {
    DAILY: """
        (start_date DATE, end_date DATE)
        RETURNS TABLE (Date DATE, TotalTransactions BIGINT, TotalAmount DECIMAL(38, 2))
        RETURN
            SELECT CAST(TransactionDate AS DATE) AS day, count(*), sum(Amount)
            FROM FactTransaction
            WHERE TransactionMonth BETWEEN trunc(start_date, 'month') AND end_date
              AND CAST(TransactionDate AS DATE) BETWEEN start_date AND end_date
            GROUP BY day
            ORDER BY day
    """,
    # Hash the matching accounts into a bounded number of buckets and broadcast those to prune nearly all other accounts'
    # rows at the scan. The remaining rows are aggregated to one per account before the join to avoid skew.
    BALANCE: f"""
        (name STRING)
        RETURNS TABLE (CustomerName STRING, AccountType STRING, Balance DECIMAL(15, 2), CurrentBalance DECIMAL(38, 2))
        RETURN
            SELECT CustomerName, AccountType, Balance, Balance - coalesce(sum(change), 0)
            FROM (SELECT * FROM {_MATCHING_ACCOUNTS_SQL})
            LEFT JOIN (
                SELECT /*+ BROADCAST(found) */
                       AccountID, sum(if(TransactionType = '{DEPOSIT}', Amount, -Amount)) AS change
                FROM FactTransaction
                LEFT SEMI JOIN (SELECT DISTINCT {_ACCOUNT_BUCKET_SQL} AS slot FROM {_MATCHING_ACCOUNTS_SQL}) AS found ON {_ACCOUNT_BUCKET_SQL} = slot
                GROUP BY AccountID
            ) USING (AccountID)
            GROUP BY CustomerName, AccountType, Balance
            ORDER BY AccountType, CustomerName, Balance
    """,
}
CONTROL_TOTAL_COLUMNS = {DAILY: "TotalAmount", BALANCE: "CurrentBalance"}

# Acceptance test cases for a new warehouse: a date range, single days, an inverted range, a full name,
# a partial name, an unknown name, an empty name and a null name.
ACCEPTANCE_CALLS = (
    (DAILY, {"start_date": date(2024, 1, 18), "end_date": date(2024, 1, 22)}),
    (DAILY, {"start_date": date(2024, 1, 20), "end_date": date(2024, 1, 20)}),
    (DAILY, {"start_date": date(2024, 2, 1), "end_date": date(2024, 2, 1)}),
    (DAILY, {"start_date": date(2024, 1, 22), "end_date": date(2024, 1, 18)}),
    (BALANCE, {"name": "shelly"}),
    (BALANCE, {"name": "shel"}),
    (BALANCE, {"name": "nonexistent"}),
    (BALANCE, {"name": ""}),
    (BALANCE, {"name": None}),
)


def definition(procedure: str) -> str:
    """Return a report's CREATE FUNCTION statement. It expects the star schema tables to be registered by name."""
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {procedure} {dedent(_DEFINITIONS[procedure]).strip()}"


def register_procedures(spark: SparkSession, source: StarLocation) -> None:
    """Register the tables as temporary views under their own names and the reports as temporary functions.

    Reports whose tables haven't been loaded yet are skipped.
    """
    star = Star.open(spark, source)
    for table in star.version.tables() if star.version else ():
        star.version.read(table).createOrReplaceTempView(table.name)
    for table in filter(star.has, STAR_TABLES):
        (
            star.transactions() if table is FACT else star.read(table)
        ).createOrReplaceTempView(table.name)
    if star.has(FACT):
        spark.sql(definition(DAILY))
    if all(map(star.has, (FACT, DIM_ACCOUNT, DIM_CUSTOMER))):
        spark.sql(definition(BALANCE))


def sql(spark: SparkSession, source: StarLocation, query: str) -> DataFrame:
    """Run a SQL query against the star schema tables, any other warehouse tables, and the two reports."""
    register_procedures(spark, source)
    return spark.sql(query)


def call_procedure(
    spark: SparkSession, procedure: str, **arguments: object
) -> DataFrame:
    """Run a registered report. Argument values are bound as parameters, never interpolated into the SQL."""
    if procedure not in _DEFINITIONS or not all(
        name.isidentifier() for name in arguments
    ):
        raise ValueError(f"not a call of {' or '.join(_DEFINITIONS)}")
    bindings = ", ".join(f"{name} => :{name}" for name in arguments)
    return spark.sql(f"SELECT * FROM {procedure}({bindings})", args=arguments)


def report_procedure_calls(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load the fact table from the feeds, register both reports on it, and summarize each acceptance call."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    load_fact(sources, warehouse)
    register_procedures(spark, Star(sources).having(FACT, warehouse.read(FACT)))
    summaries = (
        call_procedure(spark, procedure, **arguments).agg(
            lit(call_no).alias("call_no"),
            lit(procedure).alias("report"),
            count("*").alias("result_rows"),
            as_total(F.sum(CONTROL_TOTAL_COLUMNS[procedure])).alias("total"),
        )
        for call_no, (procedure, arguments) in enumerate(ACCEPTANCE_CALLS, start=1)
    )
    return reduce(DataFrame.unionByName, summaries)
