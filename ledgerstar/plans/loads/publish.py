"""Publish the warehouse to a relational database, enforcing the target tables' key and column constraints."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when, year

from ledgerstar.model import DIMENSIONS, FACT, FOREIGN_KEYS, STAR_TABLES, Table
from ledgerstar.operators.joins import flag_missing_keys
from ledgerstar.plans.loads.dimensions import audit
from ledgerstar.plans.loads.feeds import FIRST_YEAR, LAST_YEAR
from ledgerstar.plans.star import Star, StarLocation, control_total
from ledgerstar.session import run_concurrently
from ledgerstar.sources.database import STANDARD, Database
from ledgerstar.sources.warehouse import Warehouse

STAGED = {table: Table(f"Outbound{table.name}", table.key) for table in STAR_TABLES}
REJECTED_TRANSACTIONS = Table("HeldBackTransaction", FACT.key)

ACCEPTED = "ACCEPTED"
REFUSED = "REFUSED"
SKIPPED = "SKIPPED"


def warehouse_database_publish(
    spark: SparkSession,
    source: StarLocation,
    warehouse: Warehouse | str | None = None,
    database: Database | str | None = None,
) -> DataFrame:
    """Stage the rows that satisfy the constraints, publish them to ``database`` if given, and summarize all outcomes.

    The first dimension that fails its audit is 'REFUSED', and the tables after it are 'SKIPPED'. Invalid transactions
    are rejected, with the first failed rule as their reason. The DDL for the tables is written to the warehouse's
    ``sql`` directory. ``database`` is a JDBC URL.
    """
    star = Star.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    database = Database(database) if isinstance(database, str) else database
    dialect = database.dialect if database else STANDARD
    ddl = "".join(f"{dialect.create_table(table)};\n\n" for table in STAR_TABLES)
    warehouse.folder.ensure_text(f"sql/tables-{dialect.name}.sql", ddl)

    audit_results = run_concurrently(
        spark, [partial(audit, table, star.read(table)) for table in DIMENSIONS]
    )
    first_failed_index = next(
        (index for index, result in enumerate(audit_results) if not result.passed),
        len(STAR_TABLES),
    )
    blocked_tables = dict(
        zip(STAR_TABLES[first_failed_index:], (REFUSED, SKIPPED, SKIPPED, SKIPPED))
    )

    def read_unless_blocked(table: Table) -> DataFrame:
        return star.read(table).filter(lit(table not in blocked_tables))

    facts, rejects = warehouse.files.write_split(
        _with_reject_reason(read_unless_blocked(FACT), star),
        isnull("Reason"),
        good=(STAGED[FACT], FACT.columns),
        bad=(REJECTED_TRANSACTIONS, [*FACT.columns, "Reason"]),
    )
    with warehouse.change() as change:
        staged_dfs = {
            table: change.replace(STAGED[table], read_unless_blocked(table))
            for table in DIMENSIONS
        }
        staged_dfs[FACT] = change.replace(STAGED[FACT], facts)
        change.replace(REJECTED_TRANSACTIONS, rejects)
    if database:
        database.publish(
            spark,
            {
                table: df
                for table, df in staged_dfs.items()
                if table not in blocked_tables
            },
        )

    summaries = [
        _summarize_outcomes(table, df, lit(ACCEPTED))
        for table, df in staged_dfs.items()
    ]
    summaries += [
        _summarize_outcomes(table, star.read(table), lit(outcome))
        for table, outcome in blocked_tables.items()
    ]
    return reduce(
        DataFrame.union,
        summaries,
        _summarize_outcomes(FACT, rejects.rows, col("Reason")),
    )


def _with_reject_reason(transactions: DataFrame, star: Star) -> DataFrame:
    """Add ``Reason``: the first validation rule a transaction fails, or null."""
    reason = when(~year("TransactionDate").between(FIRST_YEAR, LAST_YEAR), "DATE_RANGE")
    reason = reason.when(~FACT.fits(), "TYPE_TOO_LONG")
    flagged_df = transactions
    for column, dimension in FOREIGN_KEYS.items():
        flagged_df = flag_missing_keys(
            flagged_df, star.read(dimension, column), column, keys_from=transactions
        )
        reason = reason.when(
            col(f"missing_{column}"), f"{column.removesuffix('ID').upper()}_FK"
        )
    return flagged_df.withColumn("Reason", reason)


def _summarize_outcomes(table: Table, df: DataFrame, outcome: Column) -> DataFrame:
    return df.groupBy(lit(table.name).alias("TableName"), outcome.alias("Outcome")).agg(
        count("*").alias("RecordCount"), control_total(table).alias("ControlTotal")
    )
