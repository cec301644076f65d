"""Previews of the first few rows by key, for tables of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number, struct, to_json

from ledgerstar.model import STAR_TABLES
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.sources.catalog import Sources

# The inputs that come from the bank's operational database.
OPERATIONAL_TABLES = (
    "src_branch",
    "src_account",
    "src_customer",
    "src_city",
    "src_state",
    "transaction_db",
)


def warehouse_preview(
    spark: SparkSession, source: StarLocation, rows: int = 5
) -> DataFrame:
    """Return the first rows of each star schema table as JSON objects, for inspection after a load."""
    star = Star.open(spark, source)
    return _preview_tables(
        {table.name: star.read(table) for table in STAR_TABLES}, rows
    )


def source_preview(
    spark: SparkSession, source: Sources | str, rows: int = 5
) -> DataFrame:
    """Return the first rows of each operational table as JSON objects, for inspection before a load."""
    sources = Sources.open(spark, source)
    return _preview_tables(
        {name: sources.read(name) for name in OPERATIONAL_TABLES}, rows
    )


def _preview_tables(tables: dict[str, DataFrame], rows: int) -> DataFrame:
    """Return each table's first rows by key (its first column). A per-task top-N avoids a full sort."""

    def preview_table(name: str) -> DataFrame:
        key = tables[name].columns[0]
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        return tables[name].orderBy(key).limit(rows).select(lit(name), key, row_json)

    previews = reduce(DataFrame.union, map(preview_table, tables)).toDF(
        "TableName", "RowID", "RowValues"
    )
    position = row_number().over(Window.partitionBy("TableName").orderBy("RowID"))
    return previews.select(
        "TableName", position.alias("Position"), "RowID", "RowValues"
    )
