"""Warehouse maintenance jobs. These never delete files; retention of old versions is up to the owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.session import create_local_df
from ledgerstar.sources.warehouse import Warehouse


def list_tables(spark: SparkSession, warehouse: Warehouse | str) -> DataFrame:
    """List each published table with its key, schema and Parquet folders."""
    warehouse = Warehouse.open(spark, warehouse)
    tables = [
        (
            table.name,
            ", ".join(table.key),
            ", ".join(
                f"{name} {dtype}" for name, dtype in warehouse.read(table).dtypes
            ),
            warehouse.folders(table),
        )
        for table in warehouse.begin().tables()
    ]
    return create_local_df(
        spark, tables, "table string, key string, columns string, folders array<string>"
    )


def rewrite_table(
    spark: SparkSession, warehouse: Warehouse | str, name: str
) -> DataFrame:
    """Rewrite a table to compact the small folders left by streaming micro-batches."""
    warehouse = Warehouse.open(spark, warehouse)
    with warehouse.change() as txn:
        table = {table.name: table for table in txn.tables()}[name]
        txn.replace(table, txn.read(table))
    return list_tables(spark, warehouse)


def unused_folders(spark: SparkSession, warehouse: Warehouse | str) -> DataFrame:
    """List the folders that the current version does not reference.

    A running job may still be reading or writing one, so expire only those that stay unreferenced for longer
    than the longest job duration.
    """
    folders = Warehouse.open(spark, warehouse).unused_folders()
    return create_local_df(spark, [(folder,) for folder in folders], "folder string")
