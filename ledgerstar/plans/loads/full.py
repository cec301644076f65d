"""The main job: a full load of the dimensions, followed by the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerstar.model import FACT, Table
from ledgerstar.plans.loads.dimensions import LOADED, SKIPPED, refresh_dimensions
from ledgerstar.plans.loads.fact import load_fact
from ledgerstar.plans.star import control_total
from ledgerstar.session import create_local_df
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Warehouse


def warehouse_full_load(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    *,
    guess_dates: bool = False,
) -> DataFrame:
    """Rebuild the whole warehouse, and report each table's status, row count and control total.

    A rejected dimension stops the run, because the fact table's foreign keys are checked against the published
    dimensions. Every table is fully overwritten, so an interrupted job is safe to rerun. The metrics
    are read back from the published tables. See ``fact_transaction_load`` for ``guess_dates``.
    """
    sources, warehouse = Sources.open(spark, source), Warehouse.open(spark, warehouse)
    statuses = {
        table: status
        for table, (status, _) in refresh_dimensions(sources, warehouse).items()
    }
    statuses[FACT] = LOADED if set(statuses.values()) == {LOADED} else SKIPPED
    if statuses[FACT] == LOADED:
        load_fact(sources, warehouse, guess_dates)
    return reduce(
        DataFrame.unionByName,
        (_read_back(warehouse, *table_status) for table_status in statuses.items()),
    )


def _read_back(warehouse: Warehouse, table: Table, status: str) -> DataFrame:
    if status != LOADED:
        schema = "TableName string, Status string, TotalRecords bigint, ControlTotal decimal(38,2)"
        return create_local_df(warehouse.spark, [(table.name, status, 0, None)], schema)
    return warehouse.read(table).agg(
        lit(table.name).alias("TableName"),
        lit(status).alias("Status"),
        count("*").alias("TotalRecords"),
        control_total(table).alias("ControlTotal"),
    )
