"""Full refreshes of the three dimensions, each committed atomically."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from ledgerstar.model import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, DIMENSIONS, Table
from ledgerstar.plans.star import Star
from ledgerstar.session import run_concurrently, create_local_df
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"


class InvalidKeyError(ValueError):
    """Raised when a dimension's source has null or duplicate keys, which the row-level ``Fits`` flag can't report."""


@dataclass(frozen=True)
class DimensionAudit:
    """Results of validating a dimension against its key and length constraints."""

    rows: int
    misfits: int
    bad_keys: int

    @property
    def passed(self) -> bool:
        return not self.misfits and not self.bad_keys


def audit(table: Table, rows: DataFrame) -> DimensionAudit:
    """Count total rows, rows with length violations, and null or duplicate keys."""
    (key,) = table.key
    key_counts = rows.groupBy(key).agg(
        F.count("*").alias("rows"), count_if(~table.fits()).alias("misfits")
    )
    totals = key_counts.agg(
        F.sum("rows"), F.sum("misfits"), count_if(isnull(key) | (col("rows") > 1))
    )
    return DimensionAudit(*(count or 0 for count in totals.first()))


def refresh_dimensions(
    sources: Sources, warehouse: Warehouse, tables: Sequence[Table] = DIMENSIONS
) -> dict[Table, tuple[str, DimensionAudit]]:
    """Publish ``tables`` in order until one fails its audit, and return each table's status and audit result.

    Follows write-audit-publish, with all tables staged and audited concurrently. The audit reads the staged
    files, so the validated data is what gets published even if the source changes in the meantime.
    """
    star = Star(sources)

    def stage_and_audit(table: Table) -> tuple[Change, DimensionAudit]:
        change = warehouse.begin()
        return change, audit(table, change.replace(table, star.read(table)))

    staged = run_concurrently(
        sources.spark, [partial(stage_and_audit, table) for table in tables]
    )
    results, has_failed = {}, False
    for table, (change, audit_result) in zip(tables, staged):
        status = SKIPPED if has_failed else LOADED if audit_result.passed else REFUSED
        has_failed = status != LOADED
        if not has_failed:
            change.commit()
        log.log(
            logging.WARNING if has_failed else logging.INFO,
            "%s %s: %s",
            table.name,
            status,
            audit_result,
        )
        results[table] = status, audit_result
    return results


def dimensions_load(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Refresh branches, accounts and customers, in that order, and return a load summary for each.

    The first table to fail its audit is 'refused' and keeps its previous version, as do the 'skipped'
    tables after it. Tables already published are not rolled back.
    """
    results = refresh_dimensions(
        Sources.open(spark, source), Warehouse.open(spark, warehouse)
    )
    return create_local_df(
        spark,
        [
            (
                table.name,
                status,
                audit_result.rows,
                audit_result.misfits,
                audit_result.rows if status == LOADED else 0,
            )
            for table, (status, audit_result) in results.items()
        ],
        "TableName string, Status string, SourceRows bigint, MisfitRows bigint, PublishedRows bigint",
    )


def dim_branch_load(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Overwrite DimBranch if it passes its audit. Returns all rows, with ``Fits`` false for length violations."""
    return _load_dimension(
        DIM_BRANCH, Sources.open(spark, source), Warehouse.open(spark, warehouse)
    )


def dim_account_load(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Overwrite DimAccount if it passes its audit. Returns all rows, with ``Fits`` false for length violations."""
    return _load_dimension(
        DIM_ACCOUNT, Sources.open(spark, source), Warehouse.open(spark, warehouse)
    )


def dim_customer_load(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Overwrite DimCustomer, adding city and state names and upper-casing text, if it passes its audit.

    Returns all rows, with ``Fits`` false for length violations.
    """
    return _load_dimension(
        DIM_CUSTOMER, Sources.open(spark, source), Warehouse.open(spark, warehouse)
    )


def _load_dimension(table: Table, sources: Sources, warehouse: Warehouse) -> DataFrame:
    status, audit_result = refresh_dimensions(sources, warehouse, [table])[table]
    if audit_result.bad_keys:
        raise InvalidKeyError(
            f"{table.name} was not replaced: {audit_result.bad_keys} of its keys are null or repeated"
        )
    df = warehouse.read(table) if status == LOADED else Star(sources).read(table)
    return df.withColumn("Fits", table.fits())
