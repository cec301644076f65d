"""The nightly incremental load, which updates an existing warehouse without rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from ledgerstar.model import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT, Table
from ledgerstar.plans.loads.accounts import dim_account_upsert
from ledgerstar.plans.loads.customers import as_dimension, dim_customer_snapshot_merge
from ledgerstar.plans.loads.feeds import (
    FEEDS,
    LANDED,
    deduplicate_and_validate,
    read_raw_feeds,
)
from ledgerstar.plans.loads.ingest import QUARANTINED_LINES, write_csv_lines
from ledgerstar.plans.loads.merge import INSERTED, UPDATED, merge_validated
from ledgerstar.plans.loads.upserts import upsert
from ledgerstar.plans.star import Star, control_total
from ledgerstar.session import run_concurrently
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.deliveries import with_row_no
from ledgerstar.sources.warehouse import Warehouse

DELETED, REJECTED = "deleted", "rejected"

_REPORTED = (INSERTED, UPDATED, DELETED, REJECTED)


def warehouse_incremental_load(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    landing: Sources | str | None = None,
) -> DataFrame:
    """Apply the account changes and the new customer extract, merge the feeds, and report what changed per table.

    The CSV files in ``landing``, by default the source's ``csv_landing``, rank just after the CSV feed, and their
    malformed lines are quarantined. The dimensions are published first, so a transaction may reference an account
    opened the same night. Each step is one idempotent commit, so an interrupted job is safe to rerun. Missing
    tables are initialized from the account extract, the prior customer snapshot or the posted transactions.
    """
    sources, warehouse = Sources.open(spark, source), Warehouse.open(spark, warehouse)
    extracts = Star(sources).having(
        DIM_CUSTOMER, as_dimension(sources, "src_customer_prior")
    )
    initial_star = Star(warehouse)
    initial_dimensions = {
        table: (initial_star if initial_star.has(table) else extracts).read(table)
        for table in (DIM_ACCOUNT, DIM_CUSTOMER)
    }
    steps = [
        lambda: _ingest_landing_rows(
            Sources.open_landing(spark, landing or sources), warehouse
        ),
        lambda: dim_account_upsert(spark, sources, warehouse),
        lambda: dim_customer_snapshot_merge(spark, sources, warehouse),
    ]
    if not initial_star.has(DIM_BRANCH):
        steps.append(lambda: warehouse.replace(DIM_BRANCH, extracts.branches()))
    landed_df, *_ = run_concurrently(spark, steps)

    raw_df = read_raw_feeds(sources.read, FEEDS, given={LANDED: landed_df})
    merge_result = merge_validated(
        sources, warehouse, deduplicate_and_validate(raw_df, Star(warehouse))
    )
    final_star = Star(warehouse)
    summary = _summarize_changes(
        final_star,
        FACT,
        merge_result.incoming.select("MergeAction").union(
            merge_result.refused.select(lit(REJECTED))
        ),
    )
    for table, before_df in initial_dimensions.items():
        summary = summary.union(
            _summarize_changes(
                final_star,
                table,
                _diff_by_key(table, before_df, final_star.read(table)),
            )
        )
    return summary


def _ingest_landing_rows(landing: Sources, warehouse: Warehouse) -> DataFrame:
    """Return valid lines as a feed, and upsert malformed lines into the quarantine, keeping those of earlier runs."""
    valid, quarantined = write_csv_lines(warehouse, landing.read("csv_landing"))
    with warehouse.change() as change:
        upsert(change, QUARANTINED_LINES, quarantined.rows)
    staged_df = with_row_no(valid.rows, "line_no")
    if "received_at" not in staged_df.columns:
        staged_df = staged_df.withColumn("received_at", lit(None).cast("timestamp_ntz"))
    # Unlike ``row_no``, ``row_name`` is stable when other files are added or removed.
    return staged_df.withColumn("row_name", concat_ws(":", "file_name", "line_no"))


def _diff_by_key(table: Table, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the change type for each key: inserted, updated, deleted, or null if unchanged."""
    values = struct(*table.attributes)
    old_values = col("old")
    new_values = col("new")
    before_df = before_df.select(*table.key, values.alias("old"))
    after_df = after_df.select(*table.key, values.alias("new"))
    action = (
        when(old_values.isNull(), INSERTED)
        .when(new_values.isNull(), DELETED)
        .when(old_values != new_values, UPDATED)
    )
    return before_df.join(after_df, list(table.key), "full").select(action)


def _summarize_changes(
    published_star: Star, table: Table, actions_df: DataFrame
) -> DataFrame:
    table_name = lit(table.name).alias("TableName")
    counts = (
        count_if(col("action") == action).alias(action.title()) for action in _REPORTED
    )
    totals = published_star.read(table).agg(
        count("*").alias("TotalRecords"), control_total(table).alias("ControlTotal")
    )
    metrics_df = (
        actions_df.toDF("action")
        .agg(*counts)
        .unionByName(totals, allowMissingColumns=True)
    )
    return metrics_df.agg(
        table_name, *(F.max(metric).alias(metric) for metric in metrics_df.columns)
    )
