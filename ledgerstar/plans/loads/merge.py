"""Incremental merges into the existing fact table, without a full rebuild.

Incoming rows are written once, as new fact table directories, and only monthly partitions with replaced rows are
rewritten. The fact table, reject table and stored daily totals are updated in one atomic commit, so an interrupted
job changes nothing and is safe to rerun.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ledgerstar.model import DIM_ACCOUNT, FACT
from ledgerstar.operators.pruning import in_id_ranges
from ledgerstar.plans.loads.accounts import get_account_ids_after_changes
from ledgerstar.plans.loads.fact import (
    LOADED,
    REJECTS,
    select_valid_rows,
    get_reference_dimensions,
    load_fact,
    update_rejects,
    with_lineage,
    write_validated_rows,
)
from ledgerstar.plans.loads.feeds import (
    convert_to_warehouse_types,
    validate_transactions,
    read_validated_transactions,
)
from ledgerstar.plans.loads.totals import DAILY_TOTALS, recompute_totals, update_totals
from ledgerstar.plans.loads.upserts import delete_by_key
from ledgerstar.plans.star import Star, to_warehouse_columns
from ledgerstar.scratch import materialize
from ledgerstar.session import run_concurrently
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.table_files import WriteResult
from ledgerstar.sources.warehouse import Change, Warehouse

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


class MergeResult(NamedTuple):
    """The existing rows that a merge ``kept``, the ``incoming`` rows with their ``MergeAction``, and the rejects."""

    kept: DataFrame
    incoming: DataFrame
    refused: DataFrame


def fact_incremental_merge(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Upsert the feeds' valid transactions into the fact table, and return it with each row's ``MergeAction``.

    A missing fact table is initialized from the posted transactions. An incoming row fully replaces the existing
    row with the same id. Rejected rows don't affect the fact table, and no row is ever deleted.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    result = merge_validated(
        sources,
        warehouse,
        read_validated_transactions(
            sources, get_reference_dimensions(sources, warehouse)
        ),
    )
    return result.kept.select(*FACT.columns, lit(KEPT).alias("MergeAction")).union(
        result.incoming
    )


def merge_validated(
    sources: Sources, warehouse: Warehouse, validated_df: DataFrame
) -> MergeResult:
    """Upsert valid rows into the fact table and invalid rows into the reject table, in one commit."""
    incoming, rejects = write_validated_rows(warehouse, validated_df)
    with warehouse.change() as change:
        retained_df, replaced_df = _merge_into_fact(
            change, _read_existing_fact(sources, change), incoming
        )
        update_rejects(change, rejects, incoming.rows)

    values = struct(*FACT.attributes)
    old_values = col("before")
    action = (
        when(old_values.isNull(), INSERTED)
        .when(old_values == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined_df = incoming.rows.join(
        replaced_df.select("TransactionID", values.alias("before")),
        "TransactionID",
        "left",
    )
    return MergeResult(
        retained_df,
        joined_df.select(*FACT.columns, action.alias("MergeAction")),
        rejects.rows,
    )


def daily_totals_restatement(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Restate the stored daily totals as if the feeds were merged, and return the days whose totals change.

    A date correction affects both the old and the new day. The fact table itself isn't written;
    once the totals exist, every load, merge and stream into the fact table keeps them in sync.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    validated_df = read_validated_transactions(
        sources, get_reference_dimensions(sources, warehouse)
    )
    incoming_df = materialize(
        select_valid_rows(validated_df).select(
            "TransactionID", "TransactionDate", "Amount"
        ),
        "incoming",
    )
    with warehouse.change() as change:
        existing_df = _read_existing_fact(sources, change)
        replaced_df = existing_df.filter(
            in_id_ranges(incoming_df, "TransactionID")
        ).join(incoming_df, "TransactionID", "semi")
        totals = update_totals(change, existing_df, replaced_df, incoming_df)
    return totals.filter(
        (totals.old_transactions != totals.new_transactions)
        | (totals.old_amount != totals.new_amount)
    )


def reject_replay(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Revalidate rows rejected for an unknown account, against the accounts with the change log applied.

    Recovered rows move to the fact table; the others stay rejected, with an updated reason. Returns
    each retried row's ``Outcome``. If the fact table doesn't exist, it is loaded first. Updating DimAccount is left
    to ``dim_account_upsert``.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    if not warehouse.has(FACT):
        load_fact(sources, warehouse)
    current_star = get_reference_dimensions(sources, warehouse)
    updated_star = current_star.having(
        DIM_ACCOUNT,
        get_account_ids_after_changes(
            current_star.accounts(), sources.read("account_change")
        ),
    )
    with warehouse.change() as change:
        retry_df = change.read(REJECTS).filter(col("reason") == "ACCOUNT_FK")
        recovered, rejects = write_validated_rows(
            warehouse,
            validate_transactions(convert_to_warehouse_types(retry_df), updated_star),
        )
        run_concurrently(
            spark,
            [
                lambda: _merge_into_fact(change, change.read(FACT), recovered),
                lambda: update_rejects(change, rejects, recovered.rows),
            ],
        )
    still_rejected_df = to_warehouse_columns(
        convert_to_warehouse_types(rejects.rows), FACT.columns, "reason"
    )
    return recovered.rows.select(*FACT.columns, lit(LOADED).alias("Outcome")).union(
        still_rejected_df
    )


def replace_fact_rows(
    change: Change, deletes_df: DataFrame, incoming: WriteResult
) -> DataFrame:
    """Delete ``deletes_df`` and append ``incoming``, keeping the daily totals in sync. Returns the retained rows."""
    if change.has(DAILY_TOTALS):
        update_totals(change, change.read(FACT), deletes_df, incoming.rows)
    delete_by_key(change, FACT, deletes_df)
    retained_df = change.read(FACT)
    change.append(FACT, incoming)
    return retained_df


def _read_existing_fact(sources: Sources, change: Change) -> DataFrame:
    return with_lineage(
        change.read(FACT) if change.has(FACT) else Star(sources).transactions()
    )


def _merge_into_fact(
    change: Change, existing_df: DataFrame, incoming: WriteResult
) -> tuple[DataFrame, DataFrame]:
    """Merge ``incoming`` into ``existing_df`` as the new fact table. Returns the retained and replaced existing rows.

    Existing rows outside the incoming id ranges, which is nearly all of a long history, are pruned before the joins.
    """
    is_in_range = in_id_ranges(incoming.rows, "TransactionID")
    replaced_df = materialize(
        existing_df.filter(is_in_range).join(incoming.rows, "TransactionID", "semi"),
        "replaced",
    )
    if change.has(FACT):
        return replace_fact_rows(change, replaced_df, incoming), replaced_df
    unmatched_in_range_df = existing_df.filter(is_in_range).join(
        replaced_df, "TransactionID", "anti"
    )
    retained_df = change.replace(
        FACT, existing_df.filter(~is_in_range).unionByName(unmatched_in_range_df)
    )
    change.append(FACT, incoming)
    recompute_totals(change)
    return retained_df, replaced_df
