"""Streaming loads for the warehouse tables.

Each job compares a micro-batch with its existing target tables, so results don't depend on arrival order
or batch boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from ledgerstar.model import DIM_ACCOUNT, FACT
from ledgerstar.operators.joins import lookup_join
from ledgerstar.operators.pruning import in_id_ranges, prune_by_ids
from ledgerstar.plans.loads.accounts import (
    apply_changes,
    has_applied_changes,
    with_log_position,
)
from ledgerstar.plans.loads.fact import (
    REJECTS,
    get_reference_dimensions,
    update_rejects,
    with_lineage,
    write_validated_rows,
)
from ledgerstar.plans.loads.feeds import (
    convert_to_warehouse_types,
    deduplicate_transactions,
    validate_transactions,
    feed_order_key,
    read_raw_feeds,
)
from ledgerstar.plans.loads.ingest import CSV_LEDGER, stage_new_files
from ledgerstar.plans.loads.merge import replace_fact_rows
from ledgerstar.plans.loads.totals import recompute_totals
from ledgerstar.scratch import materialize
from ledgerstar.sources import csv_files
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.table_files import WriteResult
from ledgerstar.sources.warehouse import Change, Warehouse
from ledgerstar.streaming.runner import run_stream

_ACCOUNT_STREAM = "account-upsert"


def stream_fact_load(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load the fact and reject tables from the three feeds.

    Both tables track each transaction's source feed row, whichever job wrote it. A higher-priority duplicate that
    arrives later supersedes the stored record; if it is invalid, the transaction is deleted from the fact table.
    New transactions are appended, and only month partitions that lose a row are rewritten. A posted row has no
    feed lineage, so any valid duplicate replaces it and an invalid one never deletes it. Stored daily totals
    are updated in the same commit.
    """
    sources, warehouse = Sources.open(spark, source), Warehouse.open(spark, warehouse)

    def load_batch(change: Change, batch_df: DataFrame) -> None:
        bounds_df = _stored_order_bounds(change, batch_df)
        deduped_df = (
            deduplicate_transactions(batch_df)
            if bounds_df is None
            else _filter_new_or_superseding(batch_df, bounds_df)
        )
        validated_df = validate_transactions(
            convert_to_warehouse_types(deduped_df),
            get_reference_dimensions(sources, warehouse),
            keys_from=batch_df,
        )
        accepted, rejected = write_validated_rows(warehouse, validated_df)
        if change.has(FACT):
            replace_fact_rows(
                change, _find_superseded_rows(change, accepted, rejected), accepted
            )
        else:
            change.replace(FACT, accepted)
            recompute_totals(change)
        update_rejects(change, rejected, accepted.rows)

    run_stream(
        "fact-load", read_raw_feeds(sources.stream), warehouse, load_batch, every
    )
    return with_lineage(warehouse.read(FACT)).select(*FACT.columns, "SourceFeed")


def stream_dim_account_upsert(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the change log into DimAccount. Deletes are soft deletes, flagged by ``IsDeleted``.

    A late-arriving older change never overwrites a newer one, and duplicate changes have no effect. If a full
    load has overwritten the table in the meantime, the entire log is replayed.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)

    def recover_from_reload(change: Change) -> None:
        if change.entry(_ACCOUNT_STREAM) and not has_applied_changes(
            change.read(DIM_ACCOUNT)
        ):
            apply_changes(change, sources, sources.read("account_change"))

    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        recover_from_reload(change)
        apply_changes(change, sources, batch_df)

    with warehouse.change() as startup_change:
        recover_from_reload(startup_change)
    run_stream(
        _ACCOUNT_STREAM,
        sources.stream("account_change"),
        warehouse,
        upsert_batch,
        every,
    )
    return with_log_position(warehouse.read(DIM_ACCOUNT)).select(
        *DIM_ACCOUNT.columns, "IsDeleted", "LastChangeID"
    )


def stream_csv_ingest(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage each CSV file once as it lands, quarantine its bad lines, and return the ledger of all files.

    ``source`` is the landing folder, or sources with a ``csv_landing``. Files must be complete when they land.
    A file whose path is already in the ledger is skipped.
    """
    sources = Sources.open_landing(spark, source)
    warehouse = Warehouse.open(spark, warehouse)

    def stage_batch(change: Change, batch_df: DataFrame) -> None:
        stage_new_files(
            change,
            (
                batch_df
                if "line_no" in batch_df.columns
                else csv_files.number_lines(batch_df)
            ),
        )

    run_stream(
        "csv-ingest", sources.stream("csv_landing"), warehouse, stage_batch, every
    )
    return warehouse.read(CSV_LEDGER)


def _stored_order_bounds(change: Change, batch_df: DataFrame) -> DataFrame | None:
    """Return the min (``best``) and max (``worst``) stored feed order key per ``transaction_id`` in the batch.

    The bounds differ when a merge has rejected one duplicate and kept another in the fact table.
    Return None if neither the fact nor the reject table exists.
    """
    lineage_dfs = []
    if change.has(REJECTS):
        lineage_dfs.append(
            change.read(REJECTS).select("transaction_id", "feed", "row_no")
        )
    if change.has(FACT):
        lineage_dfs.append(
            with_lineage(change.read(FACT)).select(
                "TransactionID", "SourceFeed", "SourceRowNo"
            )
        )
    if not lineage_dfs:
        return None
    stored_df = reduce(DataFrame.union, lineage_dfs).toDF(
        "transaction_id", "feed", "row_no"
    )
    candidates_df = stored_df.filter(
        isnotnull("feed") & in_id_ranges(batch_df, "transaction_id")
    )
    bound_exprs = F.min(feed_order_key()).alias("best"), F.max(feed_order_key()).alias(
        "worst"
    )
    return (
        prune_by_ids(candidates_df, batch_df, "transaction_id")
        .groupBy("transaction_id")
        .agg(*bound_exprs)
    )


def _filter_new_or_superseding(batch_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and keep rows that are new, or rank above a stored duplicate and below none."""
    joined_df = lookup_join(
        deduplicate_transactions(batch_df),
        bounds_df,
        "transaction_id",
        sample_from=batch_df,
    )
    return joined_df.filter(
        isnull("best")
        | ((feed_order_key() <= col("best")) & (feed_order_key() < col("worst")))
    )


def _find_superseded_rows(
    change: Change, accepted: WriteResult, rejected: WriteResult
) -> DataFrame:
    """Return the fact rows superseded by the batch's accepted or rejected records."""
    valid_df = accepted.rows.select("TransactionID", lit(True))
    invalid_df = rejected.rows.select("transaction_id", lit(False))
    incoming_df = valid_df.union(invalid_df).toDF("TransactionID", "is_valid")
    candidates_df = with_lineage(change.read(FACT)).filter(
        in_id_ranges(incoming_df, "TransactionID")
    )
    superseded_df = candidates_df.join(incoming_df, "TransactionID").filter(
        col("is_valid") | isnotnull("SourceFeed")
    )
    return materialize(
        superseded_df.select("TransactionID", "TransactionDate", "Amount"), "outranked"
    )
