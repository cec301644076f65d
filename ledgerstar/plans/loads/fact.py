"""Full load of the fact table from the feeds. Invalid rows go to the reject table and never fail the load."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ledgerstar.functions.money import as_total, zero_if_null, to_amount
from ledgerstar.model import DIM_ACCOUNT, DIM_BRANCH, FACT, Table
from ledgerstar.operators.joins import join_null_safe
from ledgerstar.operators.pruning import in_id_ranges
from ledgerstar.plans.loads.feeds import (
    RAW_FEED_COLUMNS,
    FEEDS,
    MANUAL,
    deduplicate_and_validate,
    read_validated_transactions,
    read_raw_feeds,
)
from ledgerstar.plans.loads.totals import recompute_totals
from ledgerstar.plans.loads.upserts import delete_by_key
from ledgerstar.plans.star import Star, to_warehouse_columns
from ledgerstar.scratch import materialize
from ledgerstar.session import run_concurrently
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.table_files import WriteResult
from ledgerstar.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

REJECTS = Table("RejectedTransaction", key=("transaction_id", "unkeyed_row"))
REJECT_COLUMNS = (*RAW_FEED_COLUMNS, "unkeyed_row", "reason")

# Every writer stores these with each fact row, so later jobs can tell whether a new duplicate takes precedence.
LINEAGE_COLUMNS = {
    "SourceFeed": "string",
    "SourceRowNo": "bigint",
    "DateGuessed": "boolean",
}

# Possible outcomes for a feed row, in addition to the reject reasons.
LOADED, DUPLICATE = "LOADED", "DUPLICATE"


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, in the fact table's schema."""
    return to_warehouse_columns(validated_df.filter(isnull("reason")), FACT.columns)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values."""
    return validated_df.filter(isnotnull("reason")).select(*REJECT_COLUMNS)


def with_lineage(fact_df: DataFrame) -> DataFrame:
    """Add any missing ``LINEAGE_COLUMNS`` as nulls, for fact rows that didn't come from a feed."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMNS.items()
        if name not in fact_df.columns
    }
    return fact_df.withColumns(missing_columns)


def write_validated_rows(
    warehouse: Warehouse, validated_df: DataFrame
) -> tuple[WriteResult, WriteResult]:
    """Write the valid rows, with their lineage, and the rejected rows in one pass."""
    fact_columns = [*FACT.columns, *LINEAGE_COLUMNS]
    df = to_warehouse_columns(validated_df, fact_columns, *REJECT_COLUMNS)
    return warehouse.files.write_split(
        df, isnull("reason"), good=(FACT, fact_columns), bad=(REJECTS, REJECT_COLUMNS)
    )


def update_rejects(
    change: Change, new_rejects: WriteResult, loaded_df: DataFrame
) -> None:
    """Upsert ``new_rejects`` into the reject table, and delete the entries for transactions in ``loaded_df``."""
    if change.has(REJECTS):
        loaded_ids = loaded_df.select(col("TransactionID").alias("transaction_id"))
        processed_keys = new_rejects.rows.select(*REJECTS.key).unionByName(
            loaded_ids, allowMissingColumns=True
        )
        existing_df = change.read(REJECTS).filter(
            isnull("transaction_id") | in_id_ranges(processed_keys, "transaction_id")
        )
        stale_keys = join_null_safe(
            existing_df.select(*REJECTS.key), processed_keys, REJECTS.key, "semi"
        )
        delete_by_key(change, REJECTS, materialize(stale_keys, "outdated-rejects"))
    change.append(REJECTS, new_rejects)


def get_reference_dimensions(sources: Sources, warehouse: Warehouse) -> Star:
    """Return the published dimensions for foreign key checks, falling back to the extracts until they exist."""
    is_published = warehouse.has(DIM_ACCOUNT) and warehouse.has(DIM_BRANCH)
    return Star(warehouse if is_published else sources)


def load_fact(
    sources: Sources,
    warehouse: Warehouse,
    guess_dates: bool = False,
    feeds: Sequence[str] = FEEDS,
) -> tuple[int, int]:
    """Overwrite the fact and reject tables in one commit, and return their row counts."""
    validated_df = deduplicate_and_validate(
        read_raw_feeds(sources.read, feeds),
        get_reference_dimensions(sources, warehouse),
        guess_dates,
    )
    facts, rejects = write_validated_rows(warehouse, validated_df)
    loaded_count, rejected_count = run_concurrently(
        sources.spark, [facts.rows.count, rejects.rows.count]
    )
    with warehouse.change() as change:
        change.replace(FACT, facts)
        change.replace(REJECTS, rejects)
        recompute_totals(change)
    log.info("%s: %d loaded, %d failed", FACT.name, loaded_count, rejected_count)
    return loaded_count, rejected_count


def fact_transaction_load(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    *,
    guess_dates: bool = False,
) -> DataFrame:
    """Rebuild the fact table from the first occurrence of each transaction in the feeds, and return it.

    With ``guess_dates``, date strings that match no known format fall back to free-form parsing before validation.
    """
    warehouse = Warehouse.open(spark, warehouse)
    load_fact(Sources.open(spark, source), warehouse, guess_dates)
    return warehouse.read(FACT).select(*FACT.columns)


def fact_load_with_guessed_dates(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Rebuild the fact table with the manual feed at lowest priority, inferring dates that match no known format.

    Inferred dates are validated like any other, and flagged ``DateGuessed``. All rows from the standard load are kept.
    """
    warehouse = Warehouse.open(spark, warehouse)
    load_fact(
        Sources.open(spark, source), warehouse, guess_dates=True, feeds=(*FEEDS, MANUAL)
    )
    return warehouse.read(FACT).select(*FACT.columns, "DateGuessed")


def fact_rejects(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Overwrite only the reject table, and return each rejected row with the first validation rule it fails."""
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    validated_df = read_validated_transactions(
        sources, get_reference_dimensions(sources, warehouse)
    )
    rejects_df = warehouse.replace(REJECTS, rejected(validated_df))
    return rejects_df.select(
        "feed", "row_no", "transaction_id", "account_id", "branch_id", "reason"
    )


def fact_load_summary(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return row counts and control totals by feed and outcome: 'LOADED', 'DUPLICATE' or the reject reason.

    Duplicate totals are computed by subtracting each feed's deduplicated totals from its raw totals, which avoids
    identifying individual duplicate rows.
    """
    sources = Sources.open(spark, source)

    def aggregate_totals(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            count("*").alias("rows"),
            count("amount").alias("amounts"),
            zero_if_null(F.sum("amount")).alias("sum"),
        )

    validated_df = read_validated_transactions(sources, Star(sources))
    deduplicated_totals = aggregate_totals(
        validated_df.withColumn("outcome", coalesce("reason", lit(LOADED))),
        "feed",
        "outcome",
    )
    raw_totals = aggregate_totals(
        read_raw_feeds(sources.read).withColumn("amount", to_amount(col("raw_amount"))),
        "feed",
    )

    def build_signed_entry(outcome: Column, sign: int) -> Column:
        return struct(
            outcome.alias("outcome"),
            *((sign * col(c)).alias(c) for c in ("rows", "amounts", "sum")),
        )

    duplicate_outcome = lit(DUPLICATE)
    entries_df = deduplicated_totals.select(
        "feed",
        inline(
            array(
                build_signed_entry(col("outcome"), 1),
                build_signed_entry(duplicate_outcome, -1),
            )
        ),
    )
    return (
        entries_df.unionByName(raw_totals.withColumn("outcome", duplicate_outcome))
        .groupBy("feed", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            as_total(when(F.sum("amounts") > 0, F.sum("sum"))).alias("amount"),
        )
        .filter(col("row_count") > 0)
    )
