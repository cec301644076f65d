"""Account change data capture (CDC): dimension upserts, SCD Type 2 history and point-in-time status.

The change log is delivered at least once and may be out of order. Changes are ordered only by
``changed_at``, then ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from ledgerstar.functions.text import equals
from ledgerstar.model import ACTIVE, DIM_ACCOUNT, Table
from ledgerstar.operators.dedup import keep_last
from ledgerstar.operators.joins import materialize_if_large
from ledgerstar.operators.pruning import prune_by_ids
from ledgerstar.operators.sequences import (
    Sequence,
    previous_non_null,
    next_value,
    running_sum,
)
from ledgerstar.plans.loads.fact import select_valid_rows
from ledgerstar.plans.loads.feeds import read_validated_transactions
from ledgerstar.plans.loads.upserts import warn_on_length_violations, upsert
from ledgerstar.plans.star import SOURCE_COLUMNS, Star, without_deleted
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Change, Warehouse

ACCOUNT_HISTORY = Table("AccountHistory", key=("account_id", "version"))

DELETE = "D"
_CHANGE_ORDER = ("LastChangedAt", "LastChangeID")


def dim_account_upsert(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Apply the change log to DimAccount, initially seeded from the extract, and return the non-deleted accounts.

    The upsert is idempotent and handles late-arriving changes. Over-length strings are stored with a warning.
    """
    sources = Sources.open(spark, source)
    with Warehouse.open(spark, warehouse).change() as change:
        apply_changes(change, sources, sources.read("account_change"))
    return without_deleted(with_log_position(change.read(DIM_ACCOUNT))).select(
        *DIM_ACCOUNT.columns, "LastChangeID"
    )


def dim_account_history(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's owner, type and status.

    A balance-only change does not create a version; re-creating a deleted account does. ``valid_from`` is null
    for the extract's initial state, and the exclusive ``valid_to`` is null for the current version.
    """
    sources = Sources.open(spark, source)
    state = struct("IsDeleted", "CustomerID", "AccountType", "Status")
    states = _build_account_timeline(sources).select(
        "AccountID", "LastChangedAt", state.alias("state")
    )
    sequence = Sequence(key=("AccountID",), order=("LastChangedAt",))
    with_previous = sequence.measure(
        sequence.slice(materialize_if_large(states)),
        before=previous_non_null(col("state")),
    )
    not_deleted = ~col("state.IsDeleted")
    periods = sequence.measure(
        with_previous.filter(~col("state").eqNullSafe(col("before"))),
        version=running_sum(not_deleted.cast("int")),
        valid_to=next_value(col("LastChangedAt")),
    )
    history = periods.filter(not_deleted).select(
        col("AccountID").alias("account_id"),
        col("version").cast("int"),
        col("state.CustomerID").alias("customer_id"),
        col("state.AccountType").alias("account_type"),
        col("state.Status").alias("status"),
        col("LastChangedAt").alias("valid_from"),
        "valid_to",
    )
    return Warehouse.open(spark, warehouse).replace(ACCOUNT_HISTORY, history)


def transaction_status_as_of(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return each valid feed transaction with its account's status as of the transaction time.

    The as-of join unions states and transactions into one sequence per account and forward-fills the
    state. This avoids joining each transaction to all of its account's changes.
    """
    sources = Sources.open(spark, source)
    status = when(col("IsDeleted"), "deleted").otherwise(col("Status"))
    states = _build_account_timeline(sources).select(
        "AccountID",
        col("LastChangedAt").alias("TransactionDate"),
        struct(col("LastChangeID").alias("ChangeID"), status.alias("StatusThen")).alias(
            "state"
        ),
    )
    transactions = select_valid_rows(
        read_validated_transactions(sources, Star(sources))
    ).select("AccountID", "TransactionDate", "TransactionID")
    # State rows have a null transaction id, so they sort before transactions with the same timestamp.
    sequence = Sequence(key=("AccountID",), order=("TransactionDate", "TransactionID"))
    events = sequence.slice(
        materialize_if_large(transactions.unionByName(states, allowMissingColumns=True))
    )
    return (
        sequence.measure(events, then=previous_non_null(col("state")))
        .filter(isnotnull("TransactionID"))
        .select("TransactionID", "AccountID", "TransactionDate", "then.*")
        .withColumn("WasActive", equals("StatusThen", ACTIVE))
    )


def get_account_ids_after_changes(
    accounts: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Return the ``AccountID`` of every non-deleted account after applying ``change_log`` to ``accounts``."""
    versions = (
        with_log_position(accounts)
        .unionByName(_log_to_dimension_rows(change_log))
        .select("AccountID", "IsDeleted", *_CHANGE_ORDER)
    )
    return without_deleted(_get_latest_per_account(versions)).select("AccountID")


def apply_changes(change: Change, sources: Sources, change_log: DataFrame) -> None:
    """Upsert each account's latest change into DimAccount if it is newer than the stored row.

    Deleted accounts are kept as ``IsDeleted`` tombstones, so a late-arriving older change can't restore them.
    """
    updates = _log_to_dimension_rows(change_log)
    log_position = struct(*_CHANGE_ORDER)
    if change.has(DIM_ACCOUNT):
        applied = with_log_position(change.read(DIM_ACCOUNT)).filter(
            isnotnull("LastChangeID")
        )
        applied = prune_by_ids(
            applied.select("AccountID", log_position.alias("applied")),
            updates,
            "AccountID",
        )
        joined = _get_latest_per_account(updates).join(applied, "AccountID", "left")
        latest = joined.filter(
            isnull("applied") | (log_position > col("applied"))
        ).drop("applied")
    else:
        latest = _get_latest_per_account(
            with_log_position(Star(sources).accounts()).unionByName(updates)
        )
    warn_on_length_violations(DIM_ACCOUNT, upsert(change, DIM_ACCOUNT, latest))


def has_applied_changes(accounts: DataFrame) -> bool:
    """Return whether changes have been applied to ``accounts`` since the last full load."""
    return "LastChangeID" in accounts.columns


def with_log_position(accounts: DataFrame) -> DataFrame:
    """Ensure ``accounts`` has the CDC metadata columns. Unchanged rows have a null log position, which sorts first."""
    if has_applied_changes(accounts):
        return accounts.fillna({"IsDeleted": False})
    return accounts.withColumns(
        {
            "IsDeleted": lit(False),
            "LastChangedAt": lit(None).cast("timestamp_ntz"),
            "LastChangeID": lit(None).cast("bigint"),
        }
    )


def _log_to_dimension_rows(change_log: DataFrame) -> DataFrame:
    """Map change log records to the DimAccount schema."""
    is_deleted = col("op") == DELETE

    def map_attribute(name: str) -> Column:
        return when(~is_deleted, col(SOURCE_COLUMNS[name])).alias(name)

    return change_log.select(
        col("account_id").alias("AccountID"),
        *map(map_attribute, DIM_ACCOUNT.attributes),
        is_deleted.alias("IsDeleted"),
        col("changed_at").alias("LastChangedAt"),
        col("change_id").alias("LastChangeID"),
    )


def _get_latest_per_account(df: DataFrame) -> DataFrame:
    return keep_last(df, ["AccountID"], _CHANGE_ORDER)


def _build_account_timeline(sources: Sources) -> DataFrame:
    """Union the account extract with the last change per account and timestamp."""
    columns = (
        "AccountID",
        "CustomerID",
        "AccountType",
        "Status",
        "IsDeleted",
        *_CHANGE_ORDER,
    )
    changes = _log_to_dimension_rows(sources.read("account_change")).select(*columns)
    deduplicated = keep_last(changes, ["AccountID", "LastChangedAt"], ["LastChangeID"])
    return (
        with_log_position(Star(sources).accounts())
        .select(*columns)
        .unionByName(deduplicated)
    )
