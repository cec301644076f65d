"""Incremental merge of full customer snapshots into the customer dimension, writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, struct, when

from ledgerstar.model import DIM_CUSTOMER
from ledgerstar.plans.loads.upserts import warn_on_length_violations, upsert
from ledgerstar.plans.star import to_warehouse_columns, with_city_and_state
from ledgerstar.scratch import materialize
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Warehouse

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def dim_customer_snapshot_merge(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Diff the prior and current customer extracts and merge the changes into DimCustomer.

    Extracts are compared after normalization, so a case-only change is detected only in ``Email``.
    Returns each changed row with its ``MergeAction`` and, for updates, the ``ChangedColumns``. If the dimension
    doesn't exist, it is seeded from the prior extract. Over-length strings are stored with a warning.
    """
    sources = Sources.open(spark, source)
    prior_df = as_dimension(sources, "src_customer_prior")
    current_df = as_dimension(sources, "src_customer")
    with Warehouse.open(spark, warehouse).change() as change:
        is_first_run = not change.has(DIM_CUSTOMER)
        if is_first_run:
            prior_df = change.replace(DIM_CUSTOMER, prior_df)
        diff_df = materialize(_diff_customers(prior_df, current_df), "differences")
        pending = (
            diff_df
            if is_first_run
            else _filter_pending_changes(diff_df, change.read(DIM_CUSTOMER))
        )
        is_deleted = col("MergeAction") == DELETE
        upserts = pending.filter(~is_deleted).select(*DIM_CUSTOMER.columns)
        warn_on_length_violations(
            DIM_CUSTOMER,
            upsert(change, DIM_CUSTOMER, upserts, leaving=pending.filter(is_deleted)),
        )
    return diff_df


def as_dimension(sources: Sources, extract_name: str) -> DataFrame:
    """Read a customer extract and normalize it to the DimCustomer schema."""
    return to_warehouse_columns(
        with_city_and_state(sources.read(extract_name), sources), DIM_CUSTOMER.columns
    )


def _pack_attributes(customers: DataFrame, alias: str) -> DataFrame:
    return customers.select("CustomerID", struct(*DIM_CUSTOMER.attributes).alias(alias))


def _diff_customers(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    joined = _pack_attributes(prior_df, "old").join(
        _pack_attributes(current_df, "new"), "CustomerID", "full"
    )
    action = when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    changed_cols = (
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in DIM_CUSTOMER.attributes
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        "CustomerID",
        action.alias("MergeAction"),
        when(action == UPDATE, concat_ws(",", *changed_cols)).alias("ChangedColumns"),
        *(coalesce("new", "old")[name].alias(name) for name in DIM_CUSTOMER.attributes),
    )


def _filter_pending_changes(diff_df: DataFrame, target_df: DataFrame) -> DataFrame:
    expected = when(col("MergeAction") != DELETE, struct(*DIM_CUSTOMER.attributes))
    joined = diff_df.join(_pack_attributes(target_df, "stored"), "CustomerID", "left")
    return materialize(
        joined.filter(~col("stored").eqNullSafe(expected)).drop("stored"), "pending"
    )
