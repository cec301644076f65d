"""Row-level upserts and deletes that rewrite only the affected monthly partitions or key buckets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgerstar.model import Table
from ledgerstar.operators.joins import join_null_safe
from ledgerstar.scratch import materialize
from ledgerstar.sources.table_files import get_partitions
from ledgerstar.sources.warehouse import Change

log = logging.getLogger(__name__)


def upsert(
    change: Change, table: Table, df: DataFrame, leaving: DataFrame | None = None
) -> DataFrame:
    """Upsert ``df``, which must have one row per key, and delete the keys in ``leaving``.

    Returns ``df`` as written. In a table partitioned by month, a key must always stay in the same partition.
    """
    if not change.has(table):
        return change.replace(table, df)
    df = materialize(df, "upserts")
    _rewrite_partitions(
        change,
        table,
        df if leaving is None else df.unionByName(leaving, allowMissingColumns=True),
        df,
    )
    return df


def delete_by_key(change: Change, table: Table, leaving: DataFrame) -> None:
    """Delete rows whose keys are in ``leaving``, which must include their dates for a table partitioned by month."""
    _rewrite_partitions(change, table, leaving)


def warn_on_length_violations(table: Table, df: DataFrame) -> None:
    """Warn about strings exceeding a dimension's length limits. Unlike a full load, an upsert stores them as is."""
    if violation_count := df.filter(~table.fits()).count():
        log.warning(
            "%s: %d rows were stored with a text over its limit",
            table.name,
            violation_count,
        )


def _rewrite_partitions(
    change: Change,
    table: Table,
    leaving: DataFrame,
    inserts_df: DataFrame | None = None,
) -> None:
    if partitions := get_partitions(table, leaving):
        df = join_null_safe(
            change.read(table, partitions),
            leaving.select(*table.key),
            table.key,
            "anti",
        )
        if inserts_df is not None:
            df = df.unionByName(inserts_df, allowMissingColumns=True)
        change.replace_parts(table, df, partitions)
