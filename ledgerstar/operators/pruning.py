"""Pruning filters that avoid comparing a small incremental batch with a table's full history.

Each filter inspects the new rows and derives a predicate that can be pushed down to the scan. Dates and
timestamps are collected as strings to avoid time zone conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    lit,
    log2,
    signum,
)

from ledgerstar.functions.dates import month_of
from ledgerstar.model import Table
from ledgerstar.operators.joins import is_broadcastable

MAX_BROADCAST_IDS = 2_000_000
ID_RANGES = 8

_STEPS_PER_DOUBLING = 256


def prune_by_ids(rows: DataFrame, batch_df: DataFrame, id_column: str) -> DataFrame:
    """Filter ``rows`` at the scan to the ids in ``batch_df``, using a broadcast semi join.

    With too many ids to broadcast, ``rows`` is returned unchanged, so callers must still join to ``batch_df``.
    """
    ids = batch_df.select(id_column)
    if is_broadcastable(ids) or ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(broadcast(ids), id_column, "semi")
    return rows


def in_id_ranges(batch_df: DataFrame, id_column: str) -> Column:
    """Build a predicate matching up to ``ID_RANGES`` ranges that cover the ids in ``batch_df``.

    Ids mostly increase across a table's files, so most files are skipped. The ranges exclude the widest gaps,
    so one old id in a batch of new ones doesn't trigger a scan of all the history in between.
    """
    row_id = col(id_column)
    # Bucket ids on a logarithmic scale, which gives at most about 32,000 buckets for 64-bit ids.
    bucket = floor(
        signum(row_id) * log2(F.abs(row_id.cast("double")) + 1) * _STEPS_PER_DOUBLING
    )
    bucket_bounds = (
        batch_df.filter(row_id.isNotNull())
        .groupBy(bucket)
        .agg(F.min(row_id), F.max(row_id))
        .collect()
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds)
    if not ranges:
        return lit(False)
    gaps = sorted(
        ((prev[1], curr[0]) for prev, curr in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            ranges[0][0],
            *(bound for gap in gaps[: ID_RANGES - 1] for bound in gap),
            ranges[-1][1],
        ]
    )
    return reduce(
        or_, (row_id.between(low, high) for low, high in zip(bounds[::2], bounds[1::2]))
    )


def in_time_range(batch_df: DataFrame, column: str, margin: timedelta) -> Column:
    """Build a predicate matching the min-to-max time range of ``column`` in ``batch_df``, widened by ``margin``."""
    low = F.min(column) - lit(margin)
    high = F.max(column) + lit(margin)
    (bounds,) = batch_df.agg(low.cast("string"), high.cast("string")).collect()
    if None in tuple(bounds):
        return lit(False)
    return col(column).between(
        *(lit(bound).cast(batch_df.schema[column].dataType) for bound in bounds)
    )


def get_month_partitions(
    table: Table, rows: DataFrame, margin: timedelta = timedelta(0)
) -> list[str]:
    """Return the start dates of the monthly ``table`` partitions that ``rows`` fall in, plus or minus ``margin``."""
    timestamp = col(table.monthly.moment)
    months = array(
        *(
            month_of(timestamp + lit(offset)).cast("string")
            for offset in {-margin, margin}
        )
    )
    return [month for (month,) in rows.select(explode(months)).distinct().collect()]


def in_months(table: Table, months: Iterable[str]) -> Column:
    """Build a partition filter that restricts a monthly ``table`` to ``months``. Other partitions are not read."""
    return col(table.monthly.month).isin([lit(month).cast("date") for month in months])
