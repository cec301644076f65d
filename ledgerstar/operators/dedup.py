"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, plus any per-key ``aggregates``.

    Uses an aggregation instead of a window: partial aggregation reduces duplicates before the shuffle,
    so no task receives all rows of a key. Nulls sort first, and the remaining columns break ties, so the
    result is deterministic across task retries.
    """
    return _deduplicate_by_key(F.min, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``keep_first``, but return the last row per key."""
    return _deduplicate_by_key(F.max, df, keys, order_by, aggregates)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sortable_row = struct(
        *order_by, *(name for name in value_cols if name not in order_by)
    )
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(sortable_row).alias("_row"), *extra_aggs
    )
    return deduplicated.select(
        *keys, *(f"_row.{name}" for name in value_cols), *aggregates
    )
