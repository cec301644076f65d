"""Pre-load feed checks: contents, overlap between feeds, and issues masked by deduplication."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    getbit,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ledgerstar.functions.bits import bit_mask
from ledgerstar.functions.dates import day_of
from ledgerstar.functions.money import as_total
from ledgerstar.operators.joins import aggregate_small_groups
from ledgerstar.plans.loads.feeds import (
    FEED_ORDER,
    FEEDS,
    convert_to_warehouse_types,
    feed_for_priority,
    validate_transactions,
    read_raw_feeds,
)
from ledgerstar.plans.star import Star
from ledgerstar.sources.catalog import Sources

# Maximum arrival lag, in days, for a transaction to count as on time and as late (rather than very late).
ON_TIME_DAYS, LATE_DAYS = 1, 7

_CONFLICT_FLAGS = {
    "account_id": "account_differs",
    "transaction_date": "date_differs",
    "amount": "amount_differs",
    "transaction_type": "type_differs",
    "branch_id": "branch_differs",
}


def feed_preview(
    spark: SparkSession, source: Sources | str, rows: int = 10
) -> DataFrame:
    """Return the first rows of each feed with their raw dates and the feed's total row count."""
    sources = Sources.open(spark, source)
    previews = (
        read_raw_feeds(sources.read, [feed]).orderBy("row_no").limit(rows)
        for feed in FEEDS
    )
    row_counts = (
        read_raw_feeds(sources.read).groupBy("feed").agg(count("*").alias("feed_rows"))
    )
    position = row_number().over(Window.partitionBy("feed").orderBy("row_no"))
    return (
        reduce(DataFrame.unionByName, previews)
        .join(row_counts, "feed")
        .select(
            "feed",
            position.alias("position"),
            "row_no",
            "transaction_id",
            "date_text",
            "date_value",
            "feed_rows",
        )
    )


def duplicate_transaction_ids(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return transaction IDs that appear more than once in the feeds, with their row and feed counts."""
    return (
        _feed_presence_by_id(Sources.open(spark, source))
        .filter(col("copies") > 1)
        .select(
            col("transaction_id").alias("TransactionID"),
            col("copies").alias("DuplicateCount"),
            bit_count("feed_bits").alias("FeedCount"),
        )
    )


def feed_overlap_summary(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Count distinct transactions and total rows for each combination of feeds."""
    flags = (
        (getbit("feed_bits", lit(bit)) == 1).alias(f"in_{feed}")
        for bit, feed in enumerate(FEEDS)
    )
    return (
        _feed_presence_by_id(Sources.open(spark, source))
        .groupBy(*flags)
        .agg(count("*").alias("transactions"), F.sum("copies").alias("feed_rows"))
    )


def feed_conflicts(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return transactions whose duplicates conflict after type conversion, flagging the columns that differ.

    Null differs from any non-null value. Comparing each column's min and max avoids collecting its values.
    """

    def has_conflict(name: str) -> Column:
        return (count(name) > 0) & (
            (count(name) < count("*")) | (F.min(name) != F.max(name))
        )

    df = convert_to_warehouse_types(_read_rows_with_ids(Sources.open(spark, source)))
    with_flags = aggregate_small_groups(
        df.select(
            "transaction_id",
            "transaction_date",
            "account_id",
            "amount",
            "branch_id",
            "transaction_type",
        ),
        "transaction_id",
        count("*").alias("copies"),
        *(has_conflict(name).alias(flag) for name, flag in _CONFLICT_FLAGS.items()),
        as_total(F.max("amount") - F.min("amount")).alias("amount_spread"),
    )
    return with_flags.filter(reduce(or_, map(col, _CONFLICT_FLAGS.values())))


def hidden_valid_copies(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return transactions rejected only because their first record is invalid, with the first valid duplicate."""
    sources = Sources.open(spark, source)
    first_records = (
        validate_transactions(
            convert_to_warehouse_types(_read_rows_with_ids(sources)), Star(sources)
        )
        .groupBy("transaction_id")
        .agg(
            F.min(struct(*FEED_ORDER, "reason")).alias("first"),
            F.min(when(isnull("reason"), struct(*FEED_ORDER))).alias("good"),
        )
    )
    return first_records.filter(isnotnull("first.reason") & isnotnull("good")).select(
        "transaction_id",
        "first.reason",
        feed_for_priority(col("first.priority")).alias("bad_feed"),
        col("first.row_no").alias("bad_row_no"),
        feed_for_priority(col("good.priority")).alias("good_feed"),
        col("good.row_no").alias("good_row_no"),
    )


def feed_lateness_profile(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Count undated, future-dated, on-time, late and very late rows per feed and arrival date."""
    df = convert_to_warehouse_types(
        read_raw_feeds(Sources.open(spark, source).read)
    ).select(
        "feed",
        day_of("received_at").alias("received_day"),
        datediff(day_of("received_at"), day_of("transaction_date")).alias("lag"),
    )
    lag = col("lag")
    return df.groupBy("feed", "received_day").agg(
        count("*").alias("row_count"),
        count_if(lag.isNull()).alias("undated"),
        count_if(lag < 0).alias("future"),
        count_if(lag.between(0, ON_TIME_DAYS)).alias("on_time"),
        count_if(lag.between(ON_TIME_DAYS + 1, LATE_DAYS)).alias("late"),
        count_if(lag > LATE_DAYS).alias("very_late"),
        F.max(lag).alias("max_lag_days"),
    )


def _read_rows_with_ids(sources: Sources) -> DataFrame:
    return read_raw_feeds(sources.read).filter(isnotnull("transaction_id"))


def _feed_presence_by_id(sources: Sources) -> DataFrame:
    """Return each ID's row count (``copies``) and a bitmask of the feeds that contain it (``feed_bits``)."""
    by_id = _read_rows_with_ids(sources).groupBy("transaction_id")
    return by_id.agg(
        count("*").alias("copies"), bit_or(bit_mask(col("priority"))).alias("feed_bits")
    )
