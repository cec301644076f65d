"""Streaming data quality metrics and cross-feed reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    struct,
)

from ledgerstar.functions.dates import day_of, floor_timestamp
from ledgerstar.model import Monthly, Table
from ledgerstar.operators.joins import join_many_to_many
from ledgerstar.operators.pruning import in_months, in_time_range, get_month_partitions
from ledgerstar.plans.loads.fact import get_reference_dimensions
from ledgerstar.plans.loads.feeds import (
    reject_conditions,
    convert_to_warehouse_types,
    read_raw_feeds,
    flag_missing_foreign_keys,
)
from ledgerstar.plans.loads.upserts import delete_by_key
from ledgerstar.scratch import materialize
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import Change, Warehouse
from ledgerstar.streaming.runner import run_stream

FEED_QUALITY = Table("FeedQuality", key=("feed", "hour_start"))
SEEN_ROWS = Table(
    "FeedMatchInput", key=("feed", "row_no"), monthly=Monthly("month", "received_at")
)
FEED_MATCHES = Table(
    "FeedMatch", key=("csv_row_no", "db_row_no"), monthly=SEEN_ROWS.monthly
)

MATCH_WITHIN = timedelta(days=1)


def stream_feed_quality(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain row counts and rule violation counts per feed and delivery hour.

    Duplicates are included, and a row is counted under every rule that it violates.
    """
    sources, warehouse = Sources.open(spark, source), Warehouse.open(spark, warehouse)
    rules = reject_conditions()
    violations = {
        "null_ids": rules["ID_NULL"],
        "bad_dates": rules["DATE_INVALID"] | rules["DATE_RANGE"],
        "bad_amounts": rules["AMOUNT_INVALID"],
        "long_types": rules["TYPE_TOO_LONG"],
        "unknown_accounts": rules["ACCOUNT_FK"],
        "unknown_branches": rules["BRANCH_FK"],
    }

    def update_metrics(change: Change, batch_df: DataFrame) -> None:
        flagged_df = flag_missing_foreign_keys(
            convert_to_warehouse_types(batch_df),
            get_reference_dimensions(sources, warehouse),
        )
        counts_df = flagged_df.groupBy(
            "feed", floor_timestamp("received_at", minutes=60).alias("hour_start")
        ).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        if change.has(FEED_QUALITY):
            combined_df = counts_df.unionByName(change.read(FEED_QUALITY))
            counts_df = combined_df.groupBy(*FEED_QUALITY.key).agg(
                *(F.sum(name).alias(name) for name in ("row_count", *violations))
            )
        change.replace(FEED_QUALITY, counts_df)

    run_stream(
        "feed-quality", read_raw_feeds(sources.stream), warehouse, update_metrics, every
    )
    return warehouse.read(FEED_QUALITY)


def stream_feed_match(
    spark: SparkSession,
    source: Sources | str,
    warehouse: Warehouse | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each CSV row to database rows with the same transaction ID, received at most one day apart.

    An unmatched CSV row is emitted immediately with a null ``db_row_no`` and retracted when a match arrives.
    A stream-stream outer join would require a watermark and drop late rows, so the join state is stored in a
    table instead. Each micro-batch reads only the state near its own time range.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    stream_df = read_raw_feeds(sources.stream, ["csv", "db"]).select(
        "feed", "row_no", "received_at", "transaction_id", "account_id", "branch_id"
    )

    def match_batch(change: Change, batch_df: DataFrame) -> None:
        history_df = change.read(SEEN_ROWS) if change.has(SEEN_ROWS) else None
        new_df = change.append(SEEN_ROWS, batch_df)
        candidates_df = new_df.withColumn("is_fresh", lit(True))
        if history_df is not None:
            months = get_month_partitions(SEEN_ROWS, new_df, MATCH_WITHIN)
            pruned_history_df = history_df.filter(
                in_months(SEEN_ROWS, months)
                & in_time_range(new_df, "received_at", MATCH_WITHIN)
            )
            candidates_df = candidates_df.unionByName(
                pruned_history_df.withColumn("is_fresh", lit(False))
            )
        matches_df = materialize(_find_new_matches(candidates_df), "pairs")

        matched_csv_df = matches_df.select(
            "csv_row_no", "received_at", "csv_is_fresh"
        ).distinct()
        unmatched_csv_df = (
            new_df.filter(col("feed") == "csv")
            .select(col("row_no").alias("csv_row_no"), "transaction_id", "received_at")
            .join(matched_csv_df, "csv_row_no", "anti")
        )
        if history_df is not None:
            retractions_df = matched_csv_df.filter(~col("csv_is_fresh"))
            delete_by_key(
                change,
                FEED_MATCHES,
                retractions_df.withColumn("db_row_no", lit(None).cast("bigint")),
            )
        change.append(
            FEED_MATCHES,
            matches_df.drop("csv_is_fresh").unionByName(
                unmatched_csv_df, allowMissingColumns=True
            ),
        )

    run_stream("feed-match", stream_df, warehouse, match_batch, every)
    return warehouse.read(FEED_MATCHES).drop(*FEED_MATCHES.monthly)


def _find_new_matches(candidates_df: DataFrame) -> DataFrame:
    """Return matches involving a new row. The join key includes the day to avoid pairing duplicates far apart in time."""

    def build_join_side(feed: str, day: Column) -> DataFrame:
        feed_df = candidates_df.filter(
            (col("feed") == feed) & isnotnull("transaction_id")
        )
        payload = struct("row_no", "received_at", "account_id", "branch_id", "is_fresh")
        return feed_df.select("transaction_id", payload.alias(feed), day.alias("day"))

    day = day_of("received_at")
    candidate_days = explode(array(*(date_add(day, offset) for offset in (-1, 0, 1))))
    csv, db = col("csv"), col("db")
    return (
        join_many_to_many(
            build_join_side("csv", candidate_days),
            build_join_side("db", day),
            ["transaction_id", "day"],
        )
        .filter(
            (F.abs(csv.received_at - db.received_at) <= lit(MATCH_WITHIN))
            & (csv.is_fresh | db.is_fresh)
        )
        .select(
            csv.row_no.alias("csv_row_no"),
            db.row_no.alias("db_row_no"),
            "transaction_id",
            csv.received_at.alias("received_at"),
            csv.account_id.eqNullSafe(db.account_id).alias("same_account"),
            csv.branch_id.eqNullSafe(db.branch_id).alias("same_branch"),
            csv.is_fresh.alias("csv_is_fresh"),
        )
    )
