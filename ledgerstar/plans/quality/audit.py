"""Audit checks on posted transactions: duplicate postings, ID gaps, amount outliers and monetary unit sampling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expm1,
    getbit,
    isnotnull,
    lit,
    log1p,
    nullif,
    shiftleft,
    shiftright,
    stddev_pop,
    struct,
    when,
)

from ledgerstar.functions.bits import bit_mask, highest_set_bit
from ledgerstar.functions.money import as_total, zero_if_null
from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.operators.sequences import (
    Sequence,
    sum_over_key,
    previous_non_null,
    running_sum,
)
from ledgerstar.plans.loads.feeds import read_raw_feeds
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.sources.catalog import Sources

# IDs are bucketed into aligned ranges: 32 per bitmap word and 128 per sampling block.
_WORD_BITS, _BLOCK_BITS = 5, 7
_WORD_SIZE = 1 << _WORD_BITS


def double_postings(
    spark: SparkSession, source: StarLocation, within_seconds: int = 60
) -> DataFrame:
    """Return transactions at most ``within_seconds`` after one with the same account, branch, amount and type.

    Each is compared only with its immediate predecessor, so a long series yields one row per repeat.
    """
    sequence = Sequence(
        key=("AccountID", "BranchID", "Amount", "TransactionType"),
        order=("TransactionDate", "TransactionID"),
    )
    df = (
        Star.open(spark, source)
        .transactions(*sequence.key, *sequence.order)
        .filter(isnotnull("Amount"))
    )
    with_previous = sequence.measure(
        sequence.slice(df), previous=previous_non_null(struct(*sequence.order))
    )
    elapsed = col("TransactionDate") - col("previous.TransactionDate")
    return with_previous.filter(
        elapsed <= lit(timedelta(seconds=within_seconds))
    ).select(
        col("TransactionID").alias("transaction_id"),
        col("previous.TransactionID").alias("previous_id"),
        col("AccountID").alias("account_id"),
        col("TransactionDate").alias("transaction_date"),
        col("Amount").alias("amount"),
    )


def amount_outliers(
    spark: SparkSession, source: StarLocation, factor: int = 20, min_rows: int = 10
) -> DataFrame:
    """Return transactions whose absolute amount exceeds ``factor`` times the exact median for their account and type.

    Only groups that could contain an outlier are sorted. In ascending order the median is the middle row and
    all outliers follow it, so the median is forward-filled and no group is held in memory.
    """
    by_amount = Sequence(
        key=("AccountID", "TransactionType"), order=("size", "TransactionID")
    )
    df = (
        Star.open(spark, source)
        .transactions(*by_amount.key, "TransactionID", "Amount")
        .filter(isnotnull("Amount"))
    )
    candidate_groups = materialize_if_large(
        _find_outlier_candidate_groups(df, by_amount.key, factor, min_rows)
    )
    df = materialize_if_large(
        lookup_join(df, candidate_groups, by_amount.key, "inner", null_safe=True)
    )
    sliced = by_amount.slice(df.withColumn("size", F.abs("Amount")))
    ranked = by_amount.measure(sliced, rank=running_sum(lit(1)))
    median_rank = shiftright(col("group_rows") + 1, 1)
    abs_amount = col("size")
    median = col("typical_amount")
    upper_half = ranked.filter(col("rank") >= median_rank)
    median_fill = previous_non_null(when(col("rank") == median_rank, abs_amount))
    is_outlier = (median > 0) & (abs_amount > median * factor)
    # Most rows share a slice with their median. Only outliers, medians and unresolved rows need a second pass.
    remaining = by_amount.measure_slices(upper_half, typical_amount=median_fill).filter(
        median.isNull() | is_outlier
    )
    with_median = by_amount.measure(
        materialize_if_large(remaining.drop("typical_amount")),
        typical_amount=median_fill,
    )
    return with_median.filter(is_outlier).select(
        col("TransactionID").alias("transaction_id"),
        col("AccountID").alias("account_id"),
        col("TransactionType").alias("transaction_type"),
        col("Amount").alias("amount"),
        "typical_amount",
        "group_rows",
    )


def _find_outlier_candidate_groups(
    df: DataFrame, keys: tuple[str, ...], factor: int, min_rows: int
) -> DataFrame:
    """Return groups whose maximum absolute amount exceeds ``factor`` times a lower bound on their median.

    Groups with fewer than ``min_rows`` rows are skipped. The median is always within one standard deviation
    of the mean. This bound is tight for log amounts, and is relaxed slightly to allow for rounding error.
    """
    abs_amount = F.abs(col("Amount").cast("double"))
    median_lower_bound = expm1(
        avg(log1p(abs_amount)) - stddev_pop(log1p(abs_amount)) - 0.001
    )
    is_candidate = (count("*") >= min_rows) & (
        F.max(abs_amount) > factor * median_lower_bound
    )
    groups = df.groupBy(*keys).agg(
        count("*").alias("group_rows"), is_candidate.alias("has_room")
    )
    return groups.filter("has_room").drop("has_room")


def transaction_id_gaps(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return the ID ranges, between the minimum and maximum ID, missing from the fact table and all feeds.

    IDs are packed into bitmap words before the shuffle, and only the first ID of each consecutive run is
    unpacked.
    """
    sources = Sources.open(spark, source)
    posted = sources.read("posted_transaction")
    raw_feeds = read_raw_feeds(sources.read)
    ids = posted.select("transaction_id").union(raw_feeds.select("transaction_id"))
    bit_index = col("transaction_id").bitwiseAND(_WORD_SIZE - 1).cast("int")
    bitmaps = (
        ids.filter(isnotnull("transaction_id"))
        .groupBy((col("transaction_id") - bit_index).alias("base"))
        .agg(bit_or(bit_mask(bit_index)).alias("bits"))
    )
    base, bits = col("base"), col("bits")
    by_base = Sequence(key=(), order=("base",))
    bitmaps = by_base.measure(
        by_base.slice(bitmaps),
        earlier_id=previous_non_null(base + highest_set_bit(bits)),
    )

    run_start_bits = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    # Skip words whose only run continues directly from the previous word, since no run in them follows a gap.
    candidates = bitmaps.filter((run_start_bits != 1) | (col("earlier_id") + 1 < base))
    run_starts = candidates.withColumn(
        "place", explode(lit(list(range(_WORD_SIZE))))
    ).filter(getbit(run_start_bits, "place") == 1)
    lower_bits = bits.bitwiseAND(bit_mask(col("place")) - 1)
    previous_id = when(lower_bits > 0, base + highest_set_bit(lower_bits)).otherwise(
        col("earlier_id")
    )
    next_id = base + col("place")
    return run_starts.filter(previous_id + 1 < next_id).select(
        (previous_id + 1).alias("gap_start"),
        (next_id - 1).alias("gap_end"),
        (next_id.cast("decimal(20,0)") - previous_id - 1)
        .cast("decimal(20,0)")
        .alias("missing_ids"),
    )


def monetary_unit_sample(
    spark: SparkSession, source: StarLocation, points: int = 1000
) -> DataFrame:
    """Return a deterministic audit sample of the transactions at evenly spaced points on the running total.

    The running total sums absolute amounts in ID order and is first computed per block of IDs. At most
    ``points`` blocks contain a sampling point, and only their transactions are shuffled or sorted.
    """
    df = (
        Star.open(spark, source)
        .transactions("TransactionID", "AccountID", "Amount")
        .withColumns(
            {
                "block": shiftright("TransactionID", _BLOCK_BITS),
                "size": zero_if_null(F.abs("Amount")),
            }
        )
    )
    abs_amount = col("size")
    running_total = col("running_total")
    grand_total = col("grand_total")

    def count_points_up_to(amount: Column) -> Column:
        """Count points up to ``amount`` with exact integer division. Point k is at (k - 1/2) * total / points."""
        return call_function(
            "div", 2 * points * amount + grand_total, nullif(2 * grand_total, lit(0))
        )

    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - abs_amount
    )
    by_block = Sequence(key=(), order=("block",))
    blocks = by_block.slice(df.groupBy("block").agg(F.sum("size").alias("size")))
    blocks = by_block.measure(
        blocks,
        running_total=running_sum(abs_amount),
        grand_total=sum_over_key(abs_amount),
    )
    sampled_blocks = blocks.filter(hits > 0).select(
        "block", (running_total - abs_amount).alias("before_block"), "grand_total"
    )

    block_window = (
        Window.partitionBy("block")
        .orderBy("TransactionID")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(broadcast(sampled_blocks), "block")
        .withColumn(
            "running_total",
            as_total(col("before_block") + F.sum(abs_amount).over(block_window)),
        )
        .filter(hits > 0)
        .select(
            col("TransactionID").alias("transaction_id"),
            col("AccountID").alias("account_id"),
            col("Amount").alias("amount"),
            "running_total",
            hits.cast("int").alias("hits"),
        )
    )
