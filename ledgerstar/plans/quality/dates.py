"""Checks on feed date strings: format profiling, parsing and detection of ambiguous dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    isnotnull,
    make_date,
    min_by,
    when,
    year,
)

from ledgerstar.functions.dates import (
    FALLBACK,
    UNPARSEABLE,
    detect_date_format,
    day_of,
    from_excel_serial,
    parse_date,
)
from ledgerstar.functions.free_form import parse_free_form_date
from ledgerstar.operators.columns import with_pushdown_barrier_column
from ledgerstar.plans.loads.feeds import FEEDS, TEXT_DATE_FEEDS, read_raw_feeds
from ledgerstar.sources.catalog import Sources

TYPED = "typed"


def normalize_transaction_dates(
    spark: SparkSession, source: Sources | str
) -> DataFrame:
    """Parse each date string into a timestamp and report the format it matched."""
    return _parse_dates(
        read_raw_feeds(Sources.open(spark, source).read, TEXT_DATE_FEEDS)
    ).select("feed", "row_no", "layout", "parsed_date")


def feed_date_profile(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return the row count, date range and first example string for each feed and date format."""
    df = _parse_dates(read_raw_feeds(Sources.open(spark, source).read, tuple(FEEDS)))
    timestamp = coalesce("date_value", "parsed_date")
    date_format = when(isnotnull("date_value"), TYPED).otherwise(col("layout"))
    return df.groupBy("feed", date_format.alias("layout")).agg(
        count("*").alias("row_count"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
        min_by("date_text", "row_no").alias("example"),
    )


def swapped_date_suspects(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return rows whose day and month were probably swapped during parsing.

    A row is flagged when the swapped date is no later than ``received_at`` and is more plausible: the
    parsed date is either after ``received_at`` or before the swapped date.
    """
    df = read_raw_feeds(Sources.open(spark, source).read, TEXT_DATE_FEEDS)
    ambiguous = df.filter(
        col("date_text").rlike(r"^ *(?:0?\d|1[0-2])[-/](?:0?\d|1[0-2])[-/]")
    )
    parsed = col("parsed_date")
    swapped = col("swapped_date")
    received = col("received_at")
    day, month = dayofmonth(parsed), F.month(parsed)
    time_of_day = parsed - day_of(parsed).cast("timestamp_ntz")
    swapped_timestamp = (
        make_date(year(parsed), day, month).cast("timestamp_ntz") + time_of_day
    )
    return (
        with_pushdown_barrier_column(
            ambiguous, "parsed_date", parse_date(col("date_text"))
        )
        .withColumn("swapped_date", when(day != month, swapped_timestamp))
        .filter((swapped <= received) & ((parsed > received) | (parsed < swapped)))
        .select(
            "feed",
            "row_no",
            "transaction_id",
            "date_text",
            "parsed_date",
            "swapped_date",
        )
    )


def free_form_date_guess(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return a best-effort parse, and the ``method`` used, for each date string that matches no declared format.

    Methods are tried in order: the load's 'fallback' formats, Excel 'serial' dates, then 'free_form'
    parsing. If all fail, ``guessed_date`` is null and the method is 'none'.
    """
    text = col("date_text")
    df = read_raw_feeds(Sources.open(spark, source).read, TEXT_DATE_FEEDS).filter(
        text.isNotNull()
    )
    parsed = with_pushdown_barrier_column(df, "parsed_date", parse_date(text))
    unmatched = parsed.filter(
        detect_date_format(text, col("parsed_date")).isin(FALLBACK, UNPARSEABLE)
    )
    serial_date = from_excel_serial(
        when(text.rlike(r"^ *\d{5}(?:\.\d+)? *\z"), text.try_cast("double"))
    )
    resolved_date = coalesce("parsed_date", serial_date)
    with_free_form = unmatched.withColumn(
        "free_form", parse_free_form_date(when(resolved_date.isNull(), text))
    )
    method = (
        when(isnotnull("parsed_date"), FALLBACK)
        .when(serial_date.isNotNull(), "serial")
        .when(isnotnull("free_form"), "free_form")
        .otherwise(UNPARSEABLE)
    )
    best_guess = coalesce(resolved_date, "free_form").alias("guessed_date")
    return with_free_form.select(
        "feed",
        "row_no",
        "transaction_id",
        "date_text",
        best_guess,
        method.alias("method"),
    )


def _parse_dates(df: DataFrame) -> DataFrame:
    text = col("date_text")
    parsed = df.withColumn("parsed_date", parse_date(text))
    return parsed.withColumn("layout", detect_date_format(text, col("parsed_date")))
