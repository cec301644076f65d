"""Union, deduplicate and validate the three transaction feeds, producing one row per transaction.

The steps are shared by the batch load, the merges, the feed checks and the streams:
``read_raw_feeds``, then ``deduplicate_transactions``, ``convert_to_warehouse_types`` and ``validate_transactions``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from ledgerstar.functions.dates import parse_date
from ledgerstar.functions.free_form import parse_free_form_date
from ledgerstar.functions.money import to_amount
from ledgerstar.functions.text import longer_than, nullify_missing_values
from ledgerstar.model import FACT
from ledgerstar.operators.dedup import keep_first
from ledgerstar.operators.joins import flag_missing_keys
from ledgerstar.plans.star import Star
from ledgerstar.sources.catalog import Sources

# If two feeds contain the same transaction, the one listed first takes precedence. Inputs are ``transaction_<feed>``.
# Most jobs read only ``FEEDS``, which excludes the landed CSV files and the manually entered rows.
LANDED, MANUAL = "landed", "manual"
FEEDS_BY_PRIORITY = ("excel", "csv", LANDED, "db", MANUAL)
FEEDS = ("excel", "csv", "db")
TEXT_DATE_FEEDS = ("csv", "db")
FEED_ORDER = ("priority", "row_no")

# Columns of a raw feed row. The date is in ``date_value`` if it arrived as a timestamp, otherwise in ``date_text``.
RAW_FEED_COLUMNS = (
    "feed",
    "row_no",
    "received_at",
    "transaction_id",
    "account_id",
    "date_text",
    "date_value",
    "raw_amount",
    "raw_type",
    "branch_id",
)

# Valid year range for warehouse dates, inclusive.
FIRST_YEAR, LAST_YEAR = 1753, 9999


def feed_order_key() -> Column:
    """Return a sort key that orders rows across all feeds by ``feed`` priority, then ``row_no``."""
    return struct(
        array_position(lit(list(FEEDS_BY_PRIORITY)), col("feed")).alias("rank"),
        "row_no",
    )


def feed_for_priority(priority: Column) -> Column:
    """Return the name of the feed in ``FEEDS`` with the given priority."""
    return get(lit(list(FEEDS)), priority)


def read_raw_feeds(
    read: Callable[[str], DataFrame],
    feeds: Sequence[str] = FEEDS,
    given: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Union the feeds into one DataFrame with ``RAW_FEED_COLUMNS`` and each feed's zero-based relative ``priority``.

    ``read`` is ``Sources.read`` or ``Sources.stream``. ``given`` supplies extra feeds, which may have a ``row_name``.
    """
    feed_dfs = {feed: read(f"transaction_{feed}") for feed in feeds} | dict(given or {})

    def normalize_feed(priority: int, feed: str) -> DataFrame:
        df = feed_dfs[feed]
        has_typed_dates = feed == "excel"
        date_column = col("transaction_date")
        return df.withColumns(
            {
                "feed": lit(feed),
                "priority": lit(priority),
                "date_text": (
                    lit(None).cast("string") if has_typed_dates else date_column
                ),
                "date_value": (
                    date_column if has_typed_dates else lit(None).cast("timestamp_ntz")
                ),
                "raw_amount": col("amount"),
                "raw_type": col("transaction_type"),
            }
        ).select(*RAW_FEED_COLUMNS, "priority", *{"row_name"} & set(df.columns))

    normalized_dfs = starmap(
        normalize_feed, enumerate(sorted(feed_dfs, key=FEEDS_BY_PRIORITY.index))
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), normalized_dfs
    )


def convert_to_warehouse_types(df: DataFrame) -> DataFrame:
    """Add ``transaction_date``, ``amount`` and ``transaction_type``, converted to the warehouse's data types.

    Dates and amounts that can't be converted become null. Null markers in the type column apply only to CSV feeds.
    """
    raw_type = col("raw_type")
    is_csv = col("feed").isin("csv", LANDED)
    return df.withColumns(
        {
            "transaction_date": coalesce("date_value", parse_date(col("date_text"))),
            "date_guessed": lit(False),
            "amount": to_amount(col("raw_amount")),
            "transaction_type": when(
                is_csv, nullify_missing_values(raw_type)
            ).otherwise(raw_type),
        }
    )


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Keep the first row per transaction id in feed order, valid or not, with its occurrence count in ``copies``.

    Rows with a null id are never duplicates. Each gets a synthetic key, ``unkeyed_row``, which preserves
    them all and avoids skew on the null key.
    """
    row_number = col("row_no").cast("string")
    row_id = ifnull("row_name", row_number) if "row_name" in df.columns else row_number
    synthetic_key = when(isnull("transaction_id"), concat_ws(":", "feed", row_id))
    keyed_df = df.withColumn("unkeyed_row", synthetic_key)
    return keep_first(
        keyed_df, ["transaction_id", "unkeyed_row"], FEED_ORDER, copies=count("*")
    )


def flag_missing_foreign_keys(
    df: DataFrame, star: Star, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the ``missing_account_id`` and ``missing_branch_id`` flags. See ``flag_missing_keys`` for ``keys_from``."""
    keys_from = df if keys_from is None else keys_from
    df = flag_missing_keys(df, star.accounts("AccountID"), "account_id", keys_from)
    return flag_missing_keys(df, star.branches("BranchID"), "branch_id", keys_from)


def reject_conditions() -> dict[str, Column]:
    """Map each reject reason, in order of precedence, to its condition on ``flag_missing_foreign_keys`` output."""
    return {
        "ID_NULL": isnull("transaction_id")
        | isnull("account_id")
        | isnull("branch_id"),
        "DATE_INVALID": isnull("transaction_date"),
        "DATE_RANGE": ~year("transaction_date").between(FIRST_YEAR, LAST_YEAR),
        "AMOUNT_INVALID": isnull("amount"),
        "TYPE_TOO_LONG": longer_than(
            "transaction_type", FACT.limits["TransactionType"]
        ),
        "ACCOUNT_FK": isnotnull("account_id") & col("missing_account_id"),
        "BRANCH_FK": isnotnull("branch_id") & col("missing_branch_id"),
    }


def validate_transactions(
    typed_df: DataFrame, star: Star, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``reason``: the first validation rule a row fails, or null. Foreign keys are checked against ``star``."""
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_conditions().items())
    )
    flagged_df = flag_missing_foreign_keys(typed_df, star, keys_from)
    return flagged_df.withColumn("reason", reason).drop(
        "missing_account_id", "missing_branch_id"
    )


def read_validated_transactions(sources: Sources, star: Star) -> DataFrame:
    """Read the three feeds and return their transactions deduplicated, type-converted and validated."""
    return deduplicate_and_validate(read_raw_feeds(sources.read), star)


def deduplicate_and_validate(
    raw_df: DataFrame, star: Star, guess_dates: bool = False
) -> DataFrame:
    """Deduplicate, then validate, so an invalid first occurrence takes precedence over valid later duplicates.

    With ``guess_dates``, date strings that match no known format fall back to free-form parsing.
    """
    typed_df = convert_to_warehouse_types(deduplicate_transactions(raw_df))
    if guess_dates:
        parsed_date = col("transaction_date")
        inferred_date = parse_free_form_date(col("date_text"))
        typed_df = typed_df.withColumns(
            {
                "transaction_date": ifnull(parsed_date, inferred_date),
                "date_guessed": parsed_date.isNull(),
            }
        )
    return validate_transactions(typed_df, star, keys_from=raw_df)


def combine_feeds(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return all feed rows in a common schema, with their lineage. Duplicates and invalid rows are kept."""
    return convert_to_warehouse_types(
        read_raw_feeds(Sources.open(spark, source).read)
    ).select(
        "feed",
        "row_no",
        "priority",
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "transaction_type",
        "branch_id",
    )


def dedup_keep_first(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return the first row for each transaction id, with its raw values and occurrence count."""
    raw_df = read_raw_feeds(Sources.open(spark, source).read).filter(
        isnotnull("transaction_id")
    )
    deduplicated_df = deduplicate_transactions(
        raw_df.drop("received_at", "date_text", "date_value")
    )
    return deduplicated_df.select(
        "transaction_id",
        "feed",
        "row_no",
        "account_id",
        col("raw_amount").alias("amount"),
        col("raw_type").alias("transaction_type"),
        "branch_id",
        "copies",
    )
