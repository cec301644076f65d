"""Read CSV landing files, number their lines and parse each line against its file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerstar.functions import csv_lines
from ledgerstar.functions.money import zero_if_null
from ledgerstar.functions.text import nullify_missing_values
from ledgerstar.model import Table
from ledgerstar.operators.columns import with_pushdown_barrier_column
from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.scratch import materialize
from ledgerstar.sources.deliveries import file_metadata_columns
from ledgerstar.sources.schemas import FEED_COLUMNS

STAGED_CSV = Table("StagedCsv", key=("file_name", "line_no"))

BAD_FIELDS = "FIELDS"
BAD_NUMBER = "NUMBER"

_NUMERIC_PARSERS = {
    "transaction_id": csv_lines.to_id,
    "account_id": csv_lines.to_id,
    "amount": csv_lines.to_number,
    "branch_id": csv_lines.to_id,
}


def scan_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read a folder's files as raw lines for ``number_lines``. Large files are read in splits."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        *file_metadata_columns(spark, folder),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the line's position in its split plus the line count of the file's preceding splits."""
    # Materialize because monotonically_increasing_id is nondeterministic and the IDs are read more than once.
    indexed_df = materialize(
        raw_lines.withColumn("place", monotonically_increasing_id()), "csv-lines"
    )
    prior_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed_df.groupBy("file_name", "split_start")
        .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
        .select(
            "file_name",
            "split_start",
            (
                zero_if_null(F.sum("lines").over(prior_splits)) + 1 - col("first_place")
            ).alias("offset"),
        )
    )
    joined_df = lookup_join(
        indexed_df, materialize_if_large(offsets), ["file_name", "split_start"]
    )
    return joined_df.select(
        "file_name",
        (col("place") + col("offset")).alias("line_no"),
        "line_text",
        "received_at",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as ``file_name``, ``line_no`` (1-based), ``line_text`` and ``received_at``."""
    return number_lines(scan_lines(spark, spark.read, folder))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line, adding the feed columns and a ``problem`` error code.

    Columns are matched by name against the file's header, and missing ones are null. ``problem`` is
    'FIELDS' if the header is missing, the quoting is malformed or the field counts differ, and 'NUMBER' if
    an ID or the amount is not a plain number. Invalid lines have null in all feed columns.
    """
    text = csv_lines.strip_carriage_return(col("line_text"))
    data_df = lines.filter((col("line_no") > 1) & ~col("line_text").isin("", "\r"))
    joined_df = lookup_join(
        data_df, materialize_if_large(_parse_headers(lines)), "file_name"
    ).withColumn("bare_line", text)
    split_df = with_pushdown_barrier_column(
        joined_df, "fields", csv_lines.split_fields(col("bare_line"))
    )
    quoted_df = split_df.withColumns(
        {name: get("fields", col(f"{name}_at")) for name in FEED_COLUMNS}
    )
    unquoted_df = quoted_df.withColumns(
        {name: csv_lines.unquote(col(name)) for name in FEED_COLUMNS}
    )
    cleaned_df = unquoted_df.withColumns(
        {name: nullify_missing_values(col(name)) for name in FEED_COLUMNS}
    )
    typed_df = cleaned_df.withColumns(
        {f"{name}_value": parse(col(name)) for name, parse in _NUMERIC_PARSERS.items()}
    )

    error_code = when(
        ~coalesce(array_size("fields") == col("width"), lit(False)), BAD_FIELDS
    )
    for name in _NUMERIC_PARSERS:
        error_code = error_code.when(
            isnotnull(name) & isnull(f"{name}_value"), BAD_NUMBER
        )
    values = {
        name: col(f"{name}_value" if name in _NUMERIC_PARSERS else name)
        for name in FEED_COLUMNS
    }
    return typed_df.withColumn("problem", error_code).select(
        *lines.columns,
        *(when(isnull("problem"), value).alias(name) for name, value in values.items()),
        "problem",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count (``width``) and the index of each feed column, or -1 if absent."""
    text = csv_lines.strip_byte_order_mark(
        csv_lines.strip_carriage_return(col("line_text"))
    )
    column_names = transform(csv_lines.split_fields(text), csv_lines.unquote)
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", column_names.alias("names"))
        .select(
            "file_name",
            array_size("names").alias("width"),
            *(
                (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
                for name in FEED_COLUMNS
            ),
        )
    )
