"""Read delivered Excel workbooks into the feed schema, mapping columns by header name."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.functions.dates import from_excel_serial, parse_date
from ledgerstar.model import Table
from ledgerstar.session import pickle_by_value
from ledgerstar.sources.deliveries import file_metadata_columns
from ledgerstar.sources.schemas import FEED_COLUMNS
from ledgerstar.sources.xlsx import READ_ERRORS, Workbook

STAGED_EXCEL = Table("StagedExcel", key=("file_name", "sheet_row"))

BATCH_ROWS = 10_000

_DAYS_FROM_1900_TO_1904 = 1462

# Schema of a raw sheet row. ``date_origin`` is the epoch offset in days for an Excel serial date.
_CELL_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int32(),
        **dict.fromkeys(FEED_COLUMNS, pa.string()),
        "date_origin": pa.int32(),
    }
).append(pa.field("problem", pa.string()))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the workbooks in ``folder`` as ``file_name``, ``received_at`` and ``content``.

    ``received_at`` is parsed from a name such as ``tx_20240327T160000.xlsx``, falling back to the file's timestamp.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    raw_timestamp = regexp_substr(col("file_name"), lit(r"\d{8}T\d{6}(?:\.\d{1,6})?"))
    formatted_timestamp = regexp_replace(
        raw_timestamp, r"(\d{4})(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return files_df.select(*file_metadata_columns(spark, folder), "content").withColumn(
        "received_at",
        coalesce(formatted_timestamp.try_cast("timestamp_ntz"), "received_at"),
    )


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one record per non-empty data row in each workbook's first sheet.

    Date cells keep their wall-clock time; text dates are parsed as in the other feeds. If reading a workbook
    fails, its last record has only the file name, the delivery time and the error in ``problem``.
    """
    pickle_by_value(Workbook)
    files_df = files_df.select("file_name", "received_at", "content")
    raw_df = files_df.mapInArrow(
        pickle_by_value(_read_sheet_batches),
        StructType([*files_df.schema[:2], *from_arrow_schema(_CELL_SCHEMA)]),
    )
    raw_cols = {name: col(name) for name in FEED_COLUMNS}
    serial_date = raw_cols["transaction_date"].try_cast("double") + col("date_origin")
    return raw_df.select(
        "file_name",
        "received_at",
        "sheet_row",
        _parse_id(raw_cols["transaction_id"]).alias("transaction_id"),
        _parse_id(raw_cols["account_id"]).alias("account_id"),
        when(isnull("date_origin"), parse_date(raw_cols["transaction_date"]))
        .otherwise(from_excel_serial(serial_date))
        .alias("transaction_date"),
        raw_cols["amount"].try_cast("double").alias("amount"),
        raw_cols["transaction_type"].alias("transaction_type"),
        _parse_id(raw_cols["branch_id"]).alias("branch_id"),
        "problem",
    )


def _parse_id(cell: Column) -> Column:
    """Parse an integer ID, which spreadsheets may store as 14, 14.0 or 1.4E1."""
    number = cell.try_cast("decimal(38,10)")
    return coalesce(
        cell.try_cast("bigint"),
        when(number == floor(number), number.try_cast("bigint")),
    )


def _read_sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each sheet as Arrow record batches to avoid loading all of its rows into memory."""
    for batch in batches:
        for file_name, received_at, content in zip(*batch.columns):
            row_iter = _read_cells_or_error(content.as_py())
            while rows := list(islice(row_iter, BATCH_ROWS)):
                metadata_arrays = [
                    pa.repeat(file_name, len(rows)),
                    pa.repeat(received_at, len(rows)),
                ]
                cell_arrays = map(pa.array, zip(*rows), _CELL_SCHEMA.types)
                yield pa.record_batch(
                    [*metadata_arrays, *cell_arrays],
                    names=["file_name", "received_at", *_CELL_SCHEMA.names],
                )


def _read_cells_or_error(content: bytes) -> Iterator[tuple]:
    try:
        yield from _read_feed_cells(Workbook(content))
    except READ_ERRORS as error:
        yield *[None] * (len(_CELL_SCHEMA) - 1), f"{type(error).__name__}: {error}"


def _read_feed_cells(workbook: Workbook) -> Iterator[tuple]:
    rows, empty_cell = workbook.rows(), (None, False)
    _, header = next(rows, (0, {}))
    index_by_name = {text: index for index, (text, _) in reversed(header.items())}
    feed_indices = [index_by_name.get(name) for name in FEED_COLUMNS]
    epoch_offset = _DAYS_FROM_1900_TO_1904 if workbook.from_1904 else 0
    for row_number, cells in rows:
        _, is_serial_date = cells.get(index_by_name.get("transaction_date"), empty_cell)
        yield row_number, *[
            cells.get(index, empty_cell)[0] for index in feed_indices
        ], (epoch_offset if is_serial_date else None), None
