"""Stage landed files in the feed schema, and quarantine input that can't be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull

from ledgerstar.model import Table
from ledgerstar.operators.joins import lookup_join
from ledgerstar.plans.loads.upserts import upsert
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.csv_files import BAD_FIELDS, BAD_NUMBER, STAGED_CSV, parse_lines
from ledgerstar.sources.schemas import FEED_COLUMNS
from ledgerstar.sources.table_files import WriteResult
from ledgerstar.sources.warehouse import Change, Warehouse
from ledgerstar.sources.workbooks import STAGED_EXCEL, parse_workbooks, read_workbooks

CSV_LEDGER = Table("CsvLedger", key=("file_name",))
QUARANTINED_LINES = Table("QuarantinedCsv", key=("file_name", "line_no"))
QUARANTINED_WORKBOOKS = Table("QuarantinedExcel", key=("file_name",))


def write_csv_lines(
    warehouse: Warehouse, lines_df: DataFrame
) -> tuple[WriteResult, WriteResult]:
    """Write the parsed values of valid lines and the raw text of malformed lines in one pass."""
    metadata_columns = [name for name in lines_df.columns if name != "line_text"]
    return warehouse.files.write_split(
        parse_lines(lines_df),
        isnull("problem"),
        good=(STAGED_CSV, [*metadata_columns, *FEED_COLUMNS]),
        bad=(QUARANTINED_LINES, [*metadata_columns, "line_text", "problem"]),
    )


def csv_feed_ingest(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Parse landed CSV files by header name, stage the valid lines and quarantine the malformed ones.

    ``source`` is a directory of CSV files, or sources with a ``csv_landing``. Returns one row per data line,
    with its values or its ``problem``. A rerun overwrites both tables.
    """
    warehouse = Warehouse.open(spark, warehouse)
    lines_df = Sources.open_landing(spark, source).read("csv_landing")
    staged, quarantined = write_csv_lines(warehouse, lines_df)
    with warehouse.change() as change:
        change.replace(STAGED_CSV, staged)
        change.replace(QUARANTINED_LINES, quarantined)
        if change.has(CSV_LEDGER):
            change.replace(
                CSV_LEDGER,
                _build_ledger_entries(lines_df, staged.rows, quarantined.rows),
            )
    parsed_df = staged.rows.unionByName(quarantined.rows, allowMissingColumns=True)
    return parsed_df.select("file_name", "line_no", *FEED_COLUMNS, "problem")


def stage_new_files(change: Change, lines_df: DataFrame) -> None:
    """Append lines from files that haven't been staged yet, and record those files in the ledger."""
    if change.has(STAGED_CSV) and not change.has(CSV_LEDGER):
        existing_df = change.read(STAGED_CSV)
        change.replace(
            CSV_LEDGER,
            _build_ledger_entries(
                existing_df, existing_df, change.read(QUARANTINED_LINES)
            ),
        )
    if change.has(CSV_LEDGER):
        lines_df = lookup_join(
            lines_df, change.read(CSV_LEDGER).select("file_name"), "file_name", "anti"
        )
    staged, quarantined = write_csv_lines(change.warehouse, lines_df)
    change.append(STAGED_CSV, staged)
    upsert(change, QUARANTINED_LINES, quarantined.rows)
    change.append(
        CSV_LEDGER, _build_ledger_entries(lines_df, staged.rows, quarantined.rows)
    )


def excel_feed_ingest(
    spark: SparkSession,
    source: DataFrame | str,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Parse landed workbooks by header name, and return the staged rows.

    ``source`` is a directory of workbooks, or a DataFrame from ``read_workbooks``. An unreadable workbook is
    quarantined in full, by file name, without affecting the others. A rerun overwrites both tables.
    """
    warehouse = Warehouse.open(spark, warehouse)
    staged, quarantined = warehouse.files.write_split(
        parse_workbooks(
            source if isinstance(source, DataFrame) else read_workbooks(spark, source)
        ),
        isnull("problem"),
        good=(STAGED_EXCEL, ["file_name", "received_at", "sheet_row", *FEED_COLUMNS]),
        bad=(QUARANTINED_WORKBOOKS, ["file_name", "received_at", "problem"]),
    )
    if quarantined.folders:
        # Parsing can fail partway through a workbook, so drop any rows it already produced.
        staged = warehouse.files.write(
            STAGED_EXCEL,
            lookup_join(staged.rows, quarantined.rows, "file_name", "anti"),
        )
    with warehouse.change() as change:
        change.replace(STAGED_EXCEL, staged)
        change.replace(QUARANTINED_WORKBOOKS, quarantined)
    return staged.rows.select("received_at", "sheet_row", *FEED_COLUMNS)


def _build_ledger_entries(
    lines_df: DataFrame, staged_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Return line, parse error and distinct transaction counts for each file in ``lines_df``."""
    problem = col("problem")
    counts = {
        "data_lines": F.count("*"),
        "good_lines": count_if(problem.isNull()),
        "field_problems": count_if(problem == BAD_FIELDS),
        "number_problems": count_if(problem == BAD_NUMBER),
        "distinct_transactions": count_distinct("transaction_id"),
    }
    parsed_df = staged_df.unionByName(quarantined_df, allowMissingColumns=True)
    counts_by_file = parsed_df.groupBy("file_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        lines_df.select("file_name")
        .distinct()
        .join(counts_by_file, "file_name", "left")
        .fillna(0)
    )
