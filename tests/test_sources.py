"""Tests for reading CSV, Excel, table and JDBC sources. All test files, including malformed ones, are synthetic."""

import json
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from ledgerstar.plans.loads.fact import fact_load_summary, fact_transaction_load
from ledgerstar.plans.loads.ingest import (
    QUARANTINED_LINES,
    QUARANTINED_WORKBOOKS,
    csv_feed_ingest,
    excel_feed_ingest,
)
from ledgerstar.session import create_local_df
from ledgerstar.sources import workbooks
from ledgerstar.sources.catalog import Location, Sources, UnreadableFileError
from ledgerstar.sources.csv_files import STAGED_CSV, read_lines
from ledgerstar.sources.schemas import FEED_COLUMNS
from ledgerstar.streaming.loads import stream_csv_ingest
from tests.helpers import account, at, money, rows, setting

HEADER = ",".join(FEED_COLUMNS)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path: Path, rows_xml: str, extra_strings=(), properties="") -> None:
    """Write a minimal XLSX file with a shared strings table, as Excel does. Header columns are in reverse order."""
    shared_strings = [
        *(f"<t>{name}</t>" for name in reversed(FEED_COLUMNS)),
        *extra_strings,
    ]
    header = "".join(
        f'<c r="{letter}1" t="s"><v>{n}</v></c>' for n, letter in enumerate("ABCDEF")
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}'
        '<sheets><sheet r:id="first"/><sheet r:id="second"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f'<Relationships><Relationship Id="first" Type="{RELATIONSHIPS_NS}/worksheet" '
        f'Target="/xl/sheet7.xml"/><Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="s.xml"/></Relationships>',
        "s.xml": f'<sst xmlns="{SPREADSHEET_NS}">'
        + "".join(f"<si>{text}</si>" for text in shared_strings)
        + "</sst>",
        "sheet7.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row>{header}</row>{rows_xml}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)


def numeric_row_xml(**cells) -> str:
    return (
        "<row>"
        + "".join(
            f'<c r="{column}2"><v>{value}</v></c>' for column, value in cells.items()
        )
        + "</row>"
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_csv_ingest_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, landing, warehouse
):
    lines = [
        "\ufeff" + HEADER,
        '1,2,21-01-2024 14:00:00,3.5,"Pay, ""now""",4',
        "",
        '2,2,x,1,"cut',
        "3,two,x,1,NA,4",
    ]
    (landing / "day 1+.csv").write_bytes("\r\n".join(lines).encode())
    (landing / "day2.csv").write_text("note,amount,transaction_id\nhello,NULL,+7\n")
    assert rows(csv_feed_ingest(spark, str(landing), warehouse)) == [
        ("day 1+.csv", 2, 1, 2, "21-01-2024 14:00:00", 3.5, 'Pay, "now"', 4, None),
        ("day 1+.csv", 4, *[None] * 6, "FIELDS"),
        ("day 1+.csv", 5, *[None] * 6, "NUMBER"),
        ("day2.csv", 2, 7, *[None] * 6),
    ]
    assert warehouse.read(STAGED_CSV).count() == 2
    assert rows(warehouse.read(QUARANTINED_LINES), "line_no", "line_text") == [
        (4, lines[3] + "\r"),
        (5, lines[4]),
    ]


def test_read_lines_preserves_line_numbers_across_splits(spark, landing):
    (landing / "long.csv").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        lines_df = read_lines(spark, str(landing))
    assert rows(lines_df, "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 5001)
    ]


def test_streaming_csv_ingest_stages_each_file_exactly_once(spark, landing, warehouse):
    (landing / "a.csv").write_text(f"{HEADER}\n1,1,x,1,x,1\n1,1,x,1,x,1\nshort\n")
    stream_csv_ingest(spark, str(landing), warehouse)
    (landing / "b.csv").write_text(f"{HEADER}\n")
    file_stats_df = stream_csv_ingest(spark, str(landing), warehouse)
    assert rows(file_stats_df) == [("a.csv", 3, 2, 1, 0, 1), ("b.csv", 0, 0, 0, 0, 0)]
    assert (
        warehouse.read(STAGED_CSV).count(),
        warehouse.read(QUARANTINED_LINES).count(),
    ) == (2, 1)


def test_alternating_batch_and_streaming_ingest_does_not_duplicate_rows(
    spark, landing, warehouse
):
    for file_number, job in enumerate(
        [csv_feed_ingest, stream_csv_ingest] * 2, start=1
    ):
        (landing / f"{file_number}.csv").write_text(f"{HEADER}\n1,1,x,1,x,1\nshort\n")
        result_df = job(spark, str(landing), warehouse)
        assert (
            warehouse.read(STAGED_CSV).count()
            == warehouse.read(QUARANTINED_LINES).count()
            == file_number
        )
    assert rows(result_df) == [
        (f"{file_number}.csv", 2, 1, 1, 0, 1) for file_number in range(1, 5)
    ]


def test_same_named_files_keep_separate_headers_and_line_numbers(
    spark, landing, warehouse
):
    csv_by_folder = {
        "day=1": "transaction_id,account_id\n1,100\n",
        "a b%": "account_id,transaction_id\n200,2\n",
    }
    for folder, text in csv_by_folder.items():
        (landing / folder).mkdir()
        (landing / folder / "tx.csv").write_text(text)
        stream_csv_ingest(spark, str(landing), warehouse)
    expected = [("a b%/tx.csv", 2, 2, 200), ("day=1/tx.csv", 2, 1, 100)]
    batch_dfs = [
        csv_feed_ingest(spark, f"{landing}{suffix}") for suffix in ("/", "/*/*.csv")
    ]
    for staged_df in (warehouse.read(STAGED_CSV), *batch_dfs):
        assert (
            rows(staged_df, "file_name", "line_no", "transaction_id", "account_id")
            == expected
        )


def test_table_source_counts_identical_rows_separately_and_respects_order_by(
    spark, extracts
):
    postings = [(n, None, 1, "2024-01-01", 1, 1) for n in range(3)]
    postings += [(9 - n, 7, 1, "2024-01-01", n, 1) for n in range(5)]
    schema = "serial int, transaction_id int, account_id int, transaction_date string, amount int, branch_id int"
    create_local_df(spark, postings, schema).createOrReplaceTempView("postings")
    folder = extracts(src_account=[account(1)], src_branch=[(1,)])
    unordered_sources, ordered_sources = (
        Sources(
            spark,
            folder,
            {"transaction_db": Location("table", "postings", order_by=column)},
        )
        for column in (None, "serial")
    )
    outcomes = rows(fact_load_summary(spark, unordered_sources), "outcome", "row_count")
    assert outcomes == [("DUPLICATE", 4), ("ID_NULL", 3), ("LOADED", 1)]
    assert rows(fact_transaction_load(spark, ordered_sources), "Amount") == [
        (money("4"),)
    ]


def test_excel_ingest_maps_columns_by_header_and_parses_dates(
    spark, landing, warehouse
):
    shared_strings = (
        '<r><t xml:space="preserve"> Pay</t></r><r><t>ment_x000A_</t></r>',
        "<t>21-01-2024 14:00:00</t>",
    )
    edge_row = '<row r="9"><c r="B9" t="s"><v>6</v></c><c t="e"><v>#N/A</v></c><c t="s"><v>7</v></c></row>'
    sheet = (
        numeric_row_xml(A=4, C=2.5, D=45361.104166666664, E="2.0", F="1.4E1")
        + '<row><c s="1"/></row>'
        + edge_row
    )
    write_workbook(landing / "tx_20240327T160000.xlsx", sheet, shared_strings)
    write_workbook(
        landing / "tx_20240328T000000.xlsx",
        numeric_row_xml(D=0.5),
        properties='<workbookPr date1904="1"/>',
    )
    (landing / "torn.xlsx").write_bytes(b"not a workbook")
    assert rows(excel_feed_ingest(spark, str(landing), warehouse)) == [
        (at("2024-03-27 16:00"), 2, 14, 2, at("2024-03-10 02:30"), 2.5, None, 4),
        (
            at("2024-03-27 16:00"),
            9,
            None,
            None,
            at("2024-01-21 14:00"),
            None,
            " Payment\n",
            None,
        ),
        (at("2024-03-28"), 2, None, None, at("1904-01-01 12:00"), None, None, None),
    ]
    assert rows(warehouse.read(QUARANTINED_WORKBOOKS), "file_name") == [("torn.xlsx",)]


def test_excel_ingest_reads_all_batches_and_quarantines_truncated_sheet(
    spark, landing, warehouse, monkeypatch
):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 700)
    sheet = "".join(numeric_row_xml(F=n) for n in range(2, 3000))
    write_workbook(landing / "long.xlsx", sheet)
    write_workbook(landing / "torn.xlsx", sheet + "<row")
    staged_df = excel_feed_ingest(spark, str(landing), warehouse)
    assert rows(staged_df, "sheet_row", "transaction_id") == [
        (n, n) for n in range(2, 3000)
    ]
    assert rows(warehouse.read(QUARANTINED_WORKBOOKS), "file_name") == [("torn.xlsx",)]


@pytest.mark.parametrize(
    "staged", [False, True], ids=["from the files", "from staging"]
)
def test_source_config_loads_files_and_tables_by_feed_priority(
    spark, extracts, tmp_path, landing, warehouse, staged
):
    write_workbook(
        tmp_path / "book.xlsx", numeric_row_xml(A=1, C=10, D=45308, E=1, F=1)
    )
    (landing / "b.csv").write_text(f"{HEADER}\n2,1,2024-01-01,22,x,1\n")
    (landing / "a.csv").write_text(
        f"{HEADER}\n1,1,2024-01-01,20,x,1\n2,1,2024-01-01,21,x,1\n"
    )
    schema = "Transaction_ID int, account_id int, transaction_date timestamp_ntz, amount int, branch_id int"
    create_local_df(
        spark, [(n, 1, at("2024-01-01"), 30, 1) for n in (2, 3)], schema
    ).createOrReplaceTempView("postings")
    inputs = {
        "transaction_excel": {
            "format": "workbooks",
            "path": str(tmp_path / "book.xlsx"),
        },
        "transaction_csv": {"format": "csv_files", "path": str(landing)},
    }
    if staged:
        excel_feed_ingest(spark, inputs["transaction_excel"]["path"], warehouse)
        csv_feed_ingest(spark, str(landing), warehouse)
        inputs = dict.fromkeys(
            inputs, {"format": "staged", "path": warehouse.folder.uri}
        )
    inputs["transaction_db"] = {"format": "table", "path": "postings"}
    config_path = tmp_path / "sources.json"
    folder = extracts(src_account=[account(1)], src_branch=[(1,)])
    config_path.write_text(json.dumps({"folder": folder, "inputs": inputs}))
    fact_df = fact_transaction_load(spark, str(config_path))
    assert rows(fact_df, "TransactionID", "Amount") == [
        (1, money("10")),
        (2, money("21")),
        (3, money("30")),
    ]


def test_unreadable_workbook_raises_error(spark, landing):
    (landing / "torn.xlsx").write_bytes(b"not a workbook")
    sources = Sources(
        spark, locations={"transaction_excel": Location("workbooks", str(landing))}
    )
    with pytest.raises(UnreadableFileError, match="torn.xlsx"):
        sources.read("transaction_excel")


def test_jdbc_source_conforms_to_declared_schema(spark, monkeypatch):
    """Stub DataFrameReader.load to return a DataFrame with a different schema, so no database is needed."""
    jdbc_df = create_local_df(
        spark, [("Main", 1, "spare")], "BRANCH_NAME string, branch_id int, other string"
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: jdbc_df)
    branches_df = Sources(spark, locations={"src_branch": Location("jdbc")}).read(
        "src_branch"
    )
    assert branches_df.dtypes == [
        ("branch_id", "bigint"),
        ("branch_name", "string"),
        ("branch_location", "string"),
    ]
    assert rows(branches_df) == [(1, "Main", None)]


def test_unknown_input_name_raises_error(spark):
    with pytest.raises(ValueError, match="src_acount"):
        Sources(spark, locations={"src_acount": Location()})
