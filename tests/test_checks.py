"""Tests for the data quality checks on invalid warehouses, invalid inputs and boundary cases."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerstar.crosschecks import load_sql_statements
from ledgerstar.model import STAR_TABLES
from ledgerstar.plans.quality.audit import amount_outliers
from ledgerstar.plans.quality.feeds import feed_conflicts
from ledgerstar.plans.quality.inputs import source_health_check
from ledgerstar.plans.quality.previews import (
    OPERATIONAL_TABLES,
    source_preview,
    warehouse_preview,
)
from ledgerstar.plans.quality.warehouse import warehouse_validation_suite
from ledgerstar.plans.star import Star
from ledgerstar.sources.catalog import Location, Sources
from tests.helpers import (
    account,
    assert_matches_sql,
    at,
    feed_row,
    money,
    posted,
    rows,
    measure_shuffle,
)
from tests.odd_bank import generate_edge_case_tables


def test_validation_suite_reports_all_warehouse_failures(spark, extracts, warehouse):
    # The email address is synthetic.
    source = extracts(
        src_branch=[(1, "")],
        src_customer=[{"customer_id": 1, "email": "Ada@bank.example"}],
        src_account=[account(1), account(2, customer_id=None, status=None)],
        posted_transaction=[posted(1), posted(1), posted(2, account_id=9, kind=None)],
    )
    for table in STAR_TABLES:
        warehouse.replace(table, Star.open(spark, source).read(table))
    assert rows(warehouse_validation_suite(spark, warehouse.folder.uri)) == [
        ("account_nulls", 2, 1, False),
        ("branch_nulls", 1, 0, True),
        ("customer_case", 1, 1, False),
        ("customer_nulls", 1, 1, False),
        ("duplicate_transaction", 3, 2, False),
        ("fact_nulls", 3, 1, False),
        ("missing_account", 3, 1, False),
        ("missing_customer", 2, 1, False),
    ]


def test_detects_outliers_at_maximum_gap_between_median_and_mean(spark, extracts):
    amounts = {
        1: ["1"] * 5 + ["20.01"] * 5,
        2: ["1"] * 5 + ["20"] * 5,
        3: ["0"] * 9 + ["5"],
        4: ["1"] * 8 + ["99"],
    }
    fact = [
        posted(10 * account_id + n, account_id, amount=amount)
        for account_id in amounts
        for n, amount in enumerate(amounts[account_id])
    ]
    outliers = amount_outliers(spark, extracts(posted_transaction=fact))
    assert rows(outliers, "transaction_id", "typical_amount", "group_rows") == [
        (n, 1, 10) for n in range(15, 20)
    ]


def test_health_check_reports_invalid_keys_empty_columns_and_missing_inputs(
    spark, extracts
):
    folder = Path(
        extracts(
            src_branch=[(1, "a"), (1, "b"), (None, "c")],
            csv_landing=[("a", 1, ""), ("b", 1, "")],
        )
    )
    locations = {
        name: Location(path=str(folder / f"{name}.parquet"))
        for name in ("src_branch", "csv_landing")
    }
    locations["src_city"] = Location(path=str(folder / "absent"))
    report = source_health_check(spark, Sources(spark, locations=locations))
    assert rows(report.filter("problem IS NULL")) == [
        ("csv_landing", 2, 0, 0, "", None),
        ("src_branch", 3, 1, 1, "branch_location", None),
    ]
    problems = dict(rows(report.filter("row_count IS NULL"), "input", "problem"))
    assert (
        len(problems) == 11
        and "absent" in problems["src_city"]
        and "no location" in problems["src_state"]
    )


def test_health_check_handles_corrupt_file_and_type_mismatch(spark, extracts):
    folder = Path(extracts(src_branch=[(1, "a", "b")]))
    # Both files are intentionally invalid.
    (folder / "src_city.parquet").write_bytes(b"not a Parquet file")
    pq.write_table(
        pa.table({"state_id": [1], "state_name": [2.5]}), folder / "src_state.parquet"
    )
    report = source_health_check(spark, str(folder))
    assert rows(report.filter("problem IS NOT NULL"), "input") == [
        ("src_city",),
        ("src_state",),
    ]
    assert rows(report.filter("row_count > 0")) == [("src_branch", 1, 0, 0, "", None)]


def test_previews_show_lowest_keys_with_all_columns(spark, odd_bank):
    tables = generate_edge_case_tables()
    assert rows(
        source_preview(spark, odd_bank, rows=3), "TableName", "Position", "RowID"
    ) == [
        (name, *ranked_key)
        for name in sorted(OPERATIONAL_TABLES)
        for ranked_key in enumerate(sorted(row[0] for row in tables[name])[:3], start=1)
    ]
    first_rows = dict(
        rows(warehouse_preview(spark, odd_bank, rows=1), "TableName", "RowValues")
    )
    assert {name: list(json.loads(row)) for name, row in first_rows.items()} == {
        t.name: t.columns for t in STAR_TABLES
    }


def test_feed_conflicts_keeps_shuffled_rows_narrow(spark, extracts, as_if_large):
    source = extracts(transaction_db=[feed_row(n, n) for n in range(1_000)])
    n_rows, n_bytes = measure_shuffle(feed_conflicts(spark, source))
    assert n_rows == 1_000 and n_bytes / n_rows < 80


def test_feed_conflicts_aggregates_hot_key_before_shuffle(spark, extracts, as_if_large):
    source = extracts(
        transaction_db=[
            feed_row(n, n if n % 3 else -1, amount=n / 4) for n in range(9_000)
        ]
    )
    conflicts = feed_conflicts(spark, source)
    assert measure_shuffle(conflicts)[0] == 6_001
    assert rows(conflicts) == [
        (-1, 3_000, False, False, True, False, False, money("2249.25"))
    ]


def test_conflicts_in_large_feeds_with_nulls_duplicates_or_no_rows(
    spark, extracts, empty_bank, as_if_large
):
    nulls = dict.fromkeys(
        ("date", "account_id", "amount", "transaction_type", "branch_id")
    )
    source = extracts(
        transaction_excel=[
            feed_row(1, 1, at("2024-02-01 10:00")),
            feed_row(2, None, None),
        ],
        transaction_csv=[
            feed_row(1, 1, "01-02-2024 10:00:00"),
            feed_row(2, 2),
            feed_row(3, 3, **nulls),
        ]
        * 2,
        transaction_db=[
            feed_row(1, None),
            feed_row(2, 2, **nulls),
            feed_row(3, 4, **nulls),
        ]
        + [
            feed_row(4, 5, amount=None),
            feed_row(5, 5, amount=float("nan"), transaction_type="Deposit "),
        ],
    )
    conflicts = feed_conflicts(spark, source)
    assert rows(conflicts) == [
        (2, 3, True, True, True, True, True, 0),
        (5, 2, False, False, False, True, False, None),
    ]
    assert_matches_sql(conflicts, source, load_sql_statements()["feed_conflicts"])
    assert rows(feed_conflicts(spark, empty_bank)) == []
