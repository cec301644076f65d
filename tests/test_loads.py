"""Tests for warehouse state after validation failures, interruptions, reruns and successive load jobs."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from ledgerstar.model import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT, STAR_TABLES
from ledgerstar.plans.loads.accounts import (
    ACCOUNT_HISTORY,
    dim_account_history,
    dim_account_upsert,
)
from ledgerstar.plans.loads.customers import dim_customer_snapshot_merge
from ledgerstar.plans.loads.dimensions import (
    InvalidKeyError,
    dim_branch_load,
    dim_customer_load,
    dimensions_load,
)
from ledgerstar.plans.loads.export import EXPORT, IncompleteExportError, star_export
from ledgerstar.plans.loads.fact import REJECTS, fact_transaction_load, load_fact
from ledgerstar.plans.loads.full import warehouse_full_load
from ledgerstar.plans.loads.ingest import QUARANTINED_LINES
from ledgerstar.plans.loads.merge import (
    daily_totals_restatement,
    fact_incremental_merge,
    reject_replay,
)
from ledgerstar.plans.loads.nightly import warehouse_incremental_load
from ledgerstar.plans.loads.totals import DAILY_TOTALS, totals_by_day
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.schemas import FEED_COLUMNS
from ledgerstar.sources.warehouse import Change
from tests.helpers import account, at, feed_row, money, posted, rows, setting

BANK = {
    "src_account": [account(1)],
    "src_branch": [(1, "Main")],
    "src_customer": [(1, "Ada")],
}

# Transaction 2 moves to another month, 3 is resent unchanged, 4 is resent with an invalid date, and 5 is new.
CORRECTIONS = {
    **BANK,
    "posted_transaction": [
        posted(1, moment="2023-06-01"),
        *(posted(n, moment="2024-01-20") for n in (2, 3, 4)),
    ],
    "transaction_db": [
        feed_row(1, 2, "2024-02-01"),
        feed_row(2, 3, "2024-01-20"),
        feed_row(3, 4, "never"),
        feed_row(4, 5, "2024-02-01", amount=7.0),
    ],
}


def collect_tables(warehouse, *tables) -> list:
    return [rows(warehouse.read(table)) for table in tables]


def test_deduplication_keeps_first_record_by_feed_then_row_even_if_invalid(
    spark, extracts
):
    source = extracts(
        **BANK,
        transaction_excel=[
            feed_row(9, 1, at("2024-02-01"), amount=2.675),
            feed_row(8, 3, None),
        ],
        transaction_csv=[
            feed_row(7, 2, amount=9.0),
            feed_row(6, 2, transaction_type="NA"),
            feed_row(5, 1),
        ],
        transaction_db=[
            feed_row(1, 2),
            feed_row(2, 3),
            feed_row(3, 4, transaction_type="NA"),
        ],
    )
    assert rows(
        fact_transaction_load(spark, source),
        "TransactionID",
        "Amount",
        "TransactionType",
    ) == [
        (1, money("2.68"), "Deposit"),
        (2, money("1"), None),
        (4, money("1"), "NA"),
    ]


def test_rejects_keep_raw_values_and_report_first_failed_rule(
    spark, extracts, warehouse
):
    violations = {
        "ID_NULL": {"transaction_id": None},
        "DATE_INVALID": {"transaction_date": "soon"},
        "DATE_RANGE": {"transaction_date": "1752-12-31"},
        "AMOUNT_INVALID": {"amount": 1e13},
        "TYPE_TOO_LONG": {"transaction_type": "x" * 51},
        "ACCOUNT_FK": {"account_id": 2},
        "BRANCH_FK": {"branch_id": 2},
    }
    feed = [
        feed_row(n, n, branch_id=2) | violation
        for n, violation in enumerate(violations.values())
    ]
    sources = Sources(spark, extracts(**BANK, transaction_db=[*feed, feed_row(99, 99)]))
    assert load_fact(sources, warehouse) == (1, 7)
    assert rows(
        warehouse.read(REJECTS), "row_no", "reason", "date_text", "raw_amount"
    ) == [
        (row["row_no"], reason, row["transaction_date"], row["amount"])
        for row, reason in zip(feed, violations)
    ]


def test_free_form_date_parsing_is_opt_in(spark, extracts):
    source = extracts(
        **BANK,
        transaction_csv=[feed_row(1, 1, "February 3rd, 2024"), feed_row(2, 2, "now")],
    )
    assert rows(fact_transaction_load(spark, source)) == []
    assert rows(
        fact_transaction_load(spark, source, guess_dates=True), "TransactionDate"
    ) == [(at("2024-02-03"),)]


def test_fact_load_avoids_small_files_with_many_shuffle_partitions(spark, extracts):
    source = extracts(
        **BANK,
        transaction_db=[feed_row(n, n, f"2024-0{1 + n % 2}-01") for n in range(500)],
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", "260"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        fact_df = fact_transaction_load(spark, source)
    assert (fact_df.count(), len(fact_df.inputFiles())) == (500, 2)


def test_full_load_can_be_rerun_after_interruption_before_fact_commit(
    spark, extracts, warehouse, monkeypatch
):
    source = extracts(**CORRECTIONS)
    original_commit = Change.commit

    def interrupt_fact_commit(change):
        if change.has(FACT):
            raise KeyboardInterrupt
        original_commit(change)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Change, "commit", interrupt_fact_commit)
        warehouse_full_load(spark, source, warehouse)
    assert (
        warehouse.has(DIM_CUSTOMER)
        and not warehouse.has(FACT)
        and not warehouse.has(REJECTS)
    )

    report = rows(warehouse_full_load(spark, source, warehouse))
    snapshot = collect_tables(warehouse, *STAR_TABLES, REJECTS)
    assert report[-1] == ("FactTransaction", "loaded", 3, money("9"))
    assert rows(warehouse_full_load(spark, source, warehouse)) == report
    assert collect_tables(warehouse, *STAR_TABLES, REJECTS) == snapshot


def test_invalid_dimension_keeps_previous_version_and_skips_downstream_tables(
    spark, extracts, warehouse
):
    dimensions_load(spark, extracts(**BANK), warehouse)
    snapshot = collect_tables(warehouse, DIM_ACCOUNT, DIM_CUSTOMER)
    source = extracts(
        src_branch=[(2, "New")], src_account=[account(2), account(3, status="x" * 21)]
    )
    assert rows(warehouse_full_load(spark, source, warehouse)) == [
        ("DimAccount", "refused", 0, None),
        ("DimBranch", "loaded", 1, None),
        ("DimCustomer", "skipped", 0, None),
        ("FactTransaction", "skipped", 0, None),
    ]
    assert collect_tables(warehouse, DIM_BRANCH, DIM_ACCOUNT, DIM_CUSTOMER) == [
        [(2, "New", None)],
        *snapshot,
    ]


def test_lengths_are_checked_in_code_points_after_upper_casing(
    spark, extracts, warehouse
):
    source = extracts(
        src_customer=[(1, "ß" * 50), (2, "ß" * 51), (3, "🏦" * 100), (4, None)]
    )
    assert rows(
        dim_customer_load(spark, source, warehouse).filter("NOT Fits"), "CustomerID"
    ) == [(2,)]
    assert not warehouse.has(DIM_CUSTOMER)


@pytest.mark.parametrize("second_key", [1, None])
def test_dimension_with_duplicate_or_null_key_is_not_published(
    spark, extracts, warehouse, second_key
):
    with pytest.raises(InvalidKeyError):
        dim_branch_load(
            spark, extracts(src_branch=[(1, "Main"), (second_key, "Other")]), warehouse
        )
    assert not warehouse.has(DIM_BRANCH)


def test_merge_rewrites_only_partitions_with_replaced_rows_and_is_idempotent(
    spark, extracts, warehouse
):
    source = extracts(**CORRECTIONS)
    actions = rows(
        fact_incremental_merge(spark, source, warehouse), "TransactionID", "MergeAction"
    )
    assert actions == [
        (1, "kept"),
        (2, "updated"),
        (3, "unchanged"),
        (4, "kept"),
        (5, "inserted"),
    ]
    snapshot = collect_tables(warehouse, FACT, REJECTS)
    june_folder = warehouse.folders(FACT)[0]

    rerun_actions = rows(
        fact_incremental_merge(spark, source, warehouse), "MergeAction"
    )
    assert rerun_actions == [("kept",)] * 2 + [("unchanged",)] * 3
    assert collect_tables(warehouse, FACT, REJECTS) == snapshot
    assert june_folder.endswith("2023-06-01") and june_folder in warehouse.folders(FACT)

    fact_incremental_merge(
        spark, extracts(**BANK, transaction_db=[feed_row(9, 4)]), warehouse
    )
    assert (warehouse.read(FACT).count(), warehouse.read(REJECTS).count()) == (5, 0)


def test_stored_daily_totals_stay_in_sync_with_fact_table(spark, extracts, warehouse):
    source = extracts(**CORRECTIONS)
    expected = [
        (date(2024, 1, 20), 3, 2, money("3"), money("2")),
        (date(2024, 2, 1), 0, 2, money("0"), money("8")),
    ]
    assert rows(daily_totals_restatement(spark, source, warehouse)) == expected
    version = warehouse.latest()
    daily_totals_restatement(spark, source, warehouse)
    assert warehouse.latest() == version

    late_data = extracts(**BANK, transaction_db=[feed_row(9, 1, "2023-07-01")])
    runs = (
        (fact_incremental_merge, source),
        (fact_incremental_merge, late_data),
        (fact_transaction_load, late_data),
    )
    for job, inputs in runs:
        job(spark, inputs, warehouse)
        assert rows(warehouse.read(DAILY_TOTALS).filter("transactions > 0")) == rows(
            totals_by_day(warehouse.read(FACT))
        )


def test_reject_replay_recovers_rows_once_and_updates_reasons(
    spark, extracts, warehouse
):
    insert_event = (at("2024-02-01"), "I")
    delete_event = (at("2024-02-02"), "D")
    source = extracts(
        **BANK,
        account_change=[
            (1, *insert_event, 2),
            (2, *insert_event, 3),
            (3, *delete_event, 3),
        ],
        transaction_db=[
            feed_row(1, 1),
            feed_row(2, 2, account_id=2),
            feed_row(3, 3, account_id=3),
            feed_row(4, 4, account_id=2, branch_id=9),
        ],
    )
    outcomes = rows(reject_replay(spark, source, warehouse), "TransactionID", "Outcome")
    assert outcomes == [(2, "LOADED"), (3, "ACCOUNT_FK"), (4, "BRANCH_FK")]
    assert rows(reject_replay(spark, source, warehouse), "TransactionID") == [(3,)]
    assert rows(warehouse.read(FACT), "TransactionID") == [(1,), (2,)]
    assert rows(warehouse.read(REJECTS), "transaction_id", "reason") == outcomes[1:]


def test_out_of_order_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, extracts, warehouse
):
    def write_change_log(day: str, *changes) -> str:
        return extracts(
            account_change=[
                (n, at(day), op, *account(n, status=day)) for n, op in changes
            ]
        )

    dimensions_load(
        spark, extracts(src_account=[account(1), account(2), account(3)]), warehouse
    )
    newer_source = write_change_log("2024-03-01", (1, "U"), (2, "D"))
    for source in (
        newer_source,
        write_change_log("2024-02-01", (1, "U"), (2, "U")),
        newer_source,
    ):
        accounts_df = dim_account_upsert(spark, source, warehouse)
        assert rows(accounts_df, "AccountID", "Status") == [
            (1, "2024-03-01"),
            (3, "active"),
        ]


def test_account_history_load_is_idempotent(spark, odd_bank, warehouse):
    history = rows(dim_account_history(spark, odd_bank, warehouse))
    dim_account_history(spark, odd_bank, warehouse)
    assert collect_tables(warehouse, ACCOUNT_HISTORY) == [history]


def test_snapshot_merge_applies_inserts_updates_and_deletes(spark, extracts, warehouse):
    prior = [(1, "Ada"), (2, "Bo"), (3, "Cy")]
    current = [(1, "ADA"), (2, "Bob"), (4, "Di")]
    dim_customer_load(spark, extracts(src_customer=prior), warehouse)
    source = extracts(src_customer_prior=prior, src_customer=current)
    diff_df = dim_customer_snapshot_merge(spark, source, warehouse)
    assert rows(diff_df, "CustomerID", "MergeAction") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    assert rows(warehouse.read(DIM_CUSTOMER), "CustomerID", "CustomerName") == [
        (1, "ADA"),
        (2, "BOB"),
        (4, "DI"),
    ]
    version = warehouse.latest()
    dim_customer_snapshot_merge(spark, source, warehouse)
    assert warehouse.latest() == version


def test_monthly_export_overwrites_only_target_partition(spark, extracts, warehouse):
    def write_transactions(amount: str) -> str:
        timestamps = enumerate(("2024-01-31 23:59", "2024-02-01"), start=1)
        return extracts(
            posted_transaction=[
                posted(n, moment=timestamp, amount=amount)
                for n, timestamp in timestamps
            ]
        )

    def read_with_duckdb() -> list[tuple]:
        parquet_glob = Path(
            warehouse.folder.path(EXPORT).removeprefix("file:"), "**", "*.parquet"
        )
        return (
            duckdb.read_parquet(str(parquet_glob))
            .select("TransactionID, Amount")
            .order("TransactionID")
            .fetchall()
        )

    star_export(spark, write_transactions("1"), warehouse)
    assert (
        star_export(
            spark, write_transactions("2"), warehouse, month="2024-01-15"
        ).count()
        == 1
    )
    assert read_with_duckdb() == [(1, money("2")), (2, money("1"))]
    assert warehouse.folder.names(EXPORT) == [
        "TransactionMonth=2024-01-01",
        "TransactionMonth=2024-02-01",
    ]
    star_export(
        spark, extracts(posted_transaction=[posted(3, moment="2024-03-01")]), warehouse
    )
    assert read_with_duckdb() == [(3, money("1"))]


def test_export_with_join_fanout_is_not_published(spark, extracts, warehouse):
    with pytest.raises(IncompleteExportError):
        star_export(
            spark,
            extracts(
                posted_transaction=[posted(1)], src_account=[account(1), account(1)]
            ),
            warehouse,
        )
    assert not warehouse.folder.exists(EXPORT)


def test_upserts_store_oversized_strings_and_log_warnings(
    spark, extracts, warehouse, caplog
):
    change = (1, at("2024-02-01"), "I", *account(1, status="x" * 21))
    source = extracts(account_change=[change], src_customer=[(1, "X" * 101)])
    assert rows(dim_account_upsert(spark, source, warehouse), "Status") == [("x" * 21,)]
    assert rows(
        dim_customer_snapshot_merge(spark, source, warehouse), "CustomerName"
    ) == [("X" * 101,)]
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [
        ("DimAccount", 1),
        ("DimCustomer", 1),
    ]


def test_incremental_load_ingests_landing_files_and_new_accounts_and_recovers_from_interruption(
    spark, extracts, warehouse, tmp_path, monkeypatch
):
    # Synthetic rows: 5 supersedes the database record, 6 is superseded by the CSV feed, and 7 uses the new account.
    lines = [
        "5,1,2024-02-01,50,NA,1",
        "6,1,2024-02-01,99,x,1",
        "7,2,2024-02-01,70,x,1",
        ",1,2024-02-01,1,x,1",
        "cut",
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_text("\n".join([",".join(FEED_COLUMNS), *lines]))
    insert_event = (1, at("2024-02-01"), "I", *account(2, balance="3"))
    source = extracts(
        **CORRECTIONS,
        account_change=[insert_event],
        transaction_csv=[feed_row(10**18, 6, amount=60.0)],
    )
    daily_totals_restatement(spark, source, warehouse)
    original_commit = Change.commit

    def interrupt_fact_commit(change):
        if change.has(FACT):
            raise KeyboardInterrupt
        original_commit(change)

    def run_load() -> list[tuple]:
        return rows(
            warehouse_incremental_load(spark, source, warehouse, str(landing_dir))
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Change, "commit", interrupt_fact_commit)
        run_load()
    assert warehouse.read(DIM_ACCOUNT).count() == 2 and not warehouse.has(FACT)
    assert run_load()[-1] == ("FactTransaction", 3, 1, 0, 2, 7, money("184"))
    assert rows(
        warehouse.read(QUARANTINED_LINES), "file_name", "line_no", "line_text"
    ) == [("b.csv", 6, "cut")]
    assert rows(warehouse.read(DAILY_TOTALS)) == rows(
        totals_by_day(warehouse.read(FACT))
    )

    snapshot = collect_tables(warehouse, *STAR_TABLES, REJECTS, DAILY_TOTALS)
    assert [row[1:4] for row in run_load()] == [(0, 0, 0)] * 3
    assert collect_tables(warehouse, *STAR_TABLES, REJECTS, DAILY_TOTALS) == snapshot

    (next_landing_dir := tmp_path / "next").mkdir()
    (next_landing_dir / "a.csv").write_text((landing_dir / "b.csv").read_text())
    warehouse_incremental_load(spark, source, warehouse, str(next_landing_dir))
    assert rows(warehouse.read(QUARANTINED_LINES), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert warehouse.read(REJECTS).filter("reason = 'ID_NULL'").count() == 2
