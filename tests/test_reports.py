"""Tests for report parameters and edge cases, with hand-calculated expected values. All names are fictional."""

import re
from datetime import date
from pathlib import Path

import pytest

from ledgerstar.model import FACT, STAR_TABLES
from ledgerstar.plans.loads.accounts import dim_account_upsert
from ledgerstar.plans.loads.full import warehouse_full_load
from ledgerstar.plans.loads.merge import fact_incremental_merge
from ledgerstar.plans.reports import deploy, procedures
from ledgerstar.plans.reports.balances import (
    balance_per_customer,
    balance_per_customer_ignoring_case,
    customer_transaction_detail,
)
from ledgerstar.plans.reports.daily import daily_transaction
from ledgerstar.plans.reports.statements import (
    STATEMENTS,
    account_monthly_statement,
    savings_interest_accrual,
)
from ledgerstar.plans.star import Star
from ledgerstar.sources.warehouse import Warehouse
from tests.helpers import (
    account,
    at,
    feed_row,
    money,
    plan_of,
    posted,
    rows,
    write_extracts,
)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> str:
    """Load a test warehouse and return its URI.

    Accounts 1 and 2 share a customer name, account type and balance, so the balance report groups them together.
    """
    source = write_extracts(
        tmp_path_factory.mktemp("bank"),
        src_customer=[
            (1, "Shelly Ode"),
            (2, "SHELLY ODE"),
            (3, "O'Neil \\ [a]"),
            (4, None),
        ],
        src_account=[
            account(1, 1, "1000"),
            account(2, 2, "1000"),
            account(3, 1, "50", account_type=None),
            account(4, 1, "70", status="Active "),
            account(5, 3, None),
            account(6, 4, "5"),
        ],
        posted_transaction=[
            posted(1, 1, "2024-01-22 23:59:59.999999", "300"),
            posted(2, 2, "2024-01-18 00:00", "100", "Payment"),
            posted(3, 1, "2024-01-23 00:00", "10", "deposit"),
            posted(4, 5, "2024-01-20 12:00", None),
            posted(5, 6, "2023-06-01 12:00", "1"),
        ],
    )
    warehouse = Warehouse(spark)
    star = Star.open(spark, source)
    for table in STAR_TABLES:
        warehouse.replace(table, star.read(table))
    return warehouse.folder.uri


def test_daily_report_covers_full_days_in_date_order(spark, bank):
    assert daily_transaction(spark, bank).collect() == [
        (date(2024, 1, 18), 1, money("100")),
        (date(2024, 1, 20), 1, None),
        (date(2024, 1, 22), 1, money("300")),
    ]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [(20, 20, 1), (19, 19, 0), (22, 18, 0), (None, 22, 0), (1, 31, 4)],
)
def test_daily_report_date_filter_matches_in_python_and_sql(
    spark, bank, start, end, days
):
    start, end = (day and date(2024, 1, day) for day in (start, end))
    procedures.register_procedures(spark, bank)
    report_rows = daily_transaction(spark, bank, start, end).collect()
    assert len(report_rows) == days
    assert (
        procedures.call_procedure(
            spark, "DailyTransaction", end_date=end, start_date=start
        ).collect()
        == report_rows
    )


def test_daily_report_prunes_columns_and_partitions(spark, bank):
    sql_df = procedures.sql(
        spark,
        bank,
        "SELECT * FROM DailyTransaction(DATE '2024-01-18', DATE '2024-01-22')",
    )
    for plan in map(plan_of, (daily_transaction(spark, bank), sql_df)):
        assert (
            "ReadSchema: struct<TransactionDate:timestamp_ntz,Amount:decimal(15,2)>"
            in plan
        )
        assert (
            ">= 2024-01-01" in plan.partition("PartitionFilters")[2].partition("\n")[0]
        )


def test_balance_report_groups_matching_accounts_and_inverts_sign_by_default(
    spark, bank
):
    assert balance_per_customer(spark, bank).collect() == [
        ("SHELLY ODE", None, money("50"), money("50")),
        ("SHELLY ODE", "saving", money("1000"), money("810")),
    ]


def test_balance_report_supports_positive_sign_and_ignore_case(spark, bank):
    report_df = balance_per_customer(spark, bank, sign=1, ignore_case=True)
    assert rows(report_df, "CurrentBalance") == [
        (money("50"),),
        (money("70"),),
        (money("1210"),),
    ]


@pytest.mark.parametrize(
    ("name", "found"),
    [
        ("sHeL", 2),
        ("s_e%ode", 2),
        ("", 3),
        (None, 0),
        ("o'neil \\ [a]", 1),
        ("[s]", 0),
        ("' OR '1' = '1", 0),
    ],
)
def test_name_filter_is_injection_safe_and_matches_in_python_and_sql(
    spark, bank, name, found
):
    procedures.register_procedures(spark, bank)
    report_rows = balance_per_customer(spark, bank, name).collect()
    assert len(report_rows) == found
    assert (
        procedures.call_procedure(spark, "BalancePerCustomer", name=name).collect()
        == report_rows
    )


def test_call_procedure_rejects_unknown_procedure(spark):
    with pytest.raises(ValueError):
        procedures.call_procedure(spark, FACT.name)


def test_transaction_detail_sorts_by_type_and_date_and_includes_accounts_without_transactions(
    spark, bank
):
    assert customer_transaction_detail(spark, bank).select(
        "AccountType", "BalanceChange"
    ).collect() == [
        (None, None),
        ("saving", money("-100")),
        ("saving", money("300")),
        ("saving", money("-10")),
    ]


def test_name_filter_uses_broadcast_semi_join(spark, bank, as_if_large):
    assert "BroadcastHashJoin LeftSemi" in plan_of(balance_per_customer(spark, bank))


def test_sql_balance_report_applies_semi_join_before_aggregation(
    spark, bank, as_if_large
):
    sql_df = procedures.sql(spark, bank, "SELECT * FROM BalancePerCustomer('shelly')")
    nodes = [
        re.search("[A-Z][A-Za-z ]+[a-z]", line)[0]
        for line in plan_of(sql_df).partition("\n\n")[0].splitlines()
    ]
    join_index = nodes.index("BroadcastHashJoin LeftSemi BuildRight")
    assert nodes[join_index - 2 : join_index] == ["Exchange", "HashAggregate"]
    assert "Exchange" not in nodes[join_index : nodes.index("Scan parquet", join_index)]


def test_case_insensitive_report_groups_names_and_types_under_min_spelling(
    spark, extracts
):
    source = extracts(
        src_customer=[(1, "Shelly "), (2, "shelly"), (3, " Shelly")],
        src_account=[
            account(1, 1, "9", "saving", "ACTIVE"),
            account(2, 2, "9", "Saving "),
            account(3, 3, "9", "a"),
        ],
        posted_transaction=[
            posted(1, 1, kind="DEPOSIT "),
            posted(2, 2, amount="3", kind=" Deposit"),
        ],
    )
    assert balance_per_customer_ignoring_case(spark, source).collect() == [
        (" SHELLY", "a", money("9"), money("9")),
        ("SHELLY", "Saving ", money("9"), money("11")),
    ]


def test_deployed_sql_script_always_reads_latest_load(spark, extracts, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the bank's data"))
    ((script_uri,),) = deploy.deploy_sql(spark, warehouse).collect()

    def query_balances_in_new_session() -> list[tuple]:
        session = spark.newSession()
        deploy.run_script(session, Path(script_uri.removeprefix("file:")).read_text())
        return rows(
            session.sql("SELECT CurrentBalance FROM BalancePerCustomer(name => 'ada')")
        )

    source = extracts(
        src_branch=[(1,)],
        src_customer=[(1, "Ada")],
        src_account=[account(1, balance="10"), account(2, balance="20")],
        account_change=[(1, at("2024-02-01"), "D", 2)],
        transaction_db=[feed_row(1, 1)],
    )
    warehouse_full_load(spark, source, warehouse)
    assert query_balances_in_new_session() == [(money("9"),), (money("20"),)]
    dim_account_upsert(spark, source, warehouse)
    fact_incremental_merge(
        spark, extracts(transaction_db=[feed_row(2, 2, "2024-03-01")]), warehouse
    )
    assert deploy.deploy_sql(spark, warehouse).collect() == [(script_uri,)]
    assert query_balances_in_new_session() == [(money("8"),)]


def test_statement_rerun_overwrites_only_requested_months(spark, bank, warehouse):
    statements = rows(account_monthly_statement(spark, bank, warehouse))
    account_monthly_statement(spark, bank, warehouse, "2024-01-01", "2024-01-01")
    assert rows(warehouse.read(STATEMENTS).drop("StatementMonth")) == statements


def test_interest_rounds_half_up_and_compounds(spark, extracts):
    source = extracts(
        src_account=[account(1, balance="0.05"), account(2, balance="-9")]
    )
    accrual_df = savings_interest_accrual(
        spark, source, "2024-01-01", "2024-02-01", monthly_rate="0.1"
    )
    assert rows(accrual_df, "closing_balance") == [
        (money(balance),) for balance in ("-9", "-9", "0.06", "0.07")
    ]
