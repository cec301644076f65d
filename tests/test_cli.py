"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from ledgerstar import cli
from tests.helpers import account, feed_row


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_load_then_report_and_query(extracts, tmp_path, capsys):
    feed = [feed_row(1, 1, amount=2.5), feed_row(2, 2, "never")]
    source = extracts(
        src_account=[account(1)],
        src_branch=[(1,)],
        src_customer=[(1, "Ada")],
        transaction_db=feed,
    )
    warehouse = str(tmp_path / "warehouse")
    output = tmp_path / "report"
    assert cli.main(["warehouse_full_load", source, "--warehouse", warehouse]) == 0

    options = [
        "--name",
        "ad",
        "--sign",
        "1",
        "--output",
        str(output),
        "--format",
        "json",
    ]
    assert cli.main(["balance_per_customer", warehouse, *options]) == 0
    assert [
        json.loads(file.read_text())["CurrentBalance"] for file in output.glob("*.json")
    ] == [2.5]

    assert cli.main(["sql", warehouse, "SELECT reason FROM RejectedTransaction"]) == 0
    assert "DATE_INVALID" in capsys.readouterr().out


def test_warehouse_with_only_fact_table_can_be_queried(extracts, tmp_path, capsys):
    source = extracts(
        src_account=[account(1)],
        src_branch=[(1,)],
        transaction_db=[feed_row(1, 1, amount=12.5)],
    )
    cli.main(
        ["fact_transaction_load", source, "--warehouse", str(tmp_path), "--show", "0"]
    )
    cli.main(
        [
            "sql",
            str(tmp_path),
            "SELECT * FROM DailyTransaction(DATE '2024-02-01', DATE '2024-02-01')",
        ]
    )
    assert "12.50" in capsys.readouterr().out


def test_rejected_load_returns_nonzero_exit_code(extracts, tmp_path):
    assert (
        cli.main(
            [
                "dimensions_load",
                extracts(src_branch=[(1, "x" * 101)]),
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.COMMANDS)
