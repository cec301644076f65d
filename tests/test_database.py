"""Tests for publishing to a database. No real database is used: statements and writes are mocked and recorded."""

import pytest
from py4j.protocol import Py4JJavaError

from ledgerstar.model import FACT
from ledgerstar.plans.loads.publish import (
    REJECTED_TRANSACTIONS,
    STAGED,
    warehouse_database_publish,
)
from ledgerstar.sources.database import Database
from tests.helpers import account, posted, rows

# Placeholder URL, not a real server.
JDBC_URL = "jdbc:sqlserver://database.example"
BANK = {
    "src_account": [account(1)],
    "src_branch": [(1, "Main")],
    "posted_transaction": [posted(1), posted(2, 9)],
}


@pytest.fixture
def sent(monkeypatch) -> list:
    """Record each transaction as the first three words of its statements, and each write as its row count."""
    events = []

    def fake_execute(database, spark, statements) -> None:
        events.append(
            [
                " ".join(statement.split()[:3]).partition("_load_")[0]
                for statement in statements
            ]
        )

    monkeypatch.setattr(
        Database, "has", lambda database, spark, name: name == "DimBranch"
    )
    monkeypatch.setattr(Database, "execute", fake_execute)
    monkeypatch.setattr(
        Database, "write", lambda database, df, name: events.append(df.count())
    )
    return events


def test_publish_without_connection_stages_rows_and_writes_ddl(
    spark, extracts, warehouse
):
    for _ in range(2):
        warehouse_database_publish(spark, extracts(**BANK), warehouse)
    assert rows(warehouse.read(STAGED[FACT]), "TransactionID") == [(1,)]
    assert rows(warehouse.read(REJECTED_TRANSACTIONS), "TransactionID", "Reason") == [
        (2, "ACCOUNT_FK")
    ]
    ddl = warehouse.folder.read_text("sql/tables-standard.sql")
    for fragment in (
        "TransactionID BIGINT NOT NULL",
        "Status VARCHAR(20)",
        "REFERENCES DimBranch (BranchID)",
    ):
        assert fragment in ddl
    assert ddl.count("PRIMARY KEY") == 4


def test_single_transaction_upserts_dimensions_before_fact_load_and_deletes_after(
    spark, extracts, warehouse, sent
):
    warehouse_database_publish(spark, extracts(**BANK), warehouse, JDBC_URL)
    dimensions = ("DimBranch", "DimAccount", "DimCustomer")
    assert sent[0] == [
        f"CREATE TABLE {name}"
        for name in ("DimAccount", "DimCustomer", "FactTransaction")
    ]
    assert sent[2:9:2] == [1, 1, 0, 1]
    assert sent[9] == [
        *(f"MERGE INTO {name}" for name in dimensions),
        "DELETE FROM FactTransaction",
        "INSERT INTO FactTransaction",
        *(f"DELETE FROM {name}" for name in dimensions),
    ]
    assert "DATETIME2" in warehouse.folder.read_text("sql/tables-sqlserver.sql")


def test_rejected_table_and_subsequent_tables_are_not_published(
    spark, extracts, warehouse, sent
):
    source = extracts(**BANK | {"src_account": [account(1, status="x" * 21)]})
    outcomes = rows(
        warehouse_database_publish(spark, source, warehouse, JDBC_URL),
        "TableName",
        "Outcome",
    )
    assert outcomes == [
        ("DimAccount", "REFUSED"),
        ("DimBranch", "ACCEPTED"),
        ("FactTransaction", "SKIPPED"),
    ]
    assert sent[-2] == ["MERGE INTO DimBranch", "DELETE FROM DimBranch"]


def test_failed_write_leaves_targets_unchanged_and_drops_staging_table(
    spark, extracts, warehouse, sent, monkeypatch
):
    monkeypatch.setattr(Database, "write", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse_database_publish(spark, extracts(**BANK), warehouse, JDBC_URL)
    assert [statement.split()[0] for (statement,) in sent[1:]] == ["CREATE", "DROP"]


def test_missing_jdbc_driver_raises(spark, extracts, warehouse):
    with pytest.raises(Py4JJavaError, match="SQLException"):
        warehouse_database_publish(
            spark, extracts(**BANK), warehouse, "jdbc:unheard-of:"
        )
