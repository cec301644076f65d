"""Streams give the batch result after every delivery, in any order of arrival and across stops."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerstar.crosschecks import load_sql_statements
from ledgerstar.model import FACT
from ledgerstar.plans.loads.fact import fact_transaction_load
from ledgerstar.plans.loads.full import warehouse_full_load
from ledgerstar.plans.loads.merge import (
    daily_totals_restatement,
    fact_incremental_merge,
)
from ledgerstar.plans.star import Star
from ledgerstar.sources.warehouse import Change
from ledgerstar.streaming.feeds import stream_feed_quality
from ledgerstar.streaming.loads import stream_dim_account_upsert, stream_fact_load
from ledgerstar.streaming.reports import stream_account_balance
from tests.helpers import (
    account,
    assert_matches_sql,
    at,
    feed_row,
    money,
    posted,
    rows,
    write_input,
)
from tests.odd_bank import generate_edge_case_tables

STATEMENTS = load_sql_statements()
DELIVERIES = 3


class Arrivals:
    """The odd bank, with the rows of its streamed inputs dealt at random into deliveries."""

    def __init__(self, folder: Path, extracts):
        self.folder = str(folder)
        self._extracts = extracts
        self._tables = generate_edge_case_tables()
        self._arrived = {
            name: table if name.startswith("src_") else []
            for name, table in self._tables.items()
        }
        for name, table in self._arrived.items():
            (folder / f"{name}.parquet").mkdir(parents=True)
            if table:
                write_input(folder / f"{name}.parquet" / "all.parquet", name, table)

    def deliver(self, number: int) -> None:
        for name, table in self._tables.items():
            if not name.startswith("src_"):
                # Dealt by the first column, so that a CSV file arrives whole.
                dealt = [
                    row
                    for row in table
                    if random.Random(str(row[0])).randrange(DELIVERIES) == number
                ]
                write_input(
                    Path(self.folder, f"{name}.parquet", f"{number}.parquet"),
                    name,
                    dealt,
                )
                self._arrived[name] += dealt

    def so_far(self) -> str:
        return self._extracts(**self._arrived)


@pytest.fixture
def arrivals(tmp_path, extracts) -> Arrivals:
    return Arrivals(tmp_path / "live", extracts)


@pytest.mark.parametrize("job", [stream_feed_quality, stream_account_balance])
@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_a_stop_within_a_batch_loses_and_doubles_nothing(
    spark, arrivals, warehouse, monkeypatch, job, published
):
    commit = Change.commit

    def stop(change):
        if published:
            commit(change)
        raise OSError("stopped")

    arrivals.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "commit", stop)
        job(spark, arrivals.folder, warehouse)
    arrivals.deliver(1)
    assert_matches_sql(
        job(spark, arrivals.folder, warehouse),
        arrivals.so_far(),
        STATEMENTS[job.__name__],
    )


def test_a_stream_corrects_posted_rows_but_never_removes_them(
    spark, extracts, warehouse
):
    source = extracts(
        src_account=[account(1)],
        src_branch=[(1, "Main")],
        posted_transaction=[posted(1), posted(2)],
        transaction_excel=[
            feed_row(1, 1, at("2024-02-01"), amount=5.0),
            feed_row(2, 2, None),
        ],
    )
    warehouse.replace(FACT, Star.open(spark, source).transactions())
    fact = stream_fact_load(spark, source, warehouse)
    assert rows(fact, "TransactionID", "Amount", "SourceFeed") == [
        (1, money("5"), "excel"),
        (2, money("1"), None),
    ]


def test_the_account_stream_applies_its_log_again_after_a_full_load(
    spark, arrivals, warehouse
):
    arrivals.deliver(0)
    accounts = rows(stream_dim_account_upsert(spark, arrivals.folder, warehouse))
    warehouse_full_load(spark, arrivals.folder, warehouse)
    assert (
        rows(stream_dim_account_upsert(spark, arrivals.folder, warehouse)) == accounts
    )
