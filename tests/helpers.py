"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def write_input(path: Path, name: str, records) -> None:
    """Write an input table's records (tuples or dicts) to a Parquet file. Missing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_extracts(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        write_input(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(folder)


def account(
    account_id,
    customer_id=1,
    balance="0",
    account_type="saving",
    status="active",
    opened=None,
) -> tuple:
    return account_id, customer_id, account_type, money(balance), opened, status


def posted(
    transaction_id,
    account_id=1,
    moment="2024-01-20 10:00",
    amount="1",
    kind="Deposit",
    branch_id=1,
) -> tuple:
    return transaction_id, account_id, at(moment), money(amount), kind, branch_id


def feed_row(row_no, transaction_id, date="2024-02-01 10:00:00", **overrides) -> dict:
    """Build a valid feed row for account 1 and branch 1, then apply ``overrides``."""
    defaults = {
        "account_id": 1,
        "amount": 1.0,
        "transaction_type": "Deposit",
        "branch_id": 1,
    }
    metadata = {"row_no": row_no, "received_at": at("2024-02-02")}
    return {
        **metadata,
        "transaction_id": transaction_id,
        "transaction_date": date,
        **defaults,
        **overrides,
    }


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    records = map(tuple, (frame.select(*columns) if columns else frame).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def edits_between(a: str, b: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    previous = list(range(len(b) + 1))
    for row, x in enumerate(a, start=1):
        current = [row]
        for column, y in enumerate(b):
            current.append(
                min(
                    previous[column] + (x != y),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def plan_of(frame: DataFrame) -> str:
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


@contextmanager
def setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def measure_shuffle(frame: DataFrame) -> tuple[int, int]:
    """Execute a DataFrame and return the total records and uncompressed bytes shuffled."""

    def find_exchanges(node) -> list:
        nested = [
            item
            for i in range(node.children().size())
            for item in find_exchanges(node.children().apply(i))
        ]
        return [node, *nested] if node.nodeName() == "Exchange" else nested

    with setting(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        frame.collect()
    metrics = [
        exchange.metrics()
        for exchange in find_exchanges(frame._jdf.queryExecution().executedPlan())
    ]
    return tuple(
        sum(m.apply(name).value() for m in metrics)
        for name in ("shuffleRecordsWritten", "dataSize")
    )


def query(folder, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB, with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(result_df: DataFrame, folder, sql: str) -> None:
    cursor = query(folder, sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = _count_normalized_rows(result_df.collect())
    expected = _count_normalized_rows(cursor.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"surplus rows: {extra[:3]}, lacking rows: {missing[:3]}"


def _count_normalized_rows(records) -> Counter:
    """Count rows, comparing floats as strings with 12 significant digits. This also makes NaN equal itself."""
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in records
    )
