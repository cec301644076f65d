"""Expose the star schema tables and both reports to SQL-only sessions, given just the warehouse location.

The definitions are stored as one script in the warehouse, for ``spark-sql -i <warehouse>/sql/session.sql`` or any other client.
The script resolves the latest committed load on each run, so it never needs to be regenerated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerstar.functions.money import as_total
from ledgerstar.model import DIM_ACCOUNT, DIMENSIONS, FACT, STAR_TABLES, Table
from ledgerstar.plans.loads.fact import load_fact, with_lineage
from ledgerstar.plans.loads.totals import recompute_totals
from ledgerstar.plans.reports.procedures import (
    BALANCE,
    DAILY,
    CONTROL_TOTAL_COLUMNS,
    definition,
)
from ledgerstar.plans.star import Star, control_total
from ledgerstar.session import create_local_df, shuffle_partitions
from ledgerstar.sources.catalog import Sources
from ledgerstar.sources.warehouse import COMMITS, DATA, Warehouse

SCRIPT_PATH = "sql/session.sql"

_STATEMENT_TERMINATOR = ";\n\n"
_SMOKE_TEST_CALLS = {
    DAILY: "start_date => DATE '2024-01-18', end_date => DATE '2024-01-22'",
    BALANCE: "name => 'shelly'",
}


def deploy_sql(spark: SparkSession, warehouse: Warehouse | str) -> DataFrame:
    """Write the script that defines the tables and reports, and return its path. No data is modified."""
    folder = Warehouse.open(spark, warehouse).folder
    commits_path = folder.path(COMMITS).replace("`", "``")
    statements = [
        f"DECLARE OR REPLACE VARIABLE ledgerstar_data = {_sql_literal(folder.path(DATA))}",
        "DECLARE OR REPLACE VARIABLE ledgerstar_load STRING",
        "DECLARE OR REPLACE VARIABLE ledgerstar_folders ARRAY<STRING>",
        "DECLARE OR REPLACE VARIABLE ledgerstar_view STRING",
        "SET VARIABLE ledgerstar_load = (\n"
        f"    SELECT max_by(value, _metadata.file_name) FROM text.`{commits_path}/*.json`\n)",
        *(
            statement
            for table in STAR_TABLES
            for statement in _build_view_statements(table)
        ),
        *map(definition, (DAILY, BALANCE)),
    ]
    folder.ensure_text(
        SCRIPT_PATH, _STATEMENT_TERMINATOR.join(statements) + _STATEMENT_TERMINATOR
    )
    return create_local_df(spark, [(folder.path(SCRIPT_PATH),)], "script string")


def warehouse_sql_deploy(
    spark: SparkSession, source: Sources | str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Set up a warehouse for SQL clients and summarize its tables and reports before and after a second load.

    Stage 1 writes the dimensions, the posted transactions and the SQL definitions. Stage 2 rebuilds the fact table from
    the feeds. After each stage, a new session runs the stored script, reads the four tables and calls both reports. To
    deploy to an already loaded warehouse without overwriting its data, use ``deploy_sql``.
    """
    sources = Sources.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    with warehouse.change() as change:
        for table in DIMENSIONS:
            change.replace(table, Star(sources).read(table))
        change.replace(FACT, with_lineage(Star(sources).transactions()))
        recompute_totals(change)
    deploy_sql(spark, warehouse)
    initial_summary = _summarize_in_new_session(warehouse)
    load_fact(sources, warehouse)
    stages = enumerate((initial_summary, _summarize_in_new_session(warehouse)), start=1)
    rows = [(stage, *row) for stage, summary in stages for row in summary]
    return create_local_df(
        spark,
        rows,
        "stage int, object_name string, result_rows bigint, total decimal(38,2)",
    )


def run_script(session: SparkSession, script: str) -> None:
    """Run a stored script as a SQL client would."""
    for statement in filter(None, script.split(_STATEMENT_TERMINATOR)):
        session.sql(statement)


def _build_view_statements(table: Table) -> list[str]:
    """Build the SQL for a view over the table's folders in the latest commit, or an empty view if it has none."""
    view_schema = {field.name: field.type for field in table.fields} | dict.fromkeys(
        table.partition_columns, "date"
    )
    storage_schema = view_schema | (
        {"IsDeleted": "boolean"} if table is DIM_ACCOUNT else {}
    )
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in storage_schema.items()
    )
    typed_nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in storage_schema.items()
    )
    return [
        "SET VARIABLE ledgerstar_folders =\n"
        f"    from_json(get_json_object(ledgerstar_load, '$.{table.name}.folders'), 'array<string>')",
        f"SET VARIABLE ledgerstar_view = 'CREATE OR REPLACE TEMPORARY VIEW {table.name}Files ' || if(\n"
        "    array_size(ledgerstar_folders) > 0,\n"
        f"    '({schema_ddl}) USING parquet OPTIONS (basePath ' || quote(ledgerstar_data)\n"
        "        || ', path ' || quote(ledgerstar_data || '/{' || array_join(ledgerstar_folders, ',') || '}') || ')',\n"
        f"    'AS SELECT {typed_nulls} WHERE false'\n)",
        "EXECUTE IMMEDIATE ledgerstar_view",
        f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS\nSELECT {', '.join(view_schema)} FROM {table.name}Files"
        + (" WHERE IsDeleted IS NOT TRUE" if table is DIM_ACCOUNT else ""),
    ]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _summarize_in_new_session(warehouse: Warehouse) -> list[tuple]:
    """Run the script in a new session and return the name, row count and control total of each table and report."""
    session = warehouse.spark.newSession()
    session.sql(
        f"SET spark.sql.shuffle.partitions = {shuffle_partitions(warehouse.spark)}"
    )
    run_script(session, warehouse.folder.read_text(SCRIPT_PATH))
    sql_objects = [
        (table.name, table.name, control_total(table)) for table in STAR_TABLES
    ]
    sql_objects += [
        (name, f"{name}({arguments})", as_total(F.sum(CONTROL_TOTAL_COLUMNS[name])))
        for name, arguments in _SMOKE_TEST_CALLS.items()
    ]
    summaries = (
        session.sql(f"SELECT * FROM {relation}").agg(lit(name), count("*"), total)
        for name, relation, total in sql_objects
    )
    return reduce(DataFrame.union, summaries).collect()
