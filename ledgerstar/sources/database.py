"""Publish the star schema to an existing relational database over JDBC.

Spark writes each table, in parallel, to its own staging table. A single transaction then syncs the target tables
in an order that satisfies the foreign keys, so a failure at any point leaves the previous version intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.model import FACT, FOREIGN_KEYS, STAR_TABLES, Field, Table


@dataclass(frozen=True)
class Dialect:
    """Database-specific type names and MERGE statement terminator."""

    name: str = "standard"
    text: str = "VARCHAR"
    timestamp: str = "TIMESTAMP"
    merge_end: str = ""

    def create_table(self, table: Table) -> str:
        """Return the CREATE TABLE statement, including column lengths and key constraints."""
        constraints = [f"PRIMARY KEY ({', '.join(table.key)})"]
        for column, dimension in FOREIGN_KEYS.items() if table is FACT else ():
            constraints.append(
                f"FOREIGN KEY ({column}) REFERENCES {dimension.name} ({column})"
            )
        return self.create_like(table, table.name, *constraints)

    def create_like(self, table: Table, name: str, *constraints: str) -> str:
        columns = (
            f"{f.name} {self._type(f)}" + (" NOT NULL" if f.name in table.key else "")
            for f in table.fields
        )
        return (
            f"CREATE TABLE {name} (\n    "
            + ",\n    ".join((*columns, *constraints))
            + "\n)"
        )

    def exchange(self, staging_tables: Mapping[Table, str]) -> Iterator[str]:
        """Yield the SQL statements that sync the target tables with their staging tables.

        Dimension upserts run before the fact load and deletes run after it. Stale dimension rows that the fact table
        still references are kept, which can only happen if the fact table is not in ``staging_tables``.
        """
        dimensions = [table for table in staging_tables if table is not FACT]
        for table in dimensions:
            (key,), columns = table.key, ", ".join(table.columns)
            yield (
                f"MERGE INTO {table.name} t USING {staging_tables[table]} s ON (t.{key} = s.{key}) "
                f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in table.attributes)} "
                f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({', '.join(f's.{name}' for name in table.columns)})"
                f"{self.merge_end}"
            )
        if FACT in staging_tables:
            columns = ", ".join(FACT.columns)
            yield f"DELETE FROM {FACT.name}"
            yield f"INSERT INTO {FACT.name} ({columns}) SELECT {columns} FROM {staging_tables[FACT]}"
        for table in dimensions:
            (key,) = table.key
            ref_tables = (
                (staging_tables[table], FACT.name)
                if key in FOREIGN_KEYS
                else (staging_tables[table],)
            )
            filters = (
                f"NOT EXISTS (SELECT 1 FROM {ref} s WHERE s.{key} = {table.name}.{key})"
                for ref in ref_tables
            )
            yield f"DELETE FROM {table.name} WHERE {' AND '.join(filters)}"

    def _type(self, column: Field) -> str:
        sql_types = {
            "string": f"{self.text}({column.max_length})",
            "timestamp_ntz": self.timestamp,
        }
        return sql_types.get(column.type, column.type.upper())


STANDARD = Dialect()
SQL_SERVER = Dialect("sqlserver", "NVARCHAR", "DATETIME2", ";")


@dataclass(frozen=True)
class Database:
    """A JDBC URL, with options for Spark's JDBC writer such as ``user``, ``batchsize`` or ``numPartitions``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def dialect(self) -> Dialect:
        return SQL_SERVER if self.url.startswith("jdbc:sqlserver:") else STANDARD

    def publish(self, spark: SparkSession, tables: Mapping[Table, DataFrame]) -> None:
        """Atomically replace the given tables' rows, first creating any missing star schema tables."""
        missing_tables = [
            table for table in STAR_TABLES if not self.has(spark, table.name)
        ]
        self.execute(spark, list(map(self.dialect.create_table, missing_tables)))
        staging = {
            table: f"{table.name}_load_{uuid.uuid4().hex[:8]}"
            for table in STAR_TABLES
            if table in tables
        }
        with ExitStack() as cleanup:
            for table, name in staging.items():
                self.execute(
                    spark,
                    [
                        self.dialect.create_like(
                            table, name, f"PRIMARY KEY ({', '.join(table.key)})"
                        )
                    ],
                )
                cleanup.callback(self.execute, spark, [f"DROP TABLE {name}"])
                self.write(tables[table].select(*table.columns), name)
            self.execute(spark, list(self.dialect.exchange(staging)))

    def write(self, df: DataFrame, table_name: str) -> None:
        """Append to a staging table. Each task is one transaction; the primary key rejects duplicate task commits."""
        df.write.jdbc(self.url, table_name, "append", dict(self.options))

    def has(self, spark: SparkSession, table_name: str) -> bool:
        with closing(self._connect(spark)) as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            metadata = connection.getMetaData()
            case_variants = (table_name, table_name.upper(), table_name.lower())
            return any(
                metadata.getTables(catalog, schema, variant, None).next()
                for variant in case_variants
            )

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self, spark: SparkSession):
        """Connect through Spark's JDBC connection factory, so that the same drivers and options apply."""
        jvm = spark._jvm
        settings = {**self.options, "url": self.url, "dbtable": FACT.name}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        return (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
