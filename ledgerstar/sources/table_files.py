"""Write tables as immutable Parquet folders and read any subset of those folders.

The layout is ``write=<id>/table=<name>``, with an optional partition subfolder. Monthly tables are partitioned by
month. Other tables start unpartitioned and are hash-bucketed by key once they receive row-level changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from ledgerstar.functions.dates import month_of
from ledgerstar.model import Table
from ledgerstar.session import shuffle_partitions
from ledgerstar.sources.folders import Folder

KEY_BUCKETS = 16

# Each task writes one file per output partition in its data. Above this many tasks, avoiding the small
# files is worth a shuffle.
MAX_WRITERS_PER_PARTITION = 256

_BUCKET = "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """The newly written ``folders`` and the ``rows`` read back from them."""

    rows: DataFrame
    folders: list[str]


class TableFiles:
    """Reads and writes the Parquet folders under one root. Folder names are relative to the root."""

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self.root = root

    def write(self, table: Table, df: DataFrame) -> WriteResult:
        """Write ``df`` to a new folder, partitioned by month for a monthly table."""
        if table.monthly:
            return self.write_parts(table, df)
        folder = f"{_new_write_folder()}/table={table.name}"
        df.write.parquet(self.root.path(folder))
        return WriteResult(self.scan(table, df.schema, [folder]), [folder])

    def write_parts(self, table: Table, df: DataFrame) -> WriteResult:
        """Write ``df`` to a new folder, partitioned by month or key bucket."""
        folder = f"{_new_write_folder()}/table={table.name}"
        partition_col = table.monthly.month if table.monthly else _BUCKET
        output_df = df.withColumn(partition_col, _partition_expr(table))
        _repartition_for_write(output_df, [partition_col]).write.partitionBy(
            partition_col
        ).parquet(self.root.path(folder))
        folders = self._subfolders(folder)
        return WriteResult(
            self.scan(table, (output_df if table.monthly else df).schema, folders),
            folders,
        )

    def write_split(
        self,
        df: DataFrame,
        is_good: Column,
        good: tuple[Table, Sequence[str]],
        bad: tuple[Table, Sequence[str]],
    ) -> tuple[WriteResult, WriteResult]:
        """Route good and bad records to separate tables, each with its own set of columns.

        A single partitioned write computes ``df`` once without caching it. Each table's files contain the
        columns specific to the other table as nulls. Only the ``good`` table may be partitioned by month.
        """
        (good_table, good_columns), (bad_table, bad_columns) = good, bad
        exclusive_cols = {
            name: when(is_good, col(name))
            for name in good_columns
            if name not in bad_columns
        }
        exclusive_cols |= {
            name: when(~is_good, col(name))
            for name in bad_columns
            if name not in good_columns
        }
        destination = (
            when(is_good, good_table.name).otherwise(bad_table.name).alias("table")
        )
        values = (
            exclusive_cols.get(name, col(name)).alias(name)
            for name in dict.fromkeys([*good_columns, *bad_columns])
        )
        write_folder = _new_write_folder()
        partition_cols = good_table.partition_columns
        output_df = df.select(*values, destination).withColumns(
            {name: _partition_expr(good_table) for name in partition_cols}
        )
        _repartition_for_write(output_df, partition_cols).write.partitionBy(
            "table", *partition_cols
        ).parquet(self.root.path(write_folder))
        return tuple(
            self._read_back(
                write_folder,
                table,
                output_df.select(*columns, *table.partition_columns).schema,
            )
            for table, columns in (good, bad)
        )

    def scan(
        self, table: Table, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read ``folders`` into a DataFrame. Monthly tables support partition pruning on the month column."""
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        if table.monthly:
            read_schema = (
                StructType(list(schema)).add("write", "string").add("table", "string")
            )
            reader = self.spark.read.schema(read_schema).option(
                "basePath", self.root.uri
            )
        else:
            reader = self.spark.read.schema(schema).option(
                "recursiveFileLookup", "true"
            )
        return reader.parquet(*map(self.root.path, folders)).select(*schema.names)

    def _read_back(
        self, write_folder: str, table: Table, schema: StructType
    ) -> WriteResult:
        folder = f"{write_folder}/table={table.name}"
        if table.monthly:
            folders = self._subfolders(folder)
        else:
            folders = [folder] if self.root.exists(folder) else []
        return WriteResult(self.scan(table, schema, folders), folders)

    def _subfolders(self, folder: str) -> list[str]:
        return [f"{folder}/{partition}" for partition in self.root.names(folder)]


def get_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the partition values (month start dates or key buckets) that ``df`` maps to in ``table``."""
    return {
        value or _NULL_PARTITION
        for (value,) in df.select(_partition_expr(table).cast("string"))
        .distinct()
        .collect()
    }


def may_contain_partitions(folder: str, partitions: Collection[str]) -> bool:
    """Return whether ``folder`` is one of ``partitions`` or is unpartitioned."""
    _, _, *partition_segments = folder.split("/")
    return (
        not partition_segments or partition_segments[0].partition("=")[2] in partitions
    )


def _partition_expr(table: Table) -> Column:
    return (
        month_of(table.monthly.moment)
        if table.monthly
        else pmod(xxhash64(*table.key), KEY_BUCKETS)
    )


def _repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files when the shuffle partition count is high."""
    if (
        partition_cols
        and shuffle_partitions(df.sparkSession) > MAX_WRITERS_PER_PARTITION
    ):
        return df.hint("rebalance", *partition_cols)
    return df


def _new_write_folder() -> str:
    return f"write={uuid.uuid4().hex}"
