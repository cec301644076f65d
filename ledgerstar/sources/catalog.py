"""Source catalog that resolves inputs by name from a folder of Parquet extracts or a source map."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerstar.scratch import materialize
from ledgerstar.sources import csv_files, workbooks
from ledgerstar.sources.deliveries import with_row_no
from ledgerstar.sources.folders import Folder
from ledgerstar.sources.schemas import SCHEMAS
from ledgerstar.sources.warehouse import Warehouse

_STAGING = {
    "transaction_csv": (csv_files.STAGED_CSV, "line_no"),
    "transaction_excel": (workbooks.STAGED_EXCEL, "sheet_row"),
}


class UnreadableFileError(ValueError):
    """Raised when a landing file can't be opened, since skipping it would silently drop its rows."""


@dataclass(frozen=True)
class Location:
    """The location of one input. ``options`` are passed to Spark's reader. ``format`` is one of

    - a Spark file format such as ``parquet``, ``orc`` or ``json``, at ``path``;
    - ``jdbc``, for a database table configured through ``options``;
    - ``table``, for the table or view named ``path`` in Spark's catalog;
    - ``csv_files`` or ``workbooks``, for a feed delivered as files with headers in the folder ``path``;
    - ``staged``, for a feed that an ingest job has staged in the warehouse at ``path``.

    ``order_by`` names a unique integer column, such as an identity column, that defines the row order of a
    feed table without a ``row_no``. If there is neither, the order is arbitrary but deterministic.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    order_by: str | None = None


class Sources:
    """Catalog of named inputs. Locations default to ``<folder>/<name>.parquet``, which may be a file or a folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, Location] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        if unknown_inputs := self._locations.keys() - SCHEMAS.keys():
            raise ValueError(f"no such inputs: {', '.join(sorted(unknown_inputs))}")

    @classmethod
    def open(cls, spark: SparkSession, source: Sources | str) -> Sources:
        """Open a folder, or a JSON source map of the form ``{"folder": ..., "inputs": {name: location}}``."""
        if isinstance(source, Sources):
            return source
        if not str(source).endswith(".json"):
            return cls(spark, str(source))
        parent, name = posixpath.split(source)
        config = json.loads(Folder(spark, parent or ".").read_text(name))
        locations = {
            name: Location(**spec) for name, spec in config.get("inputs", {}).items()
        }
        return cls(spark, config.get("folder"), locations)

    @classmethod
    def open_landing(cls, spark: SparkSession, source: Sources | str) -> Sources:
        """Like ``open``, but treat a folder without a ``csv_landing`` extract as a folder of raw CSV files."""
        sources = cls.open(spark, source)
        if isinstance(source, Sources) or str(source).endswith(".json"):
            return sources
        if Folder(spark, str(source)).exists("csv_landing.parquet"):
            return sources
        return cls(spark, locations={"csv_landing": Location("csv_files", str(source))})

    def location(self, name: str) -> Location:
        if name in self._locations:
            return self._locations[name]
        if self._folder is None:
            raise LookupError(f"no location is given for {name}")
        return Location(path=f"{self._folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema. Columns are matched by name, and missing ones are null.

        JDBC tables are first materialized to scratch storage, so that all of a job's passes see the same rows
        and the database is read only once.
        """
        location = self.location(name)
        reader = self.spark.read.options(**location.options)
        if location.format == "jdbc":
            df = materialize(
                reader.format("jdbc").option("preferTimestampNTZ", "true").load(), name
            )
        elif location.format == "table":
            df = reader.table(location.path)
        elif location.format == "csv_files":
            df = csv_files.read_lines(self.spark, location.path)
            if name != "csv_landing":
                df = csv_files.parse_lines(with_row_no(df, "line_no"))
        elif location.format == "workbooks":
            df = self._workbook_rows(location.path)
        elif location.format == "staged":
            table, position_column = _STAGING[name]
            df = with_row_no(
                Warehouse(self.spark, location.path).read(table), position_column
            )
        else:
            return (
                reader.format(location.format).schema(SCHEMAS[name]).load(location.path)
            )
        return _conform_to_schema(df, name, location.order_by)

    def stream(self, name: str) -> DataFrame:
        """Read an input as a stream, from a file source or a catalog table.

        A folder of CSV files yields unnumbered lines; apply ``number_lines`` to each micro-batch.
        """
        location = self.location(name)
        reader = self.spark.readStream.options(**location.options)
        if location.format == "table":
            return _conform_to_schema(
                reader.table(location.path), name, location.order_by
            )
        if location.format == "csv_files" and name == "csv_landing":
            return csv_files.scan_lines(self.spark, reader, location.path)
        if location.format in ("jdbc", "csv_files", "workbooks", "staged"):
            raise ValueError(f"{name} can't be streamed from format {location.format}")
        path = location.path
        if Folder(self.spark, path).is_file():
            # File streams accept only folders and globs, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.format(location.format).schema(SCHEMAS[name]).load(path)

    def _workbook_rows(self, folder: str) -> DataFrame:
        df = materialize(
            workbooks.parse_workbooks(workbooks.read_workbooks(self.spark, folder)),
            "sheet-rows",
        )
        if (
            error_row := df.filter(isnotnull("problem"))
            .select("file_name", "problem")
            .first()
        ):
            raise UnreadableFileError(": ".join(error_row))
        return with_row_no(df, "sheet_row")


def _conform_to_schema(df: DataFrame, name: str, order_by: str | None) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    source_columns = {column.lower(): col(f"`{column}`") for column in df.columns}
    if order_by:
        source_columns["row_no"] = col(order_by)
    typed_df = df.select(
        *(
            source_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )
    if "row_no" in source_columns or "row_no" not in schema.names:
        return typed_df
    if df.isStreaming:
        raise ValueError(
            f"{name} can only be streamed with a row_no or an order_by column"
        )
    return _with_hashed_row_no(typed_df)


def _with_hashed_row_no(df: DataFrame) -> DataFrame:
    """Set ``row_no`` to a hash of each row's values and its occurrence number among exact duplicates."""
    numbered_df = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("repeat", explode(sequence(lit(1), "count")))
    )
    return numbered_df.withColumn(
        "row_no", xxhash64(to_json(struct(*df.columns)), "repeat")
    ).select(*df.columns)
