"""Publish warehouse tables atomically through a commit log.

Every write goes to new Parquet folders under ``data``. They become visible when a numbered file in
``_commits`` lists them. A job that fails or is stopped before committing leaves the previous version in place,
multi-table changes are atomic, and readers get snapshot isolation. A table is the union of its listed
folders, so any Parquet reader can read it.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerstar.model import Monthly, Table
from ledgerstar.scratch import scratch_folder
from ledgerstar.sources.folders import Folder
from ledgerstar.sources.table_files import (
    TableFiles,
    WriteResult,
    may_contain_partitions,
)

COMMITS, DATA = "_commits", "data"

_commit_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first. Nothing was published; rerun the job."""


class Warehouse:
    """The tables stored under one path. Defaults to an empty warehouse in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, str(path) if path else scratch_folder(spark, "warehouse")
        )
        self._last_seen = 0

    @classmethod
    def open(cls, spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
        return warehouse if isinstance(warehouse, Warehouse) else cls(spark, warehouse)

    @cached_property
    def files(self) -> TableFiles:
        return TableFiles(self.spark, Folder(self.spark, self.folder.path(DATA)))

    def has(self, table: Table) -> bool:
        return self.begin().has(table)

    def read(self, table: Table) -> DataFrame:
        return self.begin().read(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and return the written rows."""
        with self.change() as change:
            return change.replace(table, df)

    def begin(self) -> Change:
        """Begin a transaction on the current version. Other readers see its writes only after it commits."""
        return Change(self, self.latest()[1])

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Yield a transaction and commit it if the block exits without an exception."""
        change = self.begin()
        yield change
        change.commit()

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit's version and entries, or ``(0, {})`` for an empty warehouse."""
        version = self._last_seen or max(
            (int(name.split(".")[0]) for name in self.folder.names(COMMITS)), default=0
        )
        while self.folder.exists(_commit_file(version + 1)):
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self.folder.read_text(_commit_file(version))) if version else {}
        )

    def folders(self, table: Table) -> list[str]:
        """Return a table's Parquet folders, for tools that read files directly."""
        return [self.files.root.path(folder) for folder in self.begin().folders(table)]

    def unused_folders(self) -> list[str]:
        """Return the write folders not referenced by the current version, for a retention job to expire."""
        referenced = {
            folder.split("/")[0]
            for entry in self.latest()[1].values()
            for folder in entry.get("folders", ())
        }
        return [
            self.files.root.path(folder)
            for folder in self.folder.names(DATA)
            if folder not in referenced
        ]


class Change:
    """A multi-table transaction that ``commit`` publishes atomically. Its reads see its own staged writes."""

    def __init__(self, warehouse: Warehouse, base_snapshot: dict):
        self.warehouse = warehouse
        self._base = base_snapshot
        self._staged: dict[str, dict] = {}

    def entry(self, name: str) -> dict | None:
        """Return the commit entry for ``name``: a table version or custom metadata."""
        return self._staged.get(name, self._base.get(name))

    def note(self, name: str, **values: object) -> None:
        """Stage metadata, such as a stream's last batch ID, in the same commit as the tables."""
        self._staged[name] = values

    def has(self, table: Table) -> bool:
        return self.entry(table.name) is not None

    def tables(self) -> list[Table]:
        """Return all tables in the warehouse, sorted by name."""
        return [
            Table(
                name,
                tuple(entry["key"]),
                monthly=Monthly(*entry["monthly"]) if entry["monthly"] else None,
            )
            for name, entry in sorted((self._base | self._staged).items())
            if "folders" in entry
        ]

    def folders(self, table: Table) -> list[str]:
        return self.entry(table.name)["folders"] if self.has(table) else []

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table with its latest schema, optionally pruned to folders that may contain ``partitions``."""
        if not self.has(table):
            raise LookupError(
                f"{table.name} has not been loaded into {self.warehouse.folder.uri}"
            )
        folders = [
            folder
            for folder in self.folders(table)
            if partitions is None or may_contain_partitions(folder, partitions)
        ]
        return self.warehouse.files.scan(
            table, StructType.fromJson(self.entry(table.name)["schema"]), folders
        )

    def replace(self, table: Table, data: DataFrame | WriteResult) -> DataFrame:
        """Overwrite the table with ``data`` and return the written rows."""
        return self._put(table, data, kept=[])

    def append(self, table: Table, data: DataFrame | WriteResult) -> DataFrame:
        """Append ``data`` and return only the appended rows. Their keys must not already exist in the table."""
        return self._put(table, data, kept=self.folders(table))

    def replace_parts(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Overwrite everything that ``read`` returns for ``partitions`` with ``df``, and return the written rows."""
        retained_folders = [
            folder
            for folder in self.folders(table)
            if not may_contain_partitions(folder, partitions)
        ]
        return self._put(
            table, self.warehouse.files.write_parts(table, df), retained_folders
        )

    def commit(self) -> None:
        """Publish all staged writes as the next version. Concurrent commits to other tables don't conflict."""
        with _commit_lock:
            while self._staged:
                version, entries = self.warehouse.latest()
                if conflicts := [
                    name
                    for name in self._staged
                    if entries.get(name) != self._base.get(name)
                ]:
                    raise ConcurrentWriteError(
                        f"changed by another job: {', '.join(conflicts)}"
                    )
                entries.update(self._staged)
                if self.warehouse.folder.create_text(
                    _commit_file(version + 1), json.dumps(entries)
                ):
                    self._base, self._staged = entries, {}
                elif self.warehouse.latest()[0] == version:
                    raise OSError(
                        f"can't write a commit to {self.warehouse.folder.uri}"
                    )

    def _put(
        self, table: Table, data: DataFrame | WriteResult, kept: list[str]
    ) -> DataFrame:
        result = (
            data
            if isinstance(data, WriteResult)
            else self.warehouse.files.write(table, data)
        )
        layout = {"key": list(table.key), "monthly": list(table.monthly or ())}
        self.note(
            table.name,
            **layout,
            schema=result.rows.schema.jsonValue(),
            folders=kept + result.folders,
        )
        return result.rows


def _commit_file(version: int) -> str:
    return f"{COMMITS}/{version:012d}.json"
