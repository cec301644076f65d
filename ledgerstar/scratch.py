"""Shared scratch storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.sources.folders import hadoop_path

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset, and then gets a temporary folder for the life
    of the process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_local_scratch_root().name}"
    folder = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to a scratch folder and reading it back.

    Unlike a cache, the copy survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context.

    A job's result may read from them, so it must be consumed or written before the context exits.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ledgerstar-", ignore_cleanup_errors=True)
