"""Metadata shared by landing files of all formats: file name, arrival time and row order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from ledgerstar.operators.joins import lookup_join, materialize_if_large
from ledgerstar.operators.sequences import Sequence, running_sum
from ledgerstar.sources.folders import hadoop_path

_GLOB_SUFFIX_PATTERN = re.compile(r"/[^/]*[*?\[{].*")


def file_metadata_columns(spark: SparkSession, landing_path: str) -> list[Column]:
    """Return the ``file_name`` and ``received_at`` columns for rows read from ``landing_path``.

    ``file_name`` is relative to the landing folder, so same-named files in different subfolders don't collide.
    """
    fs, path = hadoop_path(spark, landing_path)
    root = _GLOB_SUFFIX_PATTERN.sub(
        "", (path.getParent() if fs.isFile(path) else path).toUri().getPath()
    )
    root_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root.rstrip('/').count('/')}}}/"
    encoded_name = replace(
        regexp_replace("_metadata.file_path", root_pattern, ""), lit("+"), lit("%2B")
    )
    return [
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
    ]


def with_row_no(df: DataFrame, position_column: str) -> DataFrame:
    """Add a feed-wide ``row_no``, ordered by file name and then by position within the file."""
    by_name = Sequence(key=(), order=("file_name",))
    length = col("length")
    files = by_name.slice(
        df.groupBy("file_name").agg(F.max(position_column).alias("length"))
    )
    offsets = by_name.measure(files, end=running_sum(length)).select(
        "file_name", (col("end") - length).alias("start")
    )
    joined_df = lookup_join(df, materialize_if_large(offsets), "file_name")
    return joined_df.withColumn("row_no", col("start") + col(position_column)).drop(
        "start"
    )
