"""Pre-load health check that verifies every input is readable and profiles its completeness."""

from __future__ import annotations

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from ledgerstar.session import run_concurrently, create_local_df
from ledgerstar.sources.catalog import Sources, UnreadableFileError
from ledgerstar.sources.schemas import SCHEMAS

_REPORT_SCHEMA = "input string, row_count long, null_keys long, repeated_keys long, empty_columns string, problem string"


def source_health_check(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Report each input's row count, null and duplicate key counts, and all-null columns.

    A column that was renamed or dropped at the source appears in ``empty_columns``. An input that is missing,
    corrupt or has mismatched types reports only its error in ``problem``; the other inputs are still checked.
    """
    sources = Sources.open(spark, source)
    return create_local_df(
        spark,
        run_concurrently(
            spark, [partial(_check_input_health, sources, name) for name in SCHEMAS]
        ),
        _REPORT_SCHEMA,
    )


def _check_input_health(sources: Sources, name: str) -> tuple:
    try:
        return name, *_compute_input_metrics(sources.read(name)), None
    except (LookupError, UnreadableFileError, PySparkException, Py4JJavaError) as error:
        return (
            name,
            None,
            None,
            None,
            None,
            str(getattr(error, "java_exception", error)).partition("\n")[0],
        )


def _compute_input_metrics(df: DataFrame) -> tuple[int, int, int, str]:
    """Compute the health metrics in a single full scan. A CSV line's key is only unique within its file."""
    *scope_columns, key = (
        ("file_name", "line_no") if "line_no" in df.columns else df.columns[:1]
    )
    non_null_aggs = (F.count(name).alias(f"{name}_filled") for name in df.columns)
    counts_by_key = df.groupBy(*scope_columns, key).agg(
        F.count("*").alias("rows"), *non_null_aggs
    )
    row_count, null_keys, duplicate_keys, *non_null_counts = counts_by_key.agg(
        F.sum("rows"),
        F.sum(when(isnull(key), col("rows"))),
        count_if(isnotnull(key) & (col("rows") > 1)),
        *(F.sum(f"{name}_filled") for name in df.columns),
    ).first()
    empty_columns = (
        name for name, count in zip(df.columns, non_null_counts) if not count
    )
    return row_count or 0, null_keys or 0, duplicate_keys, ",".join(empty_columns)
