"""Corpus table readers and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from any storage system that Spark supports."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning it if it would leave at least half of the cores idle."""
    df = read_table(spark, corpus_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document belongs to the 20% holdout set used for model evaluation."""
    return crc32(col(id_column).cast("string")) % FOLDS == 0
