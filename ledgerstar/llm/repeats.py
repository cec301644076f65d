"""Number duplicate rows without shuffling them to one partition, by exploding their aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from ledgerstar.session import shuffle_partitions


def explode_repeats(
    counts_df: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Replicate each row ``count`` times, replacing that column with a zero-based ``repeat`` index.

    Rows with more than ``batch_size`` copies are split into batches of that size and repartitioned by ``keys`` and the
    batch start, to avoid skew. No other rows are shuffled. ``counts_df`` is read twice, so it should be cheap to read.
    """
    count = col("count")
    batch_start = col("first")
    batches_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), count - 1, lit(batch_size)))
    )
    repartitioned_df = batches_df.filter(count > batch_size).repartition(
        shuffle_partitions(counts_df.sparkSession), *keys, "first"
    )
    repeat_index = explode(
        sequence(batch_start, least(batch_start + batch_size, count) - 1)
    )
    return (
        batches_df.filter(count <= batch_size)
        .union(repartitioned_df)
        .withColumn("repeat", repeat_index)
        .drop("count", "first")
    )
