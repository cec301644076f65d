"""Mix data sources to target weights using Poisson sampling.

A source's sampling rate is its target size in the mixture divided by its input size. Each document's copy count is
drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document. Documents
are sampled independently, so large sources need no global ranking and task retries produce the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    first,
    floor,
    greatest,
    length,
    lit,
    log,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerstar.llm.repeats import explode_repeats
from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize
from ledgerstar.session import create_local_df, shuffle_partitions

TEMPERATURE = 2.0

_ANNOTATION_COLUMNS = ("target_weight", "rate", "copy", "shuffle_key")
# Counts more than this many standard deviations from the mean are too unlikely to be sampled with 53 random bits.
_POISSON_STDDEVS = 10
_HIGH_RATE_THRESHOLD = 16
_REPEAT_BATCH_SIZE = 1_000
# The default JSON timestamp formats drop microseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents to the target source weights, returning one row per sampled copy in random order.

    ``weights`` are relative, and unlisted sources get zero weight. If omitted, each source is weighted by its size to
    the power ``1 / temperature``, which balances large and small sources. ``size`` is the document size expression and
    defaults to the character count. In expectation, the output is ``epochs`` times the size of the input and each
    source has its target share.

    ``annotate`` adds or replaces the columns ``target_weight``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``.
    Sorting by ``shuffle_key`` gives an order that is independent of the partition count.

    Null is treated as a regular source. Null or negative sizes count as 0. Sources with a total size of 0 are dropped
    and their weight is redistributed. Rows with the same id and text, including nulls, are sampled and shuffled
    independently. Empty input returns no rows, and other columns pass through unchanged.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    hashed_df = docs.select(
        struct("*").alias("row"),
        col(source_column).cast("string").alias("source"),
        greatest(length(text_column) if size is None else size, lit(0)).alias("size"),
        xxhash64(lit(seed), id_column, text_column).alias("draw"),
    )
    doc_sizes_df = materialize(hashed_df.drop("row"), "document-sizes")
    rates_df = materialize(
        _with_poisson_cdf(
            _compute_sampling_rates(doc_sizes_df, weights, temperature, epochs)
        ),
        "source-rates",
    )
    rehashed_df = _rehash_duplicate_draws(hashed_df.drop("size"), doc_sizes_df)
    joined_df = lookup_join(
        rehashed_df,
        rates_df,
        "source",
        "inner",
        null_safe=True,
        sample_from=doc_sizes_df,
    )

    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    n_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    shuffled_df = (
        _repartition_high_rate_sources(joined_df, rates_df)
        .withColumn("copy", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1))))
        .withColumn("shuffle_key", xxhash64("draw", "copy"))
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )
    row = col("row")
    for name in _ANNOTATION_COLUMNS if annotate else ():
        row = row.withField(name, col(name))
    return shuffled_df.select(row.alias("row")).select("row.*")


def _rehash_duplicate_draws(df: DataFrame, doc_sizes_df: DataFrame) -> DataFrame:
    """Rehash duplicate ``draw`` values, whose rows would otherwise be sampled together and land in the same task.

    The new hash covers the full row and its index among identical rows, so it is independent of partitioning.
    """
    duplicate_draws_df = materialize(
        doc_sizes_df.groupBy("draw").count().filter("count > 1").select("draw"),
        "shared-draws",
    )
    if duplicate_draws_df.isEmpty():
        return df
    unique_df, duplicates_df = (
        lookup_join(df, duplicate_draws_df, "draw", how, sample_from=doc_sizes_df)
        for how in ("anti", "semi")
    )
    content_hash = sha2(to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS), 256).alias(
        "content"
    )
    counts_df = duplicates_df.groupBy("source", "draw", content_hash).agg(
        first("row").alias("row"), F.count("*").alias("count")
    )
    exploded_df = explode_repeats(
        materialize(counts_df, "repeated-rows"), ["content"], _REPEAT_BATCH_SIZE
    )
    return unique_df.unionByName(
        exploded_df.select(
            "row", "source", xxhash64("draw", "content", "repeat").alias("draw")
        )
    )


def _repartition_high_rate_sources(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repartition heavily upsampled sources to avoid output skew in the few tasks that read them."""
    is_high_rate = col("rate") > _HIGH_RATE_THRESHOLD
    if rates_df.filter(is_high_rate).isEmpty():
        return df
    return df.filter(~is_high_rate).union(
        df.filter(is_high_rate).repartition(shuffle_partitions(df.sparkSession), "draw")
    )


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return ``source``, ``target_weight`` and ``rate`` for each source with a positive size and weight."""
    source_sizes_df = materialize(
        df.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0"),
        "source-sizes",
    )
    if weights is None:
        weighted_df = source_sizes_df.withColumn(
            "weight", F.pow("size", 1 / temperature)
        )
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            df.sparkSession, weight_rows, "source string, weight double"
        )
        weighted_df = lookup_join(source_sizes_df, weights_df, "source", null_safe=True)
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * float(total_size or 0)) / col("size")
    return weighted_df.filter("weight > 0").select(
        "source", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _with_poisson_cdf(rates_df: DataFrame) -> DataFrame:
    """Add the Poisson CDF as the array column ``cumulative``, for counts starting at ``fewest``.

    Each probability is the previous one times ``rate / count``. Starting near the mean and normalising at the end
    avoids ``exp(-rate)``, which underflows to zero for rates above 745.
    """
    rate, count = col("rate"), col("count")
    half_width = _POISSON_STDDEVS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates_df.filter(rate > 0)
        .withColumn("count", explode(sequence(min_count, ceil(rate + half_width))))
        .withColumn(
            "mass",
            exp(
                F.sum(when(count > min_count, log(rate / count)).otherwise(0.0)).over(
                    cumulative_window
                )
            ),
        )
        .withColumn(
            "chance",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy(*rates_df.columns)
        .agg(
            F.min(count).alias("fewest"),
            sort_array(collect_list("chance")).alias("cumulative"),
        )
    )
