"""Size-aware broadcast joins, and joins and aggregations that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerstar.scratch import materialize
from ledgerstar.session import create_local_df, shuffle_partitions

HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1_000
TILES_PER_TASK = 32

_sampled_counts_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], list[Row]]
] = WeakKeyDictionary()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a join as the product of its sides. A table that was put together by lookups has
    no more rows than its inputs, so their summed size serves as a second estimate. An input of unknown
    size counts as large.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return min(input_bytes, int(plan.stats().sizeInBytes())) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small enough to broadcast and so not worth the write.

    Use this when ``df`` is reused or is far smaller than its inputs: it is computed once, and joins see its actual size.
    """
    return df if is_broadcastable(df) else materialize(df, "step")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, avoiding skew from hot keys.

    A small lookup table is broadcast. Otherwise both sides are shuffled: each hot key is salted in proportion
    to its frequency, and only the lookup rows of hot keys are replicated. Hot keys are detected in a sample of
    ``df``, or of ``sample_from`` if that has similar keys and is cheaper to read. Sampling only affects partition
    balance, never the result. Salting reads all columns of ``df``, so select the required ones first.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join = join_null_safe if null_safe else DataFrame.join
    if is_broadcastable(lookup_df):
        return join(df, broadcast(lookup_df), keys, how)
    hot_keys = _detect_hot_keys(df if sample_from is None else sample_from, keys)
    if not hot_keys:
        return join(df, lookup_df, keys, how)
    salted_df, replicated_df = _salt_hot_keys(df, lookup_df, keys, hot_keys, "_salt")
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def flag_missing_keys(
    df: DataFrame, ids: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add a ``missing_<key>`` flag, true where ``key`` is null or not in ``ids``, a single column of unique values.

    When ``ids`` is too large to broadcast, the set of missing keys is usually still small. It is computed
    from the key column alone, which avoids shuffling full rows. ``keys_from`` can replace ``df`` in that
    step if it contains all keys of ``df`` and is cheaper to read.
    """
    ids = ids.toDF(key)
    is_matched = isnotnull("_listed")
    if is_broadcastable(ids):
        lookup_df, is_missing = ids, ~is_matched
    else:
        distinct_keys = (df if keys_from is None else keys_from).select(key).distinct()
        lookup_df = materialize(distinct_keys.join(ids, key, "anti"), "missing")
        is_missing = is_matched | isnull(key)
    joined = lookup_join(
        df, lookup_df.withColumn("_listed", lit(True)), key, sample_from=keys_from
    )
    return joined.withColumn(f"missing_{key}", is_missing).drop("_listed")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames where either or both may have hot keys.

    A hot key's matches form a Cartesian product. Both sides are salted to split it into tiles that are
    distributed across tasks. Spark sizes tasks by input, a poor predictor of this output, so the partition
    count is set explicitly. Both sides are sampled and should be cheap to read.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    if is_broadcastable(left) and is_broadcastable(right):
        return left.repartition(num_partitions, *left.columns).join(
            broadcast(right), list(on)
        )
    # A single hot key may produce nearly all of the output, so each needs enough tiles to balance across all tasks.
    min_salts = math.ceil(math.sqrt(TILES_PER_TASK * num_partitions))
    left_hot_keys, right_hot_keys = (
        {
            key_hash: max(num_salts, min_salts)
            for key_hash, num_salts in _detect_hot_keys(side, on).items()
        }
        for side in (left, right)
    )
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(on))
    left, right = _salt_hot_keys(left, right, on, left_hot_keys, "_left_salt")
    right, left = _salt_hot_keys(right, left, on, right_hot_keys, "_right_salt")
    join_keys = [*on, "_left_salt", "_right_salt"]
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("_left_salt", "_right_salt")
    )


def aggregate_small_groups(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(*aggregates)`` with less shuffle, for many aggregates over mostly unique keys.

    When a task holds one row per key, Spark's partial aggregation only widens each row into an aggregation buffer,
    so the raw rows are shuffled instead. Hot keys still use partial aggregation. They are detected by sampling,
    which never affects the result. Select the required columns first.
    """
    if is_broadcastable(df):
        return df.groupBy(key).agg(*aggregates)
    hot_keys = list(_detect_hot_keys(df, [key]))
    is_hot = xxhash64(key).isin(hot_keys)
    # Set the partition count explicitly, or Spark would coalesce small partitions and give each task more rows to sort.
    non_hot_agg = (
        df.filter(~is_hot)
        .repartition(shuffle_partitions(df.sparkSession), key)
        .groupBy(key)
        .agg(*aggregates)
    )
    return (
        non_hot_agg.unionByName(df.filter(is_hot).groupBy(key).agg(*aggregates))
        if hot_keys
        else non_hot_agg
    )


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map up to ``MAX_HOT_KEYS`` hot key hashes to the number of salt values each needs.

    Sampled counts are cached per DataFrame and join key, so repeated joins don't resample.
    """
    cache = _sampled_counts_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        sample = df.select(xxhash64(*keys).alias("key_hash")).sample(
            fraction=HOT_KEY_SAMPLE, seed=1
        )
        cache[tuple(keys)] = (
            sample.rollup("key_hash")
            .count()
            .orderBy(desc("count"))
            .head(MAX_HOT_KEYS + 1)
        )
    counts = dict(cache[tuple(keys)])
    # The rollup's grand total has a null hash. No key should exceed a quarter of an average partition.
    threshold = counts.pop(None, 0) / (4 * shuffle_partitions(df.sparkSession))
    return {
        key_hash: math.ceil(count / threshold)
        for key_hash, count in counts.items()
        if count > max(threshold, 1)
    }


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot key row in ``skewed_df``, and replicate those in ``other_df`` for every salt.

    The salt is a hash of the row's values and partition id, so it is deterministic across task retries.
    """
    hot_keys_df = broadcast(
        create_local_df(
            skewed_df.sparkSession,
            list(hot_keys.items()),
            "_key_hash bigint, _ways int",
        )
    )
    num_salts = coalesce("_ways", lit(1))
    hashable_cols = [
        name
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys_df, xxhash64(*keys) == col("_key_hash"), "left")
        return joined.select(*df.columns, salt.alias(salt_col))

    return (
        with_salt(
            skewed_df,
            when(
                num_salts > 1,
                pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts),
            ).otherwise(0),
        ),
        with_salt(other_df, explode(sequence(lit(0), num_salts - 1))),
    )
