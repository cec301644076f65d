"""Tests that operators match reference implementations and mitigate skew when one key has a third of the rows."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    ifnull,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from ledgerstar.operators import edit_distance, joins, pruning, sequences
from ledgerstar.operators.components import connected_components
from ledgerstar.operators.dedup import keep_first, keep_last
from ledgerstar.operators.sequences import (
    Sequence,
    sum_over_key,
    previous_non_null,
    next_value,
    running_sum,
)
from ledgerstar.session import create_local_df
from tests.helpers import edits_between, plan_of, rows, setting

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame with null keys in a third of its rows. AQE is disabled so coalescing cannot hide the skew."""
    key = when(col("id") % 3 > 0, col("id") % 1000)
    value = when(col("id") % 4000 < 100, col("id") % 7)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield spark.range(0, NUM_ROWS, 1, 16).select(
            "id", key.alias("key"), value.alias("value")
        )


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(to_json(struct("*"))))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = create_local_df(
        spark,
        [(1, "a", 2), (1, None, 1), (None, "b", 5)],
        "key int, value string, place int",
    )
    assert rows(keep_first(df, ["key"], ["place"], copies=count("*"))) == [
        (None, "b", 5, 1),
        (1, None, 1, 2),
    ]
    assert rows(keep_last(df, ["key"], ["place"])) == [(None, "b", 5), (1, "a", 2)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(-1, 500).select(
        col("id").alias("key"), lit("found").alias("name")
    )
    filled_df = skewed.fillna({"key": -1})
    assert rows(joins.lookup_join(filled_df, lookup_df, "key", how)) == rows(
        filled_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), lit("found").alias("name")
    )
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(joins.lookup_join(skewed, lookup_df, "key")) < 1 / 4


def test_dataframe_is_sampled_once_across_lookup_joins(spark, skewed, monkeypatch):
    lookup_df = spark.range(500).toDF("key")
    joins.lookup_join(skewed, lookup_df, "key")
    monkeypatch.setattr(type(skewed), "sample", None)
    assert largest_task_share(joins.lookup_join(skewed, lookup_df, "key")) < 1 / 4


@pytest.mark.parametrize("hot_key", [None, 7])
def test_aggregate_small_groups_matches_group_by_with_hot_key(skewed, hot_key):
    df = skewed.withColumn("key", ifnull("key", lit(hot_key)))
    aggregates = count("*").alias("copies"), F.min("value").alias("least")
    assert rows(joins.aggregate_small_groups(df, "key", *aggregates)) == rows(
        df.groupBy("key").agg(*aggregates)
    )


def test_only_tables_within_size_threshold_are_broadcast(spark):
    assert "BroadcastExchange" in plan_of(
        joins.lookup_join(spark.range(10**9), spark.range(10), "id")
    )
    assert not joins.is_broadcastable(spark.range(10**9))


def test_missing_key_check_against_large_table_does_not_shuffle_input(spark):
    keys_df = create_local_df(spark, [(1,), (-1,), (-1,), (None,)], "key bigint")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        flagged_df = joins.flag_missing_keys(keys_df, spark.range(100_000), "key")
        assert "hashpartitioning" not in plan_of(flagged_df)
        assert rows(flagged_df) == [(None, True), (-1, True), (-1, True), (1, False)]


def test_pruning_is_skipped_when_ids_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_IDS", 5)
    df = spark.range(100)
    assert pruning.prune_by_ids(df, spark.range(5), "id").count() == 5
    assert pruning.prune_by_ids(df, spark.range(6), "id") is df


def test_id_range_filter_excludes_gap_between_old_and_recent_ids(spark):
    ids = [None, -(2**63), 3, *range(90_000, 91_000, 2), 2**63 - 1]
    range_filter = pruning.in_id_ranges(
        create_local_df(spark, [(row_id,) for row_id in ids], "id bigint"), "id"
    )
    matched_ids = {
        row_id for (row_id,) in spark.range(100_000).filter(range_filter).collect()
    }
    assert set(ids[2:-1]) <= matched_ids <= {3, *range(90_000, 91_000)}


def test_many_to_many_join_handles_skew_on_both_sides(spark, skewed):
    key = when(col("id") % 3 > 0, col("id")).otherwise(-1).alias("key")
    left_df, right_df = (
        spark.range(0, 1500, 1, 1).select(key, col("id").alias(name)) for name in "ab"
    )
    joined_df = joins.join_many_to_many(left_df, right_df, ["key"])
    assert joined_df.count() == joined_df.distinct().count() == 500 * 500 + 1000
    assert largest_task_share(joined_df) < 1 / 4


@pytest.mark.parametrize("key", [("key",), ()], ids=["per key", "whole table"])
def test_sliced_measures_match_window_functions_with_balanced_partitions(skewed, key):
    sequence = Sequence(key=key, order=("id",))
    value = col("value")
    result_df = sequence.measure(
        sequence.slice(skewed),
        so_far=running_sum(value),
        overall=sum_over_key(value),
        before=previous_non_null(value),
        after=next_value(col("id")),
    )
    window = Window.partitionBy(*key).orderBy("id")
    expected_df = skewed.select(
        "id",
        coalesce(F.sum(value).over(window), lit(0)),
        F.sum(value).over(Window.partitionBy(*key)),
        last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("id").over(window),
    )
    assert rows(result_df, "id", "so_far", "overall", "before", "after") == rows(
        expected_df
    )
    assert largest_task_share(result_df) < 1 / 3


def test_slicing_can_be_planned_with_many_shuffle_partitions(skewed, monkeypatch):
    monkeypatch.setattr(sequences, "shuffle_partitions", lambda spark: 20_000)
    sequence = Sequence(key=("key",), order=("id",))
    numbered_df = sequence.measure(sequence.slice(skewed), number=running_sum(lit(1)))
    assert rows(numbered_df.filter("key IS NULL"), "id", "number") == [
        (3 * n, n + 1) for n in range(NUM_ROWS // 3)
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(500, 600)),
        (-1, -2),
        (-2, -1),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert rows(components_df.groupBy("component", "size").count()) == [
        (-2, 2, 2),
        (0, 200, 200),
        (500, 101, 101),
    ]


@pytest.mark.parametrize(
    "crowded", [1000, 20, 2], ids=["at once", "refined", "refined to the end"]
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(edit_distance, "CROWDED", crowded)
    rng = random.Random(0)
    words = ("".join(rng.choices("AB🏦", k=rng.randint(1, 6))) for _ in range(200))
    texts = sorted(
        {(rng.randrange(2), rng.choice(("", "SAME ")) + word) for word in words}
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edits_between(a, b)) <= 2
    ]
    assert (
        rows(
            edit_distance.find_similar_pairs(
                create_local_df(spark, texts, "block int, text string"), ["block"]
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "shape", ["{:A>102}", "{:A<102}", "{:A^102}"], ids=["prefix", "suffix", "both"]
)
def test_long_common_prefix_or_suffix_adds_one_pass(spark, monkeypatch, shape):
    rng = random.Random(0)
    passes = []
    signatures_fn = edit_distance._signatures
    monkeypatch.setattr(
        edit_distance,
        "_signatures",
        lambda *args: passes.append(signatures_fn(*args)) or passes[-1],
    )
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(400)]
    words = sorted(
        {
            *words,
            *(word[1:] + "x" for word in words[:20]),
            *("y" + word[1:] for word in words[20:40]),
        }
    )
    pairs = ((a, b, edits_between(a, b)) for a, b in combinations(words, 2))
    expected = [
        (shape.format(a), shape.format(b), distance)
        for a, b, distance in pairs
        if distance <= 2
    ]
    texts_df = create_local_df(
        spark, [(0, shape.format(word)) for word in words], "block int, text string"
    )
    assert (
        rows(edit_distance.find_similar_pairs(texts_df, ["block"]).drop("block"))
        == expected
    )
    assert len(passes) == 2 and passes[-1].count() <= 100 * len(words)
