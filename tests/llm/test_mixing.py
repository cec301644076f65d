"""Tests that source mixing reaches the target proportions using Poisson-distributed copy counts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat, when, xxhash64

from ledgerstar.llm.mixing import mix_sources
from ledgerstar.session import create_local_df
from tests.helpers import plan_of, rows, setting
from tests.llm.helpers import with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def corpus(spark):
    """Build 18,000 short web documents, plus 1,000 book and 1,000 null-source documents ten times as long."""
    row_id = col("id")
    source = when(row_id % 10 > 0, "web").when(row_id % 20 == 0, "books")
    text = repeat(lit("x"), when(source == "web", 1).otherwise(10))
    return spark.range(20_000).select(
        row_id.alias("doc_id"), text.alias("text"), source.alias("source")
    )


def count_chars_by_source(df) -> dict:
    return dict(df.groupBy("source").agg(F.sum(length("text"))).collect())


def test_source_proportions_match_weights(corpus):
    mixed_df = mix_sources(corpus, {"books": 3, None: 1, "absent": 9}, epochs=2)
    assert count_chars_by_source(mixed_df) == pytest.approx(
        {"books": 57_000, None: 19_000}, rel=0.06
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    weights = {"web": math.sqrt(18), "books": math.sqrt(10), None: math.sqrt(10)}
    expected = {
        source: 38_000 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    assert count_chars_by_source(mix_sources(corpus)) == pytest.approx(
        expected, rel=0.07
    )


def test_copy_count_is_inverse_poisson_cdf_of_document_hash(corpus):
    def inverse_poisson_cdf(doc_hash: int, rate: float = 2.5) -> int:
        uniform = (doc_hash % 2**64 >> 11) / 2**53
        count = 0
        while (
            uniform := uniform - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            count += 1
        return count

    web_df = corpus.filter("source = 'web'")
    hashes = web_df.select("doc_id", xxhash64(lit(7), "doc_id", "text")).collect()
    expected = [
        (doc_id, copy)
        for doc_id, doc_hash in sorted(hashes)
        for copy in range(inverse_poisson_cdf(doc_hash))
    ]
    assert rows(mix_sources(web_df, epochs=2.5, seed=7), "doc_id", "copy") == expected


def test_high_poisson_rate_does_not_underflow(corpus):
    copies_df = (
        mix_sources(corpus.filter("source = 'web' AND doc_id < 200"), epochs=2_000)
        .groupBy("doc_id")
        .count()
    )
    counts = [count for _, count in copies_df.collect()]
    assert np.mean(counts) == pytest.approx(2_000, abs=12) and np.var(
        counts
    ) == pytest.approx(2_000, rel=0.3)


def test_order_is_random_and_independent_of_partitioning(spark, corpus):
    mixture = mix_sources(corpus).select("doc_id", "shuffle_key").collect()
    ids = np.array([row.doc_id for row in mixture])
    assert (
        abs(np.corrcoef(ids[:-1], ids[1:])[0, 1]) < 0.03
        and (ids[:-1] == ids[1:]).sum() < 10
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert Counter(
            mix_sources(corpus.repartition(3)).select("doc_id", "shuffle_key").collect()
        ) == Counter(mixture)


def test_heavily_duplicated_rows_are_sampled_and_shuffled_independently(
    spark, as_if_large
):
    ids = when(col("id") % 3 > 0, col("id")).alias("doc_id")
    docs = spark.range(12_000).select(
        ids, lit("x").alias("text"), lit("web").alias("source")
    )
    mixture = rows(mix_sources(docs, epochs=0.5), "doc_id", "copy", "shuffle_key")
    copies = Counter(copy for doc_id, copy, _ in mixture if doc_id is None)
    assert copies.total() == pytest.approx(2_000, rel=0.07)
    assert copies[0] == pytest.approx(4_000 * (1 - math.exp(-0.5)), rel=0.07)
    assert len({key for *_, key in mixture}) == len(mixture)
    assert (
        rows(
            mix_sources(docs.repartition(3), epochs=0.5),
            "doc_id",
            "copy",
            "shuffle_key",
        )
        == mixture
    )


def test_rows_differing_by_one_microsecond_remain_distinct(spark):
    docs = spark.range(20).selectExpr(
        "1 AS doc_id", "'x' AS text", "'web' AS source", "timestamp_micros(id) AS seen"
    )
    assert rows(mix_sources(docs, epochs=20).select(docs.columns).distinct()) == rows(
        docs
    )


def test_only_heavily_upsampled_sources_are_repartitioned_before_replication(corpus):
    def get_partition_keys(epochs: float) -> set[str]:
        return set(
            re.findall(
                r"hashpartitioning\((\w+)", plan_of(mix_sources(corpus, epochs=epochs))
            )
        )

    assert get_partition_keys(2) == {"shuffle_key"} and get_partition_keys(100) == {
        "draw",
        "shuffle_key",
    }


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, as_if_large):
    records = [(None, "x", None), (1, None, None), (2, "", "no size")] + [
        (3, "y" * 1_000, "long")
    ] * 1_000
    docs = with_clashing_columns(create_local_df(spark, records, SCHEMA)).withColumn(
        "rate", lit("own")
    )
    mixed_df = mix_sources(
        docs, {None: 1, "long": 20_000, "no size": 1}, annotate=False
    )
    assert mixed_df.dtypes == docs.dtypes
    assert set(rows(mixed_df.filter("source IS NULL"), "doc_id", "rate")) == {
        (None, "own"),
        (1, "own"),
    }
    assert mixed_df.filter("doc_id = 2").isEmpty() and mixed_df.filter(
        "doc_id = 3"
    ).count() == pytest.approx(1_000, rel=0.1)
    assert dict(mix_sources(docs).dtypes)["rate"] == "double"


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(
    spark, corpus
):
    assert (
        rows(mix_sources(create_local_df(spark, [], SCHEMA)))
        == rows(mix_sources(corpus, {}))
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(corpus, {"web": -1})
