"""Token counting, cached by content digest to avoid re-encoding a text with the same tokenizer.

The cache is plain Parquet, with one folder per tokenizer digest and one row per content digest. Each job appends its
own subfolder, so jobs can share a cache. Concurrent jobs that encode the same cache miss write identical rows, which
are deduplicated on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, octet_length, sha2, unhex

from ledgerstar.llm.tokenizer import Tokenizer
from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize, scratch_folder
from ledgerstar.session import create_local_df
from ledgerstar.sources.folders import Folder

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: str | None = None,
    *,
    normalise: Callable[[Column], Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the ``n_bytes`` and ``n_tokens`` of its normalised text.

    Counts are looked up in the ``cache`` folder (a new one by default), and distinct cache misses are encoded and
    appended to it. By default, normalisation only replaces null with an empty string, since tokenizers are sensitive
    to case and whitespace. Pass ``normalise`` for further normalisation; it runs before both hashing and encoding.

    Texts are never truncated. Duplicate rows and rows with a null id are preserved, and empty input produces
    empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache_folder = Folder(spark, cache or scratch_folder(spark, "token-cache"))
    partition = f"tokenizer={tokenizer.digest}"
    text = coalesce(normalise(col(text_column)) if normalise else text_column, lit(""))
    texts = docs.select(
        col(id_column).alias("id"),
        text.alias("text"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    digests = texts.select(
        "id", "digest", octet_length("text").cast("bigint").alias("n_bytes")
    )
    digests = materialize(digests, "digests")

    cache_misses = (
        digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, cache_folder, partition), "digest", "anti")
    )
    cache_misses = materialize(cache_misses, "misses")
    if not cache_misses.isEmpty():
        # Deduplicate map-side. With few cache misses, Spark pushes the semi join down, so hits aren't shuffled.
        uncached_texts = (
            texts.groupBy("digest")
            .agg(first("text").alias("text"))
            .join(cache_misses, "digest", "semi")
        )
        new_counts = uncached_texts.select(
            "digest", tokenizer.count("text").alias("n_tokens")
        )
        new_counts.write.parquet(cache_folder.path(f"{partition}/{uuid.uuid4().hex}"))

    token_counts = lookup_join(
        digests, _read_cached_counts(spark, cache_folder, partition), "digest"
    )
    return token_counts.select(col("id").alias(id_column), "n_bytes", "n_tokens")


def _read_cached_counts(
    spark: SparkSession, cache_folder: Folder, partition: str
) -> DataFrame:
    if not cache_folder.exists(partition):
        return create_local_df(spark, [], _CACHE_SCHEMA)
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        cache_folder.path(partition), recursiveFileLookup=True
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
