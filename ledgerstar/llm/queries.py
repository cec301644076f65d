"""Queries that apply each operator to a full table in a corpus folder, using the production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerstar.llm.corpus import is_held_out, read_table, read_texts
from ledgerstar.llm.embedding_duplicates import find_embedding_duplicate_groups
from ledgerstar.llm.language import (
    LanguageModel,
    calibrated,
    identify_languages,
    train_language_model,
    with_nearest_centroid,
)
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.near_duplicates import find_near_duplicate_groups
from ledgerstar.llm.packing import pack_sequences
from ledgerstar.llm.token_counts import count_tokens
from ledgerstar.llm.tokenizer import Tokenizer
from ledgerstar.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ledgerstar.llm.url_filter import classify_urls
from ledgerstar.scratch import materialize

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
TOKEN_LIMIT = 1_024
VOCABULARY_FILE = "byte_bpe_50k.json"
# The same vocabulary in the format that encodes fastest. Used alone, it treats special token strings as ordinary text.
VOCABULARY_RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance up to 3)."""
    return find_near_duplicate_groups(read_texts(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and duplicate group, matching within its label at cosine similarity >= 0.98."""
    return find_embedding_duplicate_groups(read_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Hosts are used as written in the URL."""
    classified_df = classify_urls(
        read_table(spark, folder, "pages"),
        allow=ALLOWED_URLS,
        block=BLOCKED_URLS,
        bare_hosts=False,
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its cosine similarity, and whether it was rejected as too low."""
    docs = read_texts(spark, folder)
    model = build_language_model(docs, calibrate=False)
    # Compute nearest centroids once and reuse them for both rejection threshold calibration and prediction.
    nearest_df = materialize(
        with_nearest_centroid(docs, model).select("doc_id", "label", "nearest"),
        "nearest-languages",
    )
    model = calibrated(model, nearest_df.filter(~is_held_out()))
    predictions_df = identify_languages(nearest_df, model, nearest_column="nearest")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens."""
    return pack_sequences(with_token_lengths(read_texts(spark, folder)))


def document_token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the limit. Pass ``cache`` to reuse earlier counts."""
    tokenizer = Tokenizer.from_file(VOCABULARY_FILE, same_as=VOCABULARY_RANKS_FILE)
    counts_df = count_tokens(read_table(spark, folder, "documents"), tokenizer, cache)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is predicted to be toxic."""
    scored_df = score_toxicity(
        read_texts(spark, folder), build_toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_language_model(docs: DataFrame, *, calibrate: bool = True) -> LanguageModel:
    """Train a language identification model, excluding held-out documents."""
    return train_language_model(docs.filter(~is_held_out()), calibrate=calibrate)


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding held-out documents."""
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), labels_df)


def with_token_lengths(docs: DataFrame) -> DataFrame:
    """Add or replace ``n_tokens``, counted during the scan."""
    return docs.withColumn(
        "n_tokens", Tokenizer.from_file(VOCABULARY_RANKS_FILE).count("text")
    )


def with_token_ids(docs: DataFrame) -> DataFrame:
    """Add or replace ``token_ids``, using the same tokenizer as ``with_token_lengths``."""
    return docs.withColumn(
        "token_ids", Tokenizer.from_file(VOCABULARY_RANKS_FILE).encode("text")
    )
