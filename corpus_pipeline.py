"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result is materialized
to shared storage, so losing an executor only requires recomputing the current stage.

All stages accept full-length texts, null ids and duplicate rows, and return an empty DataFrame for empty input. All
but the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.corpus import read_texts
from ledgerstar.llm.language import drop_unidentified
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.near_duplicates import drop_near_duplicates
from ledgerstar.llm.packing import pack_sequences
from ledgerstar.llm.queries import (
    build_language_model,
    build_toxicity_model,
    with_token_ids,
    with_token_lengths,
)
from ledgerstar.llm.toxicity import drop_toxic
from ledgerstar.scratch import materialize, scratch_scope
from ledgerstar.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column or that contain no letters."""
    return drop_unidentified(docs, build_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size. Upsampled copies keep their original id."""
    return mix_sources(docs, annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into one row per sequence. Empty texts add no tokens."""
    return pack_sequences(with_token_lengths(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but include each sequence's ``token_ids`` alongside its provenance."""
    return pack_sequences(with_token_ids(docs), tokens_column="token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, token_ids: bool = False) -> DataFrame:
    """Run all stages on the corpus and return the training sequences, optionally with their token ids."""
    docs = read_texts(spark, sf_dir)
    stages = [*STAGES[:-1], ("token_packing", pack_tokens)] if token_ids else STAGES
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--token-ids", action="store_true", help="write each sequence's tokens too"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.corpus, token_ids=args.token_ids).write.parquet(args.output)


if __name__ == "__main__":
    main()
