"""Tests that token counts match the tokenizer library and that only cache misses are encoded."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from ledgerstar.llm.queries import VOCABULARY_FILE, VOCABULARY_RANKS_FILE
from ledgerstar.llm.token_counts import count_tokens
from ledgerstar.llm.tokenizer import Tokenizer
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import make_documents, with_clashing_columns

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TEXTS = (
    None,
    "",
    " ",
    "Hello",
    "hello",
    "hello ",
    "é",
    "é",
    "it's 🏦\r\n\n  x",
    "long text " * 50_000,
    "Hello",
)


def reference_tokenizer(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == SENTENCEPIECE_MODEL:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY_FILE)


@pytest.mark.parametrize(
    "name", [VOCABULARY_FILE, "word_bpe_49k.json", SENTENCEPIECE_MODEL]
)
def test_counts_match_reference_tokenizer(spark, name):
    texts = (*TEXTS, "a<|endoftext|>b</s>")
    encode = reference_tokenizer(name)
    expected = [
        (n, len((text or "").encode()), len(encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert (
        rows(count_tokens(make_documents(spark, texts), Tokenizer.from_file(name)))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "twin"),
    [(VOCABULARY_FILE, VOCABULARY_RANKS_FILE), (SENTENCEPIECE_MODEL, None)],
)
def test_token_ids_match_reference_tokenizer(spark, name, twin):
    encode = reference_tokenizer(name)
    token_ids = Tokenizer.from_file(name, same_as=twin).encode("text")
    actual = dict(make_documents(spark, TEXTS).select("doc_id", token_ids).collect())
    assert actual == {n: encode(text or "") for n, text in enumerate(TEXTS)}


def test_rank_file_counts_match_vocabulary_file_counts(spark, tokenizer):
    docs = make_documents(spark, (*TEXTS, "x" * 200_000, " " * 2_000_000 + "x"))
    rank_file_counts = docs.select(
        "doc_id", Tokenizer.from_file(VOCABULARY_RANKS_FILE).count("text")
    )
    assert rows(rank_file_counts) == rows(
        docs.select("doc_id", tokenizer.count("text"))
    )


def test_fast_path_counts_match_reference_tokenizer(spark, sample_data):
    rng = random.Random(0)
    encode = reference_tokenizer(VOCABULARY_FILE)
    parts = (*"   \n\n\t\x1c\x85\xa0\u2028a_7²é\u0301.'", "'s", "the") * 9 + (
        "語",
        "🏦",
        "<|endoftext|>",
    )
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(20_000)]
    texts += [
        "a{0}'s {0}1{0}.{0}  {0}\n\n{0}".format(chr(codepoint))
        for codepoint in range(0x2100)
    ]
    texts += pq.read_table(sample_data / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    counts = count_tokens(
        make_documents(spark, texts),
        Tokenizer.from_file(VOCABULARY_FILE, same_as=VOCABULARY_RANKS_FILE),
    )
    assert rows(counts, "doc_id", "n_tokens") == [
        (n, len(encode(text))) for n, text in enumerate(texts)
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, tmp_path
):
    cache_partition = f"{tmp_path}/tokenizer={tokenizer.digest}"
    # Seed the cache with an impossible count, duplicated to simulate two concurrent writers.
    cache_entries = [(hashlib.sha256(b"known").digest(), 777)] * 2
    create_local_df(
        spark, cache_entries, "digest binary, n_tokens bigint"
    ).write.parquet(cache_partition)
    docs = make_documents(spark, ["known", "new", "new", None, ""])
    for _ in range(2):
        counts = count_tokens(docs, tokenizer, str(tmp_path))
        assert rows(counts, "doc_id", "n_tokens") == list(enumerate([777, 1, 1, 0, 0]))
        assert (
            spark.read.parquet(cache_partition, recursiveFileLookup=True).count() == 4
        )
    assert rows(
        count_tokens(docs, Tokenizer.from_file(SENTENCEPIECE_MODEL), str(tmp_path)),
        "doc_id",
        "n_tokens",
    )[0] == (0, 1)


def test_texts_equal_after_normalisation_share_a_cache_entry(
    spark, tokenizer, tmp_path
):
    counts = count_tokens(
        make_documents(spark, ["a ", "  a"]), tokenizer, str(tmp_path), normalise=trim
    )
    assert rows(counts) == [(0, 1, 1), (1, 1, 1)]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 1


def test_handles_duplicate_rows_null_ids_and_empty_tables(
    spark, tokenizer, as_if_large
):
    records = [(None, "a b")] + [(1, "a")] * 2_000
    docs = with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, text string")
    )
    assert rows(count_tokens(docs, tokenizer)) == [(None, 3, 2)] + [(1, 1, 1)] * 2_000
    assert rows(count_tokens(docs.limit(0), tokenizer)) == []
