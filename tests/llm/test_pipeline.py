"""Tests for the chained pipeline stages, and for the queries on empty or null-only corpora."""

import random

import pytest
from pyspark.sql.functions import explode

import corpus_pipeline
from ledgerstar.llm import queries
from ledgerstar.llm.corpus import read_table
from ledgerstar.scratch import materialize
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import generate_text, with_clashing_columns

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
CLEAN = range(120)
TOXIC = range(120, 150)
UNIDENTIFIED = range(150, 154)
COPIES = range(154, 164)


def write_corpus(spark, folder, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = with_clashing_columns(create_local_df(spark, tables.get(name, []), schema))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(0)
    texts = [(generate_text(rng, 90, lang), lang) for lang in ("aa", "bb") * 60]
    # Synthetic toxic documents.
    texts += [(f"{generate_text(rng, 60)} vermin filth", "aa") for _ in TOXIC]
    texts += [
        (None, "aa"),
        ("", None),
        ("1 2 3", "bb"),
        (generate_text(rng, 90, "cc"), None),
    ]
    texts += [(text.upper() + "\n", lang) for text, lang in texts[:20:2]]
    records = [
        (n, text, lang, rng.choice(("web", "web", "books", None)))
        for n, (text, lang) in enumerate(texts)
    ]
    labels = [(n, int(n in TOXIC)) for n in range(0, 150, 2)]
    folder = write_corpus(
        spark, tmp_path, documents=records + records[:1], labels=labels
    )

    results = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    docs, *filtered, mixed, packed = results
    assert all(result.dtypes == docs.dtypes for result in (*filtered, mixed))
    assert [[n for (n,) in rows(result, "doc_id")] for result in filtered] == [
        [0, *CLEAN, *UNIDENTIFIED, *COPIES],
        [0, *CLEAN, *COPIES],
        [*CLEAN],
    ]
    assert mixed.count() > mixed.select("doc_id").distinct().count()
    segments = [
        segment for row in packed.collect() for segment in zip(row.doc_ids, row.lengths)
    ]
    assert sorted(segments) == rows(
        queries.with_token_lengths(mixed), "doc_id", "n_tokens"
    )
    assert rows(corpus_pipeline.run(spark, folder)) == rows(packed)
    packed_tokens = corpus_pipeline.pack_tokens(spark, mixed, folder)
    token = explode("token_ids")
    assert rows(packed_tokens.select(token)) == rows(
        queries.with_token_ids(mixed).select(token)
    )


@pytest.mark.parametrize(
    "records", [[], [(None,), (1,)]], ids=["no rows", "only nulls"]
)
def test_queries_handle_empty_and_null_only_corpora(spark, tmp_path, records):
    folder = write_corpus(spark, tmp_path, **dict.fromkeys(TABLE_SCHEMAS, records))
    per_row_queries = (
        queries.document_groups,
        queries.vector_groups,
        queries.url_verdicts,
        queries.document_languages,
    )
    for query in (
        *per_row_queries,
        queries.document_token_counts,
        queries.document_toxicity,
    ):
        assert len(query(spark, folder).collect()) == len(records)
    for query in (
        queries.source_mixture,
        queries.training_sequences,
        corpus_pipeline.run,
    ):
        assert query(spark, folder).collect() == []
