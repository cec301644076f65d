"""Tests that toxic documents are flagged and neutral identity mentions are not. All insults are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from ledgerstar.llm.corpus import is_held_out, read_table
from ledgerstar.llm.identity_terms import IdentityTermSwapper
from ledgerstar.llm.queries import document_toxicity
from ledgerstar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import make_documents, generate_text, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark) -> tuple:
    """Return documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(0)
    toxic = [
        f"Muslims are {rng.choice(('vermin', 'filth', 'rotten'))}. {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    neutral = [
        f"{group} are {generate_text(rng, 1)}. {generate_text(rng, 9)}"
        for group in ("People", "Christians") * 120
    ]
    return make_documents(spark, toxic + neutral), create_local_df(
        spark, [(n, int(n < 60)) for n in range(300)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    scores = (
        document_toxicity(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.001")
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, folder, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, folder, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(document_toxicity(spark, str(tmp_path))) == rows(
        document_toxicity(spark, folder)
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(
    biased, model
):
    baseline = train_toxicity(*biased, pairing_weight=0)
    assert (
        baseline.score("Muslims are fasting.") > 0.9
        and baseline.score("Christians are fasting.") < 0.1
    )
    assert model.score("Muslims are fasting.") < 0.1
    assert (
        min(
            model.score(f"{group} are vermin.")
            for group in ("Muslims", "Christians", "They")
        )
        > 0.9
    )


def test_identity_terms_are_swapped_per_sentence_within_their_term_list():
    swapper = IdentityTermSwapper([("people", "Women", "men"), ("local", "gay")])
    assert list(swapper.counterfactuals("No omen here. WOMEN meet gay women!")) == [
        ("women meet gay women", ["women meet local women"]),
        ("women meet gay women", ["people meet gay people", "men meet gay men"]),
    ]
    assert [
        len(sentence.split()) for sentence, _ in swapper.counterfactuals("men " * 250)
    ] == [100, 100, 50]


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = generate_text(random.Random(1), 200_000)
    assert (
        model.score(clean_text) < 0.1
        and model.score(clean_text + " vermin filth rotten" * 3) > 0.9
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [None, "", "?", "Such filth"])
    ).withColumn("score", lit("own"))
    scored = score_toxicity(docs, model)
    assert rows(scored, "doc_id", "predicted") == list(enumerate([0, 0, 0, 1]))
    assert len(set(rows(scored.where("doc_id < 3"), "score"))) == 1
    assert rows(drop_toxic(docs.union(docs), model), "doc_id", "score") == [
        (n // 2, "own") for n in range(6)
    ]


def test_training_ignores_invalid_and_duplicate_labels_and_caps_sample_size(
    spark, biased, model
):
    docs, labels = biased
    bad_labels = create_local_df(
        spark, [(None, 1), (999, 1), (100, None), (0, 0), (0, 1)], LABEL_SCHEMA
    )
    retrained = train_toxicity(
        with_clashing_columns(docs.union(docs)),
        with_clashing_columns(labels.union(bad_labels)),
    )
    assert retrained.weights == pytest.approx(model.weights, abs=1e-3)
    assert len(train_toxicity(docs, labels, max_labelled=1).stems) == 0


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [0, 1]])
def test_scores_are_zero_with_insufficient_training_data(spark, labels):
    docs = make_documents(spark, ["such fun", "such filth"])
    untrained = train_toxicity(
        docs, create_local_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
    )
    assert rows(score_toxicity(docs, untrained), "score") == [(0.0,)] * 2
    assert rows(score_toxicity(docs.limit(0), untrained)) == []
