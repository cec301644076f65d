"""Tests for language identification on held-out documents and rejection of text unlike any known language."""

import random
import sys
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerstar.llm import language
from ledgerstar.llm.corpus import is_held_out, read_table
from ledgerstar.llm.language import (
    calibrated,
    drop_unidentified,
    identify_languages,
    train_language_model,
    with_nearest_centroid,
)
from ledgerstar.llm.queries import document_languages, build_language_model
from ledgerstar.llm.texts import iter_letter_code_points, per_text
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "lang string, text string"
TO_GREEK = str.maketrans("theingadrosuw", "τηεινγαδροσυω")
# Synthetic edge cases: no letters, irregular lowercasing, supplementary Unicode planes, and multi-chunk text.
EDGE_CASE_TEXTS = [
    "",
    " 1, 2 ",
    "a",
    "ΟΔΟΣ ΣΤΟ Σ",
    "İSTANBUL ẞ ǅ",
    "a\0b \ufffd 🙂 𐐀",
    "𠀀𠀁 \U000e0067Z",
    "Ab, cd " * 90_000,
]


def reference_letter_codes(text: str) -> list[int]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    return [ord(char) for char in " ".join(["", *words, ""])]


def plain_gram_counts(text: str) -> Counter:
    return Counter(
        bucket
        for codes in iter_letter_code_points(text)
        for bucket in language._ngram_buckets(codes).tolist()
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Build training data for two of the three synthetic languages. The first also appears in a second script."""
    rng = random.Random(0)
    samples = [
        (lang, generate_text(rng, round(200 ** rng.random()), lang))
        for lang in ("aa", "bb") * 150
    ]
    samples += [(lang, text.translate(TO_GREEK)) for lang, text in samples[:200:2]]
    samples += [
        (None, generate_text(rng, 50, "cc")),
        ("cc", None),
        ("cc", "123"),
        *samples[1:2] * 100,
    ]
    return with_clashing_columns(create_local_df(spark, samples, SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_per_language=120)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_data
):
    folder = str(sample_data / "sf0.01")
    predictions = (
        document_languages(spark, folder)
        .join(read_table(spark, folder, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1_000 and predictions.score.between(0, 1).all()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.98 and held_out.rejected.mean() <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_data):
    docs = read_table(spark, str(sample_data / "sf0.001"), "documents")
    relabelled_df = docs.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    ).repartition(3)
    expected_df, actual_df = (
        identify_languages(docs, build_language_model(df))
        for df in (docs, relabelled_df)
    )
    assert rows(expected_df) == rows(actual_df)


def test_each_script_of_a_language_has_separate_centroids(labelled, model):
    text = generate_text(random.Random(1), 100)
    baseline_model = train_language_model(labelled, centroids_per_language=1)
    for variant in (text, text.translate(TO_GREEK)):
        lang, cosine, rejected = model.identify(variant)
        assert (
            lang == "aa"
            and cosine > baseline_model.identify(variant)[1] + 0.1
            and not rejected
        )


@pytest.mark.parametrize("words", [3, 30, 300_000])
def test_rejects_only_unknown_languages_at_any_length(model, words):
    rng = random.Random(2)
    predictions = [
        model.identify(generate_text(rng, words, lang)) for lang in SYLLABLES
    ]
    assert [(lang, rejected) for lang, _, rejected in predictions[:2]] == [
        ("aa", False),
        ("bb", False),
    ]
    assert predictions[2][2] and model.identify("言語" * words)[2]


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.identify(
            generate_text(rng, 1_000, "aa") + generate_text(rng, 50_000, "bb")
        )[0]
        == "bb"
    )


def test_predicts_dominant_language_of_text_despite_class_imbalance(spark):
    rng = random.Random(4)
    imbalanced_samples = [
        (lang, generate_text(rng, 80, lang)) for lang in ["aa"] * 400 + ["bb"] * 20
    ]
    model = train_language_model(create_local_df(spark, imbalanced_samples, SCHEMA))
    assert (
        model.identify(
            f"{generate_text(rng, 300, 'aa')} {generate_text(rng, 40, 'bb')}"
        )[0]
        == "aa"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [None, "", "12 + 3 ²" * 100_000, "keitung ein schach"])
    )
    docs = docs.withColumn("score", lit("own"))
    assert (
        rows(identify_languages(docs, model).where("doc_id < 3"), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert (
        rows(drop_unidentified(docs.union(docs), model), "doc_id", "score")
        == [(3, "own")] * 2
    )


def test_untrained_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    untrained_model = train_language_model(create_local_df(spark, [], SCHEMA))
    result_df = identify_languages(
        make_documents(spark, ["some words", "1"]), untrained_model
    )
    assert rows(result_df, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]
    assert rows(identify_languages(make_documents(spark, []), untrained_model)) == []


def test_training_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        train_language_model(create_local_df(spark, [("aa", "a"), ("bb", "b")], SCHEMA))


def test_letter_code_points_match_reference_for_all_unicode():
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    for text in [
        *EDGE_CASE_TEXTS[:-1],
        *(all_chars[start : start + 16] for start in range(0, len(all_chars), 16)),
    ]:
        assert [codes.tolist() for codes in iter_letter_code_points(text)] == [
            reference_letter_codes(text)
        ]


def test_typical_text_skips_per_character_classification(model, monkeypatch):
    monkeypatch.delattr(np.strings, "isalpha")
    assert model.identify("Keitung ein SCHACH, geü 言語 🙂")[0] == "bb"


def test_ngram_counts_are_complete_and_sorted():
    for text in [*EDGE_CASE_TEXTS, generate_text(random.Random(5), 500, "bb")]:
        assert list(zip(*language._ngram_counts(text))) == sorted(
            plain_gram_counts(text).items()
        )


def test_document_frequency_counts_each_ngram_once_per_row(spark):
    texts = [*EDGE_CASE_TEXTS, *["the the the ing"] * 2]
    trained = train_language_model(
        create_local_df(spark, [("aa", text) for text in [None, *texts]], SCHEMA)
    )
    doc_ngrams = [counts for counts in map(plain_gram_counts, texts) if counts]
    frequencies = np.bincount(
        [bucket for counts in doc_ngrams for bucket in counts],
        minlength=len(trained.idf),
    )
    assert np.array_equal(
        trained.idf,
        (1 + np.log((1 + len(doc_ngrams)) / (1 + frequencies))).astype(np.float32),
    )


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with null IDs, labels and texts, wrong labels, an unknown language and duplicates."""
    rng = random.Random(6)
    folder = str(tmp_path_factory.mktemp("corpus"))
    samples = [
        (lang, generate_text(rng, round(200 ** rng.random()), lang))
        for lang in ("aa", "bb") * 100
    ]
    samples += [
        (lang, text)
        for lang in ("aa", "und", None)
        for text in [None, *EDGE_CASE_TEXTS[:-1]]
    ]
    samples += [
        (None, generate_text(rng, 50, "cc")),
        ("aa", generate_text(rng, 50, "bb")),
        ("bb", "1 " * 500 + "keitung"),
    ]
    records = [(i if i % 50 else None, *row) for i, row in enumerate(samples)]
    docs = create_local_df(spark, records + records[::3], f"doc_id bigint, {SCHEMA}")
    docs.withColumns({"label": lit("own"), "nearest": lit("own")}).write.parquet(
        f"{folder}/documents.parquet"
    )
    return folder


def test_stored_centroid_matches_agree_with_direct_identification(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    result_df = document_languages(spark, odd_corpus).drop("held_out")
    assert rows(result_df) == rows(
        identify_languages(docs, build_language_model(docs)), *result_df.columns
    )
    assert rows(result_df.where("score > 0").select("rejected").distinct()) == [
        (False,),
        (True,),
    ]


def test_rejection_thresholds_are_half_the_median_cosine_of_correct_predictions(
    labelled, model
):
    recalibrated = calibrated(
        replace(model, least_cosines={}), with_nearest_centroid(labelled, model)
    )
    cosines = defaultdict(list)
    for lang, text in rows(labelled, "lang", "text"):
        predicted_lang, cosine, size = model.nearest(text or "")
        if predicted_lang == lang:
            cosines[lang, size].append(round(cosine, 3))
    for (lang, size), scores in cosines.items():
        assert (
            recalibrated.least_cosines[lang][size]
            == model.least_cosines[lang][size]
            == pytest.approx(np.median(scores) / 2)
        )


def test_each_document_is_compared_with_centroids_once(spark, odd_corpus, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)

    def per_text_spy(function, *args):
        return per_text(lambda text: comparisons.add(1) or function(text), *args)

    monkeypatch.setattr(language, "per_text", per_text_spy)
    assert len(document_languages(spark, odd_corpus).collect()) == comparisons.value
