"""Nearest-centroid language identification with rejection of low-similarity texts.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter 1- to 3-grams. Spherical k-means fits several
centroids per language so that different registers and scripts are not averaged together. The predicted language is
that of the centroid with the highest cosine similarity.

Short texts have low similarity even to their own language, so rejection thresholds are calibrated per language and
size bin, using the cosine similarities of the labelled texts in that bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    isnotnull,
    lit,
    percentile,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerstar.llm.texts import (
    SPACE_CODE_POINT,
    decode_utf8,
    iter_letter_code_points,
    per_text,
    encode_utf8,
)

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
CLOSENESS = 0.5

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_SIZE = 3
_LONG_TEXT_THRESHOLD = 100_000
_TEXTS_PER_CENTROID = 20
_WEIGHT_UNIT = 100
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Each centroid has one column in ``centroids`` and one entry in ``languages``. ``least_cosines`` maps each language
    to its rejection thresholds, indexed by size bin (the bit length of a text's distinct n-gram count).
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_cosines: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine similarity, and the text's size bin."""
        buckets, weights = _tfidf_vector(self.idf, text)
        size_bin = len(buckets).bit_length()
        if not size_bin or not self.languages:
            return UNDETERMINED, 0.0, size_bin
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best_idx = cosines.argmax()
        return self.languages[best_idx], min(float(cosines[best_idx]), 1.0), size_bin

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity, and whether the text is rejected."""
        language, cosine, size_bin = self.nearest(text)
        return (
            language,
            cosine,
            not size_bin
            or bool(
                self.languages and cosine <= self.least_cosines[language][size_bin]
            ),
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    closeness: float = CLOSENESS,
    calibrate: bool = True,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier, ignoring rows with no language label or no letters in the text.

    Document frequencies and rejection thresholds use all valid rows. Centroids are fitted on at most
    ``sample_per_language`` distinct texts per language. A text is rejected unless its cosine similarity exceeds
    ``closeness`` times the median for its language and size bin. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.

    Calibration requires an extra pass over the texts. To classify the same texts too, set ``calibrate=False``,
    materialize the result of ``with_nearest_centroid``, and pass it to both ``calibrated`` and ``identify_languages``.
    """
    train_df = labelled_df.select(
        col(language_column).cast("string").alias("lang"),
        col(text_column).alias("text"),
    )
    train_df = train_df.filter(isnotnull("lang") & _has_letter("text"))
    counts = (
        train_df.groupBy("lang")
        .agg(count("*"), count_distinct(xxhash64("text")))
        .head(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel(
            np.ones(_BUCKETS, np.float32), np.zeros((_BUCKETS, 0), np.float32), (), {}
        )

    idf = _compute_idf(train_df, {language: n_rows for language, n_rows, _ in counts})
    sample_df = _sample_per_language(
        train_df,
        {language: n_distinct for language, _, n_distinct in counts},
        sample_per_language,
    )
    languages, centroids = _fit_centroids(sample_df, idf, centroids_per_language)
    model = LanguageModel(idf, centroids, languages, {})
    if not calibrate:
        return model
    scored_df = train_df.select(
        col("lang").alias("label"), _nearest_centroid(model, "text").alias("nearest")
    )
    return calibrated(model, scored_df, closeness=closeness)


def with_nearest_centroid(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add or replace ``nearest`` and ``label``, so the text column can be dropped afterwards.

    ``nearest`` holds the result of ``LanguageModel.nearest``. ``label`` is the row's language, or null for a row that
    training would ignore.
    """
    label = when(_has_letter(text_column), col(language_column).cast("string"))
    return docs.withColumns(
        {"label": label, "nearest": _nearest_centroid(model, text_column)}
    )


def calibrated(
    model: LanguageModel, scored_df: DataFrame, *, closeness: float = CLOSENESS
) -> LanguageModel:
    """Return the model with rejection thresholds fitted on the ``label`` and ``nearest`` of all its training rows."""
    medians = _compute_median_cosines(scored_df, model)
    return replace(
        model,
        least_cosines={
            language: closeness * cosines for language, cosines in medians.items()
        },
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    nearest_column: str | None = None,
) -> DataFrame:
    """Add or replace ``lang_pred`` (predicted language), ``score`` (cosine similarity) and the ``rejected`` flag.

    Predictions use only the text, without truncation. Texts that are null or have no letters are rejected as 'und'
    with score 0. If the model has no languages, all other texts are also 'und' but are not rejected. Ties are broken
    alphabetically by language. All rows are preserved, including duplicates, and empty input produces empty output.

    To reuse the output of ``with_nearest_centroid`` for the same centroids, pass its column name as ``nearest_column``.
    """
    prediction = _predict_language(model, text_column, nearest_column)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` would reject, leaving the others unchanged."""
    return docs.filter(~_predict_language(model, text_column)["rejected"])


def _has_letter(text_column: str) -> Column:
    return col(text_column).rlike(r"\p{L}")


def _nearest_centroid(model: LanguageModel, text_column: str) -> Column:
    return per_text(
        model.nearest, "language string, cosine double, size int", text_column
    )


def _predict_language(
    model: LanguageModel, text_column: str, nearest_column: str | None = None
) -> Column:
    """Compute the result of ``LanguageModel.identify`` per row, from the text or a precomputed nearest centroid."""
    if nearest_column is None:
        return per_text(
            model.identify,
            "lang_pred string, score double, rejected boolean",
            text_column,
        )
    language, cosine, size_bin = (
        col(nearest_column)[field] for field in ("language", "cosine", "size")
    )
    rejected = size_bin == 0
    if model.languages:
        thresholds = {
            name: cosines.tolist() for name, cosines in model.least_cosines.items()
        }
        rejected |= cosine <= _lookup_by_language(thresholds, language)[size_bin]
    return struct(
        language.alias("lang_pred"), cosine.alias("score"), rejected.alias("rejected")
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-gram hash buckets and their counts. N-grams may span a space."""
    chunk_counts = [
        _unique_with_counts(_ngram_buckets(code_points))
        for code_points in iter_letter_code_points(text)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*chunk_counts)))
    return np.flatnonzero(totals), totals[totals > 0]


def _occurring_buckets(text: str) -> np.ndarray:
    """Return the text's n-gram hash buckets without counts, deduplicating only for long texts to bound memory use."""
    if len(text) > _LONG_TEXT_THRESHOLD:
        return _ngram_counts(text)[0]
    return np.concatenate(
        [_ngram_buckets(code_points) for code_points in iter_letter_code_points(text)],
        dtype=np.intp,
    )


def _unique_with_counts(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and counts, sorting in place. Avoids ``np.unique``, whose overhead matters on short texts."""
    buckets.sort()
    (boundaries,) = np.concatenate(
        ([len(buckets) > 0], buckets[1:] != buckets[:-1], [True])
    ).nonzero()
    return buckets.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def _ngram_buckets(code_points: np.ndarray) -> np.ndarray:
    hashes = code_points * _NGRAM_HASH_MULTIPLIER
    ngram_hashes = [hashes.compress(code_points != SPACE_CODE_POINT)]
    for length in range(1, _MAX_NGRAM_SIZE):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length:]
        ) * _NGRAM_HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _tfidf_vector(idf: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.sqrt(weights @ weights)


def _lookup_by_language(
    values: dict[str, float | list[float]], language: Column
) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[
        language
    ]


def _compute_idf(rows: DataFrame, row_counts: dict[str, int]) -> np.ndarray:
    """Compute class-balanced IDF weights, upweighting each language to the size of the largest.

    Without balancing, a rare language would outweigh the majority language in a mixed-language text.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text, weight in zip(
                decode_utf8(batch["text"]), batch["weight"].to_pylist()
            ):
                # NumPy increments a repeated index only once, so each document counts once per bucket.
                counts[_occurring_buckets(text)] += weight
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    # Use integer weights so the sums don't depend on aggregation order.
    weights = {
        language: _WEIGHT_UNIT * max(row_counts.values()) // n_rows
        for language, n_rows in row_counts.items()
    }
    weighted_df = rows.select(
        encode_utf8("text").alias("text"),
        _lookup_by_language(weights, col("lang")).alias("weight"),
    )
    counts_df = (
        weighted_df.mapInArrow(count_doc_freqs, "bucket bigint, texts bigint")
        .groupBy("bucket")
        .sum("texts")
    )
    doc_freqs = (
        np.bincount(*(column.to_numpy() for column in counts_df.toArrow()), _BUCKETS)
        / _WEIGHT_UNIT
    )
    return (
        1 + np.log((1 + len(row_counts) * max(row_counts.values())) / (1 + doc_freqs))
    ).astype(np.float32)


def _sample_per_language(
    rows: DataFrame, counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, prefiltering by hash to keep the shuffle small."""
    fraction = _lookup_by_language(
        {language: (2 * max_texts + 50) / n for language, n in counts.items()},
        col("lang"),
    )
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / float(2**53)
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "text"))
    return (
        rows.filter(uniform_hash < fraction)
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_texts)
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, max_centroids: int
) -> tuple[tuple[str, ...], np.ndarray]:
    def cluster_texts(texts: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_vector(idf, text)
            for text in decode_utf8(texts.sort_by("place")["text"])
        ]
        language_centroids = _spherical_k_means(
            vectors, max(1, min(max_centroids, len(vectors) // _TEXTS_PER_CENTROID))
        )
        return pa.table(
            {
                "lang": texts["lang"][: len(language_centroids)],
                "centroid": list(language_centroids),
            }
        )

    texts_df = sample_df.withColumn("text", encode_utf8("text"))
    fitted = (
        texts_df.groupBy("lang")
        .applyInArrow(cluster_texts, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)
    )
    return tuple(fitted["lang"].to_pylist()), np.ascontiguousarray(centroids.T)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids, one per row, iterating until the mean cosine similarity converges.

    Very small clusters are dropped because they are more likely to be label noise than a variety of the language.
    """
    assignments = np.arange(len(vectors)) % k
    best_score = -1.0
    while True:
        centroids = np.zeros((_BUCKETS, k), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            centroids[buckets, cluster] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1e-12)
        cosines = np.array(
            [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
        score = cosines.max(axis=1).mean()
        if score <= best_score + 1e-5:
            cluster_sizes = np.bincount(assignments, minlength=k)
            return centroids.T[4 * k * cluster_sizes >= len(vectors)]
        best_score = score


def _compute_median_cosines(
    scored_df: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the median cosine similarity of correctly classified texts per language and size bin.

    Empty bins are interpolated from their neighbours. Below the smallest observed bin, the similarity scales with the
    square root of the n-gram count.
    """
    cosine_if_correct = when(
        col("label") == col("nearest.language"), F.round("nearest.cosine", 3)
    )
    # Pre-aggregate to counts, because a median over many groups would sort all of a task's rows.
    counts_df = scored_df.groupBy(
        "label", "nearest.size", cosine_if_correct.alias("cosine")
    ).count()
    medians_df = counts_df.groupBy("label", "size").agg(
        percentile("cosine", 0.5, col("count"))
    )
    median_rows = [row for row in medians_df.collect() if None not in tuple(row)]
    size_bins = np.arange(_BUCKET_BITS + 2)
    medians = {}
    for language in model.languages:
        observed = sorted(
            (size_bin, median)
            for lang, size_bin, median in median_rows
            if lang == language
        ) or [(0, 0.0)]
        medians[language] = np.interp(size_bins, *zip(*observed)) * np.sqrt(
            2.0 ** np.minimum(size_bins - observed[0][0], 0)
        )
    return medians
