"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on stems: words and word prefixes of at least three letters. It uses only stems that
are more frequent in toxic texts, so benign words can't offset an insult.

Identity terms are overrepresented in abusive text, so a naive model learns to flag the terms themselves. To counter
this, each labelled sentence with an identity term is paired with counterfactuals that swap in other terms, and the
loss includes the squared difference between their logits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from ledgerstar.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from ledgerstar.llm.optimise import minimise
from ledgerstar.llm.texts import (
    SPACE_CODE_POINT,
    decode_utf8,
    iter_letter_code_points,
    per_text,
    splitmix64,
    encode_utf8,
)
from ledgerstar.scratch import materialize

MAX_LABELLED = 20_000
MAX_STEMS = 2_048
PAIRING_WEIGHT = 4.0
PASSAGE_WORDS = 500
THRESHOLD = 0.5

_BUCKET_BITS = 22
_CODE_POINT_BITS = 21
_MIN_STEM_LENGTH = 3
_MIN_LIFT = 2
# A stem's feature value saturates once it prefixes one word in 25. Text length is smoothed by adding 100 words, so
# that one occurrence in a short text doesn't outweigh several in a long one.
_WORDS_PER_STEM, _ADDED_WORDS = 25, 100
_RIDGE = 3.0
_INTERCEPT_RIDGE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected stems' hash buckets in ascending order, their weights and the intercept."""

    stems: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Return the maximum score over the text's passages, so that abuse isn't diluted in a long document."""
        buckets, n_words = _stem_buckets(text)
        passages = np.array_split(buckets, math.ceil(n_words / PASSAGE_WORDS) or 1)
        features = (
            _extract_features(self.stems, passage, n_words / len(passages))
            for passage in passages
        )
        return float(
            _sigmoid(
                self.intercept
                + max(values @ self.weights[indices] for indices, values in features)
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = MAX_LABELLED,
    max_stems: int = MAX_STEMS,
    pairing_weight: float = PAIRING_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of at most ``max_labelled`` labelled documents, sampled by a hash of their ids.

    Class weights are balanced. Null labels and labels with no matching document are ignored. Identical texts are
    deduplicated, and count as toxic if any of their labels is toxic. If either class is empty or no stem is
    predictive, the model classifies every text as non-toxic.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    sample = _sample_labelled_texts(texts, valid_labels, max_labelled)
    stems, llr_scores = _select_predictive_stems(sample, max_stems)

    sparse_vector_schema = "places array<bigint>, values array<double>"
    features = per_text(
        lambda text: _extract_features(stems, *_stem_buckets(text)),
        sparse_vector_schema,
        "text",
    )
    examples = sample.select(
        "toxic", xxhash64("text").alias("order"), features.alias("features")
    ).toArrow()
    penalty_matrix = pairing_weight * _build_swap_penalty_matrix(
        sample, stems, IdentityTermSwapper(identity_terms)
    )
    return ToxicityModel(
        stems, *_fit_classifier(examples.sort_by("order"), llr_scores, penalty_matrix)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text, which is never truncated. Null or empty text scores the same as any text
    with no predictive stems. All rows are preserved, including duplicates, and empty input produces empty output.
    """
    score = per_text(model.score, "double", text_column)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` classifies as non-toxic, unchanged."""
    return docs.filter(per_text(model.score, "double", text_column) < threshold)


def _stem_buckets(text: str) -> tuple[np.ndarray, int]:
    """Return the hash buckets of a text's stems, in order, and its word count.

    A stem's hash is the sum of the hashes of its (letter, position) pairs, so one cumulative sum yields all of them.
    """
    buckets, n_words = [], 0
    for code_points in iter_letter_code_points(text):
        space_indices = np.flatnonzero(code_points == SPACE_CODE_POINT)
        preceding_space = np.repeat(space_indices[:-1], np.diff(space_indices))
        positions = np.arange(1, len(code_points)) - preceding_space
        prefix_sums = np.zeros(len(code_points), np.uint64)
        np.cumsum(
            splitmix64(
                (positions << _CODE_POINT_BITS | code_points[1:]).view(np.uint64)
            ),
            out=prefix_sums[1:],
        )
        hashes = (prefix_sums[1:] - prefix_sums[preceding_space])[
            positions >= _MIN_STEM_LENGTH
        ]
        buckets.append((hashes >> (64 - _BUCKET_BITS)).astype(np.int32))
        n_words += len(space_indices) - 1
    return np.concatenate(buckets), n_words


def _extract_features(
    stems: np.ndarray, text_buckets: np.ndarray, n_words: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse vector: indices into ``stems`` and their saturated, length-normalised term frequencies."""
    buckets, counts = np.unique(text_buckets, return_counts=True)
    indices = np.searchsorted(stems, buckets)
    in_vocabulary = np.append(stems, -1)[indices] == buckets
    counts = counts[in_vocabulary]
    return indices[in_vocabulary], _ADDED_WORDS * counts / (
        _WORDS_PER_STEM * counts + n_words + _ADDED_WORDS
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample ``text`` and ``toxic`` rows. The ids are sampled first and broadcast, so no other text is shuffled."""
    matched_labels = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id").limit(sample_size)
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return materialize(sample, "labelled-texts")


def _select_predictive_stems(
    sample: DataFrame, max_stems: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems most associated with toxic texts by log-likelihood ratio (LLR), and their LLR scores."""
    n_toxic, n_clean = (
        max(n, 1)
        for n in sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    llr = toxic * log(toxic / n_toxic / pooled_rate) + clean * log(
        greatest(clean, lit(1)) / n_clean / pooled_rate
    )
    distinct_stems = per_text(
        lambda text: np.unique(_stem_buckets(text)[0]), "array<int>", "text"
    )
    top_stems = (
        sample.select(toxic, explode(distinct_stems).alias("stem"))
        .groupBy("stem")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
        .filter((toxic > 1) & (toxic / n_toxic > _MIN_LIFT * clean / n_clean))
        .select("stem", llr.alias("evidence"))
        .orderBy(desc("evidence"), "stem")
        .limit(max_stems)
        .toArrow()
        .sort_by("stem")
    )
    return top_stems["stem"].to_numpy(), top_stems["evidence"].to_numpy()


def _build_swap_penalty_matrix(
    sample: DataFrame, stems: np.ndarray, swapper: IdentityTermSwapper
) -> np.ndarray:
    """Build M such that ``weights @ M @ weights`` sums each sentence's mean squared logit change under term swaps."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(stems), len(stems)))
        for text in (text for batch in batches for text in decode_utf8(batch["text"])):
            for sentence, counterfactuals in swapper.counterfactuals(text):
                features = (
                    _extract_features(stems, *_stem_buckets(variant))
                    for variant in (sentence, *counterfactuals)
                )
                vectors = np.array(
                    [
                        np.bincount(indices, values, len(stems))
                        for indices, values in features
                    ]
                )
                changed_indices = np.flatnonzero((vectors != vectors[0]).any(axis=0))
                deltas = vectors[1:, changed_indices] - vectors[0, changed_indices]
                sums[np.ix_(changed_indices, changed_indices)] += (
                    deltas.T @ deltas / max(len(counterfactuals), 1)
                )
        a, b = np.nonzero(sums)
        yield pa.record_batch({"a": a, "b": b, "product": sums[a, b]})

    products = sample.select(encode_utf8("text").alias("text")).mapInArrow(
        sum_outer_products, "a bigint, b bigint, product double"
    )
    a, b, totals = (
        column.to_numpy()
        for column in products.groupBy("a", "b").sum("product").toArrow()
    )
    matrix = np.zeros((len(stems), len(stems)))
    matrix[a, b] = totals
    return matrix


def _fit_classifier(
    examples: pa.Table, llr_scores: np.ndarray, penalty_matrix: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and intercept. Stems with higher LLR scores get weaker L2 regularisation."""
    is_toxic = examples["toxic"].to_numpy()
    if is_toxic.all() or not len(llr_scores):
        return np.zeros(len(llr_scores)), -np.inf
    arrays = examples["features"].combine_chunks().flatten()
    row_indices, (indices, values) = arrays[0].value_parent_indices().to_numpy(), (
        array.flatten().to_numpy() for array in arrays
    )
    sample_weights = np.where(is_toxic, (~is_toxic).sum() / is_toxic.sum(), 1.0)
    scale = np.sqrt(llr_scores / _RIDGE)
    penalised_indices = np.flatnonzero(penalty_matrix.diagonal())
    penalty_matrix = penalty_matrix[:, penalised_indices]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights = params[:-1]
        intercept = params[-1]
        weights = scaled_weights * scale
        logits = intercept + np.bincount(
            row_indices, values * weights[indices], len(is_toxic)
        )
        residuals = sample_weights * (_sigmoid(logits) - is_toxic)
        pairing_gradient = penalty_matrix @ weights[penalised_indices]
        log_loss = sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        penalty = (
            weights @ pairing_gradient
            + scaled_weights @ scaled_weights
            + _INTERCEPT_RIDGE * intercept**2
        )
        gradient = (
            scale
            * (
                np.bincount(indices, values * residuals[row_indices], len(scale))
                + pairing_gradient
            )
            + scaled_weights
        )
        return log_loss + penalty / 2, np.append(
            gradient, residuals.sum() + _INTERCEPT_RIDGE * intercept
        )

    fitted_params = minimise(loss_and_gradient, len(scale) + 1)
    return fitted_params[:-1] * scale, float(fitted_params[-1])
