"""Score toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all word pairs. The
Nystroem method (Williams and Seeger, 2001) approximates it with a few hundred landmark words, which
reduces the model to a linear SVM. A sentence's margin is then a sum over its words, so each worker
evaluates the kernel once per distinct word and caches the result.

Labels may apply to single sentences or whole documents. In a toxic text, sentences containing cue
words are positive examples. All sentences in a clean text are negatives, and training selects among
them with hard negative mining.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from logweir.llm.arrays import (
    hash_ranges,
    mix64,
    offsets_to_segment_ids,
    reduce_segments,
)
from logweir.llm.cue_words import find_cues
from logweir.llm.string_kernel import Landmarks, Sentences
from logweir.llm.svm import fit_svm
from logweir.llm.tasks import Columns, annotate_documents, sample_per_label
from logweir.llm.texts import TextBatch, to_byte_buffers
from logweir.scratch import materialize

# Margins are clipped to this range before probability calibration.
_MARGIN_RANGE = -1.0, 2.0

_CACHE_SLOTS = 2**22


@dataclass
class ToxicityModel:
    """Landmark weights, a bias, and calibration coefficients that map margins to a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def score(self, texts: TextBatch) -> np.ndarray:
        features, top_indices = self.judge(Sentences.of(texts))
        return np.where(
            top_indices >= 0, _sigmoid(features @ self.calibration), 0.0
        ).round(5)

    def judge(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's calibration features and most toxic sentence index (-1 if none).

        The features are an intercept, the two highest margins (clipped) and the square root of the
        fraction of toxic sentences.
        """
        sums = reduce_segments(
            np.add, self._word_margins(sentences.words), sentences.word_offsets
        )
        margins = sums + self.bias
        offsets = sentences.text_offsets
        counts = np.diff(offsets)
        ranked = np.append(np.lexsort((-margins, offsets_to_segment_ids(offsets))), -1)
        top_indices = ranked[np.where(counts > 0, offsets[:-1], -1)]
        second_indices = ranked[np.where(counts > 0, offsets[:-1] + (counts > 1), -1)]
        toxic_ratio = reduce_segments(
            np.add, (margins > 0) * 1.0, offsets
        ) / np.maximum(counts, 1)
        clipped = np.append(margins, -np.inf).clip(*_MARGIN_RANGE)
        return (
            np.column_stack(
                [
                    np.ones(len(counts)),
                    clipped[top_indices],
                    clipped[second_indices],
                    toxic_ratio**0.5,
                ]
            ),
            top_indices,
        )

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(_CACHE_SLOTS, np.uint64), np.zeros(_CACHE_SLOTS, np.float32)

    def _word_margins(self, words: pa.Array) -> np.ndarray:
        (cache_keys, cache_values), (data, offsets) = self._cache, to_byte_buffers(
            words
        )
        hashes = mix64(hash_ranges(data, offsets[:-1], offsets[1:]))
        slots = hashes.view(np.int64) & (_CACHE_SLOTS - 1)
        margins = cache_values.take(slots)
        misses = np.flatnonzero(cache_keys.take(slots) != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        margins[misses] = self.landmarks.weigh(
            words.take(misses[first_indices]), self.weights
        )[inverse]
        cache_keys[slots[misses]], cache_values[slots[misses]] = (
            hashes[misses],
            margins[misses],
        )
        return margins


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2_500,
    toxic_landmarks: int = 256,
    harmless_landmarks: int = 128,
    mining_passes: int = 3,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train a toxicity model on up to ``documents_per_label`` documents from each class.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no
    matching document are not trained on, and examples are deduplicated. If either class is missing,
    the model gives all texts containing letters the same score: close to the only observed label,
    or close to 0 if there are no examples.
    """
    labels = labels.select("doc_id", (col("toxic").cast("int") != 0).alias("label"))
    sampled_labels = broadcast(
        materialize(sample_per_label(labels, documents_per_label))
    )
    labeled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    n_partitions = documents.sparkSession.sparkContext.defaultParallelism
    deduplicated_df = labeled_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    train_df = materialize(deduplicated_df.repartition(n_partitions))
    n_sampled = dict(train_df.groupBy("label").count().collect())
    landmarks, initial_weights, toxic_sentences = find_cues(
        train_df, toxic_landmarks, harmless_landmarks
    )
    model = ToxicityModel(landmarks, initial_weights)
    if len(n_sampled) < 2 or not landmarks.words:
        log_odds = 4.0 if list(n_sampled) == [True] else -4.0
        return replace(model, calibration=np.array([log_odds, 0, 0, 0]))

    whitening = _compute_whitening_matrix(landmarks)
    positives = landmarks.sentence_kernel(toxic_sentences)
    negatives = positives[:0]
    for _ in range(mining_passes):
        hard_negatives = _mine_most_toxic_sentences(
            train_df.filter("NOT label"), model
        )[2]
        negatives = np.unique(np.concatenate([negatives, hard_negatives]), axis=0)
        features = np.concatenate([positives, negatives]) @ whitening
        is_positive = np.arange(len(features)) < len(positives)
        dense_examples = [(slice(None), row) for row in features]
        weights, bias = fit_svm(dense_examples, is_positive, features.shape[1], cost)
        model = replace(
            model, weights=(whitening @ weights).astype(np.float32), bias=bias
        )

    is_toxic, calibration_features, _ = _mine_most_toxic_sentences(train_df, model)
    calibration = _fit_logistic(calibration_features, is_toxic)
    # Correct the intercept, since the sample's class balance differs from the full label set's.
    n_total = dict(labels.groupBy("label").count().collect())
    calibration[0] += np.log(n_total[True] / n_sampled[True]) - np.log(
        n_total[False] / n_sampled[False]
    )
    return replace(model, calibration=calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, computed over all of its sentences.

    Null texts and texts with no letters score 0. Each row is scored independently using only its
    text. An existing ``score`` column is overwritten; all other columns are preserved.
    """
    model_bc = _broadcast_model(documents, model)
    return annotate_documents(
        documents, lambda texts: [model_bc.value.score(texts)], "score double"
    )


def _broadcast_model(df: DataFrame, model: ToxicityModel) -> Broadcast:
    """Broadcast the model without its caches, which each worker rebuilds locally."""
    uncached_model = replace(model, landmarks=Landmarks(model.landmarks.words))
    return df.sparkSession.sparkContext.broadcast(uncached_model)


def _compute_whitening_matrix(landmarks: Landmarks) -> np.ndarray:
    """Compute the Nystroem map: the inverse square root of the landmark Gram matrix."""
    gram_matrix = landmarks.kernel(pa.array(landmarks.words, pa.large_binary()))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def _mine_most_toxic_sentences(
    df: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, ...]:
    """Return each text's label, calibration features and kernel row for its most toxic sentence."""
    model_bc = _broadcast_model(df, model)

    def extract_features(texts: TextBatch) -> Columns:
        sentences = Sentences.of(texts)
        features, top_indices = model_bc.value.judge(sentences)
        top_sentences = sentences.chosen(top_indices[top_indices >= 0])
        kernels = np.zeros((len(texts), len(model_bc.value.weights)), np.float32)
        kernels[top_indices >= 0] = model_bc.value.landmarks.sentence_kernel(
            top_sentences
        )
        return list(features), list(kernels)

    features_df = annotate_documents(
        df, extract_features, "evidence array<double>, kernel array<float>"
    )
    table = (
        features_df.drop("text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return table["label"].to_numpy(), *(
        np.stack(table[x].to_numpy()) for x in ("evidence", "kernel")
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit multi-feature Platt scaling coefficients using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + ridge * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
