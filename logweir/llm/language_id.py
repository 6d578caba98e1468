"""Identify a text's language in two stages: first its family, then the language within the family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character
n-grams. An SVM trained on just two related languages can focus on the features that distinguish
them. Each SVM is trained in its own task, and prediction runs map-side.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from logweir.llm.arrays import lengths_to_offsets
from logweir.llm.svm import fit_svm, probability
from logweir.llm.tasks import (
    Columns,
    annotate_documents,
    map_groups,
    sample_per_label,
    unique_column_name,
    normalize_text,
)
from logweir.llm.texts import TextBatch, folded_alphabet
from logweir.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}

FEATURE_BITS = 13
FEATURES = 2**FEATURE_BITS
LONGEST_NGRAM = 4

# Training data is augmented with excerpts of these lengths to improve accuracy on short texts.
EXCERPT_WORDS = (2, 4, 12)

# Maximum number of rows in a chunk's dense feature matrix.
_CHUNK_ROWS = 128
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class OneVsOneClassifier:
    """One linear SVM for each pair of ``names``, in ``itertools.combinations`` order."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise probability, per row."""
        first, second = np.triu_indices(len(self.names), 1)
        probs = np.ones((len(features), len(self.names), len(self.names)))
        probs[:, first, second] = probability(features @ self.weights.T + self.biases)
        probs[:, second, first] = 1 - probs[:, first, second]
        min_probs = probs.min(axis=2)
        predictions = ((probs > 0.5).sum(axis=2) + min_probs / 2).argmax(axis=1)
        return (
            np.array(self.names, object)[predictions],
            min_probs[np.arange(len(features)), predictions],
        )


@dataclass
class LanguageIdentifier:
    """A hierarchical model: one family classifier, plus a language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        features = ngram_features(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = features.any(axis=1)
            families, family_scores = self.families.play(features)
            for family, classifier in self.languages.items():
                mask = has_letters & (families == family)
                labels[mask], scores[mask] = classifier.play(features[mask])
            scores *= family_scores
        return labels, scores.round(6)


def fit_identifier(
    labelled_df: DataFrame,
    documents_per_language: int = 1_000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 4.0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using at most ``documents_per_language`` rows per language.

    Documents are sampled by ``doc_id`` from the whole table. Rows with no language or no letters
    are ignored, and duplicate rows count once.
    """
    examples_df = labelled_df.select(
        "doc_id", normalize_text().alias("text"), col("lang").alias("label")
    )
    sample_df = sample_per_label(
        examples_df.filter(col("label") != UNDETERMINED), documents_per_language
    )
    train_df = materialize(sample_df.filter(col("text").rlike(r"\p{L}")))

    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(train_df.select("label").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)
    class_maps = [
        languages_by_family,
        *({code: [code] for code in codes} for codes in languages_by_family.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    model_iter = iter(_fit_pairwise_classifiers(train_df, class_pairs, cost))

    def build_classifier(class_map: dict[str, list[str]]) -> OneVsOneClassifier:
        models = [next(model_iter) for _ in combinations(class_map, 2)]
        weights = np.array([model.weights for model in models]).reshape(-1, FEATURES)
        return OneVsOneClassifier(
            list(class_map), weights, np.array([model.bias for model in models])
        )

    family_classifier, *language_classifiers = map(build_classifier, class_maps)
    return LanguageIdentifier(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, both based solely on the full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the identifier
    had no training data. Ties are broken alphabetically. Each row is classified independently.
    Existing columns with these names are replaced, and all others are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(identifier)
    return annotate_documents(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        portion_rows=_CHUNK_ROWS,
    )


def drop_unidentified(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose language scores at least ``min_score``, leaving all columns unchanged.

    An identifier with no training data cannot score texts, so only those with no letters are dropped.
    """
    if not identifier.languages:
        return documents.filter(normalize_text().rlike(r"\p{L}"))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(identifier)
    score_col = unique_column_name("score")
    scored_df = annotate_documents(
        documents,
        lambda texts: broadcast_model.value.predict(texts)[1:],
        f"{score_col} double",
        portion_rows=_CHUNK_ROWS,
    )
    return scored_df.filter((col(score_col) > 0) & (col(score_col) >= min_score)).drop(
        score_col
    )


def ngram_features(texts: TextBatch) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed letter n-grams.

    A text with no letters gets a zero vector.
    """
    letters = folded_alphabet(digits=False).take(texts.code_points)
    delimited = np.insert(letters, texts.char_offsets[:-1], 0)
    # Collapse runs of non-letters into a single separator before each word.
    keep_indices = np.flatnonzero(delimited | np.append(delimited[1:], 0))
    ends = np.searchsorted(
        keep_indices, texts.char_offsets[1:] + np.arange(1, len(texts) + 1)
    )
    symbols = (
        np.insert(delimited[keep_indices], np.repeat(ends, LONGEST_NGRAM), 0).astype(
            np.uint32
        )
        + 1
    )

    # N-grams that start in the padding between texts are counted in an extra row that is discarded.
    lengths = np.diff(ends, prepend=0)
    row_offsets = np.repeat(np.arange(len(texts)) * FEATURES, lengths + LONGEST_NGRAM)
    padding_indices = lengths_to_offsets(lengths + LONGEST_NGRAM)[1:, None] - np.arange(
        1, LONGEST_NGRAM + 1
    )
    row_offsets[padding_indices] = len(texts) * FEATURES
    counts = np.zeros((len(texts) + 1) * FEATURES, np.int32)
    num_positions = len(symbols) - LONGEST_NGRAM
    hashes = np.zeros(num_positions, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes + symbols[shift : shift + num_positions]) * _MULTIPLIER
        np.add.at(
            counts,
            row_offsets[:num_positions] + (hashes >> (32 - FEATURE_BITS)),
            np.int32(1),
        )
    totals = np.maximum(lengths * LONGEST_NGRAM, 1)
    return np.sqrt(counts.reshape(-1, FEATURES)[:-1] / totals[:, None])


def _fit_pairwise_classifiers(
    train_df: DataFrame, class_pairs: list[tuple[list[str], list[str]]], cost: float
) -> list:
    """Fit one SVM for each pair of language sets; the first set is the positive class."""
    assignments = [
        (pair_id, language, language in positive)
        for pair_id, (positive, negative) in enumerate(class_pairs)
        for language in positive + negative
    ]
    assignments_df = train_df.sparkSession.createDataFrame(
        assignments, "duel int, label string, is_first boolean"
    )

    def fit_pair(group: pa.Table) -> Columns:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        augmented_texts = (
            variant
            for text in group["text"]
            for variant in _with_excerpts(text.as_py())
        )
        examples = [
            (np.flatnonzero(row).astype(np.int16), row[row > 0].astype(np.float32))
            for batch in batched(augmented_texts, _CHUNK_ROWS)
            for chunk in TextBatch(batch).portions()
            for row in ngram_features(chunk)
        ]
        is_positive = np.repeat(group["is_first"].to_numpy(), 1 + len(EXCERPT_WORDS))
        weights, bias = fit_svm(examples, is_positive, FEATURES, cost)
        return [group["duel"][0].as_py()], [weights], [bias]

    pair_examples_df = train_df.join(broadcast(assignments_df), "label").repartition(
        2 * len(class_pairs) + 1, "duel"
    )
    models_df = map_groups(
        pair_examples_df,
        ["duel"],
        fit_pair,
        "duel int, weights array<double>, bias double",
    )
    return sorted(models_df.collect())


def _with_excerpts(text: str) -> list[str]:
    words = text.split()
    starts = [
        max(len(words) - size, 0) * i // 4 for i, size in enumerate(EXCERPT_WORDS, 1)
    ]
    return [
        text,
        *(
            " ".join(words[start : start + size])
            for start, size in zip(starts, EXCERPT_WORDS)
        ),
    ]
