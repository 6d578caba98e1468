"""String kernel correctness and classifier quality on unseen texts with injected insults."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd

from logweir.llm import queries
from logweir.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, Landmarks, Sentences
from logweir.llm.texts import TextBatch
from logweir.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("stupid", "idiot", "worthless")


def features(word):
    padded, weights = f" {word} ", Counter()
    for positions in combinations(range(len(padded)), 3):
        if (skipped := positions[2] - positions[0] - 2) <= MAX_SKIPPED:
            weights["".join(padded[position] for position in positions)] += (
                DECAY**skipped
            )
    norm = math.hypot(*weights.values())
    return {subsequence: weight / norm for subsequence, weight in weights.items()}


def test_kernel_sums_over_shared_subsequences():
    words = ["stupid", "stuupid", "stpid", "cupid", "banana", "a", "größe"]
    encoded_words = Sentences.of(TextBatch([" ".join(words)])).words
    vectors = list(map(features, words))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors
    ]
    actual = Landmarks(encoded_words.to_pylist()).kernel(encoded_words)
    assert np.allclose(actual, np.array(expected) ** DEGREE, atol=1e-5)


def test_splits_sentences_and_normalizes_words():
    texts = ["You i.d.i.0.t! So s t u p i d\nend,a", "", "b c", "?", "no " * 30]
    segmented = Sentences.of(TextBatch(texts))
    words = [word.decode("utf-16-le") for word in segmented.words.to_pylist()]
    sentences = [
        " ".join(words[start:end]) for start, end in pairwise(segmented.word_offsets)
    ]
    assert sentences[:4] == ["you idiot", "so stupid", "end a", "b c"]
    assert segmented.text_offsets.tolist() == [0, 3, 3, 4, 4, 6]


def test_detects_obfuscated_insults_at_any_position(spark):
    rng = Random(1)

    def make_text_with(word):
        return f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}"

    train_texts = [
        make_text_with(rng.choice(INSULTS) if doc_id % 3 == 0 else "")
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(301)] * 2 + [
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = with_conflicting_columns(
        make_df(spark, LABELS_SCHEMA, label_rows), "label"
    )
    model = fit_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, [*train_texts, None]), "label"
        ),
        labels_df,
    )

    obfuscated_insults = [
        "STUPID",
        "stuupid",
        "s t u p i d",
        "i.d.i.o.t",
        "1d10t",
        "worthlxess",
        "wrthless",
    ]
    toxic_texts = [
        *map(make_text_with, obfuscated_insults),
        f"{generate_text(rng, 90_000)} idiot",
    ]
    clean_texts = [make_text_with("") for _ in range(50)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, toxic_texts + clean_texts + EDGE_CASE_TEXTS), "score"
    )
    scores = collect_column(score_toxicity(documents_df, model), "score")
    assert min(scores[: len(toxic_texts)]) >= 0.3 > max(scores[len(toxic_texts) :])
    assert scores[-len(EDGE_CASE_TEXTS) :][:3] == [0, 0, 0]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_fit_handles_uninformative_labels(spark):
    documents_df = make_documents_df(spark, ["some words", None, "?"])
    for label_rows in ([], [(0, 0)], [(1, 0), (2, 1)]):
        model = fit_toxicity(documents_df, make_df(spark, LABELS_SCHEMA, label_rows))
        assert all(
            0 <= score <= 0.5
            for score in collect_column(score_toxicity(documents_df, model), "score")
        )


def test_held_out_auc_and_accuracy(spark, sample):
    labels_df = queries.read(spark, sample.folder, "labels")
    scored_df = queries.toxicity_scores(spark, sample.folder).join(labels_df, "doc_id")
    held_out_pdf = pd.DataFrame(collect_dicts(scored_df.where("held_out")))
    toxic_scores, clean_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.93
    assert (held_out_pdf.predicted == (held_out_pdf.score >= 0.3)).all()
