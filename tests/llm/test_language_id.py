"""Test language identification on held-out documents. The toy languages here are synthetic."""

import zlib
from random import Random

import numpy as np

from logweir.llm import queries
from logweir.llm.language_id import (
    drop_unidentified,
    fit_identifier,
    identify_language,
    ngram_features,
)
from logweir.llm.svm import fit_svm
from logweir.llm.texts import TextBatch
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Spanish and Portuguese represent two related languages that share most of their syllables.
LANGUAGES = {
    "es": [*SYLLABLES[:8], "ción", "ll"],
    "pt": [*SYLLABLES[:8], "ção", "lh"],
    "de": "sch ung ein keit ach ver".split(),
    "xx": "да не по ст ов ий".split(),
}


def test_svm_converges_to_loss_minimum():
    points = np.random.default_rng(0).normal(size=(200, 5))
    labels = np.sign(points[:, 0] + points[:, 1] ** 2 - 0.5)
    examples = [(slice(None), point) for point in points]
    weights, bias = fit_svm(
        examples, labels > 0, 5, cost=0.5, tolerance=1e-7, max_passes=200
    )
    dual_coefs = labels * np.maximum(1 - labels * (points @ weights + bias), 0)
    assert np.allclose(
        [*weights, bias], [*dual_coefs @ points, dual_coefs.sum()], atol=1e-4
    )


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["", "Ab cd", "12 !", "ab", "", "  AB,, 7 CD!", "x"]
    features = ngram_features(TextBatch(texts))
    assert np.array_equal(
        features, np.vstack([ngram_features(TextBatch([text])) for text in texts])
    )
    assert np.array_equal(features[1], features[5])
    assert np.allclose((features**2).sum(axis=1), [0, 1, 0, 1, 0, 1, 1])


def test_distinguishes_languages_in_same_family(spark):
    rng = Random(1)
    labelled = [
        (generate_text(rng, 40, LANGUAGES[code]), code) for code in list(LANGUAGES) * 40
    ]
    labelled += [(None, "es"), ("123", "nl"), ("no label", None)]
    df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, *pair) for doc_id, pair in enumerate(labelled)] * 2,
    )
    identifier = fit_identifier(
        with_conflicting_columns(df, "label", "place"), documents_per_language=30
    )
    codes_by_family = {
        family: classifier.names for family, classifier in identifier.languages.items()
    }
    assert codes_by_family == {
        "germanic": ["de"],
        "romance": ["es", "pt"],
        "only xx": ["xx"],
    }

    codes = list(LANGUAGES) * 25
    held_out = [generate_text(rng, 20, LANGUAGES[code]) for code in codes]
    pt_with_de_prefix = generate_text(rng, 3000, LANGUAGES["de"]) + generate_text(
        rng, 90_000, LANGUAGES["pt"]
    )
    df = with_conflicting_columns(
        make_documents_df(spark, [*held_out, pt_with_de_prefix, None, "", "12 !"]),
        "score",
    )
    predictions = collect_sorted_tuples(
        identify_language(df, identifier).select("doc_id", "lang_pred", "score")
    )
    assert [row[1] for row in predictions] == [*codes, "pt", "und", "und", "und"]
    assert [row[2] for row in predictions[-3:]] == [0, 0, 0]
    identified_df = drop_unidentified(df, identifier)
    assert (
        identified_df.columns == df.columns
        and collect_column(identified_df, "score") == ["own"] * 101
    )


def test_single_language_and_empty_training_sets(spark):
    df = make_documents_df(spark, EDGE_CASE_TEXTS)
    english_model = fit_identifier(
        make_df(spark, LABELLED_SCHEMA, [(None, "only text", "en")])
    )
    assert (
        collect_column(identify_language(df, english_model), "lang_pred")
        == ["und"] * 3 + ["en"] * 5
    )
    empty_model = fit_identifier(make_df(spark, LABELLED_SCHEMA, []))
    assert set(collect_column(identify_language(df, empty_model), "lang_pred")) == {
        "und"
    }
    assert drop_unidentified(df, empty_model).count() == 5
    assert (
        identify_language(make_documents_df(spark, []), english_model).collect() == []
    )


def test_held_out_accuracy(spark, sample):
    labels = collect_column(queries.read(spark, sample.folder, "documents"), "lang")
    is_correct = []
    for label, row in zip(
        labels,
        collect_sorted_tuples(queries.languages(spark, sample.folder)),
        strict=True,
    ):
        doc_id, held_out, predicted, score = row
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        )
        is_correct += [predicted == label] * held_out
    assert np.mean(is_correct) >= 0.99
