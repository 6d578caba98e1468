"""Test the Bloom filter against exact counts and the scores against a reference implementation."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from logweir.llm import bloom, language_model, queries, statements
from logweir.llm.language_model import fit_language_model, score_documents
from logweir.scratch import materialize
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def tokens_of(text):
    return [b"", *(text or "").encode().lower().split(), b""]


def reference_score(train_texts, text, order, prior):
    """Score ``text`` from exact n-gram counts, using the model's smoothing and quantisation."""
    counts = Counter(
        tuple(tokens[end - size : end])
        for tokens in map(tokens_of, train_texts)
        for size in range(1, order + 1)
        for end in range(max(size, 2), len(tokens) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def quantise_count(ngram):
        return max(0.75 * 2 ** counts[tuple(ngram)].bit_length() - 0.5, 0) * (
            tuple(ngram) in counts
        )

    tokens, score = tokens_of(text), 0.0
    for end in range(2, len(tokens) + 1):
        prob = (quantise_count(tokens[end - 1 : end]) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for ngram in (
            tokens[end - size : end] for size in range(2, min(order, end) + 1)
        ):
            prob = (quantise_count(ngram) + prior * prob) / (
                quantise_count(ngram[:-1]) + prior
            )
        score += math.log10(prob)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(2, 20_000), np.zeros(20_000, int))
    cells = bloom.build_filter(keys[:20_000], counts[:20_000])
    levels = bloom.read_levels(
        cells, keys, np.zeros(40_000, int), np.full(40_000, len(cells))
    )
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.002
    )


def test_broadcast_and_shuffle_scores_match_reference(spark):
    rng = Random(2)
    phrases = [generate_text(rng, 6) for _ in range(40)]
    train_texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(100)] + [
        None,
        "",
        "A\x0bÄ a",
    ]
    fluent_text = " ".join(rng.choices(phrases, k=30))
    texts = [
        fluent_text,
        " ".join(sorted(fluent_text.split())),
        "a\xa0b ä Ä\tA",
        *EDGE_CASE_TEXTS,
    ]
    model = fit_language_model(
        make_documents_df(spark, train_texts), 3, prior=5.0, slice_text_bytes=4000
    )
    df = with_conflicting_columns(make_documents_df(spark, texts), "score", "block")
    scores = collect_sorted_tuples(score_documents(df, model))

    assert model.n_slices > 5
    assert scores == collect_sorted_tuples(
        score_documents(df, model, max_broadcast_bytes=0)
    )
    assert [row[1] for row in scores] == [len(tokens_of(text)) - 1 for text in texts]
    assert scores[2][2] == 3
    for text, row in zip(texts[:2], scores):
        assert row[4] == pytest.approx(
            reference_score(train_texts, text, 3, 5.0), rel=0.03
        )
    assert (
        scores[0][3] == pytest.approx(scores[1][3])
        and scores[0][4] > scores[1][4] + 100
    )


def test_shuffle_preserves_duplicate_rows_and_null_ids_with_replicated_slices(
    spark, monkeypatch
):
    rng = Random(3)
    texts = [generate_text(rng, 40) for _ in range(30)]
    model = fit_language_model(
        make_documents_df(spark, texts[:20]), slice_text_bytes=100
    )
    df = make_documents_df(spark, [*texts, None])
    df = df.union(df).union(df.withColumn("doc_id", lit(None).cast("long")))
    monkeypatch.setattr(language_model, "_TOKENS_PER_REPLICA", 50)
    shuffle_scores = collect_sorted_tuples(
        score_documents(df.repartition(5), model, max_broadcast_bytes=0)
    )
    assert len(shuffle_scores) == 93 and shuffle_scores == collect_sorted_tuples(
        score_documents(df, model)
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_empty_input(spark, limit):
    model = fit_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model, limit).collect() == []
    assert collect_column(
        score_documents(make_documents_df(spark, ["a b"]), model, limit), "score"
    ) == [0]


def test_base_score_matches_reference_sql(spark, sample):
    table = queries.read(spark, sample.folder, "documents").toArrow()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in table["doc_id"]
    ]
    sample.connection.register(
        "folded_documents", table.append_column("held_out", [held_out])
    )
    result_df = materialize(queries.language_model_scores(spark, sample.folder))
    sample.assert_same(result_df.drop("score"), statements.UNIGRAM_BASE_SCORES_SQL)
    base_total, model_total = (
        result_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert base_total < model_total < 0
