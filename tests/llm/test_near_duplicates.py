"""MinHash signatures estimate weighted Jaccard similarity, and clusters match brute force."""

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from logweir.llm.arrays import connected_components
from logweir.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from logweir.llm.texts import TextBatch
from logweir.llm.weighted_minhash import (
    ShingleCounts,
    IdfTable,
    compute_signatures,
    weighted_jaccard,
)
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def bag_of(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(texts):
    shingle_counts = list(map(bag_of, texts))
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(len(texts) / max(count, 16))
        for shingle, count in doc_frequencies.items()
    }
    tfidf = [
        {shingle: count * idf[shingle] for shingle, count in counts.items()}
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            cluster_ids[left] != cluster_ids[right]
            and jaccard(tfidf[left], tfidf[right]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("choices", [(1.0,), (1.0, 2.0), (0.1, 1.0, 7.0), (0.2, 0.3)])
def test_signature_match_rate_approximates_weighted_jaccard(choices):
    rng = np.random.default_rng(len(choices))
    keys = rng.integers(2**52, size=70)
    weights = rng.choice(choices, (2, 60))
    shingle_counts = ShingleCounts(
        np.append(keys[:60], keys[10:]), np.ones(120, int), np.array([0, 60, 60, 120])
    )
    left, _, right = compute_signatures(shingle_counts, weights.ravel(), 10_000)
    expected = jaccard(
        dict(zip(keys[:60], weights[0])), dict(zip(keys[10:], weights[1]))
    )
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)


def test_weighted_jaccard_matches_reference():
    rng = Random(1)
    base_text = generate_text(rng, 3000)
    texts = [
        base_text,
        replace_random_words(rng, base_text, 40),
        f"{base_text} {base_text}",
        "Two words",
        "two, WORDS!",
        "",
    ]
    uniform_idf = IdfTable(np.zeros(0, int), np.zeros(0))
    expected = [
        [jaccard(bag_of(left), bag_of(right)) for right in texts] for left in texts
    ]
    assert np.allclose(
        weighted_jaccard(TextBatch(texts), np.arange(6), uniform_idf, 5), expected
    )


def test_connected_components_merges_shuffled_path():
    path = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert connected_components(501, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


@pytest.mark.parametrize("block_texts", [512, 6])
def test_clusters_match_brute_force_for_any_block_size(spark, block_texts):
    rng = Random(2)
    frequent_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 170)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = (
        [frequent_text] * 10
        + [
            replace_random_words(rng, frequent_text, rng.randint(1, 6))
            for _ in range(50)
        ]
        + edit_chain
    )
    texts += [f"{boilerplate} {generate_text(rng, 15)}" for _ in range(120)]
    texts += [generate_text(rng, 80) for _ in range(60)]
    rng.shuffle(texts)
    config = MatchingConfig(bands=40, block_texts=block_texts)
    actual = collect_sorted_tuples(
        find_near_duplicate_classes(
            make_documents_df(spark, texts).repartition(3), config
        )
    )

    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected)
    assert actual == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert (
        cluster_sizes[expected[texts.index(edit_chain[0])]] == 13
        and 10 < max(cluster_sizes.values()) < 60
    )
    assert all(
        cluster_sizes[doc_id] == 1
        for doc_id, text in enumerate(texts)
        if text.startswith(boilerplate)
    )


def test_clusters_match_brute_force_for_texts_with_repeated_lines(spark):
    rng, texts = Random(4), []
    for _ in range(10):
        repeated_text = "\n".join([generate_text(rng, 12)] * 200)
        texts += [repeated_text, replace_random_words(rng, repeated_text, 25)]
    actual = collect_sorted_tuples(
        find_near_duplicate_classes(make_documents_df(spark, texts))
    )

    expected = brute_force_clusters(texts)
    assert expected == [doc_id - doc_id % 2 for doc_id in range(20)]
    assert actual == [
        (doc_id, cluster_id, 2, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = Random(3)
    long_text = generate_text(rng, 80_000)
    same_prefix_text = (
        f"{long_text[: len(long_text) // 2]} {generate_text(rng, 40_000)}"
    )
    expected_rows = [(1, None), (3, "?"), (4, "!"), (5, "Hi there"), (None, "x")]
    expected_rows += [(7, long_text), (9, same_prefix_text)]
    duplicate_rows = [
        (2, ""),
        (5, "Hi there"),
        (6, "hi, THERE"),
        (8, replace_random_words(rng, long_text, 99)),
        (None, "?"),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", duplicate_rows + expected_rows),
        "digest",
        "class_id",
    )
    deduplicated_df = drop_near_duplicates(
        documents_df.withColumn("size", documents_df["doc_id"])
    )
    assert deduplicated_df.columns == [*documents_df.columns, "size"]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(make_documents_df(spark, [])).collect() == []
