"""Test SimHash, its index and verification against brute force, and detection of injected items."""

import math
from random import Random

import numpy as np
import pytest

from logweir.llm import queries
from logweir.llm.arrays import mix64
from logweir.llm.decontamination import (
    BenchmarkItem,
    drop_contaminated,
    find_contamination,
)
from logweir.llm.simhash import HammingIndex, WindowFingerprints
from tests.builders import make_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("size", [1, 6, 255, 300])
def test_fingerprint_is_bitwise_majority_of_word_hashes(size):
    words = np.random.default_rng(size).integers(3, size=700, dtype=np.uint64)
    bits = mix64(words)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(row)) for row in majority_bits
    ]
    assert WindowFingerprints(words, size).of_size(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=200, dtype=np.uint64)
    bit_flips = [rng.choice(64, rng.integers(13), replace=False) for _ in range(3000)]
    masks = np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bit_flips], np.uint64
    )
    probes = rng.choice(indexed, 3000) ^ masks
    actual = {
        pair
        for batch in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("width", [1, 7, 500])
def test_verification_finds_window_with_max_weighted_overlap(width):
    rng = np.random.default_rng(width)
    item = BenchmarkItem(1, np.zeros(0), np.arange(12), rng.random(12))
    doc_shingles = rng.integers(30, size=90)
    overlaps = (set(doc_shingles[i : i + width]) & set(range(12)) for i in range(90))
    max_weight = max(item.weights[list(overlap)].sum() for overlap in overlaps)
    assert item.best_share(doc_shingles, width) == pytest.approx(
        max_weight / item.weights.sum()
    )


@pytest.mark.parametrize("block_words", [500_000, 450])
def test_flags_only_contaminated_documents(spark, block_words):
    rng = Random(3)
    items = [generate_text(rng, size) for size in (5, 14, 33, 60, 400)]
    words = items[3].split()

    def add_context(passage):
        return f"{generate_text(rng, 50)} {passage} {generate_text(rng, 50)}"

    cases = {
        **{add_context(item): [item_id] for item_id, item in enumerate(items)},
        items[1]: [1],
        f"{generate_text(rng, 100_000)} {items[2]} | {items[1]}": [1, 2],
        add_context(",\n".join(words).upper()): [3],
        add_context(replace_random_words(rng, items[3], 1)): [3],
        add_context(" ".join([*words[:30], "two more", *words[30:]])): [3],
        add_context(" ".join(words[:50])): [3],
        add_context(" ".join(words[:30])): [],
        add_context(" ".join(sorted(words))): [],
        " ".join([*words[:30], generate_text(rng, 200), *words[30:]]): [],
        add_context("too short"): [],
    }
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [*enumerate([*items, None, "", "too short"]), (1, items[1])],
    )
    df = with_conflicting_columns(
        make_documents_df(spark, [*cases, *EDGE_CASE_TEXTS]), "matches", "words"
    )
    result_df = find_contamination(
        df, with_conflicting_columns(benchmark_df, "item"), block_words=block_words
    )
    actual = collect_column(result_df, "matches")
    expected = [*cases.values(), *[[]] * len(EDGE_CASE_TEXTS)]
    assert [[match["item_id"] for match in matches] for matches in actual] == expected
    assert actual[0][0]["similarity"] == 1 and actual[10][0][
        "similarity"
    ] == pytest.approx(46 / 56)
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_all_edited_items_that_meet_similarity_threshold(spark):
    def get_shingles(text):
        words = text.replace(".", "").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, texts, expected = Random(5), [], []
    items = [generate_text(rng, size) for size in range(9, 69)]
    for item_id, item in enumerate(items):
        for _ in range(50):
            words = replace_random_words(rng, item, rng.randint(0, 2)).split()
            words.insert(
                rng.randrange(len(words)), generate_text(rng, rng.randint(0, 8))
            )
            texts.append(" ".join(words))
            item_shingles, doc_words = get_shingles(item), texts[-1].split()
            width = math.ceil(len(item_shingles) / 0.8) + 4
            windows = (" ".join(doc_words[i : i + width]) for i in range(9))
            max_overlap = max(
                len(item_shingles & get_shingles(window)) for window in windows
            )
            expected.append([item_id] * (max_overlap / len(item_shingles) >= 0.8))
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [*enumerate(items)]),
    )
    actual = [
        [match["item_id"] for match in matches]
        for matches in collect_column(result_df, "matches")
    ]
    assert any(expected) and not all(expected)
    assert actual == expected


def test_prompt_shared_by_all_items_is_not_contamination(spark):
    rng = Random(4)
    prompt = generate_text(rng, 50)
    items = [(None, f"{prompt} {generate_text(rng, 6)}") for _ in range(30)]
    df = with_conflicting_columns(
        make_documents_df(spark, [f"{prompt} {generate_text(rng, 6)}", items[0][1]]),
        "matches",
    )
    clean_df = drop_contaminated(df, make_df(spark, ITEMS_SCHEMA, items))
    assert clean_df.collect() == df.filter("doc_id = 0").collect()


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 8
    )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample):
    def get_shingles(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    doc_shingles, item_shingles = (
        list(
            map(
                get_shingles,
                collect_column(queries.read(spark, sample.folder, table), "text", key),
            )
        )
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        any(len(item & doc) >= 0.8 * len(item) for item in item_shingles)
        for doc in doc_shingles
    ]
    assert any(expected)
    assert (
        collect_column(
            queries.benchmark_contamination(spark, sample.folder), "contaminated"
        )
        == expected
    )
