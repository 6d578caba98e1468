"""Test links and components against brute force, including a cluster far larger than a shard."""

import numpy as np
import pytest

from logweir.llm.arrays import connected_components
from logweir.llm.embedding_duplicates import SearchConfig, link_embeddings
from logweir.llm.vector_graph import (
    VectorGraph,
    build_pruned_edges,
    assign_two_nearest_centroids,
)
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_pruned_graph_is_sparse_and_navigable():
    angles = np.linspace(0, 3, 600)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    sources, targets, _ = build_pruned_edges(vectors)
    adjacency = np.zeros((600, 600), bool)
    adjacency[sources, targets] = adjacency[targets, sources] = True
    cosines = VectorGraph(vectors, adjacency).search(
        vectors, np.zeros(600, int), beam=4, reach=0.99
    )
    assert np.array_equal(cosines >= 0.99, vectors @ vectors.T >= 0.99)
    assert len(sources) < 8 * 600 and np.isfinite(cosines).mean() < 0.6


def test_split_reduces_shard_size_for_identical_vectors():
    assignments = assign_two_nearest_centroids(
        l2_normalize(np.ones((400, 3))), l2_normalize(np.ones((5, 3)) + np.eye(5, 3))
    )
    assert (
        np.bincount(assignments.ravel()).max() <= 300
        and (assignments[:, 0] != assignments[:, 1]).all()
    )


def test_links_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1000, 32)))
    near_duplicates = base_vectors[:200] + rng.normal(scale=0.03, size=(200, 32))
    dense_cluster = base_vectors[-1] + rng.normal(scale=0.022, size=(600, 32))
    vectors = l2_normalize(np.vstack([base_vectors, near_duplicates, dense_cluster]))
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(1800), (3 * vectors).tolist(), labels.tolist())),
    )
    result = collect_sorted_tuples(link_embeddings(df, SearchConfig(shard_vectors=200)))
    ids, link_counts, components, is_kept, recall = map(np.array, zip(*result))

    true_links = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1800, dtype=bool)
    )
    true_components = connected_components(1800, *np.nonzero(true_links))
    assert (
        link_counts <= true_links.sum(axis=1)
    ).all() and link_counts.sum() >= 0.99 * true_links.sum()
    assert (true_components[components] == true_components).all()
    assert (components == true_components).mean() >= 0.99 and (
        is_kept == (ids == components)
    ).all()
    assert recall[0] == pytest.approx(link_counts.sum() / true_links.sum(), abs=0.01)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 2e300], 1), *[(31, [1.0, 2.0], 1)] * 2, (None, [1.0, 2.1], 1)]
    result_df = link_embeddings(
        with_conflicting_columns(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "digest"
        )
    )
    linked = [(30, 3, 30, True), (31, 3, 30, False), (31, 3, 30, False)]
    assert collect_sorted_tuples(result_df.drop("audited_recall")) == [
        (None, 3, 30, False),
        *singletons,
        *linked,
    ]


def test_empty_input(spark):
    assert link_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
