"""Link near-duplicate embeddings by cosine similarity, using a flat proximity graph.

1. Identical vectors with the same label are deduplicated into one node.
2. Each label is partitioned with k-means until every shard fits in a task. A node is assigned to its
   two nearest centroids, so shards overlap; the nearest one is its home shard.
3. Each shard builds a robust-pruned graph, and each node's adjacency lists are merged.
4. Every node queries its home shard, starting from the medoid and from itself. The search follows
   short edges from in-range nodes into other shards, until no new shard is reached.
5. A link is counted in the matched node's home shard, using exact cosine similarity. Tasks return
   counts and spanning edges rather than all pairs, so a dense cluster does not blow up a shuffle.
6. Recall is estimated with a brute-force search for a bounded sample of nodes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logweir.llm.arrays import (
    search_sorted_keys,
    connected_components,
    lengths_to_offsets,
)
from logweir.llm.components import components_of
from logweir.llm.tasks import (
    Columns,
    hash_fraction,
    map_groups,
    map_cogroups,
    map_partitions,
)
from logweir.llm.vector_graph import (
    VectorGraph,
    fit_centroids,
    build_pruned_edges,
    assign_two_nearest_centroids,
    to_unit_vectors,
)
from logweir.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Maximum shards per split, and the number of vectors sampled per centroid to fit k-means.
MAX_CENTROIDS = 256
SAMPLE_PER_CENTROID = 64

# Approximate number of vectors per assignment or search task, and queries per search batch.
_VECTORS_PER_BUCKET = 4096
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class SearchConfig:
    """The cosine similarity threshold for a link, plus search and recall audit settings."""

    threshold: float = 0.98
    shard_vectors: int = 2048
    beam: int = 8
    audit_vectors: int = 1000
    min_recall: float = 0.9

    @property
    def reach(self) -> float:
        """The similarity cutoff for traversal, slightly below ``threshold`` to bridge graph gaps."""
        return 1 - 2 * (1 - self.threshold)


def link_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Rows are compared only if they have the same non-null ``label`` and ``embedding`` dimension. A
    vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Duplicate rows are linked to each other, and other columns are ignored. A connected component
    is identified by its smallest id, and that vector is marked ``kept``.

    ``audited_recall`` is the fraction of the sampled vectors' true links that were found, or 1 if
    they have none. A value below ``min_recall`` is also logged as a warning.
    """
    keyed_df = _with_vector_keys(embeddings)
    nodes_df = materialize(
        keyed_df.dropna(subset="digest")
        .groupBy("digest", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches_df = _search_all(
        _build_graph(_assign_shards(nodes_df, config), config), config
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = components_of(
        matches_df.select("node", "joined_to").toDF("src", "dst")
    )
    linked_df = materialize(
        nodes_df.join(link_counts_df, "node")
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids_df = materialize(
        linked_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    results_df = linked_df.join(component_ids_df, "component").select(
        "digest", (col("links") + col("copies") - 1).alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return keyed_df.join(results_df, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
        lit(_estimate_recall(linked_df, config)).alias("audited_recall"),
    )


def _with_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (label and dimension) and a 128-bit digest for valid vectors."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    hashes = [
        xxhash64(lit(name), "label", vector).alias(name) for name in ("high", "low")
    ]
    return embeddings.select(
        "vec_id",
        vector.alias("vector"),
        xxhash64("label", F.size(vector)).alias("space"),
        when(is_valid, struct(*hashes)).alias("digest"),
    )


def _bucket_count(size_col: str) -> Column:
    return ceil(col(size_col) / _VECTORS_PER_BUCKET)


def _explode_buckets(size_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), _bucket_count(size_col) - 1))


def _assign_shards(nodes_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per node and assigned ``shard``, with the node's ``home`` shard."""
    members_df = nodes_df.select(
        "node",
        col("digest.high").alias("draw"),
        "copies",
        "vector",
        col("space").alias("shard"),
        lit(True).alias("is_home"),
    )
    within_limit = col("size") <= config.shard_vectors
    completed_dfs = []
    while True:
        sizes_df, metrics = materialize_with_metrics(
            members_df.groupBy("shard").agg(count("*").alias("size")),
            large=count_if(~within_limit),
        )
        completed_dfs.append(members_df.join(sizes_df.filter(within_limit), "shard"))
        if not metrics["large"]:
            break
        members_df = materialize(
            _split_shards(
                members_df.join(sizes_df.filter(~within_limit), "shard"), config
            )
        )
    home_shard = F.max(when(col("is_home"), col("shard"))).over(
        Window.partitionBy("node")
    )
    assigned_df = reduce(DataFrame.unionByName, completed_dfs).withColumn(
        "home", home_shard
    )
    return materialize(assigned_df.drop("is_home", "size"))


def _split_shards(members_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Split each shard into overlapping shards of about half the maximum size."""

    def fit_shard(sample: pa.Table) -> Columns:
        size = sample["size"][0].as_py()
        num_centroids = min(4 * size // config.shard_vectors + 1, MAX_CENTROIDS)
        centroids = fit_centroids(
            to_unit_vectors(sample.sort_by("lot")["vector"]), num_centroids
        )
        return [sample["shard"][0].as_py()], [size], [list(centroids)]

    def assign_centroids(bucket: pa.Table, model: pa.Table) -> Columns:
        if not len(bucket):
            return [[]] * 7
        bucket = bucket.sort_by("draw")
        centroid_ids = assign_two_nearest_centroids(
            to_unit_vectors(bucket["vector"]), np.array(model["centroids"][0].as_py())
        )
        replicated = bucket.take(np.repeat(np.arange(len(bucket)), 2))
        is_home = replicated["is_home"].to_numpy() & np.tile([True, False], len(bucket))
        passthrough_cols = ("node", "draw", "copies", "vector", "shard")
        return (
            *(replicated[name].combine_chunks() for name in passthrough_cols),
            is_home,
            centroid_ids.ravel(),
        )

    centroids_per_vector = least(
        lit(4 / config.shard_vectors), MAX_CENTROIDS / col("size")
    )
    hashed_df = members_df.withColumn("lot", hash_fraction("draw", "shard"))
    sample_df = hashed_df.filter(
        col("lot") < SAMPLE_PER_CENTROID * centroids_per_vector
    )
    centroids_df = map_groups(
        sample_df,
        ["shard"],
        fit_shard,
        "shard long, size long, centroids array<array<double>>",
    )
    assigned_df = map_cogroups(
        members_df.withColumn("lane", pmod("draw", _bucket_count("size"))),
        centroids_df.withColumn("lane", _explode_buckets("size")),
        ["shard", "lane"],
        assign_centroids,
        f"""node long, draw long, copies long, vector {dict(members_df.dtypes)["vector"]},
            shard long, is_home boolean, centroid long""",
    )
    return assigned_df.withColumn("shard", xxhash64("shard", "centroid")).drop(
        "centroid"
    )


def _build_graph(members_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Add each node's merged ``neighbours`` and its ``exits``: entry points into nearby shards."""

    def build_adjacency(shard: pa.Table) -> Columns:
        shard = shard.sort_by("draw")
        nodes = shard["node"].to_numpy()
        home_shards = shard["home"].to_pylist()
        sources, targets, cosines = build_pruned_edges(to_unit_vectors(shard["vector"]))
        entry_points = [
            {home_shard: node} for home_shard, node in zip(home_shards, nodes.tolist())
        ]
        for edge in np.argsort(-cosines)[: np.count_nonzero(cosines >= config.reach)]:
            for src, dst in (
                (sources[edge], targets[edge]),
                (targets[edge], sources[edge]),
            ):
                entry_points[src].setdefault(home_shards[dst], int(nodes[dst]))
        offsets = lengths_to_offsets(np.bincount(sources, minlength=len(shard)))
        neighbours = pa.ListArray.from_arrays(offsets, nodes[targets])
        return nodes, neighbours, [list(by_shard.items()) for by_shard in entry_points]

    schema = "node long, neighbours array<long>, exits array<struct<shard: long, entry: long>>"
    merge_exprs = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("neighbours", "exits")
    ]
    adjacency_df = (
        map_groups(members_df, ["shard"], build_adjacency, schema)
        .groupBy("node")
        .agg(*merge_exprs)
    )
    return materialize(members_df.join(adjacency_df, "node"))


def _search_all(graph_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Search from every ``node``; return partial ``links`` counts and ``joined_to`` edges."""
    home_df = graph_df.filter(col("shard") == col("home"))
    frontier_df = home_df.select("node", "shard", col("node").alias("entry"), "vector")
    visited_df = frontier_df.select("node", "shard")
    result_dfs = []
    while True:
        query_counts_df = materialize(
            frontier_df.groupBy("shard").agg(count("*").alias("load"))
        )
        result_df = map_cogroups(
            frontier_df.join(query_counts_df, "shard").withColumn(
                "lane", pmod(F.hash("node"), _bucket_count("load"))
            ),
            graph_df.join(query_counts_df, "shard").withColumn(
                "lane", _explode_buckets("load")
            ),
            ["shard", "lane"],
            lambda queries, shard: _search_shard(queries, shard, config),
            "node long, links long, joined_to long, onward array<struct<shard: long, entry: long>>",
        )
        result_dfs.append(materialize(result_df))
        next_hops_df = result_dfs[-1].select("node", inline("onward"))
        frontier_df, metrics = materialize_with_metrics(
            next_hops_df.groupBy("node", "shard")
            .agg(F.min("entry").alias("entry"))
            .join(visited_df, ["node", "shard"], "left_anti")
            .join(home_df.select("node", "vector"), "node"),
            visits=count("*"),
        )
        if not metrics["visits"]:
            return reduce(DataFrame.union, result_dfs)
        visited_df = visited_df.union(frontier_df.select("node", "shard"))


def _search_shard(queries: pa.Table, shard: pa.Table, config: SearchConfig) -> Columns:
    """Search one shard; return a row for each query and for each shard node linked to a query."""
    if not len(queries):
        return [[]] * 4
    shard = shard.sort_by("node").combine_chunks()
    shard_nodes = shard["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    is_home = shard["home"].to_numpy() == shard["shard"].to_numpy()
    graph = _shard_subgraph(shard)
    cross_edges = _cross_shard_edges(shard)
    query_vectors = to_unit_vectors(queries["vector"])
    entry_rows = np.searchsorted(shard_nodes, queries["entry"].to_numpy())

    all_nodes = np.concatenate([query_nodes, shard_nodes])
    link_counts = np.zeros(len(all_nodes), np.int64)
    roots = np.arange(len(all_nodes))
    next_hops = [[] for _ in all_nodes]
    for start in range(0, len(query_nodes), _QUERIES_PER_BATCH):
        batch = np.arange(start, min(start + _QUERIES_PER_BATCH, len(query_nodes)))
        cosines = graph.search(
            query_vectors[batch], entry_rows[batch], config.beam, config.reach
        )
        is_linked = (
            (cosines >= config.threshold)
            & is_home
            & (query_nodes[batch, None] != shard_nodes)
        )
        link_counts[batch] = is_linked @ shard["copies"].to_numpy()
        left, right = np.nonzero(is_linked)
        roots = connected_components(
            len(roots), roots[batch[left]], roots[len(query_nodes) + right]
        )[roots]
        for target_shard, (source_rows, entry_nodes) in cross_edges.items():
            source_cosines = cosines[:, source_rows]
            for row in np.flatnonzero(source_cosines.max(axis=1) >= config.reach):
                next_hops[batch[row]].append(
                    (target_shard, int(entry_nodes[source_cosines[row].argmax()]))
                )
    rows = np.flatnonzero(roots < len(query_nodes))
    return (
        all_nodes[rows],
        link_counts[rows],
        all_nodes[roots[rows]],
        [next_hops[row] for row in rows],
    )


def _shard_subgraph(shard: pa.Table) -> VectorGraph:
    """Return the subgraph induced by a shard's nodes. The rows must be sorted by node."""
    neighbours = shard["neighbours"].chunk(0)
    local_edges, targets = search_sorted_keys(
        shard["node"].to_numpy(), neighbours.flatten().to_numpy()
    )
    adjacency = np.zeros((len(shard), len(shard)), bool)
    adjacency[neighbours.value_parent_indices().to_numpy()[local_edges], targets] = True
    return VectorGraph(to_unit_vectors(shard["vector"]), adjacency | adjacency.T)


def _cross_shard_edges(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the source rows and entry nodes of the edges into other shards, by target shard."""
    edge_lists = shard["exits"].chunk(0)
    source_rows = edge_lists.value_parent_indices().to_numpy()
    target_shards, entry_nodes = (
        field.to_numpy() for field in edge_lists.flatten().flatten()
    )
    other_shards = set(target_shards.tolist()) - {shard["shard"][0].as_py()}
    return {
        target: (
            source_rows[target_shards == target],
            entry_nodes[target_shards == target],
        )
        for target in other_shards
    }


def _estimate_recall(linked_df: DataFrame, config: SearchConfig) -> float:
    """Estimate recall by comparing a sample's link counts with a brute-force scan of all nodes."""
    nodes_df = linked_df.select("node", "space", "vector", "copies", "links", "digest")
    sample = nodes_df.orderBy("digest.low").limit(config.audit_vectors).toArrow()
    spaces = sample["space"].to_numpy()
    sample_by_space = {
        space: sample.filter(spaces == space) for space in set(spaces.tolist())
    }
    broadcast_sample = linked_df.sparkSession.sparkContext.broadcast(
        {
            space: (rows["node"].to_numpy(), to_unit_vectors(rows["vector"]))
            for space, rows in sample_by_space.items()
        }
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_spaces = batch["space"].to_numpy()
            for space in broadcast_sample.value.keys() & set(batch_spaces.tolist()):
                (query_nodes, query_vectors), rows = broadcast_sample.value[
                    space
                ], batch.filter(batch_spaces == space)
                is_linked = (
                    query_vectors @ to_unit_vectors(rows["vector"]).T
                    >= config.threshold
                )
                is_linked &= query_nodes[:, None] != rows["node"].to_numpy()
                yield [[int(is_linked.sum(axis=0) @ rows["copies"].to_numpy())]]

    true_links = (
        map_partitions(nodes_df, count_true_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    recall = float(sample["links"].to_numpy().sum() / true_links) if true_links else 1.0
    if recall < config.min_recall:
        log.warning(
            "The audit found a recall of %.3f; try larger shards or a wider beam",
            recall,
        )
    return recall
