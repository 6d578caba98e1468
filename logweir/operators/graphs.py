"""Graph algorithms as iterative joins. Edges are DataFrames with ``src`` and ``dst`` columns.

Each step is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one step. Both sides of each join are plain tables, so adaptive query
execution can split the skewed partition of a high-degree node. No algorithm has a depth limit.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from logweir.scratch import materialize, materialize_with_metrics

# Number of PageRank iterations between materializations.
RANK_STEPS_PER_TABLE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that is connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the member of
    its neighbourhood with the lowest hash, and edges are relabelled to match. A leaf takes its only
    neighbour's representative. The graph shrinks by a constant factor per iteration, and a star
    collapses in one.
    """
    mappings: list[DataFrame] = []
    while True:
        contracted, metrics = materialize_with_metrics(
            _contract_edges(_to_undirected(edges), seed=len(mappings)),
            edges=count_if(col("new_src") != col("new_dst")),
        )
        endpoint_map = create_map("src", "new_src", "dst", "new_dst")
        mappings.append(
            contracted.select(
                explode(endpoint_map).alias("node", "component")
            ).distinct()
        )
        edges = contracted.select("new_src", "new_dst").toDF("src", "dst")
        if not metrics["edges"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = materialize(labels.toDF("component", "later"))
        labels = mapping.join(next_labels, "component", "left").select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Add ``new_src`` and ``new_dst``, the representatives of each edge's endpoints."""
    hashed_endpoints = [
        struct(
            xxhash64(lit(str(seed)), endpoint).alias("lot"), col(endpoint).alias("node")
        )
        for endpoint in ("src", "dst")
    ]
    nodes = materialize(
        edges.select(
            explode(array("src", "dst")).alias("node"),
            least(*hashed_endpoints).alias("low"),
        )
        .groupBy("node")
        .agg(F.min("low")["node"].alias("lowest"), (count("*") == 1).alias("is_leaf"))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.toDF(endpoint, f"{endpoint}_lowest", f"{endpoint}_is_leaf"), endpoint
        )

    def representative(endpoint: str, neighbour: str) -> Column:
        target = when(col(f"{endpoint}_is_leaf"), col(f"{neighbour}_lowest"))
        return target.otherwise(col(f"{endpoint}_lowest")).alias(f"new_{endpoint}")

    return edges.select(
        "src", "dst", representative("src", "dst"), representative("dst", "src")
    )


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``node`` within its ``tree``; a null parent marks a root.

    Adds ``status`` ('rooted', 'orphaned' or 'cyclic') and, for rooted nodes, ``root`` and
    ``depth``. Pointer jumping doubles the distance covered per iteration, and each iteration
    processes only unresolved nodes. Once an iteration resolves nothing, the remaining nodes are
    in a cycle or descend from one.
    """
    is_root = col("parent").isNull()
    is_unresolved = col("status").isNull()
    state, metrics = materialize_with_metrics(
        nodes.select(
            "tree",
            "node",
            "parent",
            coalesce("parent", "node").alias("ancestor"),
            when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            when(is_root, "rooted").alias("status"),
        ),
        open=count_if(is_unresolved),
        settled=count("*"),
    )
    resolved_dfs = [state.filter(~is_unresolved)]
    pointers = state.select("tree", "node", "ancestor", "depth", "status")
    while metrics["open"] and metrics["settled"]:
        state, metrics = materialize_with_metrics(
            _jump_pointers(state.filter(is_unresolved), pointers),
            open=count_if(is_unresolved),
            settled=count_if(~is_unresolved),
        )
        resolved_dfs.append(state.filter(~is_unresolved).drop("via", "via_depth"))
        # An unresolved node now points to a node in this iteration, or to a resolved ancestor of one.
        resolved_ancestors = state.filter(~is_unresolved).select(
            "tree", "via", "ancestor", "via_depth", "status"
        )
        pointers = state.select(*pointers.columns).union(resolved_ancestors.distinct())

    cyclic = (
        state.filter(is_unresolved)
        .withColumn("status", lit("cyclic"))
        .drop("via", "via_depth")
    )
    is_rooted = col("status") == "rooted"
    return reduce(DataFrame.unionByName, resolved_dfs, cyclic).select(
        "tree",
        "node",
        "parent",
        "status",
        when(is_rooted, col("ancestor")).alias("root"),
        when(is_rooted, col("depth")).cast("int").alias("depth"),
    )


def _jump_pointers(unresolved_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer with its ancestor's pointer, and inherit the ancestor's status."""
    ancestors = pointers.toDF("tree", "via", "ancestor", "via_depth", "status")
    return (
        unresolved_nodes.select(
            "tree", "node", "parent", col("ancestor").alias("via"), "depth"
        )
        .join(ancestors, ["tree", "via"], "left")
        .withColumns(
            {
                "depth": col("depth") + col("via_depth"),
                "status": when(col("ancestor").isNull(), "orphaned").otherwise(
                    col("status")
                ),
            }
        )
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for each reachable pair of distinct nodes.

    Runs a breadth-first search from all nodes at once, extending the frontier one edge at a time.
    """
    one_hop = edges.select("src", "dst", lit(1).alias("hops")).filter(
        col("src") != col("dst")
    )
    paths, metrics = materialize_with_metrics(one_hop.distinct(), paths=count("*"))
    frontier = paths
    next_hops = paths.select("src", "dst").toDF("via", "dst")
    while metrics["paths"]:
        new_paths = (
            frontier.toDF("src", "via", "hops")
            .join(next_hops, "via")
            .filter(col("src") != col("dst"))
            .groupBy("src", "dst")
            .agg((F.min("hops") + 1).alias("hops"))
            .join(paths.select("src", "dst"), ["src", "dst"], "left_anti")
        )
        frontier, metrics = materialize_with_metrics(new_paths, paths=count("*"))
        paths = paths.unionByName(frontier)
    return paths


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node``, ``in_degree``, ``out_degree`` and PageRank ``score``; scores sum to 1.

    Dangling nodes distribute their score evenly across all nodes. This is equivalent to solving
    ``y = 1 + M y``, where ``M`` is the damped transition matrix, and then normalising ``y``. Scores
    are within ``tolerance`` of the fixed point in L1 norm.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    nodes = materialize(_compute_degrees(edges))
    out_weights = nodes.filter(col("out_degree") > 0).select(
        col("node").alias("src"), (damping / col("out_degree")).alias("weight")
    )
    matrix = materialize(edges.join(out_weights, "src"))
    base_ranks = nodes.select("node", lit(1.0).alias("mass"))

    # Total rank only grows, and each materialization adds at most ``decay`` times the previous gain.
    decay = damping**RANK_STEPS_PER_TABLE
    ranks = base_ranks
    total = 0.0
    error_bound = math.inf
    while error_bound > total * tolerance / 2:
        for _ in range(RANK_STEPS_PER_TABLE):
            ranks = _propagate_rank(ranks, matrix, base_ranks)
        ranks, metrics = materialize_with_metrics(
            ranks, total=coalesce(F.sum("mass"), lit(0.0))
        )
        error_bound = (metrics["total"] - total) * decay / (1 - decay)
        total = metrics["total"]
    return nodes.join(
        ranks.select("node", (col("mass") / total).alias("score")), "node"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def _propagate_rank(
    ranks: DataFrame, matrix: DataFrame, base_ranks: DataFrame
) -> DataFrame:
    """Compute ``base_ranks + matrix * ranks``."""
    contributions = matrix.join(ranks.withColumnRenamed("node", "src"), "src").select(
        col("dst").alias("node"), (col("mass") * col("weight")).alias("mass")
    )
    return (
        contributions.unionByName(base_ranks)
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"))
    )
