"""Compute connected components of graphs with integer node IDs in few iterations.

Each iteration hash-partitions the edges evenly into partitions of bounded size, regardless of
degree skew. Each partition contracts its local components to the node with the smallest hash. Each
node is then mapped to its smallest-hash root across partitions, and the edges are relabeled. This
shrinks the graph by at least the constant factor of randomised contraction (Bögeholz, Brand and
Todor, 2020), and by more when there are fewer partitions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, min_by, pmod, xxhash64

from logweir.llm.arrays import connected_components, mix64
from logweir.llm.tasks import Columns, map_groups
from logweir.scratch import materialize, materialize_with_metrics

_STARS_SCHEMA = "node long, root long, lot long"


def components_of(edges: DataFrame, edges_per_partition: int = 2**19) -> DataFrame:
    """Return the ``component`` of each ``node`` in a ``src``/``dst`` edge list, ignoring self-loops."""
    mappings: list[DataFrame] = []
    while True:
        edges, edge_metrics = materialize_with_metrics(
            edges.filter("src <> dst"), edges=count("*")
        )
        partition_id = pmod(
            xxhash64("src", "dst"),
            lit(edge_metrics["edges"] // edges_per_partition + 1),
        )
        contract = partial(_contract_edges, seed=len(mappings))
        local_roots = materialize(
            map_groups(
                edges.withColumn("part", partition_id),
                ["part"],
                contract,
                _STARS_SCHEMA,
            )
        )
        assignments, conflict_metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                min_by("root", "lot").alias("component"),
                (F.min("root") != F.max("root")).alias("is_torn"),
            ),
            torn=count_if("is_torn"),
        )
        mappings.append(assignments.drop("is_torn"))
        if not conflict_metrics["torn"]:
            break
        with_src = local_roots.join(mappings[-1].toDF("node", "src"), "node")
        edges = (
            with_src.join(mappings[-1].toDF("root", "dst"), "root")
            .select("src", "dst")
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        component = coalesce("later", "component").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _contract_edges(edges: pa.Table, seed: int) -> Columns:
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    node_hashes, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = connected_components(len(node_hashes), *np.split(local_ids, 2))
    return endpoints[first_indices], endpoints[first_indices[roots]], node_hashes[roots]
