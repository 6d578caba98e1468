"""Cluster exact and near-duplicate documents with weighted MinHash LSH.

Each text gets a weighted MinHash signature of its TF-IDF word shingles, split into bands. Two texts
share an edge if they match on a whole band and their exact weighted Jaccard similarity reaches the
threshold. A duplicate class is a connected component of this graph.

Identical texts are collapsed into one node up front, and no table of candidate pairs is built.
Texts are compared in tiles of bounded size, which emit only edges that merge components:

1. Each text is assigned to the tile of the smallest node id it shares a band with. This resolves
   small groups, and contracts a group of any size at the cost of shuffling each text once.
2. If an LSH bucket still contains several components, the texts outside the largest one are
   compared with the whole bucket, tile by tile, so no edge that affects connectivity is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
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
    annotate_documents,
    map_groups,
    map_text_partitions,
    unique_column_name,
    normalize_text,
)
from logweir.llm.texts import TextBatch
from logweir.llm.weighted_minhash import (
    ShingleCounts,
    IdfTable,
    band_keys,
    compute_signatures,
    weighted_jaccard,
)
from logweir.operators.joins import lookup_join
from logweir.scratch import materialize

# A task emits its locally frequent shingles each time it has buffered this many shingles.
_SHINGLES_PER_BATCH = 2**20

# One in this many texts is replicated to a second tile to connect the tiles of a large group.
_BRIDGE_ONE_IN = 16


@dataclass(frozen=True)
class MatchingConfig:
    """Near-duplicate matching parameters and per-task block size limits.

    The default bands detect a pair at the threshold with probability 0.998. A shingle's IDF is
    ``1 + ln(documents / frequency)``, with the frequency clamped to at least ``rare_share`` of the
    documents and at least ``rare_documents``. This downweights boilerplate, while the edits in a
    near duplicate weigh no more than the content it shares with a few other duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 6
    rare_share: float = 0.005
    rare_documents: int = 16
    block_texts: int = 512
    block_bytes: int = 2**21


def find_near_duplicate_classes(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    ``class_id`` is the smallest id in the class, and that document is ``kept``. Case, whitespace
    and punctuation are ignored, and a text shorter than a shingle forms a single shingle. Texts
    without words, including null and empty ones, match only identical texts. Null ids sort last,
    duplicate rows get the same result, and other columns are ignored.
    """
    doc_digests, classes = _assign_duplicate_clusters(documents, config)
    is_canonical = col("is_first") & col("doc_id").eqNullSafe(col("class_id"))
    classified = doc_digests.join(classes, "digest")
    return classified.select(
        "doc_id", "class_id", "class_size", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep exactly one row per class, even among identical rows, with all columns unchanged."""
    digest = unique_column_name("digest")
    class_id = unique_column_name("class_id")
    duplicates = _assign_duplicate_clusters(documents, config)[1].filter(
        col("class_size") > 1
    )
    canonical_keys = (
        duplicates.filter("is_first")
        .select("digest", "class_id")
        .toDF(digest, class_id)
    )
    hashed = documents.withColumn(digest, _text_digest())
    singletons = lookup_join(
        hashed, duplicates.select("digest").toDF(digest), [digest], "left_anti"
    )
    canonical = lookup_join(hashed, canonical_keys, [digest]).filter(
        col("doc_id").eqNullSafe(col(class_id))
    )
    return singletons.union(canonical.drop(class_id).dropDuplicates([digest])).drop(
        digest
    )


def compute_idf(documents: DataFrame, config: MatchingConfig) -> IdfTable:
    """Compute the exact corpus-wide IDF of every shingle without shuffling the rare ones.

    Each batch of documents emits only shingles whose local frequency exceeds half the rare share.
    This undercounts a shingle by less than half the frequency floor, so every common shingle is a
    candidate, and a second pass counts the candidates exactly. There are at most ``2 / rare_share``
    candidates per shingle of an average document, regardless of corpus size.
    """
    n_docs = documents.count()
    size = config.shingle_words
    min_freq = max(config.rare_share * n_docs, config.rare_documents)
    if n_docs <= min_freq:
        return IdfTable(np.zeros(0, np.int64), np.zeros(0))

    def sum_counts(
        count_fn: Callable[[Iterator[TextBatch]], Iterator[Columns]], cutoff: float
    ) -> pa.Table:
        counts = map_text_partitions(
            documents, count_fn, "shingle long, documents long"
        )
        totals = counts.groupBy("shingle").agg(F.sum("documents").alias("documents"))
        return totals.filter(col("documents") > cutoff).toArrow().sort_by("shingle")

    def count_frequent(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        for shingles, n_texts in _batch_shingles(batches, size):
            distinct, counts = np.unique(shingles, return_counts=True)
            is_frequent = counts > n_texts * min_freq / n_docs / 2
            yield distinct[is_frequent], counts[is_frequent]

    sc = documents.sparkSession.sparkContext
    candidates = sc.broadcast(
        sum_counts(count_frequent, min_freq / 2)["shingle"].to_numpy()
    )

    def count_candidates(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(candidates.value), np.int64)
        for batch in batches:
            np.add.at(
                counts,
                search_sorted_keys(
                    candidates.value, ShingleCounts.of(batch, size).shingles
                )[1],
                1,
            )
        yield candidates.value[counts > 0], counts[counts > 0]

    common = sum_counts(count_candidates, min_freq)
    weights = (1 + np.log(n_docs / common["documents"].to_numpy())) / (
        1 + np.log(n_docs / min_freq)
    )
    return IdfTable(common["shingle"].to_numpy(), weights)


def _batch_shingles(
    batches: Iterator[TextBatch], size: int
) -> Iterator[tuple[np.ndarray, int]]:
    buffer, n_texts = [], 0
    for batch in batches:
        buffer.append(ShingleCounts.of(batch, size).shingles)
        n_texts += len(batch)
        if sum(map(len, buffer)) >= _SHINGLES_PER_BATCH:
            yield np.concatenate(buffer), n_texts
            buffer, n_texts = [], 0
    if buffer:
        yield np.concatenate(buffer), n_texts


def _text_digest() -> Column:
    return substring(unhex(sha2(normalize_text(), 256)), 1, 16)


def _assign_duplicate_clusters(
    documents: DataFrame, config: MatchingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the text digest of each row and the duplicate class of each digest."""
    idf = documents.sparkSession.sparkContext.broadcast(compute_idf(documents, config))
    hashed = documents.select(
        "doc_id", _text_digest().alias("digest"), normalize_text().alias("text")
    )

    def compute_buckets(texts: TextBatch) -> Columns:
        bags = ShingleCounts.of(texts, config.shingle_words)
        weights = bags.counts * idf.value.of(bags.shingles)
        has_words = np.diff(bags.offsets) > 0
        signatures = compute_signatures(
            bags, weights, config.bands * config.band_samples
        )
        keys = band_keys(signatures, config.bands)[has_words].ravel()
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * config.bands), keys
        )
        return np.diff(texts.offsets), buckets

    bucketed = materialize(
        annotate_documents(
            hashed, compute_buckets, "size long, buckets array<long>"
        ).drop("text")
    )
    nodes = materialize(
        bucketed.groupBy("digest", "size", "buckets")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(
        hashed, nodes, lambda tile: _compute_tile_edges(tile, idf, config), config
    )
    labelled = materialize(
        nodes.join(components, "node", "left").select(
            "digest",
            "first_id",
            "rows",
            coalesce("component", "node").alias("component"),
        )
    )
    canonical = F.min(struct(col("first_id").isNull(), "first_id", "digest")).alias(
        "first"
    )
    summary = labelled.groupBy("component").agg(
        canonical, F.sum("rows").alias("class_size")
    )
    classes = labelled.join(materialize(summary), "component").select(
        "digest",
        col("first.first_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_first"),
    )
    return bucketed.select("doc_id", "digest"), materialize(classes)


def _find_components(
    hashed: DataFrame,
    nodes: DataFrame,
    edge_fn: Callable[[pa.Table], Columns],
    config: MatchingConfig,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an LSH bucket with another node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    entries = materialize(
        lookup_join(entries, pivots.filter("n > 1").drop("n"), ["bucket"])
    )
    candidates = materialize(
        nodes.join(entries.groupBy("node").agg(F.min("pivot").alias("group")), "node")
    )
    candidate_texts = materialize(
        lookup_join(hashed, candidates.select("digest", "node", "first_id"), ["digest"])
        .filter(col("doc_id").eqNullSafe(col("first_id")))
        .select("node", "text")
        .dropDuplicates(["node"])
        .join(candidates.select("node", "buckets"), "node")
    )

    def cluster_nodes(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.join(candidate_texts, "node")
        edges = map_groups(tile_texts, ["group", "tile"], edge_fn, "src long, dst long")
        return components_of(edges)

    members = candidates.select("node", "size", "group", lit(True).alias("probing"))
    node_blocks = materialize(_assign_blocks(members, config))
    initial_components = materialize(
        node_blocks.join(
            cluster_nodes(_build_neighbourhood_tiles(node_blocks)), "node", "left"
        ).select(
            "node",
            "size",
            coalesce("component", "node").alias("component"),
            xxhash64("group", "block").alias("tile"),
        )
    )
    unresolved = materialize(
        _get_unresolved_candidates(
            materialize(entries.join(initial_components, "node"))
        )
    )
    merged = cluster_nodes(
        _build_cross_block_tiles(_assign_blocks(unresolved, config))
    ).toDF("component", "later")
    return initial_components.join(merged, "component", "left").select(
        "node", coalesce("later", "component").alias("component")
    )


def _assign_blocks(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Hash-partition each group into bounded blocks, numbering the probe-side blocks first."""

    def count_blocks(condition: Column) -> Column:
        fraction = greatest(
            col("size") / config.block_bytes, lit(1 / config.block_texts)
        )
        return ceil(F.sum(when(condition, fraction)))

    is_probe = col("probing")
    block_counts = members.groupBy("group").agg(
        count_blocks(is_probe).alias("probing_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
    )
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, "probing_blocks")).otherwise(
        col("probing_blocks") + pmod(node_hash, "other_blocks")
    )
    return lookup_join(members, block_counts, ["group"]).withColumn("block", block)


def _build_neighbourhood_tiles(node_blocks: DataFrame) -> DataFrame:
    """Build one tile per block, adding the group's pivot and a sample from its child blocks."""
    members = node_blocks.select("node", "group", col("block").alias("tile"))
    pivots = node_blocks.select("group", "group", "block")
    is_bridge = pmod(F.hash("node"), lit(_BRIDGE_ONE_IN)) == 0
    bridges = node_blocks.filter(is_bridge).select("node", "group", expr("block div 2"))
    tiles = members.union(pivots).union(bridges).distinct()
    return tiles.withColumns({"component": col("node"), "probing": lit(True)})


def _get_unresolved_candidates(entries: DataFrame) -> DataFrame:
    """Return nodes in buckets with uncompared pairs, grouped by each bucket's largest component."""
    component_stats = entries.groupBy("bucket", "component").agg(
        count("*").alias("texts"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("texts", "component"))["component"].alias("group"),
        ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    is_probe = (col("component") != col("group")).alias("probing")
    members = lookup_join(entries, buckets.filter("is_open"), ["bucket"])
    return members.select("node", "size", "group", "component", is_probe).distinct()


def _build_cross_block_tiles(node_blocks: DataFrame) -> DataFrame:
    """Build one tile for each pair of a probe-side block and a later block in the same group."""
    block, partner = col("block"), col("partner")
    n_partners = col("probing_blocks") + expr("if(probing, other_blocks, 0)")
    tile = shiftleft(least(block, partner), 32) + greatest(block, partner)
    return (
        node_blocks.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(partner != block)
        .select("node", "group", tile.alias("tile"), "component", "probing")
    )


def _compute_tile_edges(
    tile: pa.Table, idf: Broadcast, config: MatchingConfig
) -> Columns:
    """Verify probe-side candidate pairs and link each component to the smallest connected one."""
    probes = np.flatnonzero(tile["probing"].to_numpy())
    similarities = weighted_jaccard(
        TextBatch(tile["text"]), probes, idf.value, config.shingle_words
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_candidate = (buckets[probes, None] == buckets).any(axis=2)
    left, right = np.nonzero(is_candidate & (similarities >= config.threshold))
    components, indices = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = components[
        connected_components(len(components), indices[probes[left]], indices[right])
    ]
    return components[roots != components], roots[roots != components]
