"""Score texts with an n-gram model that stores quantised counts in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens and
n-grams are identified by 64-bit hashes. The high bits select a slice of the filter, and only the
low 32 bits, the *fingerprint*, are inserted. This halves the shuffled key size and adds far fewer
false positives than the filter itself produces.

Training counts every n-gram of every document. Counts are pre-aggregated on the map side, packed
and shuffled to slices by hash range; each slice builds its part of the filter. The number of slices
scales with the corpus, so task size stays bounded. Each slice also stores exact word counts, which
are used to compute a baseline unigram score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)

from logweir.llm import bloom
from logweir.llm.arrays import (
    search_sorted_keys,
    hash_ranges,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
    sum_by_key,
)
from logweir.llm.tasks import (
    Columns,
    annotate_documents,
    map_groups,
    map_cogroups,
    map_partitions,
    map_text_partitions,
    normalize_text,
)
from logweir.llm.texts import TextBatch, to_binary_array, find_runs, sliding_hashes
from logweir.scratch import create_scratch_dir

SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Additive smoothing constant, applied to both known and out-of-vocabulary words.
PSEUDO_COUNT = 0.1

# A task flushes its partial counts once it has buffered this many n-grams.
_KEYS_PER_BATCH = 2**22

# Approximate text size of each lookup block when the filter is too large to broadcast.
_BLOCK_BYTES = 2**23

# Each slice replica serves lookups for at most about this many tokens, processed in batches.
_TOKENS_PER_REPLICA = 2**23
_PROBES_PER_BATCH = 2**17

# Slices and blocks are rows of several megabytes, so Parquet must close a row group after each.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

_FINGERPRINT_BITS = np.uint64(32)
_FINGERPRINT_MASK = np.uint64(2**32 - 1)

# The end token, also used as the start token that gives the first word its context.
_BOUNDARY = 1
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes((byte,)).isspace() for byte in range(256)])

# Maps an array of n-gram hashes to one value per hash.
Lookup = Callable[[np.ndarray], np.ndarray]


class NGrams:
    """Hashes of the n-grams ending at each position of a text batch, for each n-gram size."""

    def __init__(self, texts: TextBatch, order: int):
        starts, ends = find_runs(_IS_WORD_BYTE.take(texts.data), texts.offsets)
        word_hashes = hash_ranges(_LOWER_CASE.take(texts.data), starts, ends)
        bounds = np.searchsorted(starts, texts.offsets)
        pad_positions = np.concatenate(
            [np.zeros(order - 1, np.int64), bounds[:-1], bounds[1:]]
        )
        tokens = np.insert(word_hashes, pad_positions, _BOUNDARY)
        self.offsets = bounds + 2 * np.arange(len(bounds))
        self.depths = concat_ranges(
            np.zeros(len(texts), np.int64), np.diff(self.offsets)
        )
        self.keys = {
            n: sliding_hashes(tokens[order - n :], n) for n in range(1, order + 1)
        }

    def complete(self, size: int) -> np.ndarray:
        """Return a mask of predicted tokens with ``size - 1`` context tokens in the same text."""
        return self.depths >= max(size - 1, 1)


@dataclass
class Smoothing:
    """Training totals and the prior weight for interpolating each order with the next lower one."""

    order: int
    prior: float
    tokens: int
    vocabulary: int

    def score(
        self, ngrams: NGrams, lookup_levels: Lookup, lookup_exact_counts: Lookup
    ) -> Columns:
        words, word_indices = np.unique(ngrams.keys[1], return_inverse=True)
        exact = lookup_exact_counts(words)[word_indices]
        counts = bloom.expected_counts(lookup_levels(words))[word_indices]
        probs = self._unigram(np.minimum(counts, self.tokens))
        for size in range(2, self.order + 1):
            # Cap each count at its prefix and suffix counts, which removes most false positives.
            context_counts = np.roll(counts, 1)
            estimated_counts = bloom.expected_counts(lookup_levels(ngrams.keys[size]))
            counts = np.minimum(estimated_counts, np.minimum(counts, context_counts))
            smoothed = (counts + self.prior * probs) / (context_counts + self.prior)
            probs = np.where(ngrams.complete(size), smoothed, probs)
        base_probs = self._unigram(exact)
        terms = (
            np.ones_like(exact),
            np.sign(exact),
            np.log10(base_probs),
            np.log10(probs),
        )
        return [
            reduce_segments(np.add, term * ngrams.complete(1), ngrams.offsets)
            for term in terms
        ]

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.vocabulary + 1)
        )


@dataclass
class LanguageModel:
    """A table of Bloom filter slices on shared storage, with the metadata needed to query it."""

    slices: DataFrame
    n_slices: int
    n_cells: int
    smoothing: Smoothing

    @property
    def size_bytes(self) -> int:
        return 8 * self.n_cells + 16 * (self.smoothing.vocabulary + self.n_slices)


def fit_language_model(
    documents: DataFrame,
    order: int = 2,
    prior: float = 1_000.0,
    slice_text_bytes: int = 2**23,
) -> LanguageModel:
    """Fit a language model by counting all n-grams of up to ``order`` tokens, without pruning.

    Each order is interpolated with the next lower one using a Dirichlet prior equivalent to
    ``prior`` observations. A null or empty text contributes only its end token, and rows are not
    deduplicated. A model fitted on no documents has an empty vocabulary and scores every text as 0.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_slices = text_bytes // slice_text_bytes + 1
    partial_counts = map_text_partitions(
        documents,
        lambda batches: _count_ngrams(batches, order, n_slices),
        "slice long, is_word boolean, keys binary, counts binary",
    )
    schema = "slice long, cells binary, words binary, counts binary, tokens long"
    slices = _materialize_large_rows(
        map_groups(partial_counts, ["slice"], _build_slice, schema)
    )
    totals = slices.agg(F.sum(length("cells")), F.sum(length("words")), F.sum("tokens"))
    cell_bytes, word_bytes, n_tokens = (total or 0 for total in totals.first())
    smoothing = Smoothing(order, prior, n_tokens, word_bytes // 8)
    return LanguageModel(slices, n_slices, cell_bytes // 8, smoothing)


def score_documents(
    documents: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of an
    additively smoothed unigram model with exact counts. A null or empty text is scored on its end
    token. Duplicate rows and rows with null ids are all scored; other columns are ignored.

    The filter is broadcast if it fits in ``max_broadcast_bytes``. Otherwise the lookup keys are
    shuffled to its slices, with the same results.
    """
    texts = documents.select("doc_id", normalize_text().alias("text"))
    smoothing = model.smoothing
    if model.size_bytes > max_broadcast_bytes:
        return _score_by_exchange(texts, model)
    table = CountTable(model.slices.toLocalIterator(), model.n_slices)
    table_bc = documents.sparkSession.sparkContext.broadcast(table)

    def score_batch(batch: TextBatch) -> Columns:
        ngrams = NGrams(batch, smoothing.order)
        return smoothing.score(
            ngrams, table_bc.value.levels_of, table_bc.value.exact_counts_of
        )

    return annotate_documents(texts, score_batch, SCORES_SCHEMA).drop("text")


class CountTable:
    """In-memory lookup table over some or all slices of a model."""

    def __init__(self, rows: Iterable[Mapping], n_slices: int):
        self.n_slices = n_slices
        parts = {"cells": {}, "words": {}, "counts": {}}
        for row in rows:
            counts = np.frombuffer(row["counts"], np.int64)
            parts["counts"][row["slice"]] = counts.astype(
                np.min_scalar_type(counts.max(initial=0))
            )
            for name in ("cells", "words"):
                parts[name][row["slice"]] = np.frombuffer(row[name], np.uint64)
        slice_ids = sorted(parts["cells"])
        self.first = min(slice_ids, default=0)
        # Slices without n-grams have no row and get size 0, as do the sentinels at both ends.
        slice_range = range(self.first - 1, max(slice_ids, default=0) + 2)
        self.sizes = np.array(
            [len(parts["cells"].get(slice_id, ())) for slice_id in slice_range]
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.cells, self.words, self.counts = (
            np.concatenate([np.zeros(0, dtype), *map(by_slice.pop, slice_ids)])
            for by_slice, dtype in zip(parts.values(), (np.uint64, np.uint64, np.uint8))
        )

    def levels_of(self, keys: np.ndarray) -> np.ndarray:
        return self.levels_in(
            _keys_to_slice_ids(keys, self.n_slices), keys & _FINGERPRINT_MASK
        )

    def levels_in(self, slice_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        idx = np.clip(slice_ids - self.first + 1, 0, len(self.sizes) - 1)
        return bloom.read_levels(
            self.cells, fingerprints, self.starts[idx], self.sizes[idx]
        )

    def exact_counts_of(self, keys: np.ndarray) -> np.ndarray:
        counts, (found, indices) = np.zeros(len(keys), np.int64), search_sorted_keys(
            self.words, keys
        )
        counts[found] = self.counts[indices]
        return counts


def _keys_to_slice_ids(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return (keys >> np.uint64(33)).view(np.int64) * n_slices >> 31


def _keys_to_probes(keys: np.ndarray, n_slices: int) -> np.ndarray:
    """Encode each key as a probe: slice id in the high bits, fingerprint in the low bits."""
    return (
        _keys_to_slice_ids(keys, n_slices).view(np.uint64) << _FINGERPRINT_BITS
        | keys & _FINGERPRINT_MASK
    )


def _pack_by_slice(
    n_slices: int, is_word: bool, keys: np.ndarray, *values: np.ndarray
) -> Columns:
    """Pack sorted word hashes or probes, and their associated values, into one row per slice."""
    if is_word:
        slice_ids = _keys_to_slice_ids(keys, n_slices)
    else:
        slice_ids, keys = (keys >> _FINGERPRINT_BITS).view(np.int64), keys.astype(
            np.uint32
        )
    offsets = run_offsets(slice_ids)
    packed = (
        to_binary_array(arr.view(np.uint8), offsets * arr.itemsize)
        for arr in (keys, *values)
    )
    return slice_ids[offsets[:-1]], np.full(len(offsets) - 1, is_word), *packed


def _materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Write a scratch table with one row group per row, so readers load one row at a time."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _unpack(rows: pa.Table, is_word: bool, column: str, dtype: type) -> np.ndarray:
    selected = rows[column].filter(pc.equal(rows["is_word"], is_word))
    return np.frombuffer(b"".join(selected.to_pylist()), dtype)


def _count_ngrams(
    batches: Iterator[TextBatch], order: int, n_slices: int
) -> Iterator[Columns]:
    """Yield a partition's partial n-gram counts, pre-aggregated in bounded memory."""
    buffers: dict[int, list[np.ndarray]] = {size: [] for size in range(1, order + 1)}

    def flush() -> Iterator[Columns]:
        for size, buffer in buffers.items():
            keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer.clear()
            yield _pack_by_slice(n_slices, size == 1, keys, counts.astype(np.uint32))

    for batch in batches:
        ngrams = NGrams(batch, order)
        for size, buffer in buffers.items():
            keys = ngrams.keys[size][ngrams.complete(size)]
            buffer.append(keys if size == 1 else _keys_to_probes(keys, n_slices))
        if order * sum(map(len, buffers[1])) >= _KEYS_PER_BATCH:
            yield from flush()
    if buffers[1]:
        yield from flush()


def _build_slice(partial: pa.Table) -> Columns:
    words, counts = sum_by_key(
        _unpack(partial, True, "keys", np.uint64),
        _unpack(partial, True, "counts", np.uint32),
    )
    ngram_counts = sum_by_key(
        np.append(
            words & _FINGERPRINT_MASK, _unpack(partial, False, "keys", np.uint32)
        ),
        np.append(counts, _unpack(partial, False, "counts", np.uint32)),
    )
    packed = (
        [array.tobytes()]
        for array in (bloom.build_filter(*ngram_counts), words, counts)
    )
    return [partial["slice"][0].as_py()], *packed, [counts.sum()]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack whole documents into compressed blocks, each with an upper bound on its token count."""

    def serialize_block(block: pa.Table) -> Columns:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_table(block.combine_chunks())
        return [sink.getvalue().to_pybytes()], [block.nbytes // 2]

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield serialize_block(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield serialize_block(pa.Table.from_batches(buffer))


class _Block:
    """A deserialised block of documents, with its sorted, distinct ``words`` and ``probes``."""

    def __init__(self, packed: pa.Scalar, order: int, n_slices: int):
        documents = pa.ipc.open_stream(packed.as_py()).read_all()
        self.ids = documents["doc_id"].combine_chunks()
        self.grams = [
            NGrams(batch, order) for batch in TextBatch(documents["text"]).portions()
        ]
        self.words = _distinct([ngrams.keys[1] for ngrams in self.grams])
        self.probes = _distinct(
            [
                _keys_to_probes(keys, n_slices)
                for ngrams in self.grams
                for keys in ngrams.keys.values()
            ]
        )


def _distinct(key_arrays: list[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(key_arrays))
    return keys[run_offsets(keys)[:-1]]


def _score_by_exchange(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score blocks of documents by shuffling their distinct n-grams to the slices for lookup.

    Keys are deduplicated per block, so frequent n-grams do not skew the load across slices. Slices
    are replicated when there is more text to score than the model was trained on. Texts are written
    and shuffled once, compressed, and lookup responses omit the keys.
    """
    smoothing = model.smoothing
    n_slices = model.n_slices
    packed = map_partitions(texts, _pack_blocks, "documents binary, most_tokens long")
    blocks = _materialize_large_rows(
        packed.withColumn("block", monotonically_increasing_id())
    )
    max_tokens = blocks.agg(F.sum("most_tokens")).first()[0] or 1
    n_replicas = math.ceil(max_tokens / (n_slices * _TOKENS_PER_REPLICA))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_id, documents in zip(
                batch["block"].to_pylist(), batch["documents"]
            ):
                block = _Block(documents, smoothing.order, n_slices)
                for is_word, keys in ((True, block.words), (False, block.probes)):
                    columns = _pack_by_slice(n_slices, is_word, keys)
                    yield np.full(len(columns[0]), block_id), *columns

    def serve_requests(requests: pa.Table, slice_rows: pa.Table) -> Columns:
        table = CountTable(slice_rows.to_pylist(), n_slices)
        requests = requests.sort_by("is_word")
        block_ids, slice_ids, is_word = (
            requests[name].to_numpy() for name in ("block", "slice", "is_word")
        )
        fingerprints = _unpack(requests, False, "keys", np.uint32)
        levels = [
            table.levels_in(
                np.repeat(slice_ids[:1], len(chunk)), chunk.astype(np.uint64)
            )
            for chunk in np.array_split(
                fingerprints, len(fingerprints) // _PROBES_PER_BATCH + 1
            )
        ]
        counts = table.exact_counts_of(_unpack(requests, True, "keys", np.uint64))
        # An 8-byte word hash yields an 8-byte count; a 4-byte fingerprint yields a 1-byte level.
        lengths = pc.binary_length(requests["keys"]).to_numpy() // np.where(
            is_word, 1, 4
        )
        values = np.concatenate([*levels, counts.view(np.uint8)])
        return (
            block_ids,
            slice_ids,
            is_word,
            to_binary_array(values, lengths_to_offsets(lengths)),
        )

    def score_block(block_rows: pa.Table, responses: pa.Table) -> Columns:
        block = _Block(block_rows["documents"][0], smoothing.order, n_slices)
        responses = responses.sort_by("slice")
        levels = _unpack(responses, False, "values", np.uint8)
        counts = _unpack(responses, True, "values", np.int64)
        lookups = (
            lambda keys: levels[
                np.searchsorted(block.probes, _keys_to_probes(keys, n_slices))
            ],
            lambda words: counts[np.searchsorted(block.words, words)],
        )
        batch_scores = [smoothing.score(ngrams, *lookups) for ngrams in block.grams]
        return block.ids, *map(np.concatenate, zip(*batch_scores))

    routing_schema = "block long, slice long, is_word boolean"
    requests = map_partitions(blocks, build_requests, f"{routing_schema}, keys binary")
    responses = map_cogroups(
        requests.withColumn("replica", pmod(F.hash("block"), lit(n_replicas))),
        model.slices.withColumn(
            "replica", explode(sequence(lit(0), lit(n_replicas - 1)))
        ),
        ["slice", "replica"],
        serve_requests,
        f"{routing_schema}, values binary",
    )
    return map_cogroups(
        blocks, responses, ["block"], score_block, f"doc_id long, {SCORES_SCHEMA}"
    )
