"""Count byte-level BPE tokens per document without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens, and a few pre-tokens make up most of any
corpus. Their token counts are broadcast in a compact hash table. Each worker encodes the rest with
the tokenizer and caches the results locally.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    load_uint64_prefixes,
    mix64,
    reduce_segments,
)
from logweir.llm.pretokens import PreTokenizer
from logweir.llm.tasks import (
    Columns,
    annotate_documents,
    sample_approx,
    map_text_partitions,
)
from logweir.llm.texts import TextBatch, to_binary_array

# Keys pack the pre-token's bytes and length into two 64-bit words, so there are no false positives.
KEY_BYTES = 15

# Per-worker cache capacity and the maximum length of a cached pre-token.
CACHE_ENTRIES = 400_000
CACHED_BYTES = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    table_entries: int = 2**18,
    sample_documents: int = 10_000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching ``tokenizers`` counts for ``tokenizer_file``.

    No BOS or EOS tokens are added, nothing is truncated, and each special token in a text counts as
    one token. Both counts are 0 for null or empty texts. Each row is counted independently and in
    full. Existing columns with these names are overwritten; all others are preserved.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a sample of
    about ``sample_documents`` documents. Both settings affect performance only, not the results.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pretokenizer = _build_pretokenizer(_get_special_tokens(json.loads(tokenizer_json)))
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast((pretokenizer, CachedEncoder(tokenizer_json)))

    def count_partition_pretokens(chunks: Iterator[TextBatch]) -> Iterator[Columns]:
        yield _count_frequent_pretokens(chunks, *tokenizer_bc.value, table_entries)

    frequent_df = map_text_partitions(
        sample_approx(documents, sample_documents, "doc_id"),
        count_partition_pretokens,
        "low long, high long, count long, tokens byte",
    )
    table_bc = sc.broadcast(
        TokenCountTable(_top_by_count([frequent_df.toArrow()], table_entries))
    )

    def count_chunk_tokens(texts: TextBatch) -> Columns:
        pretokenizer, encoder = tokenizer_bc.value
        pretoken_offsets, text_offsets = pretokenizer.split(texts)
        n_tokens = table_bc.value.get(
            *_pack_pretoken_keys(texts.data, pretoken_offsets)
        ).astype(np.int64)
        misses = np.flatnonzero(n_tokens == 0)
        n_tokens[misses] = encoder.lengths(
            to_binary_array(texts.data, pretoken_offsets).take(misses)
        )
        return np.diff(texts.offsets), reduce_segments(np.add, n_tokens, text_offsets)

    return annotate_documents(
        documents, count_chunk_tokens, "n_bytes long, n_tokens long"
    )


class TokenCountTable:
    """First-level lookup: an open-addressing hash table from short pre-tokens to token counts."""

    def __init__(self, entries: pa.Table):
        capacity = 2 ** (2 * len(entries) + 1).bit_length()
        self.low = np.zeros(capacity, np.int64)
        self.high = np.zeros(capacity, np.int64)
        self.tokens = np.zeros(capacity, np.int8)
        low, high, n_tokens = (
            entries[name].to_numpy() for name in ("low", "high", "tokens")
        )
        pending = np.arange(len(entries))
        slots = self._home(low, high)
        while len(pending):
            free = np.flatnonzero(self.tokens[slots] == 0)
            target_slots, first_indices = np.unique(slots[free], return_index=True)
            inserted = pending[free[first_indices]]
            self.low[target_slots], self.high[target_slots] = (
                low[inserted],
                high[inserted],
            )
            self.tokens[target_slots] = n_tokens[inserted]
            pending = np.delete(pending, free[first_indices])
            slots = (np.delete(slots, free[first_indices]) + 1) % capacity

    def get(
        self, low: np.ndarray, high: np.ndarray, slots: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is missing."""
        slots = self._home(low, high) if slots is None else slots
        n_tokens = self.tokens.take(slots)
        is_mismatch = (self.low.take(slots) != low) | (self.high.take(slots) != high)
        if len(collided := np.flatnonzero(is_mismatch & (n_tokens != 0))):
            n_tokens[collided] = self.get(
                low[collided], high[collided], (slots[collided] + 1) % len(self.tokens)
            )
        return n_tokens

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = mix64(low.view(np.uint64) + high.view(np.uint64) * GOLDEN_GAMMA)
        return hashes.view(np.int64) & (len(self.tokens) - 1)


@dataclass
class CachedEncoder:
    """Second-level lookup: a tokenizer with a bounded cache kept for the worker's lifetime."""

    definition: str
    known: dict[str, int] = field(default_factory=dict)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        dict_encoded = pretokens.cast(pa.large_string()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        n_tokens = np.array(
            [self.known.get(pretoken, 0) for pretoken in distinct], np.int64
        )
        misses = np.flatnonzero(n_tokens == 0)
        for start in range(0, len(misses), 1024):
            batch = misses[start : start + 1024]
            n_tokens[batch] = self._encode(distinct[batch].tolist())
        return n_tokens[dict_encoded.indices.to_numpy()]

    def _encode(self, pretokens: list[str]) -> list[int]:
        encoded = self.tokenizer.encode(
            pretokens, is_pretokenized=True, add_special_tokens=False
        )
        n_tokens = np.bincount(encoded.word_ids, minlength=len(pretokens)).tolist()
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        self.known.update(
            pair for pair in zip(pretokens, n_tokens) if len(pair[0]) <= CACHED_BYTES
        )
        return n_tokens


def _pack_pretoken_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack up to 15 bytes and a length per key. Longer pre-tokens get a length no entry matches."""
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    low = load_uint64_prefixes(data, starts, sizes).view(np.int64)
    high = load_uint64_prefixes(
        data, starts + 8, np.minimum(sizes, KEY_BYTES) - 8
    ).view(np.int64)
    return low, high | (sizes << 56)


def _count_frequent_pretokens(
    chunks: Iterator[TextBatch],
    pretokenizer: PreTokenizer,
    encoder: CachedEncoder,
    entries: int,
) -> Columns:
    """Return the key, frequency and token count of a partition's most frequent short pre-tokens."""
    empty = np.zeros(0, np.int64)
    counts = [pa.table({"low": empty, "high": empty, "count": empty})]
    for texts in chunks:
        low, high = _pack_pretoken_keys(texts.data, pretokenizer.split(texts)[0])
        occurrences = pa.table({"low": low, "high": high, "count": np.ones_like(low)})
        counts.append(occurrences.filter(high >> 56 <= KEY_BYTES))
        if sum(map(len, counts)) > 6 * entries:
            counts = [_top_by_count(counts, 2 * entries)]
    top = _top_by_count(counts, entries)
    top = top.filter(top["count"].to_numpy() > 1)
    keys = np.column_stack([top["low"].to_numpy(), top["high"].to_numpy()])
    pretokens = [key[: key[-1]].tobytes() for key in keys.view(np.uint8)]
    n_tokens = encoder.lengths(pa.array(pretokens, pa.large_binary()))
    return keys[:, 0], keys[:, 1], top["count"].to_numpy(), n_tokens


def _top_by_count(counts: list[pa.Table], entries: int) -> pa.Table:
    keys = [name for name in counts[0].column_names if name != "count"]
    groups = pa.concat_tables(counts).group_by(keys, use_threads=False)
    totals = groups.aggregate([("count", "sum")])
    totals = totals.rename_columns({"count_sum": "count"})
    return totals.sort_by([("count", "descending")]).slice(0, entries)


def _get_special_tokens(config: dict) -> tuple[str, ...]:
    """Return the added tokens, rejecting tokenizers whose counts may not sum over pre-tokens."""
    pretokenizer_config = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or pretokenizer_config.get("type") != "ByteLevel"
        or pretokenizer_config.get("add_prefix_space")
        or not pretokenizer_config.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level tokenizers without a normalizer are supported"
        )
    return tuple(token["content"] for token in added_tokens)


@lru_cache(maxsize=4)
def _build_pretokenizer(specials: tuple[str, ...]) -> PreTokenizer:
    def keep_matching_chars(character_class: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
            text
        )

    return PreTokenizer.probe(keep_matching_chars, specials)
