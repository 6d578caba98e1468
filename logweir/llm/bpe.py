"""Encode documents to byte-level BPE tokens and decode them again, without a shuffle.

The ranks are broadcast. Each worker builds the part of the transducer it needs and reuses it across
tasks. Pre-tokens are deduplicated within each batch before encoding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.llm.pretokens import PreTokenizer
from logweir.llm.tasks import Columns, annotate_documents, with_computed_columns
from logweir.llm.texts import TextBatch, to_binary_array, to_byte_buffers
from logweir.llm.transducer import ID_BYTES, Transducer, Utf8StreamDecoder

# Larger batches benefit more from pre-token deduplication.
CHUNK_BYTES = 2**21

# Size limit of the per-worker pre-token cache, and the longest pre-token worth caching.
CACHE_ENTRIES = 170_000
CACHED_BYTES = 32

# Number of token IDs decoded at a time.
DECODE_BLOCK = 4096


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: dict[bytes, int],
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching ``tiktoken`` output without special tokens.

    The IDs are an integer array or, if ``packed``, a binary value of little-endian 32-bit integers
    as expected by training data loaders. With ``verify``, the IDs are decoded immediately and the
    job fails if a text does not round-trip. Null and empty texts produce no IDs. Each row is encoded
    independently, without truncation. Input columns are kept unless an output column has their name.
    """
    if any(bytes((byte,)) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    sc = documents.sparkSession.sparkContext
    broadcast_codec = sc.broadcast(
        (Encoder(ranks, tiktoken_splitter()), Decoder(ranks))
    )

    def encode_batch(texts: TextBatch) -> Columns:
        encoder, decoder = broadcast_codec.value
        data, offsets = encoder.encode(texts)
        ids = pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))
        if verify and decoder.texts(ids) != texts.strings.to_pylist():
            raise ValueError(
                "A text does not come back from its ids; do two tokens share a rank?"
            )
        return to_binary_array(data, offsets) if packed else ids, ids.value_lengths()

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return annotate_documents(documents, encode_batch, output_schema, CHUNK_BYTES)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids``, in either array or packed format, into a ``decoded`` text column.

    Null or empty ``token_ids`` decode to an empty string. Unknown IDs, null elements, an incomplete
    packed ID and invalid UTF-8 each decode to U+FFFD.
    """
    broadcast_decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(ranks))
    return with_computed_columns(
        encoded,
        col("token_ids"),
        lambda rows: [[broadcast_decoder.value.texts(rows)]],
        "decoded string",
    )


@dataclass
class Encoder:
    """Per-worker BPE encoder for text batches, with a pre-token cache."""

    ranks: dict[bytes, int]
    splitter: PreTokenizer
    known: dict[bytes, bytes] = field(default_factory=dict)

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed token IDs of all texts and the byte offsets that delimit each text."""
        pretoken_offsets, text_offsets = self.splitter.split(texts)
        pretokens = to_binary_array(texts.data, pretoken_offsets).dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self.known.get
        encode_pretoken = self.transducer.encode
        ids = [
            get_cached(pretoken) or encode_pretoken(pretoken) for pretoken in distinct
        ]

        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        is_short = np.diff(to_byte_buffers(pretokens.dictionary)[1]) <= CACHED_BYTES
        cacheable = np.flatnonzero(
            is_short & (np.bincount(pretokens.indices.to_numpy()) > 1)
        )
        self.known.update((distinct[index], ids[index]) for index in cacheable.tolist())

        data, offsets = to_byte_buffers(
            pa.array(ids, pa.large_binary()).take(pretokens.indices)
        )
        return data, offsets[text_offsets]


class Decoder:
    """BPE decoder backed by an ID-to-bytes lookup table whose last entry covers unknown IDs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def texts(self, rows: pa.Array) -> list[str]:
        return ["".join(self.stream(_to_unsigned_ids(row))) for row in rows]

    def stream(self, ids: np.ndarray, block: int = DECODE_BLOCK) -> Iterator[str]:
        """Yield the text of each block of IDs, buffering partial characters until complete."""
        utf8_decoder = Utf8StreamDecoder()
        for start in range(0, len(ids), block):
            clipped_ids = np.minimum(ids[start : start + block], len(self.tokens) - 1)
            yield utf8_decoder.feed(
                to_byte_buffers(self.tokens.take(clipped_ids))[0].tobytes()
            )
        yield utf8_decoder.finish()


def _to_unsigned_ids(row: pa.Scalar) -> np.ndarray:
    """Convert IDs to unsigned integers so that negative and null IDs are out of vocabulary."""
    if not row.is_valid:
        return np.zeros(0, np.uint32)
    if isinstance(row, pa.ListScalar):
        return row.values.fill_null(-1).to_numpy().astype(np.uint64)
    packed = row.as_py()
    return np.frombuffer(packed + b"\xff" * (-len(packed) % ID_BYTES), "<u4")


@cache
def tiktoken_splitter() -> PreTokenizer:
    """Build a pre-tokenizer with the character classes of the installed ``tiktoken`` version."""
    byte_ranks = {bytes((byte,)): byte for byte in range(256)}

    def extract_matches(character_class: str, text: str) -> str:
        encoding = tiktoken.Encoding(
            "probe",
            pat_str=character_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        return bytes(encoding.encode_ordinary(text)).decode()

    return PreTokenizer.probe(extract_matches)
