"""Test that the BPE transducer matches tiktoken's token IDs and that decoding restores the text."""

import hashlib
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from logweir.llm import bpe, queries
from logweir.llm.pretokens import PRETOKEN_PATTERN
from logweir.llm.texts import TextBatch
from logweir.llm.transducer import Transducer, Utf8StreamDecoder
from tests.builders import make_df, get_physical_plan
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TRICKY_TEXTS,
    collect_column,
    make_documents_df,
    with_conflicting_columns,
)

RANKS = bpe.read_ranks(queries.get_vocabulary_path(queries.ENCODING_RANKS))
ENCODER = bpe.Encoder(RANKS, bpe.tiktoken_splitter())


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODER = make_reference_encoder(RANKS)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=4))
def test_token_ids_match_tiktoken(texts):
    data, offsets = ENCODER.encode(TextBatch(texts))
    for i, text in enumerate(texts):
        ids = data[offsets[i] : offsets[i + 1]].tobytes()
        assert ids == packed(REFERENCE_ENCODER.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_match_tiktoken_under_arc_cache_eviction(seed):
    rng = Random(seed)
    tokens = [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)]
    byte_tokens = [bytes((byte,)) for byte in range(256)]
    ranks = {
        token: rank for rank, token in enumerate(dict.fromkeys(byte_tokens + tokens))
    }
    transducer = Transducer(ranks, max_arcs=40)
    reference = make_reference_encoder(ranks)
    for _ in range(100):
        word = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(word.encode()) == packed(
            reference.encode_ordinary(word)
        )


def test_lookahead_is_bounded_for_long_inputs():
    transducer = Transducer(RANKS)
    for word in (
        "a" * 20_000,
        "." * 20_000,
        "".join(Random(1).choices("etaoin", k=20_000)),
    ):
        assert transducer.encode(word.encode()) == packed(
            REFERENCE_ENCODER.encode_ordinary(word)
        )
    assert transducer.lookahead <= 2 * max(map(len, RANKS))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=2).map(str.encode) | st.binary(max_size=2)),
    st.integers(1, 5),
)
def test_utf8_decoder_handles_characters_split_across_blocks(parts, block_size):
    data = b"".join(parts)
    decoder = Utf8StreamDecoder()
    decoded = [
        decoder.feed(data[i : i + block_size]) for i in range(0, len(data), block_size)
    ]
    assert "".join(decoded) + decoder.finish() == data.decode("utf-8", "replace")


def test_stream_emits_multibyte_character_on_its_last_token():
    ids = np.array([RANKS[bytes((byte,))] for byte in "a😀".encode()])
    assert list(bpe.Decoder(RANKS).stream(ids, block=1)) == ["a", "", "", "", "😀", ""]


@pytest.mark.parametrize("as_binary", [False, True])
def test_edge_case_texts_round_trip(spark, as_binary):
    df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(df, RANKS, as_binary), RANKS)
    format_ids = packed if as_binary else list
    assert collect_sorted_tuples(
        result_df.select("doc_id", "token_ids", "decoded")
    ) == [
        (doc_id, format_ids(REFERENCE_ENCODER.encode_ordinary(text or "")), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_unknown_ids_decode_to_replacement_characters(spark):
    id_lists = [None, [], [RANKS[b"a"], None, -5, 10**6], [RANKS[b"\xf0"]]]
    df = make_df(spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists)))
    assert collect_column(bpe.decode(df, RANKS), "decoded") == [
        "",
        "",
        "a" + "\ufffd" * 3,
        "\ufffd",
    ]


def test_verification_raises_on_lossy_vocabulary(spark):
    ambiguous_ranks = {bytes((byte,)): byte for byte in range(256)} | {b"zz": ord("a")}
    with pytest.raises(PythonException, match="does not come back"):
        bpe.encode(
            make_documents_df(spark, ["a"]), ambiguous_ranks, verify=True
        ).collect()


def test_empty_input(spark):
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), RANKS), RANKS).collect()
        == []
    )


def test_round_trip_query_returns_token_count_and_hashes_per_document(spark, sample):
    texts = collect_column(queries.read(spark, sample.folder, "documents"), "text")
    rows = collect_sorted_tuples(queries.bpe_round_trip(spark, sample.folder))
    for text, row in zip(texts, rows, strict=True):
        ids = REFERENCE_ENCODER.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        assert row[1:] == (len(ids), *digests)
