"""Token counts match the tokenizers library, regardless of which lookup tier provides them."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import queries, token_counts
from logweir.llm.texts import TextBatch
from logweir.llm.token_counts import TokenCountTable, count_tokens
from tests.builders import get_physical_plan
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TRICKY_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILE = queries.get_vocabulary_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def reference_token_counts(texts):
    encodings = REFERENCE_TOKENIZER.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_pretokens_match_reference_tokenizer(texts):
    batch = TextBatch(texts)
    boundaries, offsets = token_counts._build_pretokenizer(()).split(batch)
    pretokens = [
        batch.data[start:end].tobytes().decode() for start, end in pairwise(boundaries)
    ]
    for text, (first, last) in zip(texts, pairwise(offsets)):
        spans = [
            span for _, span in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pretokens[first:last] == [text[start:end] for start, end in spans]


def test_lookup_table_returns_counts_only_for_stored_keys():
    keys = np.arange(1, 10_001)
    table = TokenCountTable(
        pa.table({"low": keys, "high": keys % 3, "tokens": keys % 15 + 1})
    )
    assert (table.get(keys, keys % 3) == keys % 15 + 1).all()
    assert not table.get(keys, keys % 3 + 1).any()


@pytest.mark.parametrize("table_entries", [0, 50, 2**18])
def test_counts_do_not_depend_on_lookup_table_size(spark, table_entries):
    special_token_texts = [
        "<|endoftext|>",
        "a  <|endoftext|>'s<|endoftext|><|endoftext|> b <|endof",
        "text|>",
    ]
    similar_key_texts = [
        "a a a\0 \0\0 \0 \0",
        " abcdefghijklmn abcdefghijklmn abcdefghijklmnopq",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_token_texts,
        *similar_key_texts,
        generate_text(Random(1), 3000),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "count"
    )
    counts_df = count_tokens(documents_df, TOKENIZER_FILE, table_entries)
    byte_lengths = [len((text or "").encode()) for text in texts]
    assert collect_sorted_tuples(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "count")
    ) == [
        (doc_id, *counts, "own")
        for doc_id, counts in enumerate(
            zip(byte_lengths, reference_token_counts(texts))
        )
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_counts_query_matches_reference_on_sample(spark, sample):
    expected = reference_token_counts(
        collect_column(queries.read(spark, sample.folder, "documents"), "text")
    )
    actual = [
        row[2:]
        for row in collect_sorted_tuples(queries.token_counts(spark, sample.folder))
    ]
    assert actual == [(count, count > 1024) for count in expected]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, []), TOKENIZER_FILE).collect() == []


def test_invalid_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    documents_df = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_column(
        count_tokens(documents_df, TOKENIZER_FILE), "n_tokens"
    ) == reference_token_counts(["a\ufffdb"])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []),
            queries.get_vocabulary_path("word_bpe_49k.json"),
        )
