"""Queries that run each corpus operator on a directory of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from logweir.llm import bpe, pii, warc
from logweir.llm.decontamination import find_contamination
from logweir.llm.embedding_duplicates import link_embeddings
from logweir.llm.language_id import fit_identifier, identify_language
from logweir.llm.language_model import fit_language_model, score_documents
from logweir.llm.near_duplicates import find_near_duplicate_classes
from logweir.llm.tasks import prepare
from logweir.llm.token_counts import count_tokens
from logweir.llm.toxicity import fit_toxicity, score_toxicity
from logweir.scratch import create_scratch_dir
from logweir.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a directory of Parquet tables."""
    return prepare(spark).read.parquet(table_path(data_dir, name))


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``n_folds`` is ``fold``; null for null ids."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than ``limit`` tokens."""
    tokenizer_file = get_vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return digests of the token ids and the decoded text."""
    ranks = bpe.read_ranks(get_vocabulary_path(ENCODING_RANKS, tokenizer_dir))
    encoded = bpe.encode(read(spark, data_dir, "documents"), ranks, packed=True)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the best match."""
    annotated = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    max_similarity = array_max("matches.similarity")
    best_match = get(
        F.filter("matches", lambda match: match["similarity"] == max_similarity), 0
    )
    return annotated.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the plain spans."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return array_join(
            transform(spans, lambda span: concat_ws(":", *(span[f] for f in fields))),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return pii.find_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model on 90% of the documents and score every document."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC to ``output`` or a scratch directory, then read the records back."""
    output = output or f"{create_scratch_dir(spark, 'warc')}/archive"
    warc.write_archive(read(spark, data_dir, "pages"), output)
    return warc.read_archive(spark, output, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and classify every document."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_language(
        documents, fit_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(documents, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the canonical document."""
    return find_near_duplicate_classes(read(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cosine-similarity links and connected component within its label."""
    return link_embeddings(read(spark, data_dir, "embeddings"))
