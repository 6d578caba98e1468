"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared
storage and read back as the next stage's input, so losing an executor reruns at most one stage.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import bpe
from logweir.llm.decontamination import drop_contaminated
from logweir.llm.language_id import drop_unidentified, fit_identifier
from logweir.llm.near_duplicates import drop_near_duplicates
from logweir.llm.pii import redact_pii
from logweir.llm.queries import ENCODING_RANKS, read, get_vocabulary_path
from logweir.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop unidentified documents.

    Texts that are null, empty or contain no letters are dropped. A label is not required for a
    document to be kept.
    """
    return drop_unidentified(docs, fit_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Rows without PII are unchanged."""
    return redact_pii(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, verified by decoding. Null/empty texts have no tokens."""
    return bpe.encode(
        docs, bpe.read_ranks(get_vocabulary_path(ENCODING_RANKS)), verify=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
