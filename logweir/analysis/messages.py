"""Keyword search and heavy-hitter detection over log messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from logweir.functions.text import has_word
from logweir.operators.columns import isin_hashes
from logweir.operators.sketches import frequent_hashes


def search(
    logs: DataFrame, required: Sequence[str], excluded: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose message contains all required words and no excluded words, in one scan."""
    message = col("message")
    predicate = message.isNotNull()
    for word in required:
        predicate &= has_word(message, word)
    for word in excluded:
        predicate &= ~has_word(message, word)
    return logs.filter(predicate)


def frequent_messages(logs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return messages that account for at least ``1 / one_in`` of all non-null messages.

    A bounded-size sketch selects the candidates, and a second pass counts only those. This gives
    exact counts without aggregating rare messages.
    """
    messages = logs.filter(col("message").isNotNull()).withColumn(
        "hash", xxhash64("message")
    )
    candidates, total = frequent_hashes(messages, "hash", one_in)
    return (
        messages.filter(isin_hashes("hash", candidates))
        .groupBy("message")
        .agg(count("*").alias("estimated_entries"))
        .withColumn("total_entries", lit(total).cast("long"))
        .filter(col("estimated_entries") * one_in >= col("total_entries"))
    )
