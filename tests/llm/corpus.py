"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.builders import make_df

SYLLABLES = "ka lo mi ne su ra ve do bi fu ga ho ju pe wa xi yo zu".split()

# Texts that exercise the special cases of the byte-level BPE pre-tokenization regex.
_TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85\u3000'stdmé1٣.!😀中",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "x",
    "same row",
    "same row",
    "a" * 100_000,
    "long ü text. " * 60_000,
]


def generate_text(rng: Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random pseudo-words, about one in eight of which ends a sentence."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        + "." * (rng.random() < 0.12)
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns({name: lit("own") for name in (*names, "a.b c")})


def collect_column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect one column as a list, ordered by ``key``."""
    table: pa.Table = df.select(key, col(name).alias("value")).toArrow()
    return table.sort_by(key)["value"].to_pylist()
