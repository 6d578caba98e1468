"""Column expressions for message text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    url_decode,
    url_encode,
    when,
)

# Maximum message length in code points before truncation, and the suffix added when truncating.
MAX_MESSAGE_CHARS = 1000
TRUNCATION_MARK = "...[TRUNCATED]"

# Anchored to the start of a word and possessive, so that a long word is scanned only once.
_WORD_WITH_DIGIT = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Sentinel for an empty partition value. URL encoding never produces it.
_EMPTY_FOLDER_NAME = "~"


def truncate(message: Column, max_chars: int = MAX_MESSAGE_CHARS) -> Column:
    """Truncate a message longer than ``max_chars`` code points and append ``TRUNCATION_MARK``."""
    truncated = concat(substring(message, 1, max_chars), lit(TRUNCATION_MARK))
    return when(length(message) > max_chars, truncated).otherwise(message)


def message_pattern(message: Column | str = "message") -> Column:
    """Normalize a message to its pattern by replacing every word containing a digit with '#'."""
    return regexp_replace(message, _WORD_WITH_DIGIT, "#")


def has_word(text: Column, word: str) -> Column:
    """Check whether the text contains ``word`` as a whole ASCII alphanumeric token, ignoring case."""
    if not re.fullmatch("[A-Za-z0-9]+", word):
        raise ValueError(
            f"A word consists of ASCII letters and digits, unlike {word!r}"
        )
    return text.rlike(f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])")


def non_empty(column: str) -> Column:
    """Replace empty strings in a column with null."""
    return when(col(column) != "", col(column))


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a string, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-256 digest used in place of the full payload in shuffles and state."""
    return unhex(sha2(payload, 256))


def encode_partition_value(text: str) -> Column:
    """Encode any string as a partition value. Plain names such as 'shop-prod' are unchanged."""
    # Spark reads '' and its own '__HIVE_DEFAULT_PARTITION__' back as null.
    encoded = regexp_replace(url_encode(text), "^_", "%5F")
    return when(col(text) == "", _EMPTY_FOLDER_NAME).otherwise(encoded)


def decode_partition_value(column: str) -> Column:
    """Decode a value produced by ``encode_partition_value``."""
    return when(col(column) == _EMPTY_FOLDER_NAME, "").otherwise(url_decode(column))


def parse_unsigned_int(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as an integer; null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
