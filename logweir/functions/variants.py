"""Strict accessors for untrusted JSON parsed into Spark's variant type.

Variants distinguish missing keys from nulls and strings from numbers, which ``from_json`` and
``get_json_object`` cannot.

Spark decodes variant strings with the JVM's default charset. On Java 17 without a locale this is
ASCII, which corrupts all other characters. To avoid that, apply ``encode_non_ascii`` to JSON text
before parsing and ``decode_non_ascii`` to text extracted from a variant. Both are no-ops when the
executors use UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get_json_object,
    is_variant_null,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from logweir.session import executors_read_utf8

# Prefix for the two hex digits of each encoded byte. It is the highest ASCII character, so keys
# stay in code point order.
_BYTE_MARK = "\x7f"

# In JSON text that is itself quoted as a JSON string, matches an escaped backslash, or a Unicode
# escape for a character at or above _BYTE_MARK together with the backslash added by quoting.
_QUOTED_ESCAPE = r"(\\\\\\\\)|\\(\\u(?!00[0-6]|007[^fF])\p{XDigit}{4})"


def encode_non_ascii(json_text: Column) -> Column:
    """Encode the non-ASCII characters in JSON text, including those written as Unicode escapes."""
    if executors_read_utf8():
        return json_text
    quoted = regexp_replace(to_json(array(json_text)), _QUOTED_ESCAPE, "$1$2")
    is_ascii = length(json_text) == octet_length(json_text)
    return (
        when(json_text.contains("\\u"), _escape_bytes(get_json_object(quoted, "$[0]")))
        .when(is_ascii & ~json_text.contains(_BYTE_MARK), json_text)
        .otherwise(_escape_bytes(json_text))
    )


def decode_non_ascii(text: Column) -> Column:
    """Decode the characters encoded by ``encode_non_ascii``."""
    if executors_read_utf8():
        return text
    return when(text.contains(_BYTE_MARK), _unescape_bytes(text)).otherwise(text)


def _escape_bytes(text: Column) -> Column:
    return url_decode(regexp_replace(url_encode(text), "%(?=7F|[89A-F])", "%7F"))


def _unescape_bytes(text: Column) -> Column:
    return url_decode(replace(url_encode(text), lit("%7F"), lit("%")))


def has_key(document: Column, path: str) -> Column:
    """Check whether the path exists, even if its value is a JSON null."""
    return try_variant_get(document, path, "variant").isNotNull()


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether the value at the path is an object; only objects can be cast to a struct."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def type_at(document: Column, path: str) -> Column:
    """Return the SQL type of the value at the path, such as 'STRING' or 'BIGINT'."""
    return schema_of_variant(try_variant_get(document, path, "variant"))


def text_at(document: Column, path: str) -> Column:
    """Extract a string unchanged or any other value as compact JSON; null if missing or JSON null."""
    return decode_non_ascii(try_variant_get(document, path, "string"))


def string_at(document: Column, path: str) -> Column:
    """Extract the string at the path; null if the value is not a string."""
    return when(type_at(document, path) == "STRING", text_at(document, path))


def json_at(document: Column, path: str) -> Column:
    """Extract a value as compact JSON, keys in code point order; null if missing or JSON null."""
    value = try_variant_get(document, path, "variant")
    # Fast path for objects: produces the same text as the second branch without copying the value.
    text = when(is_object(document, path), text_at(document, path)).when(
        ~is_variant_null(value), decode_non_ascii(to_json(value))
    )
    if not executors_read_utf8():
        return text
    # Spark's UTF-16 key order differs from code point order only if these characters occur.
    needs_sorting = (length(text) < octet_length(text)) & text.rlike(r"[\ue000-\uffff]")
    sorted_json = _unescape_bytes(to_json(try_parse_json(_escape_bytes(text))))
    return when(needs_sorting, coalesce(sorted_json, text)).otherwise(text)
