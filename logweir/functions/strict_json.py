"""A strict JSON parser with no depth or size limits, for the rare input that Spark rejects."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"""[ \t\r\n]*+ ( "(?:[^"\\]++|\\.)*+" | [][{},:] | true | false | null
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? | \Z )""",
    re.VERBOSE,
)


class RawJson(str):
    """JSON text serialized without quoting: a number of any size, a boolean or punctuation."""


Value = dict | list | str | None


def read(text: str) -> Value:
    """Parse exactly one JSON value or raise ``ValueError``. Duplicate keys keep the last value."""
    tokens, result = _tokenize(text), []
    stack, token = [result], next(tokens)
    while True:
        if isinstance(stack[-1], dict):
            if not token.startswith('"') or next(tokens) != ":":
                raise ValueError("A key is missing")
            stack[-1][json.loads(token)] = value = _begin_value(next(tokens))
        else:
            stack[-1].append(value := _begin_value(token))
        token = next(tokens)
        if isinstance(value, (dict, list)):
            stack.append(value)
            if token != _closing_bracket(value):
                continue
        while len(stack) > 1 and token == _closing_bracket(stack[-1]):
            stack.pop()
            token = next(tokens)
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError("A value is followed by something that does not belong there")
        if not token:
            return result[0]
        token = next(tokens)


def write(value: Value) -> str:
    """Serialize a value to compact JSON, with keys in code point order and minimal escaping."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            members = [(RawJson(","), key, RawJson(":"), value[key]) for key in sorted(value)]
        elif isinstance(value, list):
            members = [(RawJson(","), item) for item in value]
        else:
            is_raw = isinstance(value, RawJson)
            chunks.append(value if is_raw else json.dumps(value, ensure_ascii=False))
            continue
        chunks.append("{" if isinstance(value, dict) else "[")
        stack += RawJson(_closing_bracket(value)), *[part for parts in members for part in parts][:0:-1]
    return "".join(chunks)


def _tokenize(text: str) -> Iterator[str]:
    """Yield JSON tokens, then empty strings indefinitely once the input is exhausted."""
    position = 0
    while match := _TOKEN.match(text, position):
        yield match[1]
        position = match.end()
    raise ValueError(f"There is no JSON token at position {position}")


def _begin_value(token: str) -> Value:
    if token in ("", ",", ":", "]", "}"):
        raise ValueError("A value is missing")
    if token in ("{", "[", "null"):
        return {"{": {}, "[": [], "null": None}[token]
    if token.startswith('"'):
        return json.loads(token)
    # Strip trailing zeros from decimals without an exponent, to match Spark's output.
    is_plain_decimal = "." in token and "e" not in token.lower()
    return RawJson(token.rstrip("0").rstrip(".") if is_plain_decimal else token)


def _closing_bracket(container: dict | list) -> str:
    return "}" if isinstance(container, dict) else "]"
