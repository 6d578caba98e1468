"""State machines for byte-level BPE: encoding bytes to tokens and decoding token bytes to text."""

from __future__ import annotations

import math
from collections.abc import Hashable
from itertools import pairwise

ID_BYTES = 4

# Input symbol that marks the end of a pre-token. Symbols 0-255 are byte values.
_END = 256


class Transducer:
    """A lazily built deterministic finite-state transducer from bytes to BPE tokens.

    A token sequence is a valid BPE encoding if and only if merging by rank reproduces every pair of
    adjacent tokens. This defines a nondeterministic transducer that guesses token boundaries and
    validates each token against the previous one (Berglund, Martens and van der Merwe, 2024).

    A deterministic state represents all remaining candidate tokenizations. It consists of the bytes
    read but not yet emitted and, for each of their prefixes, the length of its last token. An arc
    emits the tokens common to all candidates. The vocabulary bounds how far back a new byte can
    affect the tokenization, so the lookahead is bounded regardless of input length.

    Arcs are cached on first use. The cache is cleared at ``max_arcs`` to bound memory usage.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 650_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token) + 1)
        }
        self._arcs: list[dict[bytes, tuple[bytes, bytes]]] = [
            {} for _ in range(_END + 1)
        ]
        self._forget()

    def encode(self, pretoken: bytes) -> bytes:
        """Encode a pre-token as little-endian 32-bit token IDs."""
        if pretoken in self._ranks:
            return self._id(pretoken)
        arcs, state, ids = self._arcs, b"", bytearray()
        for symbol in (*pretoken, _END):
            state, emitted = arcs[symbol].get(state) or self._add_arc(state, symbol)
            ids += emitted
        return bytes(ids)

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._last_sizes))

    def _forget(self) -> None:
        for arcs in self._arcs:
            arcs.clear()
        self._room = self._max_arcs
        self._last_sizes: dict[bytes, tuple[int, ...]] = {b"": ()}
        self._neighbours: dict[int, bool] = {}
        # Intern states, sizes and outputs so that equal values are stored once.
        self._shared: dict[Hashable, Hashable] = {}

    def _add_arc(self, state: bytes, symbol: int) -> tuple[bytes, bytes]:
        pending, sizes = state, self._last_sizes[state]
        if not self._room:
            self._forget()
        if symbol == _END:
            boundary = len(pending)
        else:
            pending += bytes((symbol,))
            sizes += (self._last_size(pending, sizes),)
            boundary = self._agreed_boundary(pending, sizes)
        ids, end = b"", boundary
        while end:
            start = end - sizes[end - 1]
            ids = self._id(pending[start:end]) + ids
            end = start
        transition = pending[boundary:], sizes[boundary:], ids
        next_state, sizes, ids = map(self._shared.setdefault, transition, transition)
        self._last_sizes[next_state], self._arcs[symbol][state] = sizes, (
            next_state,
            ids,
        )
        self._room -= 1
        return next_state, ids

    def _last_size(self, pending: bytes, sizes: tuple[int, ...]) -> int:
        """Return the length of the unique suffix token that can follow its preceding token."""
        for start in range(len(pending) - 1):
            if (token := pending[start:]) in self._ranks:
                prev_token = pending[start - sizes[start - 1] : start] if start else b""
                if self._stay_apart(prev_token, token):
                    return len(token)
        return 1

    def _agreed_boundary(self, pending: bytes, sizes: tuple[int, ...]) -> int:
        """Backtrack from every possible start of the current token to their common boundary."""
        boundary = len(pending) - 1
        for candidate in range(boundary):
            if pending[candidate:] in self._prefixes:
                while candidate != boundary:
                    if candidate > boundary:
                        candidate -= sizes[candidate - 1]
                    else:
                        boundary -= sizes[boundary - 1]
        return boundary

    def _stay_apart(self, prev_token: bytes, token: bytes) -> bool:
        pair_key = self._ranks.get(prev_token, -1) << 8 * ID_BYTES | self._ranks[token]
        if pair_key not in self._neighbours:
            self._neighbours[pair_key] = self._merge_to_themselves(prev_token, token)
        return self._neighbours[pair_key]

    def _merge_to_themselves(self, prev_token: bytes, token: bytes) -> bool:
        """Return whether applying BPE merges to the concatenated bytes reproduces both tokens."""
        parts = [bytes((byte,)) for byte in prev_token + token]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([prev_token, token] if prev_token else [token])

    def _id(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(ID_BYTES, "little")


# Well-formed UTF-8 (Unicode, table 3-7): a lead byte range, then its continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), _CONTINUATION_BYTES),
    (range(0xE1, 0xED), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), _CONTINUATION_BYTES),
    (range(0xEE, 0xF0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF1, 0xF4), _CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: sequence[1:] for sequence in _UTF8_SEQUENCES for lead in sequence[0]
}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers incomplete characters between chunks.

    The state is the byte ranges still needed to complete the current character. It resets at every
    lead byte, so only the last three bytes of a chunk need to be scanned.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode the characters completed by ``chunk``. Ill-formed sequences become U+FFFD."""
        data = self._held + chunk
        expected = ()
        num_pending = 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        num_complete = len(data) - num_pending if expected else len(data)
        self._held = data[num_complete:]
        return data[:num_complete].decode("utf-8", "replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. A truncated character becomes U+FFFD."""
        remaining, self._held = self._held, b""
        return remaining.decode("utf-8", "replace")
