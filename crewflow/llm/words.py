"""Words and windows of whole texts as numpy arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes. With ``B`` an odd base and arithmetic
modulo 2**64, the prefix sums ``S[i] = sum(byte[t] * B**t for t < i)`` give the
hash of any stretch as ``(S[end] - S[start]) * B**-start``, wherever it stands.
So all words of a text, or all its windows of some width, are hashed in a few
array operations. Two different stretches share a value with a chance of about
2**-64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PIECE = 1 << 20


def _table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


# What separates words: the six ASCII white-space characters, or every ASCII
# character that is neither a letter nor a digit.
WHITE_SPACE = _table(b" \t\n\r\x0b\x0c")
NOT_ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Powers:
    """Powers of the base and of its inverse, as far as some text has needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 1 << 16)
            self.up, self.down = (np.multiply.accumulate(
                np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, _INVERSE))
        return self.up[:count], self.down[:count]


_POWERS = _Powers()


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null has none, and lone surrogates become question marks."""
    return b"" if text is None else text.encode("utf-8", "replace")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket or give an order."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX2
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``S`` of the module's description, with one more entry than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.upto(len(data))[0], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``; equal bytes give equal hashes."""
    return mixed((sums[ends] - sums[starts]) * _POWERS.upto(len(sums))[1][starts])


def word_bounds(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between separator bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One hash per word of a text. Long texts are taken in pieces that end between words."""
    parts, at = [], 0
    array = np.frombuffer(data, np.uint8)
    while at < len(array):
        end = min(at + _PIECE, len(array))
        while end < len(array) and not separators[array[end]]:
            end += 1
        piece = array[at:end]
        parts.append(stretch_hashes(prefix_sums(piece), *word_bounds(piece, separators)))
        at = end
    return np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; empty with fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[offset:offset + count]
    return mixed(total)


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks each value that occurs at least twice in the array."""
    marks = np.zeros(len(values), bool)
    ordered = np.sort(values)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        marks[np.isin(values, again)] = True
    return marks


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Marks the positions under windows of ``size`` that begin where ``starts`` is true."""
    edges = np.zeros(length + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(edges, at, 1)
    np.add.at(edges, np.minimum(at + size, length), -1)
    return np.cumsum(edges[:length]) > 0
