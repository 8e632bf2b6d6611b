"""Words of many texts at once: positions and 64-bit hashes with numpy.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return. These are never part of a longer UTF-8
character, so whole texts can be scanned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
# Bytes of text handled at once; the numpy arrays need about 50 times as much.
CHUNK_BYTES = 2 << 20
# Bytes whose prefix sums are held at once.
HASHED_BYTES = 1 << 18
# Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)


def chunks(*columns: pa.Array, text: int = 1, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, ...]]:
    """Slices of equal-length columns holding about ``limit`` bytes of the
    ``text`` column each; a longer text makes a slice of its own."""
    offsets = text_bytes(columns[text])[1]
    start = 0
    while start < len(columns[text]):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield tuple(c.slice(start, stop - start) for c in columns)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (and the
    last one ends); a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each text."""
    solid = np.ones(256, bool)
    solid[list(separators)] = False
    solid = solid[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from prefix sums of a polynomial."""
    out = np.empty(len(starts), np.uint64)
    powers = inverses = np.empty(0, np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + HASHED_BYTES, "right")))
        n = ends[j - 1] - lo
        if len(powers) < n:
            longest = max(n, min(HASHED_BYTES, ends[-1] - lo))
            powers, inverses = (_powers(b, longest) for b in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)))
        prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data[lo : lo + n] + np.uint64(1)) * powers[:n], out=prefix[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (prefix[e] - prefix[s]) * inverses[s] + (e - s).astype(np.uint64)
        i = j
    return mixed(out)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(words: np.ndarray, length: int, base: int = WORD_BASES[0]) -> np.ndarray:
    """A hash of every ``length`` consecutive words, text borders ignored."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = h * np.uint64(base) + words[k : k + n]
    return mixed(h)
