"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z in lower case. Texts are handled as one byte array and the places where
each text begins, so no loop runs over single words.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

STEP = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@cache
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash's multiplier and of its inverse modulo 2^64."""
    size = 1 << max(18, size.bit_length())
    return _powers(size, _MULTIPLIER), _powers(size, pow(_MULTIPLIER, -1, 1 << 64))


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit keys one to one, so that any of their bits can be used."""
    keys = keys + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) & (2**64 - 1))
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the place where each begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text."""
    inside = ~_SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    starts, ends = offsets[:-1][full], offsets[1:][full] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    del inside, first, last
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + STEP, "right")))
        a, b = begin[i], end[j - 1]
        forward, inverse = powers(int(b - a))
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUES[data[a:b]] * forward[: b - a], out=total[1:])
        x, y = begin[i:j] - a, end[i:j] - a
        out[i:j] = (total[y] - total[x]) * inverse[x] + (y - x).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
        i = j
    return mix(out), np.searchsorted(begin, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and the number of runs before each text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    lengths = np.diff(offsets)
    out = np.zeros(len(words), np.uint64)
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, j + 1, 1 << 64)) for j in range(size)]
    whole = len(words) - size + 1
    for j, factor in enumerate(factors):
        if whole > 0:
            out[:whole] += words[j : j + whole] * factor
    keep = np.ones(len(words), bool)
    for j in range(1, size):
        at = offsets[1:] - j
        keep[at[lengths >= j]] = False
        short = offsets[:-1][lengths == j]
        out[short] = sum((words[short + i] * factors[i] for i in range(j)), np.full(len(short), j, np.uint64))
    keep[offsets[:-1][lengths > 0]] = True
    return mix(out[keep]), np.append(0, np.cumsum(np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)))


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the number before each text."""
    out, counts = hashes.copy(), np.zeros(len(offsets), np.int64)
    n = 0
    for i in range(len(offsets) - 1):
        own = np.sort(hashes[offsets[i] : offsets[i + 1]])
        if len(own) > 1:
            own = own[np.append(True, own[1:] != own[:-1])]
        out[n : n + len(own)] = own
        n += len(own)
        counts[i + 1] = n
    return out[:n], counts
