"""Words of many texts at once: positions and 64-bit hashes straight from Arrow's text buffers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 1 << 17


class Words(NamedTuple):
    """Words of a batch of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the n + 1 borders between them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


def split_words(texts: pa.Array, between: np.ndarray = _WHITE) -> Words:
    """Runs of bytes other than those that ``between`` marks; by default ASCII white space."""
    data, borders = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begin = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    # Texts follow each other without a gap: a word can't reach over a border.
    cut = borders[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    begin[cut] = end[cut] = True
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end)
    return Words(data, starts, ends, np.searchsorted(starts, borders))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if n not in _POWERS:
        base = 0x9E3779B97F4A7C15 | 5
        up = np.full(n, base, np.uint64)
        down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[n]


_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a published finaliser, one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(w: Words) -> np.ndarray:
    """One 64-bit hash per word, with A-Z taken as a-z. Works through the bytes in steps of bounded size."""
    letter = _LETTER[_LOWER]
    out = np.empty(len(w.starts), np.uint64)
    i = 0
    while i < len(out):
        a = int(w.starts[i])
        j = max(i + 1, int(np.searchsorted(w.ends, a + _STEP, "right")))
        size = int(w.ends[j - 1]) - a
        up, down = _powers(1 << max(size - 1, _STEP - 1).bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(letter[w.data[a:a + size]] * up[:size], out=total[1:])
        s, e = w.starts[i:j] - a, w.ends[i:j] - a
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)
