"""Vectorised word and shingle hashes over UTF-8 bytes, for use inside Arrow batches.

A text is a slice of an Arrow buffer. ``word_hashes`` finds its words and gives
each a 64-bit hash in a few numpy passes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once; longer texts go block by block, cut between words
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE = np.uint64(0xD1342543DE82EF95)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def byte_codes(word_bytes: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit code for each byte value, 0 for bytes outside words; ``lower`` gives A-Z the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[~word_bytes] = 0
    return codes


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), at


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = {"up": np.empty(0, np.uint64), "down": np.empty(0, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 14, min(2 * len(_powers["up"]), BLOCK))
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def word_spans(text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in ``text``, and the code of each byte."""
    coded = codes[text]
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = coded != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2], coded


def blocks(text: np.ndarray, codes: np.ndarray) -> Iterator[np.ndarray]:
    """The text in blocks cut between words; a word longer than a block is taken whole."""
    at = 0
    while at < len(text):
        stop = min(at + BLOCK, len(text))
        if stop < len(text):
            gaps = np.flatnonzero(codes[text[at:stop]] == 0)
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:
                rest = codes[text[stop:]] == 0
                stop = stop + int(rest.argmax()) if rest.any() else len(text)
        yield text[at:stop]
        at = stop


def span_hashes(start: np.ndarray, end: np.ndarray, coded: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a block, from ``word_spans``."""
    up, down = _power_tables(len(coded) + 1)
    total = np.zeros(len(coded) + 1, np.uint64)
    np.cumsum(coded * up[:len(coded)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order."""
    found = [span_hashes(*word_spans(block, codes)) for block in blocks(text, codes)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, from the words' hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for i in range(1, size):
        h *= _SHINGLE
        h += words[i:i + n]
    return mix(h)


def sliding(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:len(values) - step], values[step:])
        span += step
    return values
