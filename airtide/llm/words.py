"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

By default a word is a run of characters other than the six ASCII white-space characters. ASCII separators never
occur inside a multi-byte character, so words can be cut on bytes. Texts are taken in blocks of about ``BLOCK_BYTES``,
which keeps the working arrays in the processor's cache and memory flat however many texts a batch holds;
a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

#: Bytes of words that end at white space.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of the texts ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray    # bytes of these texts
    edges: np.ndarray   # where each text begins in data, and the end
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # its end, exclusive
    count: np.ndarray   # words per text
    row: np.ndarray     # text of each word, from 0
    code: np.ndarray    # 64-bit hash of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others (splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def byte_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, edges) of successive runs of texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_blocks(texts: pa.Array, fold_case: bool = False, of: np.ndarray = SPACED) -> Iterator[Words]:
    """Words of every text, block by block; ``of`` marks their bytes. With fold_case, A-Z count as a-z."""
    for first, last, data, edges in byte_blocks(texts):
        if fold_case:
            data = _FOLD[data]
        inside = of[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = edges[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        count = np.diff(np.searchsorted(start, edges))
        power, inverse = _power_tables(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
        code = mix((total[end] - total[start]) * inverse[start])
        yield Words(first, last, data, edges, start, end, count, np.repeat(np.arange(last - first), count), code)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``size`` words that lies within one text."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    code = words.code[at]
    for k in range(1, size):
        code = mix(code + np.uint64(k)) ^ words.code[at + k]
    return at, mix(code)
