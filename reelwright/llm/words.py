"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. Texts come as Arrow string arrays; their UTF-8 bytes are read in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PIECE_BYTES = 1 << 20
# Texts are handled in slices of about so many bytes.
SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
LOWER += np.uint64(1)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` each, one row at least."""
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(a, rows) for a in range(0, len(batch), rows))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts and ends, and each text's first word (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first[offsets[filled]] = inside[offsets[filled]]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts = np.flatnonzero(first)
    return data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hashes_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at these places, in pieces whose sums stay in the processor's cache."""
    hashes = np.empty(len(starts), np.uint64)
    up = down = np.zeros(0, np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + PIECE_BYTES, "right")))
        size = int(ends[b - 1] - starts[a])
        if len(up) < size:
            up, down = powers(BASE, size), powers(INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(LOWER[data[starts[a]:ends[b - 1]]] * up[:size], out=sums[1:])
        s, e = starts[a:b] - starts[a], ends[a:b] - starts[a]
        hashes[a:b] = (sums[e] - sums[s]) * down[s]
        a = b
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where the words of each text start (one more entry than texts)."""
    data, starts, ends, texts_at = word_places(texts)
    return hashes_at(data, starts, ends), texts_at
