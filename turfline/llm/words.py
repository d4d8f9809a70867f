"""Words and word shingles of whole Arrow batches as 64-bit hashes, computed with numpy.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``); A-Z count
as a-z. Bytes are processed in pieces cut between words, so memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 21
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each part has at most ``most`` bytes in ``column``, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(low, high - low)
            low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's limits in them; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Limits of pieces of about ``PIECE`` bytes that begin and end between words."""
    start = 0
    while start < len(raw):
        end = min(start + PIECE, len(raw))
        while end < len(raw):
            gap = np.flatnonzero(~IS_WORD[raw[end:end + PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + PIECE, len(raw))
        yield start, end
        start = end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of a batch, and each text's limits in them.

    The byte positions count from the first byte of the batch's first text.
    """
    raw, offsets = text_bytes(texts)
    hashes, starts, ends = [], [], []
    for low, high in _pieces(raw):
        piece = raw[low:high]
        inside = IS_WORD[piece]
        edge = np.zeros(len(piece) + 1, dtype=bool)
        cuts = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")]
        edge[cuts - low] = True
        edge[0] = edge[-1] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | edge[1:-1]
        s, e = np.flatnonzero(start), np.flatnonzero(end) + 1
        size = max(PIECE, 1 << int(len(piece)).bit_length())
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.multiply(CODES[piece], _powers(size, BASE)[:len(piece)], out=sums[1:])
        np.cumsum(sums, out=sums)
        hashes.append(mix((sums[e] - sums[s]) * _powers(size, BASE_INVERSE)[s]))
        starts.append(s + low)
        ends.append(e + low)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, dtype=np.int64)
    begin = np.concatenate(starts)
    return np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from each position on; shorter at the end of the array."""
    out = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + hashes[i:i + len(out)]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``width`` words.

    A text with fewer words has the whole sequence as its one shingle, a text without words
    none.
    """
    hashes, _, _, limits = words(texts)
    windows = shingles(hashes, width)
    for low, high in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if high - low >= width:
            yield distinct(windows[low:high - width + 1])
        elif high > low:
            yield shingles(hashes[low:high], high - low)
        else:
            yield windows[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (``np.unique`` without its overhead for short arrays)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
