"""Vectorised word and shingle hashing of Arrow text columns.

A word is a run of digits, ASCII letters (taken in lower case) and non-ASCII
characters; everything else separates words.  Hashes are 64-bit and depend on
the words alone, so they agree between tasks, runs and tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; long texts are cut between words, so memory stays bounded.
CHUNK_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_bytes() -> np.ndarray:
    """Each byte's lower-case form, 0 for bytes that separate words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    keep = np.zeros(256, bool)
    keep[48:58] = keep[65:91] = keep[97:123] = keep[128:] = True
    return np.where(keep, table, 0).astype(np.uint8)


WORD_BYTES = _word_bytes()
_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size, found = max(n, CHUNK_BYTES + 4096), []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            found.append(np.cumprod(factors, dtype=np.uint64))
        _POWERS[:] = found
    return _POWERS[0][:n], _POWERS[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and each text's bounds in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the index of each text's first word
    (with the number of words at the end)."""
    data, bounds = text_bytes(texts)
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):  # go on to the next separator or text
            limit = bounds[np.searchsorted(bounds, end)]
            gaps = np.flatnonzero(WORD_BYTES[data[end:min(limit, end + CHUNK_BYTES)]] == 0)
            end = end + gaps[0] if len(gaps) else limit
        low = WORD_BYTES[data[at:end]]
        inside = low != 0
        apart = np.ones(len(low) + 1, bool)  # no word spans this place
        apart[1:-1] = ~inside[1:] | ~inside[:-1]
        apart[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at] = True
        first, last = np.flatnonzero(inside & apart[:-1]), np.flatnonzero(inside & apart[1:]) + 1
        power, inverse = _powers(len(low))
        total = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[low] * power, out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        places.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every run of ``size`` words, and the index of each text's first
    run.  A text of fewer words is one run; a text without words has none."""
    words, first = word_hashes(texts)
    n = np.diff(first)
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    runs = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], counts)
    end = np.repeat(first[1:], counts)
    words = np.concatenate([words, np.zeros(size, np.uint64)])
    h = np.zeros(runs[-1], np.uint64)
    for j in range(size):
        h = h * np.uint64(_STEP) + np.where(start + j < end, words[start + j], np.uint64(0))
    return mix(h), runs


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text",
            most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
