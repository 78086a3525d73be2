"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks of ``BLOCK``.  A block stores its smallest id, then the
differences to it in as many bits as ``SHARE`` of them need; the high bits of
the others, the outliers, follow as a list of exceptions.  Blocks have different
lengths, so their start positions are kept beside them and any block can be
unpacked alone.

Block layout, little-endian: minimum (4 bytes), bits per value (1), outliers (1),
zero (2), packed differences (32 bytes a bit), outlier positions (1 each), zero up
to a multiple of 4, outlier high bits (4 each).  Differences are packed as 8 lanes
of 32 values, so that a lane fills whole 32-bit words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
LANES = 8
#: Share of a block's values that the chosen width holds whole.
SHARE = 0.9
HEADER = 8


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.searchsorted(np.uint64(1) << np.arange(32, dtype=np.uint64), values, side="right")


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for each i, counts[i] of them."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed blocks of unsigned 32-bit ids, and the byte where each block starts."""
    if not len(ids):
        return b"", np.zeros(0, np.int32)
    filled = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    low = filled.min(axis=1)
    diff = filled - low[:, None]
    rank = int(BLOCK * SHARE) - 1
    width = _bits(np.partition(diff, rank, axis=1)[:, rank])
    high = diff >> np.minimum(width, 31).astype(np.uint32)[:, None] >> (width == 32).astype(np.uint32)[:, None]
    block, place = np.nonzero(high)
    outliers = np.bincount(block, minlength=len(low))
    body = HEADER + 4 * LANES * width
    sizes = body + (outliers + 3) // 4 * 4 + 4 * outliers
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = width, outliers
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        kept = (diff[rows] & np.uint32(2**int(w) - 1)).reshape(-1, 32, LANES)
        words = np.zeros((len(rows), int(w), LANES), np.uint32)
        for i in range(32):
            word, shift = divmod(i * int(w), 32)
            words[:, word] |= kept[:, i] << np.uint32(shift)
            if shift + w > 32:
                words[:, word + 1] |= kept[:, i] >> np.uint32(32 - shift)
        out[(starts[rows] + HEADER)[:, None] + np.arange(4 * LANES * w)] = words.astype("<u4").view(np.uint8).reshape(len(rows), -1)
    out[_places(starts + body, outliers)] = place
    tail = _places((starts + body + (outliers + 3) // 4 * 4) // 4, outliers)
    out.view("<u4")[tail] = high[block, place]
    return out.tobytes(), starts.astype(np.int32)


def unpack(data: bytes, starts: np.ndarray, n: int) -> np.ndarray:
    """The first n ids of the blocks that start at the given bytes."""
    if not n:
        return np.zeros(0, np.uint32)
    raw, starts = np.frombuffer(data, np.uint8), np.asarray(starts, np.int64)
    low, width, outliers = raw.view("<u4")[starts // 4], raw[starts + 4].astype(np.int64), raw[starts + 5].astype(np.int64)
    diff = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        words = raw.view("<u4")[((starts[rows] + HEADER) // 4)[:, None] + np.arange(LANES * w)].reshape(-1, int(w), LANES)
        kept = np.zeros((len(rows), 32, LANES), np.uint32)
        for i in range(32):
            word, shift = divmod(i * int(w), 32)
            kept[:, i] = words[:, word] >> np.uint32(shift)
            if shift + w > 32:
                kept[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
        diff[rows] = (kept & np.uint32(2**int(w) - 1)).reshape(-1, BLOCK)
    block, body = np.repeat(np.arange(len(starts)), outliers), starts + HEADER + 4 * LANES * width
    place = raw[_places(body, outliers)]
    high = raw.view("<u4")[_places((body + (outliers + 3) // 4 * 4) // 4, outliers)]
    diff[block, place] |= high << width[block].astype(np.uint32)
    return (diff + low[:, None]).reshape(-1)[:n]
