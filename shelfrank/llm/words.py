"""Hashes of words and of word windows, for whole Arrow batches of texts at once.

Words are runs of bytes other than space and 0x09-0x0D. Hashes have 64 bits and
stand for the words themselves: a corpus of a trillion distinct words or windows
would see some ten thousand clashes among all its pairs, far below one per
document, and texts are compared by many hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C55
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of several texts in a row: text i has words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets in ``data``
    stops: np.ndarray
    data: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to n."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n + 1, BATCH_BYTES + 1)
        _POWERS.clear()
        for base in (BASE, pow(BASE, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors))
    return _POWERS[0], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the stretches [start, stop) of values."""
    up, down = _powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts])


def words_of(texts: pa.Array, *, lower: bool) -> Words:
    """Hash the words of an Arrow string array; nulls have none. ``lower`` treats A-Z as a-z."""
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    word = np.zeros(len(raw) + 2, bool)
    word[1:-1] = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    stops = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    hashes = sums((_LOWER if lower else _BYTES)[raw], starts, stops)
    return Words(hashes, np.searchsorted(starts, at), starts, stops, raw)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` consecutive words of one text, and the index of its first word."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    starts = np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return sums(words.hashes, starts, starts + size), starts


def text_slices(batch: pa.RecordBatch, text: int = 1, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most`` bytes of text, or a single row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    start = total = 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)
