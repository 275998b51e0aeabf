"""Whole texts as byte arrays, split into hashed words for array arithmetic.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so memory is
bounded by the longest text and not by the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 3 << 18
BREAK = b"\n"

SPACES = b" \t\n\v\f\r"
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False

# Bytes of the words [0-9a-z] and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20240401).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return batch.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together, one at least."""
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= limit:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base & _WORD, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


class Words:
    """The words of some texts: byte positions, text numbers and 64-bit hashes.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``first[i]`` is the
    position of its first byte in ``data``. A word's hash is that of its bytes,
    wherever it stands.
    """

    def __init__(self, texts: list[bytes], is_word: np.ndarray = NOT_SPACE, lower: bool = True):
        joined = BREAK.join(texts) + BREAK
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.concatenate(([0], np.cumsum(lengths + 1)))
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = is_word[self.data]
        edges = np.diff(inside)
        self.start, self.end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.bounds = np.searchsorted(self.start, self.first)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        power, inverse = _powers(1 << max(20, int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[end] - sums[self.start]) * inverse[self.start])


def sums_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over each ``bounds[i]:bounds[i + 1]``."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words inside one text, and the word each
    run starts at."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(_BASE) + hashes[i : i + n]
    whole = np.ones(n, bool)
    for b in bounds[1:-1]:
        whole[max(0, b - width + 1) : min(b, n)] = False
    at = np.flatnonzero(whole)
    return mix(joined[at]), at
