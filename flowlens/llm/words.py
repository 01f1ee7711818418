"""Word positions and 64-bit word hashes of many texts at once.

Texts arrive as one UTF-8 buffer with row offsets. A word is a run of bytes that are ASCII letters,
digits or part of a non-ASCII character; hashes ignore the case of A-Z. A hash is a polynomial over
the bytes, taken as a difference of running sums, so the work per byte does not depend on words.
"""

from __future__ import annotations

import functools

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUES = seeds(256, 1000)[LOWER]


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, both modulo 2^64."""
    base = 0xD6E8FEB86659FD93
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words:
    """The words of a buffer: ``starts`` and ``ends`` in bytes, and the row each word lies in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES):
        self.data, self.offsets = data, offsets
        inside = word_bytes[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edges[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edges[1:-1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(offsets, self.starts, "right") - 1

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self):
            return np.zeros(0, np.uint64)
        up, down = powers(1 << int(len(self.data)).bit_length())
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[:len(self.data)], out=total[1:])
        lengths = (self.ends - self.starts).astype(np.uint64)
        return mix((total[self.ends] - total[self.starts]) * down[self.starts] + lengths)


def windows(hashes: np.ndarray, groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay within one group, and where each run starts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i, seed in enumerate(seeds(size)):
        total += hashes[i:n + i] * seed
    at = np.flatnonzero(groups[:n] == groups[size - 1:])
    return mix(total[at]), at
