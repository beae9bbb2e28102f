"""Word and word-sequence hashing of whole texts, vectorized per text.

A word is a run of characters other than the ASCII white space U+0020 and
U+0009 to U+000D. `bytes.split()` cuts UTF-8 at exactly these characters, and
every hash here is a polynomial over a text's bytes or words, taken from prefix
sums, so the work per text is a fixed number of array operations however many
words it has. Hashes depend on the words alone: every task and every retry
gets the same ones.
"""

from __future__ import annotations

import numpy as np

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            steps = np.full((2, size), [[self.base], [self.inverse]], np.uint64)
            steps[:, 0] = 1
            self.up, self.down = steps.cumprod(axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.ones(len(raw) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _byte_powers.get(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Grams:
    """Hashes of the word sequences of one text, by start and length."""

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        up, self._down = _word_powers.get(self.n + 1)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashes * up[: self.n], out=self._sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hash of every run of `length` words, by its start."""
        if self.n < length:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[: self.n + 1 - length]) * self._down[: self.n + 1 - length])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to, not including, each end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])
