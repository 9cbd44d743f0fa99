"""Words of a text as bytes, and hashes of every run of k words, computed with NumPy inside tasks."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z, keeps digits, a-z and every byte of a non-ASCII character, and turns the rest into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, at least n of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)], dtype=np.uint64)
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
    return _powers, _inverses


class Words:
    """The words of one text, joined by single spaces, with the byte range of each."""

    def __init__(self, text: str | None):
        self.joined = b" ".join((text or "").encode("utf-8", "replace").translate(WORD_BYTES).split())
        letters = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(letters == 32)
        self.n = len(gaps) + 1 if len(letters) else 0
        self.starts = np.r_[0, gaps + 1][: self.n]
        self.ends = np.r_[gaps, len(letters)][: self.n]
        self._sums = None

    def hashes(self, k: int) -> np.ndarray:
        """A 64-bit hash of each run of k words, by its first word; equal runs have equal hashes anywhere."""
        if self.n < k:
            return np.empty(0, np.uint64)
        powers, inverses = _tables(len(self.joined))
        if self._sums is None:
            letters = np.frombuffer(self.joined, np.uint8).astype(np.uint64)
            self._sums = np.r_[np.uint64(0), np.cumsum(letters * powers[: len(letters)], dtype=np.uint64)]
        first = self.starts[: self.n - k + 1]
        return mix((self._sums[self.ends[k - 1 :]] - self._sums[first]) * inverses[first])

    def run(self, first: int, k: int) -> str:
        """The k words from word `first` on, joined by spaces."""
        return self.joined[self.starts[first] : self.ends[first + k - 1]].decode("utf-8", "replace")
