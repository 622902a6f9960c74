"""Words of whole texts as 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_KEPT_WORDS = 700_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """A table of bounded size from a word's bytes to its hash."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of a text's words: runs without space, tab or line ends, with A-Z in lower case."""
        if len(self) > MAX_KEPT_WORDS:
            self.clear()
        words = (text or "").encode().translate(LOWER).split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; of fewer words, one for all of them."""
    n = min(size, len(words))
    if not n:
        return words[:0]
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = mixed(out + words[k : len(words) - n + 1 + k])
    return out


worker_words = WordHashes()
