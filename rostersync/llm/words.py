"""Words of texts as 64-bit hashes, and hashes of all runs of n words."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

from rostersync.llm.kept import kept

# So many bytes of text are split into words at a time, which take up about twenty times the space.
TEXT_BYTES = 1_000_000
_MULTIPLIER = 0xD1342543DE82EF95


class WordHashes(dict):
    """xxHash of every word met so far.  Emptied when it holds ``most`` words, so its memory is bounded."""

    most = 200_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of split texts one after another, and how many each has."""
        if len(self) > self.most:
            self.clear()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(sizes.sum())), sizes


def word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of split texts one after another, and how many each has."""
    return kept(WordHashes).of(texts)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits again."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def rolling(hashes: np.ndarray, n: int, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every run of n consecutive items, by the run's start."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), multiplier, np.uint64)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), pow(multiplier, -1, 2**64), np.uint64)], dtype=np.uint64)
    total = np.r_[np.uint64(0), np.cumsum(hashes * inverse[:-1], dtype=np.uint64)]
    return mixed((total[n:] - total[:-n]) * powers[:len(hashes) - n + 1])
