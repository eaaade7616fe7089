"""Words of texts as 64-bit numbers, and keys of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words that one worker remembers before it starts afresh.
REMEMBERED = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


_hashes = _Hashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return (text or "").encode().split()


def word_numbers(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of numbers evenly (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_keys(numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of ``size`` words that begins at ``starts``."""
    key = numbers[starts]
    for i in range(1, size):
        key = key * FACTOR + numbers[starts + i]
    return mixed(key)
