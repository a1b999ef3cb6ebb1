"""Runs of words as 64-bit hashes, for operators that compare texts by their wording."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers, one per place in a run; later places cycle through them.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
    np.uint64,
)
_HALF = np.uint64(32)


class WordHasher:
    """Hashes of words, remembered within a task up to a number of words."""

    MOST_WORDS = 1_000_000

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def words(self, text: str) -> np.ndarray:
        """The hash of each word. Words lie between ASCII white space; A-Z count as a-z."""
        known, words = self.known, text.encode().lower().split()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > self.MOST_WORDS:
            known.clear()
        return hashes


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by the place of its first; none if fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes = np.zeros(n, np.uint64)
    for place in range(length):
        hashes = (hashes ^ words[place : place + n]) * _MULTIPLIERS[place % len(_MULTIPLIERS)]
        hashes ^= hashes >> _HALF
    return hashes


def shingle_set(words: np.ndarray, length: int = 5) -> np.ndarray:
    """The distinct runs in rising order; fewer words than ``length`` are one run."""
    return np.unique(runs(words, min(length, max(1, len(words)))))
