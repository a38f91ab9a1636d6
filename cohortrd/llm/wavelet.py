"""A compressed full-text index over sequences of numbers.

The index holds the Burrows-Wheeler transform of the text as a wavelet tree: a packed
bit vector for each bit of the symbols, with counts per machine word. Patterns are
extended to the left, one symbol at a time, for many patterns at once.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits that tell how many ones lie before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class TextIndex:
    """Index over ``text``, non-negative numbers; finds patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text.astype(np.int64), 1
        while width < depth + 1:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            _, rank = np.unique(rank * (after.max() + 1) + after, return_inverse=True)
            width *= 2
        self.order = np.argsort(rank, kind="stable")
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        last, self.levels = text[self.order - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones)))
            last = np.concatenate((last[~ones], last[ones]))
        symbols = np.arange(len(self.first) - 1)
        self.origin = self._descend(symbols, np.zeros_like(symbols))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> bit & 1, bits.zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Limits in ``order`` of patterns, given those of the patterns without their first ``symbol``."""
        return self.first[symbol] + self._descend(symbol, place) - self.origin[symbol]
