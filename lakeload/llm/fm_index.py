"""A compressed full-text index over a sequence of numbered symbols.

The index holds the sequence in Burrows-Wheeler order as a wavelet matrix: one bit vector
for every bit of a symbol, with running counts for each 64 positions. Backward search
finds how often a pattern occurs by narrowing an interval symbol by symbol, for many
patterns at once.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        part = self.words[word] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


class FMIndex:
    """Finds patterns of up to ``depth`` symbols.

    Symbols are numbers from 0 on. The sequence ends with a 0, which patterns don't hold.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        ranks, width = symbols.astype(np.int64), 1
        # Suffixes are sorted by their first 1, 2, 4, ... symbols, until that reaches the depth.
        while width < depth:
            following = np.zeros(size, np.int64)
            following[:-width] = ranks[width:] + 1
            distinct, ranks = np.unique(ranks * (size + int(symbols.max(initial=0)) + 2) + following, return_inverse=True)
            if len(distinct) == size:
                break
            width *= 2
        order = np.argsort(ranks, kind="stable")
        sequence = symbols[order - 1].astype(np.int64)
        count = int(symbols.max(initial=0)) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=count))])
        self.levels = []
        for shift in reversed(range(max(1, (count - 1).bit_length()))):
            bits = (sequence >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), size - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.offsets = self._down(np.arange(count), np.zeros(count, np.int64))

    def _down(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where positions lie after sorting the levels' bits, for each one's symbol."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones(positions)
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions

    def extended(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        base = self.starts[symbols] - self.offsets[symbols]
        both = self._down(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return base + both[: len(low)], base + both[len(low) :]

    def matches(self, text: np.ndarray, ends: np.ndarray, depth: int, others: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics: for each end in ``text``, how many symbols up to it occur more
        than ``others`` times in the index (``depth`` at most), and where their interval begins."""
        lengths, lows = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        going = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.starts[-1])
        for length in range(1, depth + 1):
            low, high = self.extended(low, high, text[ends[going] - length + 1])
            frequent = high - low > others
            going, low, high = going[frequent], low[frequent], high[frequent]
            lengths[going], lows[going] = length, low
        return lengths, lows
