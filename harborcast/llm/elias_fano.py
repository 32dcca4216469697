"""A rising sequence of whole numbers in Elias-Fano form, searched without unpacking it.

Each number's low bits are stored as they are, and its high part as a one in a
bit row with a zero after each high part's last number. The numbers of one high
part therefore stand between two zeros, which a directory of zeros counted by
64-bit word finds; a binary search over the low bits does the rest.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def pack(values: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct values as arrays of 64-bit words: sizes, high parts, directory of zeros, low bits."""
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, ((top + 1) // max(1, n)).bit_length() - 1)
    high = (values >> np.uint64(low)).astype(np.int64)
    at = high + np.arange(n)
    bits = np.zeros((n + (top >> low) + 1 + 63) // 64 * 64, np.uint8)
    bits[at] = 1
    row = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(row).astype(np.int64)))).astype(np.uint64)
    kept = np.zeros((n * low + 63) // 64 + 1, np.uint64)
    if low:
        rest, place = values & ((ONE << np.uint64(low)) - ONE), np.arange(n, dtype=np.uint64) * np.uint64(low)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        np.bitwise_or.at(kept, word, rest << shift)
        over = shift + np.uint64(low) > 64
        np.bitwise_or.at(kept, word[over] + 1, rest[over] >> (np.uint64(64) - shift[over]))
    return [np.array([n, low, len(row), len(kept)], np.uint64), row, zeros, kept]


class Sequence:
    """A packed sequence, mapped from the words that ``pack`` gives side by side."""

    def __init__(self, words: np.ndarray) -> None:
        self.n, self.low, row, kept = (int(x) for x in words[:4])
        self.row, self.zeros, self.kept = words[4:4 + row], words[4 + row:5 + 2 * row], words[5 + 2 * row:5 + 2 * row + kept]
        self.length = 5 + 2 * row + kept

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Places of the k-th zeros (from 0) of the bit row."""
        word = np.searchsorted(self.zeros, k.astype(np.uint64), side="right") - 1
        word = np.minimum(word, len(self.row) - 1)
        left, bits, place = k - self.zeros[word].astype(np.int64), ~self.row[word], np.zeros(len(k), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = left >= here
            left = np.where(beyond, left - here, left)
            bits = np.where(beyond, bits >> np.uint64(half), bits)
            place += half * beyond
        return word * 64 + place

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low:
            return np.zeros(len(i), np.uint64)
        place = i.astype(np.uint64) * np.uint64(self.low)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        value = self.kept[word] >> shift
        over = shift > 0
        value[over] |= self.kept[word[over] + 1] << (np.uint64(64) - shift[over])
        return value & ((ONE << np.uint64(self.low)) - ONE)

    def find(self, values: np.ndarray) -> np.ndarray:
        """For each value its place in the sequence, or -1."""
        if not self.n or not len(values):
            return np.full(len(values), -1)
        high = (values >> np.uint64(self.low)).astype(np.int64)
        last = len(self.row) * 64 - self.n - 1
        known = high <= last
        high = np.minimum(high, last)
        before = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - np.maximum(high - 1, 0), 0)
        after = np.minimum(self._zero(high) - high, self.n)
        wanted = values & ((ONE << np.uint64(self.low)) - ONE)
        left, right = before.copy(), after.copy()
        while (open_ := left < right).any():
            middle = (left + right) // 2
            less = open_ & (self._low(np.minimum(middle, self.n - 1)) < wanted)
            left = np.where(less, middle + 1, left)
            right = np.where(open_ & ~less, middle, right)
        there = known & (left < after)
        there &= self._low(np.minimum(left, self.n - 1)) == wanted
        return np.where(there, left, -1)
