"""Sort suffixes of a text by comparing hashes.

Hashes of all prefixes give the hash of any substring, so the common extension of
two suffixes is found by binary search, and a comparison takes logarithmic time.
Suffixes are sorted by merging runs; all comparisons of a step are made at once.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes modulo 2**64 of a text's substrings."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        n = len(text) + 1
        if len(PrefixHashes._powers) < n:
            for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(PrefixHashes, name, np.multiply.accumulate(powers, out=powers))
        self.inverses = PrefixHashes._inverses
        self.sums = np.zeros(n, np.uint64)
        # In place, as each array has eight times the size of the text.
        terms = self.sums[1:]
        np.take(BYTE_VALUES, text, out=terms, mode="clip")
        terms *= PrefixHashes._powers[: n - 1]
        np.cumsum(terms, out=terms)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverses[: len(self.sums) - length]


class Suffixes:
    """Suffixes ``text[starts[i]:ends[i]]``, compared by hash."""

    def __init__(self, text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray):
        self.text, self.hashes, self.starts, self.ends = text, hashes, starts, ends
        # The first 8 bytes as a number decide most comparisons.
        self.heads = np.zeros(len(starts), np.uint64)
        for i in range(8):
            at = np.minimum(starts + i, len(text) - 1)
            self.heads = self.heads << np.uint64(8) | np.where(starts + i < ends, text[at], 0).astype(np.uint64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes ``a`` and ``b``."""
        start_a, start_b = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.ends[a] - start_a, self.ends[b] - start_b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes.of(start_a, start_a + middle) == self.hashes.of(start_b, start_b + middle)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        result = self.heads[a] < self.heads[b]
        tied = np.flatnonzero(self.heads[a] == self.heads[b])
        a, b = a[tied], b[tied]
        shared = self.common(a, b)
        after_a, after_b = self.starts[a] + shared, self.starts[b] + shared
        last = len(self.text) - 1
        byte_a = np.where(after_a < self.ends[a], self.text[np.minimum(after_a, last)].astype(int), -1)
        byte_b = np.where(after_b < self.ends[b], self.text[np.minimum(after_b, last)].astype(int), -1)
        result[tied] = byte_a < byte_b
        return result

    def sort(self) -> np.ndarray:
        """Merge sort: each element finds its place among the run that its own is merged with."""
        n = len(self.starts)
        order, places, width = np.arange(n), np.arange(n), 1
        while width < n:
            first = places // (2 * width) * (2 * width)
            middle = np.minimum(first + width, n)
            is_left = places < middle
            begin = np.where(is_left, middle, first)
            low, high = begin.copy(), np.where(is_left, np.minimum(first + 2 * width, n), middle)
            while len(open_ := np.flatnonzero(low < high)):
                probe = (low[open_] + high[open_]) // 2
                own, other, left = order[open_], order[probe], is_left[open_]
                # Equal elements keep their order: those of the left run come first.
                smaller = self.less(np.where(left, other, own), np.where(left, own, other))
                before = np.where(left, smaller, ~smaller)
                low[open_] = np.where(before, probe + 1, low[open_])
                high[open_] = np.where(before, high[open_], probe)
            merged = np.empty(n, order.dtype)
            merged[places - np.where(is_left, first, middle) + low - begin + first] = order
            order, width = merged, 2 * width
        return order

    def neighbours(self, order: np.ndarray) -> np.ndarray:
        """Common beginning of each sorted suffix with the one before it, verified byte by byte."""
        shared = np.zeros(len(order), np.int64)
        if len(order) > 1:
            shared[1:] = self.common(order[:-1], order[1:])
            for i in range(1, len(order)):
                a, b, n = self.starts[order[i - 1]], self.starts[order[i]], shared[i]
                same = self.text[a : a + n] == self.text[b : b + n]
                if not same.all():
                    shared[i] = np.argmin(same)
        return shared
