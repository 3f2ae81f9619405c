"""The perfect binary Golay code: every 23-bit word lies within 3 bits of one codeword."""

from __future__ import annotations

from functools import cache

import numpy as np

WORD_BITS, DATA_BITS = 23, 12
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of the words, as polynomials, divided by the generator."""
    rest = words.astype(np.int64).copy()
    for bit in range(WORD_BITS - 1, WORD_BITS - DATA_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - (WORD_BITS - DATA_BITS)), 0)
    return rest


@cache
def _errors_by_remainder() -> np.ndarray:
    """The error pattern of at most 3 bits that leaves each remainder."""
    bits = [1 << i for i in range(WORD_BITS)]
    patterns = {0, *bits}
    patterns |= {a ^ b for a in bits for b in bits}
    patterns |= {a ^ b for a in list(patterns) for b in bits}
    few = np.array([p for p in patterns if p.bit_count() <= 3], np.int64)
    table = np.zeros(1 << (WORD_BITS - DATA_BITS), np.int64)
    table[_remainder(few)] = few
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the one codeword within 3 bits of each word."""
    words = words.astype(np.int64)
    return (words ^ _errors_by_remainder()[_remainder(words)]) >> (WORD_BITS - DATA_BITS)


def near_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Per word, the indices of all codewords within 4 bits, padded by repeating the first.

    There are one or six.  Words that differ in at most 2 bits share at least
    one: the codeword nearest to the word between them.
    """
    flipped = words.astype(np.int64)[:, None] ^ np.concatenate([[0], 1 << np.arange(WORD_BITS)])
    found = np.sort(codeword_index(flipped.ravel()).reshape(flipped.shape), axis=1)
    fresh = np.ones(found.shape, bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    width = max(1, int(fresh.sum(axis=1).max(initial=1)))
    order = np.argsort(~fresh, axis=1, kind="stable")[:, :width]
    kept = np.take_along_axis(fresh, order, axis=1)
    found = np.take_along_axis(found, order, axis=1)
    return np.where(kept, found, found[:, :1])
