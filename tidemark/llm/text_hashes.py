"""Hashes of words, word shingles and byte strings of whole texts, computed on arrays.

A run of bytes is hashed as the sum of a random number for each byte times a power of
an odd base, modulo 2^64. Running sums then give the hash of any run in one subtraction.
"""

from __future__ import annotations

from functools import cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = (9, 10, 11, 12, 13, 32)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the input."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * U(BASE))


@cache
def _powers_up_to(bits: int, base: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for i in range(bits):
        out[1 << i : 2 << i] = out[: 1 << i] * U(pow(base, 1 << i, 1 << 64))
    return out


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The first n powers of the base."""
    return _powers_up_to(max(1, n).bit_length(), base)[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of which the difference of two, times a power, is the hash of the bytes between."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs from each start up to each end; equal runs have equal hashes wherever they stand."""
    inverse = powers(len(sums), pow(BASE, -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, a word being a run without ASCII white space; A-Z count as a-z."""
    data = np.frombuffer(text.translate(LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return run_hashes(running_sums(data), edges[::2], edges[1::2])


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of all words together if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        total = total * U(BASE) + words[i : len(words) - width + 1 + i]
    return np.unique(mixed(total + U(width)))
