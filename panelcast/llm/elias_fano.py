"""Sorted integers in little more than their information content, searched in place.

Elias-Fano coding keeps the low bits of each value as they are and the high
bits in unary: the i-th value sets bit (high part + i). Positions of ones give
values back, positions of zeros tell where a high part starts, so both access
and search touch a few words only. That suits memory-mapped files: the system
loads just the pages in use. All operations take arrays.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np

U = np.uint64


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The position of the one with `rank` ones before it in each word."""
    rank, place = rank.astype(np.int8), np.zeros(len(words), np.int8)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(words & U(2**width - 1)).view(np.int8)
        up = (rank >= low).view(np.int8)
        rank -= low * up
        up *= width
        place += up
        words = words >> up.view(np.uint8)
    return place.astype(np.int64)


class SortedIntegers:
    """A view of integers in ascending order that `encode` has put into words."""

    def __init__(self, words: np.ndarray):
        self.size, self.low, upper, lower = (int(x) for x in words[:4])
        cuts = np.cumsum([4, upper, upper + 1, upper + 1, lower])
        self.upper, self.ones, self.zeros, self.lower = (words[a:b].view(t) for a, b, t in zip(cuts, cuts[1:], (U, np.int64, np.int64, U)))

    @staticmethod
    def encode(values: np.ndarray, limit: int) -> np.ndarray:
        """Words that hold `values`, ascending and below `limit`."""
        values, n = values.astype(U), len(values)
        low = max(0, (int(limit) // max(n, 1)).bit_length() - 1)
        bits = np.zeros(64 * ((n + (int(limit) >> low)) // 64 + 1), np.uint8)
        bits[(values >> U(low)).astype(np.int64) + np.arange(n)] = 1
        upper = np.packbits(bits, bitorder="little").view(U)
        ones = np.concatenate([[0], np.bitwise_count(upper).cumsum(dtype=np.int64)])
        zeros = 64 * np.arange(len(ones)) - ones
        lower = np.zeros(n * low // 64 + 2, U)
        at, rest = np.arange(n) * low, values & U((1 << low) - 1)
        np.bitwise_or.at(lower, at >> 6, rest << (at & 63).astype(U))
        over = (at & 63) + low > 64
        np.bitwise_or.at(lower, (at[over] >> 6) + 1, rest[over] >> (64 - (at[over] & 63)).astype(U))
        return np.concatenate([np.array([n, low, len(upper), len(lower)], U), upper, ones.view(U), zeros.view(U), lower])

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low:
            return np.zeros(len(i), U)
        at = i * self.low
        shift = (at & 63).astype(U)
        # Shifting in two steps keeps each shift below 64.
        word = self.lower[at >> 6] >> shift | (self.lower[(at >> 6) + 1] << (U(63) - shift)) << U(1)
        return word & U((1 << self.low) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at positions `i`."""
        word = np.searchsorted(self.ones, i, side="right") - 1
        bit = 64 * word + _select(self.upper[word], i - self.ones[word])
        return (bit - i).astype(U) << U(self.low) | self._low(i)

    def _start(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part below `high`: those before the zero that ends the part below."""
        rank = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, rank, side="right") - 1
        bit = 64 * word + _select(~self.upper[word], rank - self.zeros[word])
        return np.where(high > 0, bit - rank, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, -1 if it isn't there."""
        found = np.full(len(values), -1)
        high = (values >> U(self.low)).astype(np.int64)
        asked = np.flatnonzero(high < self.zeros[-1] - 1) if self.size else found[:0]
        high, rest = high[asked], values[asked] & U((1 << self.low) - 1)
        left = self._start(high)
        # The ones from here to the next zero are the values with this high part; a run into the next word is measured there.
        bit = left + high
        rest_of_word = self.upper[bit >> 6] >> (bit & 63).astype(U)
        run = np.bitwise_count(rest_of_word & ~(rest_of_word + U(1))).astype(np.int64)
        long = run + (bit & 63) >= 64
        run[long] = self._start(high[long] + 1) - left[long]
        some = run > 0
        asked, rest, left, right = asked[some], rest[some], left[some], (left + run)[some] - 1
        while (more := left < right).any():
            still = np.flatnonzero(more)
            middle = (left[still] + right[still]) >> 1
            less = self._low(middle) < rest[still]
            left[still], right[still] = np.where(less, middle + 1, left[still]), np.where(less, right[still], middle)
        there = self._low(left) == rest
        found[asked[there]] = left[there]
        return found


def write_parts(path: str, parts: list[np.ndarray]) -> list[int]:
    """Write arrays of words one after the other into a new file; returns where each ends."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "xb") as file:
        for part in parts:
            part.tofile(file)
    return np.cumsum([len(p) for p in parts]).tolist()


def map_parts(path: str, ends: list[int]) -> list[np.ndarray]:
    """The arrays that `write_parts` wrote, memory-mapped."""
    # A plain view of the map: indexing a memmap object costs more each time.
    words = np.asarray(np.memmap(path, U, "r"))
    return [words[a:b] for a, b in zip([0, *ends], ends)]
