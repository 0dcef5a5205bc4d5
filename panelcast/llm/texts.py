"""Words and hashed n-grams of whole texts, computed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; only A-Z are lower-cased. That is what `split` and
`lower` of Python's bytes do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd

GAP = b"\0\0\0\0"


def pieces(frames: Iterable[pd.DataFrame], column: str, max_chars: int = 3_000_000) -> Iterator[pd.DataFrame]:
    """The rows of `frames` in order, cut so that a piece holds about `max_chars` characters.

    This bounds what a task holds at once; a longer text stands in a piece with few others, whole.
    """
    for frame in frames:
        if frame.empty:
            continue
        ends = frame[column].str.len().fillna(0).to_numpy(np.float64).cumsum()
        cuts = np.flatnonzero(np.diff(ends // max_chars)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(frame)]):
            yield frame.iloc[a:b]


def encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def split_words(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray]:
    """All words of `texts` in one list, and the number of words of each text."""
    words = [encoded(t).lower().split() for t in texts]
    return list(chain.from_iterable(words)), np.fromiter(map(len, words), np.int64, len(words))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def joined_bytes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One byte array of all texts with a gap after each, and where each text starts and ends."""
    texts = list(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], (sizes + len(GAP)).cumsum()])[:-1]
    return np.frombuffer(GAP.join([*texts, b""]), np.uint8), starts, starts + sizes


def byte_grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The hash, below 2**bits, of the `size` (up to 4) bytes from each position but the last few."""
    n = max(0, len(data) - len(GAP) + 1)
    value = np.full(n, size, np.uint32)
    for k in range(size):
        value = value * np.uint32(0x01000193) ^ data[k : k + n]
    value ^= value >> np.uint32(15)
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of values[start:end] for each span; 0 for an empty one. Spans are in order and apart."""
    out = np.zeros(len(starts), np.float64)
    full = ends > starts
    if full.any():
        edges = np.stack([starts[full], ends[full]], 1).ravel()
        if edges[-1] == len(values):
            edges = edges[:-1]
        out[full] = np.add.reduceat(values, edges, dtype=np.float64)[::2]
    return out
