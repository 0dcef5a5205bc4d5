"""BPE over pieces: texts to the token ids of a SentencePiece model with byte fallback, and back to text.

Encoding merges many words at once. Their characters stand in one flat array of
symbols. In a round, each word finds the best rank among its pairs of neighbours,
all its pairs of that rank merge at the same time from the left, and the array
closes up. A word leaves when none of its pairs is a piece. Each distinct word
of a batch is merged once. A long text without spaces is cut wherever two
neighbouring characters stand together in no piece, since no merge spans them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.texts import pieces

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
TEXT = re.compile(".+", re.DOTALL)
#: Words beyond this length are cut further before merging.
LONG = 64
#: Characters encoded at once, which bounds the memory of a task.
BATCH_CHARS = 500_000
#: Code points are below 2**21. A character that is no piece is the symbol size + code point.
BITS = 22
NO_PAIR = np.iinfo(np.int32).max


def _pair(left, right):
    return (np.asarray(left, np.int64) << BITS) | right


class Vocabulary:
    """The pieces of a model and what the merge rounds look up."""

    def __init__(self, model: bytes):
        self.processor = p = SentencePieceProcessor(model_proto=model)
        self.size = p.get_piece_size()
        names = [p.id_to_piece(i) for i in range(self.size)]
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) for i in range(self.size)]
        if sum(map(p.is_byte, range(self.size))) != 256 or any(map(p.is_unused, range(self.size))):
            raise ValueError("the model must spell unknown characters as bytes and use all of its pieces")
        self.byte_ids = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        # Best score first; pieces of one score share a rank.
        scores = np.array([p.get_score(i) for i in range(self.size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        self.crowded = np.zeros(self.size, bool)
        merges, together = {}, set()
        symbol = lambda part: ids.get(part, self.size + ord(part) if len(part) == 1 else None)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
            together.update(zip(name, name[1:]))
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    merges[left << BITS | right] = i
                for part in (left, right):
                    if part is not None and part < self.size and self.rank[i] <= self.rank[part]:
                        self.crowded[part] = True
        self.merges, self.ranks = merges, self.rank.tolist()
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32)
        self.together = np.array(sorted(ord(a) << BITS | ord(b) for a, b in together), np.int64)
        # Where no piece holds a space after another character, or a line feed with any, words can be merged apart.
        self.words = TEXT if any(b == SPACE != a or "\n" in (a, b) for a, b in together) else WORD

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes, and its rank; NO_PAIR if it makes none."""
        keys = _pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        to = self.merged[at]
        return to, np.where(self.pairs[at] == keys, self.rank[to], NO_PAIR)


def _starts(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(owner, prepend=-1))


def _makes_better(at: np.ndarray, symbol, owner, to, rank, vocabulary: Vocabulary) -> np.ndarray:
    """Whether each merge, made after those to its left, gives a pair with a neighbour that ranks as high or higher."""
    left, right = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbol) - 1)
    before = symbol[left]
    after_merge = np.flatnonzero(np.diff(at, prepend=-9) == 2)
    before[after_merge] = to[at[after_merge - 1]]
    with_left = (at > 0) & (owner[left] == owner[at]) & (vocabulary.merge(before, to[at])[1] <= rank[at])
    with_right = (at + 2 < len(symbol)) & (owner[right] == owner[at]) & (vocabulary.merge(to[at], symbol[right])[1] <= rank[at])
    return with_left | with_right


def merge_in_turn(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """The symbols after all merges of one segment, one at a time: best rank first, then from the left."""
    following = list(range(1, len(symbols))) + [-1]
    before = list(range(-1, len(symbols) - 1))
    waiting = []

    def offer(left: int, right: int) -> None:
        to = vocabulary.merges.get(symbols[left] << BITS | symbols[right]) if left >= 0 and right >= 0 else None
        if to is not None:
            heappush(waiting, (vocabulary.ranks[to], left, right, symbols[left], symbols[right], to))

    for left, right in enumerate(following):
        offer(left, right)
    while waiting:
        _, left, right, a, b, to = heappop(waiting)
        if following[left] != right or symbols[left] != a or symbols[right] != b:
            continue
        symbols[left], symbols[right] = to, -1
        following[left], after = following[right], following[right]
        if after >= 0:
            before[after] = left
        offer(before[left], left)
        offer(left, after)
    return [s for s in symbols if s >= 0]


def merge_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all `words` in one array, and how many each word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    # A segment is as much of a word as merges can span.
    apart = word[1:] != word[:-1]
    inside = np.flatnonzero(~apart & (sizes[word[:-1]] > LONG))
    keys = _pair(codes[inside], codes[inside + 1])
    at = np.minimum(np.searchsorted(vocabulary.together, keys), len(vocabulary.together) - 1)
    apart[inside] = vocabulary.together[at] != keys
    owner = np.concatenate([[0], apart.cumsum()])[: len(codes)]
    word_of = word[_starts(owner)]

    symbol = vocabulary.symbols[codes]
    to, rank = np.zeros(len(symbol), np.int32), np.full(len(symbol), NO_PAIR, np.int32)
    inside = np.flatnonzero(~apart)
    to[inside], rank[inside] = vocabulary.merge(symbol[inside], symbol[inside + 1])
    done = []
    while len(symbol):
        starts = _starts(owner)
        lengths = np.diff(starts, append=len(owner))
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        over = best == NO_PAIR
        if over.any():
            done.append((owner[over], symbol[over]))
            symbol, owner, to, rank, best = (x[~over] for x in (symbol, owner, to, rank, best))
            if not len(symbol):
                break
        # Of pairs that overlap, the left one merges: every second one of each run.
        at = np.flatnonzero(rank == best)
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        at = at[(order - run) % 2 == 0]
        # Where a merge makes a pair that comes before those left, merges depend on each other: that segment leaves.
        if vocabulary.crowded[to[at]].any():
            overtaken = np.unique(owner[at[_makes_better(at, symbol, owner, to, rank, vocabulary)]])
            if len(overtaken):
                leaves = np.isin(owner, overtaken)
                for segment in np.split(symbol[leaves], _starts(owner[leaves])[1:]):
                    merged = merge_in_turn(segment.tolist(), vocabulary)
                    done.append((np.full(len(merged), overtaken[0], owner.dtype), np.array(merged, np.int32)))
                    overtaken = overtaken[1:]
                symbol, owner, to, rank = (x[~leaves] for x in (symbol, owner, to, rank))
                continue
        symbol[at] = to[at]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        at = at - np.arange(len(at))
        symbol, owner, to, rank = (x[stays] for x in (symbol, owner, to, rank))
        # Pairs to look up again: those that a merged symbol is in. The last symbol of a segment has no pair.
        touched = np.zeros(len(symbol) + 1, bool)
        touched[at] = touched[at - 1] = True
        ends = np.diff(owner, append=-1) != 0
        rank[touched[:-1] & ends] = NO_PAIR
        changed = np.flatnonzero(touched[:-1] & ~ends)
        to[changed], rank[changed] = vocabulary.merge(symbol[changed], symbol[changed + 1])

    if not done:
        return np.empty(0, np.int32), sizes
    owner, symbol = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(owner, kind="stable")
    return _spell(symbol[order], word_of[owner[order]], len(words), vocabulary)


def _spell(symbol: np.ndarray, word: np.ndarray, n_words: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Put the UTF-8 bytes in place of each character that is no piece; ids, and the number of each word."""
    unknown = symbol >= vocabulary.size
    if unknown.any():
        spelled = [chr(c).encode() for c in (symbol[unknown] - vocabulary.size).tolist()]
        sizes = np.ones(len(symbol), np.int64)
        sizes[unknown] = list(map(len, spelled))
        symbol, word, unknown = (np.repeat(x, sizes) for x in (symbol, word, unknown))
        symbol[unknown] = vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return symbol, np.bincount(word, minlength=n_words)


def encode_texts(texts: Iterable[str | None], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The ids of each text."""
    words = [vocabulary.words.findall(vocabulary.processor.normalize(t)) if t else [] for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    every = np.empty(counts.sum(), object)
    every[:] = list(chain.from_iterable(words))
    which, distinct = pd.factorize(every)
    ids, sizes = merge_words(list(distinct), vocabulary)
    # Each word of a text takes the ids of its distinct word.
    lengths, ends = sizes[which], np.concatenate([[0], sizes[which].cumsum()])
    begins = np.concatenate([[0], sizes.cumsum()])[which] - ends[:-1]
    ids = ids[np.repeat(begins, lengths) + np.arange(ends[-1])]
    return np.split(ids, ends[counts.cumsum()[:-1]]) if words else []


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode(documents: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`documents` with the token ids of each whole text in the array column `ids`; `text` goes.

    NULL and the empty text have no ids. A column that is already named `ids` is
    replaced. Names of special tokens are ordinary text. The driver reads the
    model file, a few MB at most, and sends it along.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(model.value)
        for part in pieces(frames, text, BATCH_CHARS):
            yield part.drop(columns=text).assign(**{ids: encode_texts(part[text], vocabulary)})

    schema = documents.drop(text, ids).withColumn(ids, F.array(F.lit(0))).schema
    return documents.select(*(c for c in documents.columns if c != ids or c == text)).mapInPandas(run, schema)


def decode(tokens: DataFrame, model_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """`tokens` with the text that the ids stand for in column `to`; no ids or NULL give the empty text.

    Bytes that are no UTF-8 become replacement characters. An unknown id fails the job.
    """
    model = tokens.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for part in pieces(frames, ids, BATCH_CHARS):
            yield part.assign(**{to: ["" if x is None else processor.decode(x.tolist()) for x in part[ids]]})

    return tokens.mapInPandas(run, tokens.drop(to).withColumn(to, F.lit("")).schema)
