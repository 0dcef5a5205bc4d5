"""An n-gram language model in memory-mapped tries, and the probability of whole texts under it.

The model is a trie of words, pairs and triples of words. A level lists nodes in
order of their parents; an Elias-Fano sequence of pointers says where the
children of each parent start, another one holds the children. A word in a
triple is stored by its rank among the words that follow the one before it,
which takes few bits. A lookup goes from the shorter context to the longer one
and searches for that rank among the children.

Smoothing is absolute discounting: a known n-gram keeps its share less a
discount, and what is left in a context goes to the next shorter one. Shares are
rounded down when quantised, so probabilities never sum to more than 1. Words
that training did not see are one event, with the mass that single words leave.

Each level is cut into files of about as many nodes, so that none gets large with
the corpus; only the followers of one word or pair stay together. A task maps the
files and the system loads only the pages that it reads. Files lie in the session's
checkpoint folder, which all executors must see as a mounted path.

N-grams travel to the task that writes their file as sorted integers, in the same
coding as in the trie: a few bytes each, added up a batch at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.elias_fano import SortedIntegers, map_parts, write_parts
from panelcast.llm.texts import pieces, split_words
from panelcast.session import materialize, work_folder

ORDER = 3
DISCOUNT = 0.75
#: Different words in one file, about. A task holds one file at a time.
FILE_NODES = 400_000
#: Pairs or triples in one file, about, if each occurred once; those that recur make it smaller.
FILE_CHILDREN = 2_000_000
#: A task adds up equal n-grams whenever it holds so many that it has not yet compared.
HELD = 2_000_000
#: Shares are stored as 16-bit steps of this size on a natural log scale.
STEP = 1 / 2048


@dataclass(frozen=True)
class Level:
    """files: path and ends of parts; bases: the number of nodes before each file, and their total.

    A file of pairs or triples has the children of `parents` nodes of the level above.
    """

    files: list[tuple[str, list[int]]]
    bases: np.ndarray
    parents: int = 0


@dataclass(frozen=True)
class Model:
    """tokens: all training tokens; words: different ones; unknown: probability that a word is a new one."""

    tokens: int = 0
    words: int = 0
    discount: float = 0.0
    levels: list[Level] = field(default_factory=list)

    @property
    def unknown(self) -> float:
        return self.discount * self.words / self.tokens if self.tokens else 1.0


@lru_cache(maxsize=4096)
def _mapped(path: str, ends: tuple[int, ...]) -> list[np.ndarray]:
    return map_parts(path, list(ends))


def _quantise(share: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.minimum(np.ceil(-np.log(share) / STEP), 65535).astype(np.uint16)


def _share(code: np.ndarray) -> np.ndarray:
    return np.exp(-STEP * code.astype(np.float64))


def _words16(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([codes, np.zeros(-len(codes) % 4, np.uint16)]).view(np.uint64)


def _by_file(file: np.ndarray):
    """Each file number in `file`, and where it stands there."""
    order = np.argsort(file, kind="stable")
    cuts = np.flatnonzero(np.diff(file[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield file[order[a]], order[a:b]


def find_words(level: Level, hashes: np.ndarray) -> np.ndarray:
    """The node of each word, -1 if it is unknown."""
    found = np.full(len(hashes), -1)
    for s, at in _by_file((hashes >> np.uint64(32)) * np.uint64(len(level.files)) >> np.uint64(32)):
        if level.files[s][1]:
            inside = SortedIntegers(_part(level, s, 0)).find(hashes[at])
            found[at] = np.where(inside >= 0, inside + level.bases[s], -1)
    return found


def _part(level: Level, file: int, k: int) -> np.ndarray:
    path, ends = level.files[file]
    return _mapped(path, tuple(ends))[k]


def counts_of(level: Level, nodes: np.ndarray) -> np.ndarray:
    """How often training saw each node."""
    out = np.zeros(len(nodes), np.int64)
    for s, at in _by_file(np.searchsorted(level.bases[:-1], nodes, side="right") - 1):
        sums, inside = SortedIntegers(_part(level, s, 1)), nodes[at] - level.bases[s]
        out[at] = (sums[inside + 1] - sums[inside]).astype(np.int64)
    return out


def find_children(level: Level, parents: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each parent and child: its node, its rank among the parent's children, its share, and what the parent leaves to shorter contexts.

    Node and rank are -1 if there is none, as always for rank -1.
    """
    # In order, a search reads the words that the one before has brought into the cache.
    order = np.argsort(parents)
    parents, ranks, place = parents[order], ranks[order], np.empty_like(order)
    place[order] = np.arange(len(order))
    new = np.diff(parents, prepend=-1) != 0
    different, which = parents[new], np.cumsum(new) - 1
    node, rank, share = np.full(len(parents), -1), np.full(len(parents), -1), np.zeros(len(parents))
    first, last, before, left = (np.zeros(len(different), t) for t in (np.int64, np.int64, np.uint64, np.float64))
    for s, at in _by_file(different // level.parents):
        left[at] = 1.0
        if level.files[s][1]:
            values, _, pointers, _, rests = (_part(level, s, k) for k in range(5))
            inside = different[at] - s * level.parents
            left[at] = _share(rests.view(np.uint16)[inside])
            some = left[at] < 1
            at, inside, pointers = at[some], inside[some], SortedIntegers(pointers)
            first[at], last[at] = pointers[inside], pointers[inside + 1]
            # Children count on from the last one of the parent before.
            after = at[first[at] > 0]
            before[after] = SortedIntegers(values)[first[after] - 1]
    asked = np.flatnonzero((ranks >= 0) & (last > first)[which])
    for s, at in _by_file(parents[asked] // level.parents):
        at = asked[at]
        own = which[at]
        found = SortedIntegers(_part(level, s, 0)).find(before[own] + ranks[at].astype(np.uint64) + np.uint64(1))
        there = (found >= first[own]) & (found < last[own])
        at, found = at[there], found[there]
        node[at], rank[at] = found + level.bases[s], found - first[own[there]]
        share[at] = _share(_part(level, s, 3).view(np.uint16)[found])
    return node[place], rank[place], share[place], left[which][place]


def _build_words(folder: str):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        sums = np.concatenate([[0], rows["count"].to_numpy()[order].cumsum()])
        parts = [SortedIntegers.encode(hashes[order], 2**64 - 1), SortedIntegers.encode(sums, int(sums[-1]) + 1)]
        return _written(folder, key[0], parts, len(rows))

    return run


def _add_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different n-gram, in order, and the sum of its counts."""
    every, each = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(each[order], first)


def _counted(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of all rows that `_count_children` made for one file, and how often each occurs."""
    grams, counts, held = [], [], 0
    for batch in batches:
        for packed in batch["grams"]:
            packed = SortedIntegers(np.frombuffer(packed, np.uint64))
            grams.append(packed[np.arange(packed.size)].astype(np.int64))
            counts.append(np.ones(packed.size, np.int64))
            held += packed.size
            if held >= HELD:
                grams, counts = ([x] for x in _add_up(grams, counts))
                held = 0
    return _add_up(grams, counts)


def _build_children(folder: str, above: Level, width: int, words: int):
    def run(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = int(key[0])
        grams, counts = _counted(batches)
        parents, ranks = np.divmod(grams, words)
        n = min(width, int(above.bases[-1]) - shard * width)
        pointers = np.searchsorted(parents, np.arange(n + 1))
        last = pointers[1:][np.diff(pointers) > 0] - 1
        base = np.concatenate([[0], (ranks[last] + 1).cumsum()])[:-1]
        values = ranks + 1 + np.repeat(base, np.diff(pointers)[np.diff(pointers) > 0])
        total = counts_of(above, np.arange(n) + shard * width)
        shares = _quantise((counts - DISCOUNT) / total[parents])
        rests = _quantise(np.maximum(1 - np.bincount(parents, _share(shares), n), 1e-12))
        # A parent with children always leaves something; code 0 stands for one without.
        rests[np.diff(pointers) > 0] = np.maximum(rests[np.diff(pointers) > 0], 1)
        sums = np.concatenate([[0], counts.cumsum()])
        parts = [
            SortedIntegers.encode(values, int(values[-1]) + 1),
            SortedIntegers.encode(sums, int(sums[-1]) + 1),
            SortedIntegers.encode(pointers, len(grams) + 1),
            _words16(shares),
            _words16(rests),
        ]
        yield _written(folder, shard, parts, len(grams))

    return run


def _written(folder: str, shard: int, parts: list[np.ndarray], nodes: int) -> pd.DataFrame:
    # A name of its own for each attempt: a task that runs twice leaves two files, and the model names one.
    path = f"{folder}/{shard}-{uuid.uuid4().hex}.trie"
    return pd.DataFrame({"shard": [shard], "path": [path], "ends": [write_parts(path, parts)], "nodes": [nodes]})


def _level(rows: DataFrame, shards: int, build, parents: int = 0) -> Level:
    files, sizes = [("", [])] * shards, np.zeros(shards, np.int64)
    for shard, path, ends, nodes in rows.groupBy("shard").applyInPandas(build, "shard long, path string, ends array<long>, nodes long").collect():
        files[shard], sizes[shard] = (path, list(ends)), nodes
    return Level(files, np.concatenate([[0], sizes.cumsum()]), parents)


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different tokens as hashes, the tokens of all texts as places among them, and the number of tokens of each text.

    A text's tokens are its words, then an end, which is the empty word.
    """
    words, counts = split_words(texts)
    codes, different = pd.factorize(np.array([*words, b""], object))
    hashes = pd.util.hash_array(different, categorize=False)
    return hashes, np.insert(codes[:-1], counts.cumsum(), codes[-1]), counts + 1


def _nodes(model: Model, texts: pd.Series):
    """What `tokens` gives, and for each order the node, share and rest of the n-gram that ends at each token.

    Node -1: not in the trie. An n-gram never reaches into the text before.
    """
    hashes, codes, sizes = tokens(texts)
    words = find_words(model.levels[0], hashes)
    place = np.arange(len(codes)) - np.repeat(sizes.cumsum() - sizes, sizes)
    nodes, ranks, found = words[codes], words[codes], []
    for n, level in enumerate(model.levels[1:], 1):
        node, rank = np.full(len(codes), -1), np.full(len(codes), -1)
        share, left = np.zeros(len(codes)), np.ones(len(codes))
        at = np.flatnonzero((place >= n) & (np.roll(nodes, 1) >= 0))
        node[at], rank[at], share[at], left[at] = find_children(level, nodes[at - 1], ranks[at])
        nodes, ranks = node, rank
        found.append((node, share, left))
    return hashes, codes, sizes, words, place, nodes, ranks, found


def _count_words(frames):
    for part in pieces(frames, "text"):
        hashes, codes, _ = tokens(part["text"])
        yield pd.DataFrame({"hash": hashes.view(np.int64), "count": np.bincount(codes, minlength=len(hashes))})


def _count_children(model: Model, width: int):
    """For each piece of text and file, the n-grams that occur as sorted integers: parent in the file times words, plus child."""

    def run(frames):
        n = len(model.levels)
        for part in pieces(frames, "text"):
            _, _, _, _, place, nodes, ranks, _ = _nodes(model, part["text"])
            at = np.flatnonzero((place >= n) & (ranks >= 0) & (np.roll(nodes, 1) >= 0))
            parents, children = nodes[at - 1], ranks[at]
            files, packed = [], []
            for file, own in _by_file(parents // width):
                grams = np.sort((parents[own] - file * width) * model.words + children[own])
                files.append(file)
                packed.append(SortedIntegers.encode(grams, width * model.words).tobytes())
            yield pd.DataFrame({"shard": np.array(files, np.int64), "grams": packed})

    return run


def train(documents: DataFrame, order: int = ORDER) -> Model:
    """Learn from the whole texts of all rows of `documents`(text); NULL is empty.

    Every n-gram counts, also one that occurs once. The driver gets the paths of the model's files.
    """
    spark, texts = documents.sparkSession, documents.select("text")
    url = urlparse(work_folder(spark, "ngrams"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's files need a checkpoint folder that is mounted on all executors, not {url.scheme}://")
    words = materialize(texts.mapInPandas(_count_words, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")), "words")
    row = words.agg(F.count("*"), F.sum("count"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    if not row[0]:
        return Model()
    shards = 1 + row[0] // FILE_NODES
    shard = F.shiftright(F.shiftrightunsigned("hash", 32) * shards, 32)
    level = _level(words.withColumn("shard", shard), shards, _build_words(f"{url.path}/1"))
    # Half of each single word's count is left for new words if none occurs once.
    model = Model(row[1], row[0], max(row[2], 1) / (max(row[2], 1) + 2 * row[3]), [level])
    for n in range(2, order + 1):
        above = model.levels[-1]
        nodes = int(above.bases[-1])
        width = max(1, min(FILE_NODES, FILE_CHILDREN * nodes // model.tokens))
        grams = texts.mapInPandas(_count_children(model, width), "shard long, grams binary")
        level = _level(grams, 1 + nodes // width, _build_children(f"{url.path}/{n}", above, width, model.words), width)
        model = Model(model.tokens, model.words, model.discount, [*model.levels, level])
    return model


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each whole text of `documents`(doc_id, text); NULL is empty.

    Returns doc_id, n_tokens, n_known (tokens that training saw), train_tokens,
    base_score (single words with one added to each count) and score (the
    model's).
    """

    def run(frames):
        for part in pieces(frames, "text"):
            if model.levels:
                hashes, codes, sizes, words, _, _, _, found = _nodes(model, part["text"])
                counts = np.zeros(len(hashes), np.int64)
                counts[words >= 0] = counts_of(model.levels[0], words[words >= 0])
            else:
                (hashes, codes, sizes), found = tokens(part["text"]), []
                counts = np.zeros(len(hashes), np.int64)
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            chance = np.where(counts > 0, (counts - model.discount) / max(model.tokens, 1), model.unknown)[codes]
            for _, share, left in found:
                chance = share + left * chance
            starts = sizes.cumsum() - sizes
            sums = [np.add.reduceat(x, starts) for x in (base[codes], np.log10(chance), (counts > 0)[codes].astype(np.int64))]
            yield pd.DataFrame(
                {"doc_id": part["doc_id"], "n_tokens": sizes, "n_known": sums[2], "train_tokens": model.tokens, "base_score": sums[0], "score": sums[1]}
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
