"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

Each text becomes the set of its distinct five-word shingles. A SetSketch holds,
for each of 100 random orders, the smallest hash of the set on an exponential
scale, truncated to 16 bits. Registers of similar sets agree often, and the
registers of a union are the larger ones of the two, so sketches merge.

1. Texts with equal sets form one class; its smallest id stands for it.
2. Five registers at a time are a band. Classes that agree in a band share a
   bucket. At a similarity of 0.85, a pair misses all 20 buckets with a chance
   of about one in 100,000; at 0.8, of about one in 3,000.
3. Each class is compared with the most central one it shares a bucket with. Then
   only buckets whose members are still in several components need more: there,
   members of different components are compared if they have one of their rarest
   shingles in common, as all sets that are similar enough do. How many of them
   count depends on the sizes of both. Edited copies just below the threshold
   differ in those, so a large family of them does not lead to all its pairs. Sets also differ in at least as many shingles as their
   parities differ in cells, which rules out more. No pair that shares a bucket
   is left undecided, and large groups of copies cost one comparison for each
   member.
4. The likelihood of both sketches gives the most likely similarity. Pairs far
   below the threshold stop there; the rest are confirmed on full sets.

Sets hold 64-bit hashes of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.texts import hash_words, pieces, scramble, split_words
from panelcast.session import materialize

SHINGLE_WORDS = 5
REGISTERS, BAND = 100, 5
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: Standard errors of the estimate by which a pair may lie below the threshold and still be confirmed on full sets.
MARGIN = 5.0
#: Shingles fall into so many cells; a set's parity says of each cell whether it holds an odd number of them.
CELLS = 1024
#: Natural log of the ratio between the size classes that sets are told apart by.
SIZE_STEP = 0.03

_FACTORS = scramble(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, counts = split_words(texts)
    hashes = hash_words(words)
    rolled = np.full(max(0, len(hashes) - SHINGLE_WORDS + 1), SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = scramble(rolled) + hashes[k : k + len(rolled)]
    rolled = scramble(rolled)
    for end, n in zip(counts.cumsum(), counts):
        if n >= SHINGLE_WORDS:
            yield np.unique(rolled[end - n : end - SHINGLE_WORDS + 1])
        elif n:
            short = np.array([n], np.uint64)
            for h in hashes[end - n : end]:
                short = scramble(short) + h
            yield scramble(short)
        else:
            yield np.empty(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[a : a + 1024]).min(axis=1), out=least)
    waits = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 2.0**-53))
    return np.clip(np.floor(1 - np.log(waits / RATE) / np.log(BASE)), 0, TOP).astype(np.uint16)


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each cell, in 64-bit values. A shingle more or less flips one bit."""
    return np.packbits(np.bincount(shingles.view(np.int64) & (CELLS - 1), minlength=CELLS).astype(np.uint8) & 1).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sets, from registers (a row for each pair) and set sizes.

    Given the sizes, the similarity fixes how likely a register of the first is
    the larger, the smaller or the same; the likelihood has a single maximum.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def differs(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def fit(j: np.ndarray) -> np.ndarray:
        p, q = differs(u - v * j), differs(v - u * j)
        return more * np.log(p) + less * np.log(q) + (REGISTERS - more - less) * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(u, v) / np.maximum(u, v)
    for _ in range(24):
        third = (high - low) / 3
        left = fit(low + third) > fit(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


def _sketches(docs: DataFrame) -> DataFrame:
    """id, n (set size), set_a and set_b (the identity of the set), registers (16-bit values), bands (bucket keys)."""

    def run(frames):
        for part in pieces(frames, "text"):
            rows = []
            for i, s in zip(part["id"], shingle_sets(part["text"])):
                if len(s):
                    r = sketch(s)
                    keys = np.arange(REGISTERS // BAND, dtype=np.uint64)
                    for column in r.reshape(-1, BAND).T:
                        keys = scramble(keys) + column
                    rows.append((i, len(s), s.sum().view(np.int64), np.bitwise_xor.reduce(scramble(s)).view(np.int64), r.tobytes(), scramble(keys).view(np.int64)))
                else:
                    rows.append((i, 0, 0, 0, None, None))
            yield pd.DataFrame(rows, columns=["id", "n", "set_a", "set_b", "registers", "bands"])

    return docs.mapInPandas(run, "id long, n long, set_a long, set_b long, registers binary, bands array<long>")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Those of `pairs`(node, low) whose sketches allow a similarity of `threshold`."""
    side = lambda name, k: classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{k}"), F.col("registers").alias(f"r_{k}"))
    both = pairs.join(side("node", "a"), "node").join(side("low", "b"), "low")
    both = both.where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(frames):
        for f in frames:
            a, b = (np.frombuffer(b"".join(f[c]), np.uint16).reshape(-1, REGISTERS) for c in ("r_a", "r_b"))
            yield f.loc[estimate(a, b, f["n_a"].to_numpy(float), f["n_b"].to_numpy(float)) >= least, ["node", "low"]]

    return both.mapInPandas(run, "node long, low long")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """node, shingles and parity of the documents in `ids`(id)."""

    def run(frames):
        for part in pieces(frames, "text"):
            sets = list(shingle_sets(part["text"]))
            yield pd.DataFrame({"node": part["id"], "shingles": [s.view(np.int64) for s in sets], "parity": [parity(s) for s in sets]})

    return materialize(docs.join(ids, "id", "left_semi").mapInPandas(run, "node long, shingles array<long>, parity array<long>"), "shingles")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """How many shingles two sets of n and m have in common at least if they share `percent` of their union."""
    return F.ceil(percent * (n + m) / (100 + percent) - 1e-9)


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """node, n (set size), lone and rarest of each of `sets`.

    With shingles in one order for all sets, rarest first, `lone` is the number
    of those that no other set has, and `rarest` holds the next ones, as far as
    `_prefixes` may need them.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = each.join(held, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("ordered"))
    rows = sets.select("node", F.size("shingles").cast("long").alias("n")).join(ordered, "node").withColumn("lone", F.col("n") - F.size("ordered"))
    most = F.expr(f"int(greatest(0, n * {100 - percent} div 100 + 1 - lone))")
    return rows.select("node", "n", "lone", F.slice("ordered.shingle", F.lit(1), most).alias("rarest"))


def _prefixes(members: DataFrame, percent: int) -> DataFrame:
    """One row for each member, size class that a partner in its bucket may have, and shingle that they may meet in.

    Two sets of known sizes that are similar enough have a shingle in common
    among the first few of both, and those are fewer the closer the sizes are.
    So members meet by the size classes of both: a copy that differs from the
    original in too many shingles has only its own changes among its first ones,
    and meets nobody there, however many copies share its bucket.
    """
    members = members.withColumn("of_size", F.floor(F.log("n") / SIZE_STEP))
    sizes = members.groupBy("bucket", "of_size").agg(F.min("n").alias("least"))
    sizes = sizes.groupBy("bucket").agg(F.collect_list(F.struct("of_size", "least")).alias("sizes"))
    # The largest set of a class is less than a step above the smallest one.
    reach = -math.log(percent / 100) + SIZE_STEP
    near = F.filter("sizes", lambda s: F.abs(F.log(s["least"]) - F.log("n")) <= reach)
    rows = members.join(sizes, "bucket").select(*members.columns, F.explode(near).alias("partner"))
    first = F.greatest(F.lit(0), F.col("n") + 1 - _needed(F.col("n"), F.col("partner.least"), percent) - F.col("lone")).cast("int")
    return rows.select(
        "bucket", F.least("of_size", "partner.of_size").alias("small"), F.greatest("of_size", "partner.of_size").alias("big"),
        F.explode(F.slice("rarest", F.lit(1), first)).alias("shingle"), "class", "component", "largest",
    )


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs`(node, low) whose parities allow sets that share `percent` of their union."""
    sets = sets.select("node", F.size("shingles").alias("n"), "parity")
    both = pairs.join(sets.toDF("node", "n_a", "a"), "node").join(sets.toDF("low", "n_b", "b"), "low")
    differ = sum((F.bit_count(F.col("a")[k].bitwiseXOR(F.col("b")[k])) for k in range(CELLS // 64)), F.lit(0))
    return both.where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("node", "low")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs`(node, low) whose full sets share `percent` of their union."""
    sets = sets.select("node", "shingles")
    both = pairs.join(sets.toDF("node", "a"), "node").join(sets.toDF("low", "b"), "low")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("node", "low")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """For each row of `documents`: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets share at least `percent` of their union;
    component_id is the smallest id that a document reaches over links, itself
    included, and kept says that this is its own. A text without words (or
    NULL) has an empty set and no links. A row without id is in no component
    and kept. Rows that share an id are judged each by its own text.
    """
    docs = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialize(_sketches(docs), "sketches")
    named = rows.where("n > 0 and id is not null")
    identity = ["n", "set_a", "set_b"]
    classes = materialize(
        named.groupBy(*identity).agg(F.min_by(F.struct("id", "registers", "bands"), "id").alias("x")).select(*identity, F.col("x.id").alias("class"), "x.registers", "x.bands"),
        "classes",
    )
    members = classes.select("class", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket"), "members")
    # The original of many copies shares more buckets with more of them than any copy does.
    central = members.groupBy("class").agg(F.sum("size").alias("weight"))
    members = members.select("bucket", "class").join(central, "class")
    hub = F.struct("weight", (-F.col("class")).alias("minus"))
    hubs = members.groupBy("bucket").agg(F.max(hub).alias("hub"))
    nearest = members.join(hubs, "bucket").groupBy("class").agg(F.max("hub").alias("hub"))
    nearest = nearest.select(F.col("class").alias("node"), (-F.col("hub.minus")).alias("low")).where("node <> low")
    nearest = materialize(_likely(nearest, classes, percent / 100), "pairs")
    # Texts are shuffled once, for all later comparisons.
    sets = _shingles(docs, members.select(F.col("class").alias("id")).distinct())
    links = materialize(_confirmed(nearest, sets, percent), "links")
    groups = components(links)

    # Buckets that still hold several components.
    members = members.select("bucket", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    members = materialize(members.select("bucket", "class", F.coalesce("component", "class").alias("component")), "members")
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = counts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
    members = materialize(members.join(mixed.where("parts > 1").drop("parts"), "bucket"), "members")

    rare = _ordered(sets.join(members.select(F.col("class").alias("node")).distinct(), "node", "left_semi"), percent)
    prefixes = materialize(_prefixes(members.join(rare.withColumnRenamed("node", "class"), "class"), percent), "prefixes")
    meet = ["bucket", "small", "big", "shingle"]
    others = prefixes.where("component <> largest").drop("largest").withColumnsRenamed({"class": "other", "component": "of_other"})
    pairs = others.join(prefixes, meet).where("component <> of_other and (component = largest or class < other)")
    pairs = materialize(pairs.select(F.greatest("class", "other").alias("node"), F.least("class", "other").alias("low")).distinct(), "pairs")
    pairs = _close(pairs, sets, percent)
    more = _confirmed(_likely(pairs, classes, percent / 100), sets, percent)
    groups = components(links.unionByName(more))

    classes = classes.select(*identity, "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.select(*identity, F.coalesce("component", "class").alias("component_id"))
    found = rows.select("id", *identity).join(classes, identity, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
