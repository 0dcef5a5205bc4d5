"""Exact nearest neighbours of 64-bit codes by Hamming distance.

Codes are cut into four segments of 16 bits, each with an index. A search looks
up segments at distance 0, then 1, and so on. Once segments up to the j-th (from
0) are done at distance s, every code within 4 s + j has been found: one farther
in all segments would differ in more bits. So a search ends when its k-th
distance is at most that, and misses nothing.

Each task indexes a slice of the codes and answers the queries for it; the best
of all slices are the answer. Of equal codes, only the k + 1 smallest ids can be
in an answer, so a code that a third of all rows share costs no more than others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16
#: Codes that one task indexes at once, and queries sent to all tasks at once (8 bytes each).
SLICE, BLOCK = 500_000, 100_000


@lru_cache(maxsize=None)
def _flips(distance: int) -> np.ndarray:
    """All 16-bit values with `distance` bits set."""
    values = np.arange(2**WIDTH, dtype=np.uint16)
    return values[np.bitwise_count(values) == distance]


class SegmentIndex:
    """Codes by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders, self.starts = [], []
        for k in range(SEGMENTS):
            segment = self.segment(codes, k)
            self.orders.append(np.argsort(segment, kind="stable"))
            self.starts.append(np.concatenate([[0], np.bincount(segment, minlength=2**WIDTH).cumsum()]))

    @staticmethod
    def segment(codes: np.ndarray, k: int) -> np.ndarray:
        return (codes >> np.uint64(WIDTH * k) & np.uint64(2**WIDTH - 1)).astype(np.uint16)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance of the k-th nearest."""
        found, best = [], np.zeros(0, np.int64)
        for distance in range(WIDTH + 1):
            for s in range(SEGMENTS):
                values = self.segment(code, s) ^ _flips(distance)
                first, last = self.starts[s][values], self.starts[s][values.astype(np.int64) + 1]
                sizes = last - first
                at = np.repeat(first - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
                found.append(self.orders[s][at])
                best = np.unique(np.concatenate([best, found[-1]]))
                bits = np.bitwise_count(self.codes[best] ^ code)
                covered = SEGMENTS * distance + s
                if np.count_nonzero(bits <= covered) >= min(k, len(self.codes)):
                    limit = np.partition(bits, min(k, len(bits)) - 1)[min(k, len(bits)) - 1]
                    return best[bits <= limit], bits[bits <= limit]
        return best, np.bitwise_count(self.codes[best] ^ code)


def codes(vectors: DataFrame, id: str, vector: str, seed: int = 11) -> DataFrame:
    """id and code of each vector: on which side of 64 random hyperplanes it lies.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components have no code and are left out.
    """

    def run(frames):
        planes: dict[int, np.ndarray] = {}
        for frame in frames:
            rows = []
            for i, v in zip(frame["id"], frame["vector"]):
                v = np.asarray(v, np.float64)
                if len(v) and np.isfinite(v).all() and v.any():
                    if len(v) not in planes:
                        planes[len(v)] = np.random.default_rng(seed).normal(size=(64, len(v)))
                    rows.append((i, np.packbits(planes[len(v)] @ v > 0).view(np.int64)[0]))
            yield pd.DataFrame(rows, columns=["id", "code"])

    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    return rows.mapInPandas(run, "id long, code long")


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest rows of `index`(id, code) for each row of `queries`(id, code), its own id left out.

    Returns query_id, rank (from 1), id and distance; ties go to the smaller id.
    All rows are returned if there are fewer. Rows with a NULL take no part; an
    id that stands more than once with the same code counts once.
    """
    index, queries = (t.select("id", "code").dropna().distinct() for t in (index, queries))
    first = index.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1).select("id", "code")
    slices = 1 + index.count() // SLICE
    first = first.repartition(max(slices, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4), "code")
    wanted = queries.select("code").distinct()
    blocks = 1 + wanted.count() // (BLOCK // 2)  # half full on average, so that none gets too large
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)))
    parts = []
    for block in range(blocks):
        asked = np.array([r[0] for r in wanted.where(F.col("block") == block).select("code").collect()], np.int64)
        parts.append(first.mapInPandas(_search(asked, k + 1), "code long, id long, distance int"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    nearest = Window.partitionBy("code").orderBy("distance", "id")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).drop("n")
    found = queries.withColumnRenamed("id", "query_id").join(found, "code").where("id <> query_id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _search(asked: np.ndarray, k: int):
    def run(frames):
        rows = pd.concat([pd.DataFrame({"id": [], "code": []}, dtype=np.int64), *frames])
        if rows.empty:
            return
        ids, index = rows["id"].to_numpy(), SegmentIndex(rows["code"].to_numpy().view(np.uint64))
        for code in asked:
            at, bits = index.nearest(code.view(np.uint64), k)
            best = np.lexsort((ids[at], bits))[:k]
            yield pd.DataFrame({"code": code, "id": ids[at][best], "distance": bits[best].astype(np.int32)})

    return run
