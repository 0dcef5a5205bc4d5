"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

Training is Lloyd's algorithm, in whole numbers. The parts of all vectors live
with their owners: one partition holds the members of an entry at a position,
or of one of its salts, so an entry that most vectors choose is spread out. In a
round, owners add up the members that they hold, the sums give the new entries,
and only parts that now have another nearest entry move to its owner. Parts that
stay are never shuffled again, since both sides of the union share a partitioner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.whole_vectors import usable, whole
from panelcast.session import checkpoint_root

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Scaled components stay below this, so that squared distances are exact in 64 bits.
LIMIT = 2**26
#: Members that one salt of an entry holds at most, on average, and salts that every entry has.
MEMBERS, SALTS = 50_000, 4
#: Members that a task works on at once.
BATCH = 200_000
#: After this many rounds, members are written to the checkpoint folder, which bounds what a lost executor costs.
CHECKPOINT_ROUNDS = 4


def distances(members: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each member to each entry."""
    return np.stack([((members - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def _gathered(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """The same members with those of one slot together, as far as a task works on them at once."""
    held, size = {}, 0
    for slot, members in blocks:
        held.setdefault(slot, []).append(members)
        size += len(members)
        if size >= BATCH:
            yield from ((s, np.concatenate(m)) for s, m in held.items())
            held, size = {}, 0
    yield from ((s, np.concatenate(m)) for s, m in held.items())


def _own_slot(slot: int) -> int:
    return slot


def train(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> np.ndarray:
    """The codebooks, shaped (part, entry, component), in units of 1 / scale.

    A codebook starts as that part of the vectors with the smallest ids (ties by
    the vectors themselves), so it has fewer entries if there are fewer vectors. An
    entry without members stays as it is. Vectors that are NULL, hold NULL or
    non-finite components, or components beyond LIMIT, take no part. Shorter vectors,
    and those whose length is no multiple of `parts`, count as if they ended in
    zeros. Without any vector the result has no entries.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector, scale, LIMIT)).select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    found = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = -(-(found["width"] or 0) // parts) * parts
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toPandas()["vector"]
    codebooks = whole(first, scale, width).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    if not codebooks.size:
        return codebooks
    entries, salts = len(first), SALTS + found["n"] // MEMBERS
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"block": [whole(frame["vector"], scale, width).astype(np.int32).tobytes()]})

    def settle(index: int, blocks: Iterable) -> Iterator[tuple[int, np.ndarray]]:
        """Every part as a member of the entry that is nearest at first."""
        for row in blocks:
            block = np.frombuffer(row[0], np.int32).reshape(-1, parts, width // parts)
            salt = (index + np.arange(len(block))) % salts
            index += len(block)
            for position in range(parts):
                nearest = distances(block[:, position].astype(np.int64), codebooks[position]).argmin(axis=1)
                slots = (position * entries + nearest) * salts + salt
                yield from ((int(s), block[slots == s, position]) for s in np.unique(slots))

    def reassign(codebooks: np.ndarray):
        def run(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[bool, int, np.ndarray]]:
            """Whether members move, their owner from now on, and they."""
            for slot, members in _gathered(blocks):
                (position, entry), salt = divmod(slot // salts, entries), slot % salts
                nearest = distances(members.astype(np.int64), codebooks[position]).argmin(axis=1)
                for to in np.unique(nearest).tolist():
                    yield to != entry, (position * entries + to) * salts + salt, members[nearest == to]

        return run

    def totals(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
        """For each entry, the sum of its members here and, last, their number."""
        sums = np.zeros((parts * entries, width // parts + 1), np.int64)
        for slot, members in blocks:
            sums[slot // salts] += [*members.sum(axis=0, dtype=np.int64), len(members)]
        yield sums

    members = rows.select("vector").mapInPandas(packed, "block binary").rdd.mapPartitionsWithIndex(settle)
    members = members.partitionBy(partitions, _own_slot)
    held = []
    for done in range(1, rounds + 1):
        sums = members.mapPartitions(totals).treeReduce(np.add).reshape(parts, entries, -1)
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
        if done == rounds:
            break
        assigned = members.mapPartitions(reassign(codebooks), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        if done % CHECKPOINT_ROUNDS == 0:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
            assigned.checkpoint()
        stay = assigned.mapPartitions(lambda found: ((s, m) for moves, s, m in found if not moves), preservesPartitioning=True)
        move = assigned.mapPartitions(lambda found: ((s, m) for moves, s, m in found if moves))
        members = stay.union(move.partitionBy(partitions, _own_slot))
        held.append(assigned)
    for assigned in held:
        assigned.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """`vectors` with `code`, the nearest entry of each part as two hex digits, and `error`, the squared distance to them.

    Ties go to the entry with the smaller index. Vectors that training leaves out are dropped. Columns
    already named `code` or `error` are replaced.
    """
    parts, _, length = codebooks.shape

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            block = whole(frame[vector], scale, parts * length).reshape(len(frame), parts, length)
            found = [distances(block[:, position], codebooks[position]) for position in range(parts)]
            codes = np.stack([d.argmin(axis=1) for d in found], axis=1).astype(np.uint8)
            error = sum(d.min(axis=1) for d in found)
            yield frame.assign(code=[c.tobytes().hex() for c in codes], error=error)

    rows = vectors.where(usable(vector, scale, LIMIT)).drop("code", "error")
    return rows.mapInPandas(run, rows.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema)


def digest(codebooks: np.ndarray) -> str:
    """A digest of all components in order, in decimal."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
