"""Packing sequences for training with the least padding.

Sequences of similar length share a bucket and are padded to the bucket's
length. Dynamic programming over the counts of all lengths finds the bucket
lengths with the least padding in total. Inside a bucket, batches hold as many
sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize

#: Rows that are numbered together. More rows mean more slices, not longer ones.
SLICE = 20_000


def best_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """At most `buckets` bucket lengths that minimise padding; counts[n]: number of sequences of length n.

    Padding is the padded total less the true total, so it is enough to minimise the padded total.
    """
    top = int(np.flatnonzero(counts).max(initial=0))
    if not top:
        return []
    below = counts[: top + 1].cumsum() - counts[0]
    lengths = np.arange(top + 1)
    cost, cuts = lengths * below.astype(np.float64), []
    for _ in range(buckets - 1):
        best, cut = cost.copy(), lengths.copy()
        for n in range(1, top + 1):
            totals = cost[:n] + n * (below[n] - below[:n])
            k = int(totals.argmin())
            if totals[k] < best[n]:
                best[n], cut[n] = totals[k], k
        cost = best
        cuts.append(cut)
    found, n = [top], top
    for cut in reversed(cuts):
        if cut[n] != n and cut[n] > 0:
            n = int(cut[n])
            found.append(n)
    return found[::-1]


def pack(lengths: DataFrame, max_length: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every token of `lengths`(doc_id, n_tokens) to a batch.

    A document longer than `max_length` gives several sequences. Returns one row
    for each sequence: doc_id, start and size (its tokens in the document),
    padded (the length of its bucket), batch (numbered from 0 in each bucket)
    and slot (its place in the batch). All batches of a bucket but the last are
    full. A document without tokens gets one row with size 0 and no batch.
    The driver gets one count for each length up to `max_length`.
    """
    n = F.coalesce("n_tokens", F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(max_length))
    rows = lengths.select("doc_id", n.alias("n"), F.explode(starts).alias("start"))
    rows = materialize(rows.select("doc_id", "start", F.least(F.lit(max_length), F.col("n") - F.col("start")).alias("size")), "sequences")
    counts = np.zeros(max_length + 1, np.int64)
    for size, count in rows.groupBy("size").count().collect():
        counts[size] = count
    chosen = best_lengths(counts, buckets)
    padded = F.array_min(F.filter(F.array(*map(F.lit, chosen)).cast("array<long>"), lambda b: b >= F.col("size")))
    slices = 1 + int(counts.sum()) // SLICE
    rows = rows.select("*", F.when(F.col("size") > 0, padded).alias("padded"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)).alias("slice"))

    # Number the sequences of each bucket without gaps: inside each slice, behind the slices before it.
    sizes = rows.groupBy("padded", "slice").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("padded").orderBy("slice")) - F.col("rows")
    sizes = sizes.select(F.col("padded").alias("p"), F.col("slice").alias("s"), before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("padded", "slice").orderBy("doc_id", "start")) - 1
    rows = rows.withColumn("inside", inside).join(sizes, F.col("padded").eqNullSafe(F.col("p")) & (F.col("slice") == F.col("s")))
    index, room = F.col("before") + F.col("inside"), F.floor(F.greatest(F.lit(batch_tokens) / F.col("padded"), F.lit(1)))
    return rows.select("doc_id", "start", "size", "padded", F.floor(index / room).alias("batch"), F.when(F.col("padded").isNotNull(), index % room).alias("slot"))

