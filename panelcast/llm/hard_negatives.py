"""Hard negatives: for an anchor and a similar vector of its label, similar vectors of other labels.

Scores are exact inner products of whole numbers. Several candidates share one
number: their components, made positive by a bias, fill separate fields of it,
and one multiplication with a component of the anchor serves all of them. A
double holds such sums exactly up to 2**53, so matrix products apply.

Anchors and candidates are both dealt into blocks of bounded size by hash, and
every pair of blocks is one task's group. Only the best of each group go on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.whole_vectors import usable, whole
from panelcast.session import materialize

SCALE, POSITIVES, NEGATIVES = 256, 5, 10
#: A negative's score, in per cent of the positive's.
LOW, HIGH = 30, 90
#: Scaled components stay below this, so that a score and a place in a block fit into 64 bits.
LIMIT = 2**17
#: Rows and anchors in a block, and anchors scored at once.
BLOCK, ASKED, AT_ONCE = 16_384, 4_096, 128
#: Whole numbers up to this power of two are exact in a double.
EXACT_BITS = 53


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each row, exactly."""
    a_bias, r_bias = -min(0, anchors.min(initial=0)), -min(0, rows.min(initial=0))
    a, r = anchors + a_bias, rows + r_bias
    bits = max(1, (int(a.max(initial=0)) * int(r.max(initial=0)) * a.shape[1]).bit_length())
    fields = max(1, EXACT_BITS // bits)
    filled = np.zeros((-(-len(r) // fields) * fields, r.shape[1]), np.int64)
    filled[: len(r)] = r
    shifts = bits * np.arange(fields)
    wide = (filled.reshape(-1, fields, r.shape[1]) << shifts[:, None]).sum(axis=1)
    sums = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    each = (sums[:, :, None] >> shifts) & ((1 << bits) - 1)
    each = each.reshape(len(a), -1)[:, : len(r)]
    return each - a_bias * r.sum(axis=1) - r_bias * a.sum(axis=1)[:, None] + a_bias * r_bias * a.shape[1]


def _best(rows: DataFrame, asked: DataFrame, by: list[str], carry: list[str], limit: int, same_label: bool) -> DataFrame:
    """For each row of `asked`, the `limit` best of `rows` with the same, or another, label.

    100 times the score lies from `low` to `high`. The result has the columns `by` of
    `asked`, which tell its rows apart, and `carry`, then found_row, found_id, score and rank.
    """
    keep = by + carry
    n_blocks, n_asked = 1 + rows.count() // BLOCK, 1 + asked.count() // ASKED
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("asked_block", dealt(n_asked, *by)).withColumn("block", every(n_blocks))
    right = rows.withColumn("block", dealt(n_blocks, "row")).withColumn("asked_block", every(n_asked))
    matrix = lambda codes: np.frombuffer(b"".join(codes), np.int32).reshape(len(codes), -1).astype(np.int64)

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "row"])
        codes, label, place = matrix(rows["code"]), rows["label"].to_numpy(), np.arange(len(rows))
        found = [asked[:0][keep].assign(found_row=0, found_id=0, score=0)]
        for start in range(0, len(asked) if len(rows) else 0, AT_ONCE):
            part = asked[start : start + AT_ONCE]
            column = lambda name: part[name].to_numpy()[:, None]
            scores = products(matrix(part["code"]), codes)
            fits = (label == column("label")) == same_label
            fits &= (rows["row"].to_numpy() != column("row")) & (100 * scores >= column("low")) & (100 * scores <= column("high"))
            # Unique, and larger for the smaller id among equal scores.
            order = np.where(fits, scores * len(rows) - place, np.iinfo(np.int64).min)
            n = min(limit, len(rows))
            best = np.argpartition(order, len(rows) - n, axis=1)[:, len(rows) - n :]
            who, which = np.nonzero(np.take_along_axis(fits, best, 1))
            at = best[who, which]
            hits = rows.iloc[at]
            found.append(part[keep].iloc[who].assign(found_row=hits["row"].to_numpy(), found_id=hits["id"].to_numpy(), score=scores[who, at]))
        return pd.concat(found)

    schema = asked.select(*keep, *(F.lit(0).cast("long").alias(c) for c in ("found_row", "found_id", "score"))).schema
    keys = ["block", "asked_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)
    first = Window.partitionBy(*by).orderBy(F.desc("score"), "found_id", "found_row")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= limit)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, scale: int = SCALE,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components count as floor(scale * x). The `positives` best other rows of an
    anchor's label are its positives. For each of them, the `negatives` best rows of
    other labels are returned whose score lies from `low` to `high` per cent of the
    positive's. Ties go to the smaller id. Rows that share an id are rows of their
    own. Rows without id, label or vector, with NULL or non-finite components, or
    with components beyond LIMIT, take no part; shorter vectors count as if they
    ended in zeros.
    """
    rows = vectors.where(usable(vector, scale, LIMIT)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
        F.col(label).alias("label"), anchors.alias("anchor"), F.col(vector).alias("vector"),
    ).dropna(subset=["id", "label"])
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = whole(frame.pop("vector"), scale, width).astype(np.int32)
            yield frame.assign(code=[c.tobytes() for c in codes])

    rows = rows.mapInPandas(packed, rows.drop("vector").withColumn("code", F.lit(b"")).schema)
    rows = materialize(rows, "labelled_vectors")
    unlimited = {"low": F.lit(-(2**62)), "high": F.lit(2**62)}
    asked = rows.where("anchor").select("row", F.col("id").alias("anchor_id"), "label", "code").withColumns(unlimited)
    rows = rows.drop("anchor")
    near = _best(rows, asked, ["row"], ["anchor_id", "label", "code"], positives, same_label=True)
    near = near.select(
        "row", "anchor_id", "label", "code", F.col("found_row").alias("positive_row"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"), (low * F.col("score")).alias("low"), (high * F.col("score")).alias("high"),
    )
    near = materialize(near, "positives")
    found = _best(rows, near, ["row", "positive_row"], ["anchor_id", "positive_id", "positive_score"], negatives, same_label=False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
