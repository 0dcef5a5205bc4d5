"""Exact quantiles of many columns without sorting them.

Each wanted value is bracketed: a quantile sketch names two values close to its
rank, one count says what lies below each, and what lies between them goes on to
the next step, about one row in 2,500. Once few rows are left inside, their distinct
values and counts are fetched and the value at the rank is picked. So no task ever
holds or sorts all values of a column, and two scans shrink any number of rows
by that factor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative rank error of the sketches is one in this number.
ACCURACY = 10_000
#: Rows of a bracket whose values are fetched.
FETCHED = 10_000


@dataclass(frozen=True)
class _Wanted:
    """The value at a 1-based rank among `column`'s numbers lies above `low` and below `high` (None: no bound)."""

    column: str
    rank: int
    low: float | None
    high: float | None
    below: int
    inside: int
    value: float | None = None


def _number(column: str) -> Column:
    """NULL for NaN; a negative zero counts as zero."""
    return F.when(~F.isnan(column), F.col(column).cast("double") + 0.0)


def _inside(w: _Wanted) -> Column:
    x = _number(w.column)
    keep = x.isNotNull()
    if w.low is not None:
        keep &= x > w.low
    if w.high is not None:
        keep &= x < w.high
    return F.when(keep, x)


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """For each column, the smallest value with at least each share of its numbers at or below it.

    NULL and NaN are no numbers; a column without any gives None. Only counts and
    up to FETCHED values of each column and share reach the driver.
    """
    totals = df.agg(*(F.count(_number(c)).alias(f"n{i}") for i, c in enumerate(columns))).first()
    wanted = {}
    for i, column in enumerate(columns):
        for share in shares:
            rank = max(1, math.ceil(share * totals[i]))
            wanted[column, share] = _Wanted(column, rank, None, None, 0, totals[i])
    open_ = lambda: {k: w for k, w in wanted.items() if w.value is None and w.inside}
    while wide := {k: w for k, w in open_().items() if w.inside > FETCHED}:
        wanted |= _narrow(df, wide)
    wanted |= _pick(df, open_())
    return {c: [wanted[c, share].value for share in shares] for c in columns}


def _narrow(df: DataFrame, wanted: dict) -> dict:
    """One step for all of `wanted`: two scans."""
    sketches = []
    for i, w in enumerate(wanted.values()):
        share, margin = (w.rank - w.below) / w.inside, 2 / ACCURACY
        around = [max(0.0, share - margin), min(1.0, share + margin)]
        sketches.append(F.percentile_approx(_inside(w), around, ACCURACY).alias(f"s{i}"))
    bounds = df.agg(*sketches).first()
    counts = []
    for i, w in enumerate(wanted.values()):
        x = _number(w.column)
        for j, bound in enumerate(bounds[i]):
            counts += [F.count_if(x < bound).alias(f"lt{i}_{j}"), F.count_if(x <= bound).alias(f"le{i}_{j}")]
    counts = df.agg(*counts).first()
    return {k: _step(w, bounds[i], counts[4 * i : 4 * i + 4]) for i, (k, w) in enumerate(wanted.items())}


def _step(w: _Wanted, bounds: list[float], counts: list[int]) -> _Wanted:
    """`w` with its value, if that is one of two bounds, or in the gap between bounds where it lies."""
    (a, b), (below_a, to_a, below_b, to_b) = bounds, counts
    for value, below, to in ((a, below_a, to_a), (b, below_b, to_b)):
        if below < w.rank <= to:
            return replace(w, value=value)
    if w.rank <= below_a:
        return replace(w, high=a, inside=below_a - w.below)
    if w.rank <= below_b:
        return replace(w, low=a, high=b, below=to_a, inside=below_b - to_a)
    return replace(w, low=b, below=to_b, inside=w.below + w.inside - to_b)


def _pick(df: DataFrame, wanted: dict) -> dict:
    """The values at their ranks, from the distinct values of narrow brackets."""
    if not wanted:
        return {}
    values = F.array(*(F.struct(F.lit(i).alias("of"), _inside(w).alias("value")) for i, w in enumerate(wanted.values())))
    counts = df.select(F.inline(values)).where("value IS NOT NULL").groupBy("of", "value").count().collect()
    found = {}
    for i, (key, w) in enumerate(wanted.items()):
        at = w.below
        for value, count in sorted((r["value"], r["count"]) for r in counts if r["of"] == i):
            at += count
            if at >= w.rank:
                found[key] = replace(w, value=value)
                break
    return found
