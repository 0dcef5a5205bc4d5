"""Interquartile-range fences, outlier audits and clipping.

Fences are lower = q1 - k (q3 - q1) and upper = q3 + k (q3 - q1), fitted over
all rows of one column at once for every column: a single aggregate with one
quantile sketch per column, so the audit reads the table once however many
columns it covers. Quartiles skip NULL and NaN. NaN compares above every
number, so it counts as an outlier and clips to the upper fence.

With `rel_error > 0` quartiles come from Spark's mergeable quantile sketch,
whose rank error is at most rel_error * n. With `rel_error == 0` they are
exact: the value at 1-based rank ceil(p n), found by repeated bracketing (see
panelcast.functions.quantiles), which runs jobs at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.quantiles import exact_quantiles
from panelcast.schema import AUDITED, CLIPPED


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def _quartiles(df: DataFrame, columns: list[str], rel_error: float) -> DataFrame:
    """column_name, q1 and q3 of each column; NULLs for a column without numbers."""
    schema = "column_name string, q1 double, q3 double"
    if rel_error <= 0:
        exact = exact_quantiles(df, list(columns), [0.25, 0.75])
        return df.sparkSession.createDataFrame([(c, *exact[c]) for c in columns], schema)
    accuracy = max(1, int(round(1.0 / rel_error)))
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    stats = df.agg(*[F.percentile_approx(number(c), [0.25, 0.75], accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("q3"))
        for i, c in enumerate(columns)
    ]
    return stats.select(F.inline(F.array(*rows)))


def with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Add lower and upper, k interquartile ranges beyond q1 and q3."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns({"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr})


def iqr_fences(df: DataFrame, columns=AUDITED, k: float = 1.5, rel_error: float = 0.01) -> DataFrame:
    """One row per column: column_name, q1, q3, lower, upper (NULLs when no values)."""
    return with_fences(_quartiles(df, columns, rel_error), k)


def fit_fences(df: DataFrame, columns=AUDITED, k: float = 1.5, rel_error: float = 0.01) -> dict[str, Fence]:
    """Fitted fences per column; one action, a few numbers per column reach the driver."""
    return {
        r["column_name"]: Fence(r["q1"], r["q3"], r["lower"], r["upper"])
        for r in iqr_fences(df, columns, k, rel_error).collect()
    }


def _outside(c: str, fence: Fence) -> Column:
    if fence.lower is None or fence.upper is None:
        return F.lit(False)
    return (F.col(c) < F.lit(fence.lower)) | (F.col(c) > F.lit(fence.upper))


def outlier_counts(df: DataFrame, fences: dict[str, Fence], columns=AUDITED) -> DataFrame:
    """One row per column: values strictly outside its fences; one scan for all."""
    counts = df.agg(*[F.count_if(_outside(c, fences[c])).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "outliers")


def outlier_rows(df: DataFrame, fence: Fence, column: str = "temperature_2m_max") -> DataFrame:
    """Rows whose value of `column` lies outside its fences."""
    return df.where(_outside(column, fence))


def clip(df: DataFrame, fences: dict[str, Fence], columns=CLIPPED) -> DataFrame:
    """Replace values beyond a fence by that fence; NULL stays NULL, NaN goes to upper."""
    clipped = {}
    for c in columns:
        f = fences.get(c)
        if f is None or f.lower is None or f.upper is None:
            continue
        clipped[c] = (
            F.when(F.col(c) < F.lit(f.lower), F.lit(f.lower))
            .when(F.col(c) > F.lit(f.upper), F.lit(f.upper))
            .otherwise(F.col(c))
        )
    return df.withColumns(clipped) if clipped else df


def residual_outlier_counts(
    raw: DataFrame, columns=AUDITED, clipped_columns=CLIPPED, k: float = 1.5, rel_error: float = 0.01
) -> DataFrame:
    """Clip with fences fitted on the raw values, refit on the clipped table, count again."""
    clipped = clip(raw, fit_fences(raw, clipped_columns, k, rel_error), clipped_columns)
    return outlier_counts(clipped, fit_fences(clipped, columns, k, rel_error), columns)


# Reference SQL (DuckDB, raw tables as views): exact fences.

EXACT_IQR_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT quantile_disc(CASE WHEN NOT isnan({c}) THEN {c} END, 0.25)::DOUBLE AS q1,
             quantile_disc(CASE WHEN NOT isnan({c}) THEN {c} END, 0.75)::DOUBLE AS q3 FROM observations)"""
    for c in AUDITED
)
