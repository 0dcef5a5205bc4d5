"""Data-quality checks, the gate that stops a refresh, and a one-row report.

Each check is a conditional count. The gate computes its three counts in one
job and raises inside that job, so when a check fails no later write starts
and nothing reaches the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql
from panelcast.functions.dates import valid_day
from panelcast.schema import CRITICAL, HISTORY_COLUMNS, MEASURES
from panelcast.session import in_small_parts

MIN_TEMP, MAX_TEMP = -10.0, 60.0
TEMPERATURES = ["temperature_2m_max", "temperature_2m_min"]


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def critical_null(columns=CRITICAL) -> Column:
    """True when any critical field is NULL (a date column must already be parsed)."""
    return _any([F.col(c).isNull() for c in columns])


def temperature_out_of_range(low: float = MIN_TEMP, high: float = MAX_TEMP, columns=TEMPERATURES):
    """True when a temperature lies outside [low, high]; NaN is above, NULL never counts."""
    return _any([~F.col(c).between(F.lit(low), F.lit(high)) for c in columns])


def check_critical_nulls(df: DataFrame, columns=CRITICAL) -> DataFrame:
    """One row: rows with a NULL critical field, each counted once."""
    return df.agg(F.count_if(critical_null(columns)).alias("null_critical"))


def check_temperature_range(df: DataFrame, low: float = MIN_TEMP, high: float = MAX_TEMP) -> DataFrame:
    """One row: rows whose high or low lies outside [low, high], each counted once."""
    return df.agg(F.count_if(temperature_out_of_range(low, high)).alias("invalid_temp"))


def late_arrivals(df: DataFrame, order_by: str = "loaded_at", key: str = "location_id") -> DataFrame:
    """Distinct (key, order_by, date) steps of each series, flagged `late`.

    Rows are taken in `order_by` order within each `key`, ties by day; a row
    is late when its day precedes the previous row's day. Rows sharing key,
    order value and day sit next to each other in that order and only the
    first of them can be late, so the check runs on the distinct steps:
    copies and replays fold in a partial aggregate before any shuffle.

    A long series is split into pieces by the month of its order value. Each
    step is compared with its predecessor inside the piece; the first step of
    a piece is compared with the last day of the previous non-empty piece,
    taken from a small table with one row per (key, piece). So no window
    partition holds more than one month of one series.
    """
    order = [order_by, "date"] if order_by != "date" else ["date"]
    steps = (
        df.where(F.col("date").isNotNull())
        .groupBy(key, *order)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_piece", F.date_trunc("month", F.col(order_by)))
    )
    inside = Window.partitionBy(key, "_piece").orderBy(*order)
    steps = steps.withColumn("_prev", F.lag("date").over(inside))
    last_days = steps.groupBy(key, "_piece").agg(
        F.max_by("date", F.struct(*order)).alias("_last")
    )
    pieces = Window.partitionBy(key).orderBy("_piece")
    boundaries = last_days.select(
        key, "_piece", F.lag("_last").over(pieces).alias("_before")
    )
    joined = steps.join(boundaries, [key, "_piece"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_before"))
    late = F.coalesce(F.col("date") < previous, F.lit(False))
    return joined.withColumn("late", late).drop("_prev", "_before", "_piece")


def check_date_order(df: DataFrame, order_by: str = "loaded_at", key: str = "location_id") -> DataFrame:
    """One row: rows that arrived after a later day of their series."""
    return late_arrivals(df, order_by, key).agg(F.count_if("late").alias("non_monotonic_time"))


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Join one-row results side by side, without a cross join.

    Each part becomes (metric, value) pairs; a global aggregate over their
    union folds them back into one row of bigint columns.
    """
    pairs = None
    for p in parts:
        long = p.unpivot([], p.columns, "metric", "value").select(
            "metric", F.col("value").cast("bigint").alias("value")
        )
        pairs = long if pairs is None else pairs.unionByName(long)
    names = [c for p in parts for c in p.columns]
    return pairs.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])


def quality_counts(df: DataFrame, order_by: str = "loaded_at", key: str = "location_id") -> DataFrame:
    """One row with null_critical, invalid_temp and non_monotonic_time.

    `df` must have its date parsed. The two row checks are one aggregate with
    no shuffle beyond its single-row final step; the order check is
    late_arrivals.
    """
    rows = df.agg(
        F.count_if(critical_null()).alias("null_critical"),
        F.count_if(temperature_out_of_range()).alias("invalid_temp"),
    )
    return one_row([rows, check_date_order(df, order_by, key)])


def series_checks() -> list[Column]:
    """rows_checked and the three counts of a dated series that has gap_days, as aggregates.

    Days are compared with the day before in the series, so one aggregate does all.
    """
    return [
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(critical_null()).alias("null_critical"),
        F.count_if(temperature_out_of_range()).alias("invalid_temp"),
        F.count_if(F.col("gap_days") < 0).alias("non_monotonic_time"),
    ]


def series_counts(df: DataFrame) -> DataFrame:
    """One row with the counts of series_checks."""
    return df.agg(*series_checks())


class QualityGateError(RuntimeError):
    """Raised when a quality check fails; nothing after the gate runs."""


GATED = ["null_critical", "invalid_temp", "non_monotonic_time"]


def gate(counts: DataFrame) -> DataFrame:
    """Pass a one-row count table through, or fail the job on the first non-zero count.

    The check runs inside the Spark job that computes the counts, so a
    failing history raises before any later step starts and returns no rows.
    """
    verdict = None
    for name in GATED:
        cond = F.col(name) != 0
        fail = F.raise_error(F.concat(F.lit(f"quality check {name} found rows: "), F.col(name).cast("string")))
        verdict = F.when(cond, fail) if verdict is None else verdict.when(cond, fail)
    checked = counts.withColumn("_verdict", verdict.otherwise(F.lit(None)))
    return checked.where(F.col("_verdict").isNull()).drop("_verdict")


def enforce(counts: Mapping[str, int]) -> None:
    """Raise QualityGateError for the first check that found rows."""
    for name in GATED:
        if counts[name]:
            raise QualityGateError(f"quality check {name} found rows: {counts[name]}")


def quality_gate(df: DataFrame, order_by: str = "loaded_at", key: str = "location_id") -> DataFrame:
    """The three counts of a dated history, lazily gated."""
    return gate(quality_counts(df, order_by, key))


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """One row on a raw history: completeness, critical gaps, range, order, copies, conflicts.

    Everything derives from one table: the distinct raw rows with their copy
    counts, grouped in parts of bounded size that hold whole locations.
    Row checks are copy-weighted sums over it; exact copies are copies beyond
    the first; late arrivals and conflicting keys regroup it by series step
    and by (location_id, valid day), inside the same parts.
    """
    cols = [c for c in HISTORY_COLUMNS if c in raw.columns]
    distinct = in_small_parts(raw.select(*cols), "location_id", raw).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    dated = distinct.withColumn("date", valid_day(F.col("date")))
    weight = F.col("_copies")
    any_null = _any([F.col(c).isNull() for c in cols])
    rows = dated.agg(
        F.sum(weight).alias("total_rows"),
        F.sum(F.when(any_null, weight).otherwise(0)).alias("incomplete_rows"),
        F.sum(F.when(critical_null(), weight).otherwise(0)).alias("null_critical"),
        F.sum(F.when(temperature_out_of_range(), weight).otherwise(0)).alias("invalid_temp"),
        F.sum(weight - 1).alias("exact_copies"),
    )
    payload = F.struct(*[x for c in ["city"] + MEASURES for x in (F.col(c).isNull(), F.col(c))])
    per_key = (
        dated.where(F.col("date").isNotNull())
        .groupBy("location_id", "date")
        .agg(F.min(payload).alias("lo"), F.max(payload).alias("hi"))
    )
    conflicts = per_key.agg(
        F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting_keys")
    )
    one = one_row([rows, check_date_order(dated), conflicts])
    return one.select(
        "total_rows",
        "incomplete_rows",
        "null_critical",
        "invalid_temp",
        "non_monotonic_time",
        "exact_copies",
        "conflicting_keys",
    )


# Reference SQL (DuckDB, raw tables as views).

_DATED = f"SELECT * REPLACE ({_sql.valid_day('date')} AS date) FROM observations"
_CRITICAL_SQL = " OR ".join(f"{c} IS NULL" for c in CRITICAL)
_RANGE_SQL = " OR ".join(f"NOT ({c} BETWEEN -10 AND 60)" for c in TEMPERATURES)
_LATE_SQL = f"""SELECT date < lag(date) OVER (PARTITION BY location_id ORDER BY loaded_at, date) AS late
FROM ({_DATED}) WHERE date IS NOT NULL"""

CHECK_CRITICAL_NULLS_SQL = f"SELECT count(*) FILTER (WHERE {_CRITICAL_SQL}) AS null_critical FROM ({_DATED})"
CHECK_TEMPERATURE_RANGE_SQL = f"SELECT count(*) FILTER (WHERE {_RANGE_SQL}) AS invalid_temp FROM observations"
CHECK_DATE_ORDER_SQL = f"SELECT count(*) FILTER (WHERE late) AS non_monotonic_time FROM ({_LATE_SQL})"

_PAYLOAD_SQL = ", ".join(["city"] + MEASURES)
RAW_QUALITY_REPORT_SQL = f"""SELECT
  (SELECT count(*) FROM observations) AS total_rows,
  (SELECT count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in HISTORY_COLUMNS)}) FROM ({_DATED})) AS incomplete_rows,
  ({CHECK_CRITICAL_NULLS_SQL}) AS null_critical,
  ({CHECK_TEMPERATURE_RANGE_SQL}) AS invalid_temp,
  ({CHECK_DATE_ORDER_SQL}) AS non_monotonic_time,
  (SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS exact_copies,
  (SELECT count(*) FROM (SELECT location_id, date FROM ({_DATED}) WHERE date IS NOT NULL
     GROUP BY location_id, date HAVING count(DISTINCT ({_PAYLOAD_SQL})) > 1)) AS conflicting_keys"""
