"""Outlier fences kept up to date without reading the whole history again.

For each month of the history, a small table holds a quantile sketch of every
audited measure and its number of values. Sketches merge, so after an append only
the months that changed are read, and the fences of the whole history follow from
the stored sketches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import history as hist
from panelcast.operators.outliers import with_fences
from panelcast.schema import AUDITED
from panelcast.sources import tables

SKETCHES = "fence_sketches"
#: Size of a sketch. Its rank error is about 0.2 %, far less than the 1 % that fences allow.
K = 2_000


def month_sketches(history: DataFrame, columns=AUDITED) -> DataFrame:
    """One row per month and column: value_count and sketch, over numbers only."""
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    stats = history.groupBy(hist.DAY_MONTH).agg(
        *(F.struct(F.lit(c).alias("column_name"), F.count(number(c)).alias("value_count"), F.kll_sketch_agg_double(number(c), K).alias("sketch")).alias(c) for c in columns)
    )
    return stats.select(hist.DAY_MONTH, F.inline(F.array(*columns)))


def merged_fences(sketches: DataFrame, columns=AUDITED) -> DataFrame:
    """column_name, value_count, q1, q3, lower and upper over all months; NULLs for a column without values."""
    some = F.when(F.col("value_count") > 0, F.col("sketch"))
    totals = sketches.groupBy("column_name").agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double(some, K).alias("sketch"))
    quartile = lambda share: F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    named = sketches.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    fences = with_fences(totals.withColumns({"q1": quartile(0.25), "q3": quartile(0.75)}).drop("sketch"))
    return named.join(fences, "column_name", "left").fillna(0, ["value_count"])


def refresh_fences(spark: SparkSession, history_path: str, out_root: str) -> DataFrame:
    """The fences of the stored history, after its changed months are sketched again.

    Changed are months with other rows than at the last refresh, whoever appended
    them; all of them at first or once the history was rewritten.
    """
    path = f"{out_root.rstrip('/')}/{SKETCHES}"
    # Taken before the months are read, so rows that arrive meanwhile count as changed next time.
    now, state = hist.months_held(spark, history_path), tables.table_state(spark, path)
    months = hist.changed_months(now, json.loads(state.note or "{}"))
    if months is None:
        tables.write_version(month_sketches(hist.read_history(spark, history_path)), path, note=json.dumps(now), replaces=state.parts)
    elif months:
        touched = hist.read_history(spark, history_path).where(F.col(hist.DAY_MONTH).isin(months))
        kept = tables.read_version(spark, path, state=state).where(~F.col(hist.DAY_MONTH).isin(months))
        tables.write_version(kept.unionByName(month_sketches(touched)), path, note=json.dumps(now), replaces=state.parts)
    return merged_fences(tables.read_version(spark, path))
