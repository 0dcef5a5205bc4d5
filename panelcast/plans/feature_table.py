"""The stored model features, brought up to date after days were appended to the history.

A new day changes its own features and the lags of up to two following rows of its
location. So only series with new rows are computed again, from the first new month
on: the rows before it that lags reach back to are in the month before, or, for a
series with gaps, the last two rows of all earlier months.

Changes are appended to the feature table as later revisions, which readers resolve;
a removed day is a revision without features. The table's log says which parts of
the history it covers, so days count as new whoever appended them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import history as hist
from panelcast.operators.current import current_rows
from panelcast.schema import FEATURES
from panelcast.sources import tables

KEYS = ["location_id", "date"]
INPUTS = FEATURES[:6] + ["rain_sum", "precipitation_sum"]
LAG_1, LAG_2 = FEATURES.index("temp_lag_1"), FEATURES.index("temp_lag_2")


def _features(current: DataFrame) -> DataFrame:
    return feat.assemble_features(feat.with_features(current)).select(*KEYS, "features")


def read_features(spark: SparkSession, path: str, state: tables.TableState | None = None) -> DataFrame:
    """location_id, date and features of every complete day: the latest revision of each."""
    rows = tables.read_version(spark, path, state=state)
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct("features"), "revision").alias("last"))
    return latest.select(*KEYS, "last.features").where(F.col("features").isNotNull())


def rebuild_features(spark: SparkSession, history_path: str, path: str) -> None:
    """Store the features of the whole history in place of those stored."""
    history, state = tables.table_state(spark, history_path), tables.table_state(spark, path)
    rows = _features(current_rows(hist.read_history(spark, history_path, history), INPUTS))
    rows = rows.select("*", F.lit(state.number + 1).cast("long").alias("revision"), F.lit(None).cast("string").alias("change"))
    tables.write_version(rows, path, note=_covers(history), replaces=state.parts)


def _covers(history: tables.TableState) -> str:
    return json.dumps(list(history.parts))


def _recent_series(history: DataFrame, locations: DataFrame, month: str) -> DataFrame:
    """Current rows of `locations` from `month` on, and at least the two before them."""
    of = lambda rows, keys: rows.join(keys, "location_id", "left_semi")
    before = F.date_format(F.add_months(F.to_date(F.lit(month), "yyyy-MM"), -1), "yyyy-MM")
    dated = history.where(F.col(hist.DAY_MONTH) != "undated")
    recent = current_rows(of(dated.where(F.col(hist.DAY_MONTH) >= before), locations), INPUTS)
    lead = recent.where(F.date_format("date", "yyyy-MM") < month).groupBy("location_id").count().where("count >= 2")
    short = locations.join(lead, "location_id", "left_anti")
    earlier = current_rows(of(dated.where(F.col(hist.DAY_MONTH) < before), short), INPUTS)
    last = F.row_number().over(Window.partitionBy("location_id").orderBy(F.desc("date")))
    return recent.unionByName(earlier.withColumn("_last", last).where("_last <= 2").drop("_last"))


def refresh_features(spark: SparkSession, history_path: str, path: str) -> DataFrame:
    """Bring the feature table up to date; returns location_id, date, change and features of each day that differs.

    change is `added`, `removed` or `changed` (its lags differ). Nothing is returned if
    the history has no new part. After a rewrite of the history, or without a stored
    table, all features are stored again and compared with those before.
    """
    history, state = tables.table_state(spark, history_path), tables.table_state(spark, path)
    covered = set(json.loads(state.last_note or "[]"))
    new = history.only(lambda part: part not in covered)
    if not state.parts or not covered <= set(history.parts):
        rebuild_features(spark, history_path, path)
        before = read_features(spark, path, state) if state.parts else read_features(spark, path).limit(0)
        return _differences(before, read_features(spark, path))
    rows = hist.read_history(spark, history_path, new) if new.parts else None
    month = rows.where(F.col(hist.DAY_MONTH) != "undated").agg(F.min(hist.DAY_MONTH)).first()[0] if new.parts else None
    if month is None:
        return _differences(read_features(spark, path, state).limit(0), read_features(spark, path, state).limit(0))
    locations = rows.select("location_id").distinct()
    series = _recent_series(hist.read_history(spark, history_path, history), locations, month)
    touched = lambda df: df.where(F.date_format("date", "yyyy-MM") >= month)
    before = touched(read_features(spark, path, state)).join(locations, "location_id", "left_semi")
    changes = _differences(before, touched(_features(series))).withColumn("revision", F.lit(state.number + 1).cast("long"))
    added = tables.append_to_version(changes.select(*KEYS, "features", "revision", "change"), path, note=_covers(history))
    stored = tables.read_version(spark, path, state=added)
    return stored.select(*KEYS, "change", "features")


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.withColumnRenamed("features", "old")
    lags = lambda c: F.struct(F.col(c)[LAG_1], F.col(c)[LAG_2])
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("features").isNull(), "removed")
        .when(lags("old") != lags("features"), "changed")
    )
    joined = old.join(after, KEYS, "full").withColumn("change", change)
    return joined.where(F.col("change").isNotNull()).select(*KEYS, "change", "features")
