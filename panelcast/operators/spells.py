"""Dry and wet spells, and the revisions that a day went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import valid_day
from panelcast.functions.exact import rounded_sum
from panelcast.schema import MEASURES


def rain_spells(current: DataFrame) -> DataFrame:
    """Longest runs of consecutive wet (rain above 0) or dry days of each location.

    A missing day, or one without a rain figure, ends a spell. `rainfall` sums
    the spell's rain, so it is 0 for dry ones.
    """
    rain = F.col("rain_sum")
    days = current.where(rain.isNotNull() & ~F.isnan(rain)).select("location_id", "date", "rain_sum", F.when(rain > 0, "wet").otherwise("dry").alias("kind"))
    # Days of one spell are as far from a fixed day as from the spell's first row.
    order = F.row_number().over(Window.partitionBy("location_id", "kind").orderBy("date"))
    spells = days.withColumn("run", F.date_sub("date", order)).groupBy("location_id", "kind", "run")
    found = spells.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"),
        rounded_sum(F.greatest("rain_sum", F.lit(0.0))).alias("rainfall"),
    )
    return found.select("location_id", "start_date", "end_date", "kind", "days", "rainfall")


def revision_audit(observations: DataFrame) -> DataFrame:
    """Every revision of a location's day that was stored with differing values, with what changed.

    A row that repeats the values before it is no revision; a return to earlier values is one.
    """
    rows = observations.withColumn("date", valid_day("date")).where("date is not null")
    # NULL comes first and NaN last, as Spark orders doubles.
    order = Window.partitionBy("location_id", "date").orderBy("loaded_at", *MEASURES)
    values = F.array(*(F.col(m).cast("double") for m in MEASURES))
    rows = rows.select("location_id", "date", "loaded_at", values.alias("now"), F.lag(values).over(order).alias("past"), F.row_number().over(order).alias("n"))
    slots = F.array(*(F.struct(F.lit(m).alias("name"), F.col("past")[i].alias("past"), F.col("now")[i].alias("now")) for i, m in enumerate(MEASURES)))
    differing = F.when(F.col("n") > 1, F.filter(slots, lambda s: ~s["past"].eqNullSafe(s["now"]))).otherwise(F.filter(slots, lambda s: F.lit(False)))
    rows = rows.withColumn("x", differing).where((F.col("n") == 1) | (F.size("x") > 0))
    series = Window.partitionBy("location_id", "date")
    rows = rows.withColumns({"revision": F.row_number().over(series.orderBy("n")), "revisions": F.count("*").over(series)}).where("revisions > 1")
    return rows.select("location_id", "date", "revision", "loaded_at", F.col("x.name").alias("changed"), F.col("x.past").alias("before"), F.col("x.now").alias("after"))
