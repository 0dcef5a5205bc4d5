"""One-day-ahead forecasts of each location's high and of its chance of rain.

The latest 30 days are the test days. A model is fitted on all days before them, and
each forecast uses only days before its own. What is usual for a place and time of
year comes first: the level of each month, joined by straight lines between
the middles of months. A regression then says how much of the recent days'
departure from it carries over. Only its few coefficients reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import in_small_parts, materialize

TEST_DAYS = 30
#: Days whose departures a forecast looks back on.
RECENT = (1, 3, 10)
#: A high further than this from what is usual is a faulty reading: it is neither learned nor looked back on.
FAULTY = 12.0
#: Highs beyond these don't count for what is usual.
PLAUSIBLE = (-50.0, 60.0)


def _test_days(values: DataFrame) -> tuple[DataFrame, object]:
    """`values` (location_id, date, value) with a row for each day to forecast, flagged `asked`; and the first test day.

    Asked are the test days and the day after, for locations with a value before them.
    """
    values = materialize(values, "forecast_values")
    latest = values.agg(F.max("date")).first()[0]
    first = F.date_sub(F.lit(latest).cast("date"), TEST_DAYS - 1)
    places = values.where(F.col("value").isNotNull() & (F.col("date") < first)).select("location_id").distinct()
    # Only the latest days can meet one that is asked for.
    recent = F.coalesce(F.col("date") >= first, F.lit(False))
    days = F.sequence(first, F.date_add(F.lit(latest).cast("date"), 1))
    asked = places.select("location_id", F.explode(days).alias("date"), F.lit(True).alias("asked"))
    late = values.where(recent).join(asked, ["location_id", "date"], "full").fillna(False, ["asked"])
    rows = values.where(~recent).withColumn("asked", F.lit(False)).unionByName(late)
    return in_small_parts(rows, "location_id", values), first


def _with_usual(rows: DataFrame, first, level: Column) -> DataFrame:
    """Add `usual`: `level` of the location's values before `first`, by time of year."""
    past = rows.where(F.col("date") < first)
    months = past.groupBy("location_id", F.month("date").alias("month")).agg(level.alias("level")).where(F.col("level").isNotNull())
    months = months.groupBy("location_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "level"))).alias("levels"))
    overall = past.groupBy("location_id").agg(level.alias("overall"))
    shift = (F.dayofmonth("date") - 15) / 31
    at = lambda offset: F.try_element_at("levels", F.pmod(F.month("date") - 1 + offset, F.lit(12)) + 1)
    # A month that a short history lacks lies between its neighbours.
    level_of = lambda offset: F.coalesce(
        at(offset), (at(offset - 1) + at(offset + 1)) / 2, at(offset - 1), at(offset + 1), F.col("overall")
    )
    here, there = level_of(F.lit(0)), level_of(F.when(shift < 0, -1).otherwise(1))
    joined = rows.join(overall, "location_id", "left").join(months, "location_id", "left")
    return joined.withColumn("usual", here + F.abs(shift) * (there - here)).drop("overall", "levels")


def _looking_back(rows: DataFrame, column: str) -> DataFrame:
    """Add the means of `column` over the RECENT days before each day; 0 without any."""
    series = Window.partitionBy("location_id").orderBy(F.unix_date("date"))
    return rows.withColumns({f"last_{n}": F.coalesce(F.avg(column).over(series.rangeBetween(-n, -1)), F.lit(0.0)) for n in RECENT})


def _fitted(estimator, rows: DataFrame, features: list[str], target: str) -> Column:
    """The linear part of a model fitted on `rows`; 0 if there is nothing to learn from."""
    known = rows.where(F.col(target).isNotNull()).select(*features, F.col(target).cast("double").alias("target"))
    if known.select("target").distinct().limit(2).count() < 2:
        return F.lit(0.0)
    assembled = VectorAssembler(inputCols=features, outputCol="inputs").transform(known)
    model = estimator.setFeaturesCol("inputs").setLabelCol("target").fit(assembled)
    terms = [F.col(f) * float(c) for f, c in zip(features, model.coefficients)]
    return reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))


def forecast_daily_high(current: DataFrame) -> DataFrame:
    """predicted_high, actual_high and previous_high of each location and day from the first test day to the day after the last."""
    high = F.col("temperature_2m_max")
    values = current.select("location_id", "date", F.when(~F.isnan(high), high).alias("value"))
    rows, first = _test_days(values)
    plausible = F.when(F.col("value").between(*PLAUSIBLE), F.col("value"))
    rows = _with_usual(rows, first, F.percentile_approx(plausible, 0.5, 1000))
    departure = F.col("value") - F.col("usual")
    rows = rows.withColumn("departure", F.when(F.abs(departure) <= FAULTY, departure))
    before = Window.partitionBy("location_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("previous_high", F.last("value", ignorenulls=True).over(before))
    rows = materialize(_looking_back(rows, "departure"), "forecast_high")
    features = [f"last_{n}" for n in RECENT]
    change = _fitted(LinearRegression(), rows.where(F.col("date") < first), features, "departure")
    return rows.where("asked").select(
        "location_id", "date", F.coalesce(F.col("usual") + change, "previous_high").alias("predicted_high"),
        F.col("value").alias("actual_high"), "previous_high",
    )


def forecast_rain_chance(current: DataFrame) -> DataFrame:
    """rain_chance, rained (1, 0 or NULL if unknown) and usual_chance of each location and day, days as for highs."""
    rain = F.col("rain_sum")
    wet = F.when(~F.isnan(rain), (rain > 0).cast("double"))
    rows, first = _test_days(current.select("location_id", "date", wet.alias("value")))
    rows = _with_usual(rows, first, F.avg("value")).withColumn("departure", F.col("value") - F.col("usual"))
    rows = materialize(_looking_back(rows, "departure"), "forecast_rain")
    past = rows.where(F.col("date") < first)
    chances = past.groupBy("location_id").agg(F.avg("value").alias("usual_chance"))
    odds = _fitted(LogisticRegression(), past, ["usual", *(f"last_{n}" for n in RECENT)], "value")
    chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    if past.agg(F.count_distinct("value")).first()[0] < 2:
        chance = F.col("usual_chance")
    return rows.where("asked").join(chances, "location_id").select(
        "location_id", "date", chance.alias("rain_chance"), F.col("value").cast("int").alias("rained"), "usual_chance"
    )
