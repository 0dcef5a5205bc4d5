"""Heat waves and long-term trends of each location, from the current history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql
from panelcast.functions.exact import rounded_mean
from panelcast.operators.quality import MAX_TEMP, MIN_TEMP

HIGH, LOW = "temperature_2m_max", "temperature_2m_min"
#: Days of the year on either side of a day that say what is usual for it, and the share of them that a hot day exceeds.
AROUND, HOT_SHARE = 7, 0.9


def day_number(date: Column) -> Column:
    """1 to 366, counted as in a leap year, so that a day has the same number every year."""
    leap = F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))) == 366
    return F.dayofyear(date) + F.when(~leap & (F.month(date) > 2), 1).otherwise(0)


def heat_waves(current: DataFrame) -> DataFrame:
    """Runs of two or more days whose high is unusual for the place and the time of year.

    A day's threshold is the smallest high that at least 90 % of its location's highs, of
    any year and up to seven days away in the calendar, don't exceed. Highs outside
    the valid range are no readings; a day without one ends a run.
    """
    days = current.where(F.col(HIGH).between(MIN_TEMP, MAX_TEMP)).select("location_id", "date", F.col(HIGH).alias("high"))
    days = days.withColumn("number", day_number(F.col("date")))
    # One row for each day of the year; the ends of the year are repeated beyond it, so that each day has its neighbours.
    year = days.groupBy("location_id", "number").agg(F.collect_list(F.struct("date", "high")).alias("days"))
    copies = F.filter(F.array(*(F.col("number") + n for n in (-366, 0, 366))), lambda n: n.between(1 - AROUND, 366 + AROUND))
    near = Window.partitionBy("location_id").orderBy("number").rangeBetween(-AROUND, AROUND)
    pools = year.withColumn("number", F.explode(copies)).withColumn("pool", F.flatten(F.collect_list("days.high").over(near)))
    place = F.ceil(F.size("pool") * int(HOT_SHARE * 10) / 10).cast("int")
    thresholds = pools.where(F.col("number").between(1, 366)).withColumn("threshold", F.element_at(F.sort_array("pool"), place))
    hot = thresholds.select("location_id", "threshold", F.inline("days")).where(F.col("high") > F.col("threshold"))
    order = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", order)).groupBy("location_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.max("high").alias("peak_high"), F.sum(F.col("high") - F.col("threshold")).alias("excess"),
    )
    return runs.where("days >= 2").drop("run")


def climate_trends(current: DataFrame) -> DataFrame:
    """change_per_decade of each location's highs, lows and rain, and how many pairs of years rise and fall.

    Only monthly means of the same calendar month are compared, so seasons don't count,
    and the median slope of all pairs of years ignores single odd years. The number of
    pairs depends on the length of a series in years, not on the number of rows.
    """
    temperature = lambda c: F.when(F.col(c).between(MIN_TEMP, MAX_TEMP), F.col(c))
    rain = F.when((F.col("rain_sum") >= 0) & (F.col("rain_sum") < float("inf")), F.col("rain_sum"))
    months = current.groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        rounded_mean(temperature(HIGH)).alias(HIGH), rounded_mean(temperature(LOW)).alias(LOW), rounded_mean(rain).alias("rain_sum")
    )
    means = months.unpivot(["location_id", "year", "month"], [HIGH, LOW, "rain_sum"], "measure", "mean").where("mean IS NOT NULL")
    later = means.select("location_id", "month", "measure", F.col("year").alias("later"), F.col("mean").alias("later_mean"))
    pairs = means.join(later, ["location_id", "month", "measure"]).where("later > year")
    slope = (F.col("later_mean") - F.col("mean")) / (F.col("later") - F.col("year"))
    return pairs.withColumn("slope", slope).groupBy("location_id", "measure").agg(
        (F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY slope)") * 10).alias("change_per_decade"),
        F.count_if(F.col("slope") > 0).alias("rising"), F.count_if(F.col("slope") < 0).alias("falling"),
    )


# Reference SQL (DuckDB, raw tables as views).

HEAT_WAVES_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE},
days AS (
  SELECT location_id, date, {HIGH} AS high, dayofyear(make_date(2024, month(date), day(date))) AS number
  FROM current_rows WHERE {HIGH} BETWEEN -10 AND 60
),
numbers AS (SELECT DISTINCT location_id, number FROM days),
thresholds AS (
  SELECT n.location_id, n.number, quantile_disc(d.high, 0.9) AS threshold FROM numbers n JOIN days d
  ON n.location_id = d.location_id AND least(abs(n.number - d.number), 366 - abs(n.number - d.number)) <= 7 GROUP BY ALL
),
hot AS (
  SELECT d.*, threshold, date - row_number() OVER (PARTITION BY location_id ORDER BY date)::INT AS run
  FROM days d JOIN thresholds USING (location_id, number) WHERE high > threshold
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, max(high) AS peak_high,
  sum(high - threshold) AS excess
FROM hot GROUP BY location_id, run HAVING count(*) >= 2"""

_MEANS_SQL = " UNION ALL ".join(
    f"SELECT location_id, year(date) AS year, month(date) AS month, '{c}' AS measure, {_sql.rounded_mean(c)} AS mean "
    f"FROM current_rows WHERE {c} {usable} GROUP BY ALL"
    for c, usable in ((HIGH, "BETWEEN -10 AND 60"), (LOW, "BETWEEN -10 AND 60"), ("rain_sum", ">= 0 AND isfinite(rain_sum)"))
)
CLIMATE_TRENDS_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE}, means AS ({_MEANS_SQL}),
slopes AS (
  SELECT a.location_id, a.measure, (b.mean - a.mean) / (b.year - a.year) AS slope FROM means a JOIN means b
  ON a.location_id = b.location_id AND a.measure = b.measure AND a.month = b.month AND a.year < b.year
)
SELECT location_id, measure, 10 * quantile_disc(slope, 0.5) AS change_per_decade,
  count(*) FILTER (WHERE slope > 0) AS rising, count(*) FILTER (WHERE slope < 0) AS falling
FROM slopes GROUP BY location_id, measure"""
