"""Daily departures of the high from its climatology in earlier years.

The baseline of a day is the mean daily high of the same location and
calendar month over all earlier calendar years, days pooled. Monthly sums
and counts per (location, year, month) are a partial aggregate; a running
sum over earlier years runs on that small table (one row per year), and a
join brings the baseline back to the days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql

HIGH = "temperature_2m_max"


def daily_anomalies(current: DataFrame) -> DataFrame:
    """Per current row with a high: baseline_high, baseline_years and anomaly = high - baseline.

    NULL and NaN highs take no part; a day without any earlier year of the
    same month gets a NULL baseline and anomaly.
    """
    days = current.where(F.col(HIGH).isNotNull() & ~F.isnan(HIGH)).select(
        "location_id", "date", "city", HIGH,
        F.year("date").alias("year"), F.month("date").alias("month"),
    )
    monthly = days.groupBy("location_id", "month", "year").agg(
        F.sum(HIGH).alias("_sum"), F.count(F.lit(1)).alias("_days")
    )
    earlier = Window.partitionBy("location_id", "month").orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baselines = monthly.select(
        "location_id", "month", "year",
        (F.sum("_sum").over(earlier) / F.sum("_days").over(earlier)).alias("baseline_high"),
        F.count(F.lit(1)).over(earlier).cast("int").alias("baseline_years"),
    )
    joined = days.join(baselines, ["location_id", "year", "month"], "left")
    return joined.select(
        "location_id", "date", "city", HIGH, "baseline_high", "baseline_years",
        (F.col(HIGH) - F.col("baseline_high")).alias("anomaly"),
    )


# Reference SQL (DuckDB, raw tables as views).

DAILY_ANOMALIES_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE},
days AS (
  SELECT location_id, date, city, temperature_2m_max, year(date)::INT AS year, month(date)::INT AS month
  FROM current_rows WHERE temperature_2m_max IS NOT NULL AND NOT isnan(temperature_2m_max)
),
monthly AS (
  SELECT location_id, month, year, sum(temperature_2m_max) AS s, count(*) AS n FROM days GROUP BY ALL
),
baselines AS (
  SELECT location_id, month, year,
    sum(s) OVER w / sum(n) OVER w AS baseline_high,
    (count(*) OVER w)::INT AS baseline_years
  FROM monthly
  WINDOW w AS (PARTITION BY location_id, month ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT d.location_id, d.date, d.city, d.temperature_2m_max, b.baseline_high, b.baseline_years,
  d.temperature_2m_max - b.baseline_high AS anomaly
FROM days d LEFT JOIN baselines b USING (location_id, year, month)"""
