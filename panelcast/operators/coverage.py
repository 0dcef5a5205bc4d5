"""Coverage audits of the current history: series gaps and city-name variants.

Both are grouped aggregates over the current rows, so they scale with the
history like the summaries do; the gap audit adds one window per location
series, which holds one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql
from panelcast.operators.features import previous_date


def location_coverage(current: DataFrame) -> DataFrame:
    """Per location: first and last day, days present, days missing and the longest gap.

    days_missing counts the calendar days between the first and last day that
    have no current row; longest_gap_days is the largest step between two
    consecutive days of the series (1 when there is no gap).
    """
    steps = previous_date(current.select("location_id", "date"))
    return steps.groupBy("location_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint").alias("days_missing"),
        F.max("gap_days").cast("int").alias("longest_gap_days"),
    )


def city_name_variants(current: DataFrame) -> DataFrame:
    """City names that differ from another only by case or surrounding spaces.

    One row per written name whose trimmed, lower-cased form is shared with a
    different written name, with its row count and the form it shares.
    """
    named = current.where(F.col("city").isNotNull()).withColumn("canonical", F.lower(F.trim("city")))
    per_name = named.groupBy("canonical", "city").agg(F.count(F.lit(1)).alias("rows"))
    spread = per_name.groupBy("canonical").agg(F.count(F.lit(1)).alias("_names"))
    return (
        per_name.join(spread, "canonical")
        .where(F.col("_names") > 1)
        .select("city", "canonical", "rows")
    )


# Reference SQL (DuckDB, raw tables as views).

LOCATION_COVERAGE_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE},
steps AS (
  SELECT location_id, date,
    date - lag(date) OVER (PARTITION BY location_id ORDER BY date) AS gap_days
  FROM current_rows
)
SELECT location_id, min(date) AS first_day, max(date) AS last_day, count(*) AS days_present,
  (max(date) - min(date) + 1 - count(*))::BIGINT AS days_missing,
  max(gap_days)::INT AS longest_gap_days
FROM steps GROUP BY location_id"""

CITY_NAME_VARIANTS_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE},
per_name AS (
  SELECT lower(trim(city)) AS canonical, city, count(*) AS rows
  FROM current_rows WHERE city IS NOT NULL GROUP BY ALL
)
SELECT city, canonical, rows FROM per_name
WHERE canonical IN (SELECT canonical FROM per_name GROUP BY canonical HAVING count(*) > 1)"""
