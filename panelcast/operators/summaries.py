"""Weekly, monthly, seasonal and yearly summaries of the current history.

Every summary is one grouped aggregate: Spark folds rows into partial
aggregates before the shuffle, so a city holding a large share of the rows
costs no more than the others. Cities are grouped exactly as written (case,
spaces and Unicode form make different groups; NULL is a group). Means, sums
and extremes skip NULL; NaN makes means and sums NaN and wins max and min.
Rounded measures are exact in decimal, half away from zero, two places.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.exact import (
    exact_mean,
    rounded_max,
    rounded_mean,
    rounded_min,
    rounded_sum,
)
from panelcast.functions import sqltext as _q
from panelcast.functions.seasons import heat_stress_type, season_of, season_order

HIGH, LOW = "temperature_2m_max", "temperature_2m_min"


def with_periods(current: DataFrame) -> DataFrame:
    """Add calendar year, month, ISO week and season of each day."""
    return current.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "week": F.weekofyear("date"),
        }
    ).withColumn("season", season_of("month"))


def _temperatures():
    return [
        rounded_mean(HIGH).alias("avg_max_temp"),
        rounded_mean(LOW).alias("avg_min_temp"),
        rounded_max(HIGH).alias("highest_temp"),
        rounded_min(LOW).alias("lowest_temp"),
        rounded_mean(HIGH, LOW).alias("temp_range"),
    ]


def _rainy_days():
    rain = F.col("rain_sum")
    return F.count_if((rain > 0) & ~F.isnan(rain))


_CORE = ["avg_max_temp", "avg_min_temp", "highest_temp", "lowest_temp", "temp_range"]


def _period_summary(current: DataFrame, keys: list[str], rainfall: str, numeric_stress: bool):
    agg = with_periods(current).groupBy(*keys).agg(
        *_temperatures(),
        exact_mean(HIGH, "apparent_temperature_max").alias("heat_stress"),
        rounded_sum("rain_sum").alias(rainfall),
        F.max("wind_gusts_10m_max").alias("max_wind_gust"),
    )
    stress = ["heat_stress"] if numeric_stress else []
    return agg.select(
        *keys,
        *_CORE,
        *stress,
        heat_stress_type("heat_stress").alias("heat_stress_type"),
        rainfall,
        "max_wind_gust",
    )


def yearly_summary(current: DataFrame) -> DataFrame:
    """Per city and year: temperatures, heat stress, rainfall total and top gust."""
    return _period_summary(current, ["city", "year"], "yearly_rainfall", numeric_stress=True)


def monthly_summary(current: DataFrame) -> DataFrame:
    """Per city, year and month: temperatures, heat-stress label, rainfall and top gust."""
    return _period_summary(
        current, ["city", "year", "month"], "monthly_rainfall", numeric_stress=False
    )


def weekly_summary(current: DataFrame) -> DataFrame:
    """Per city, calendar year and ISO week; 2024-12-30 falls in (2024, 1)."""
    return _period_summary(current, ["city", "year", "week"], "weekly_rainfall", numeric_stress=False)


def yearly_rainfall(current: DataFrame) -> DataFrame:
    """Per city and year: rainfall total, daily mean, day count and rainy days."""
    return (
        with_periods(current)
        .groupBy("city", "year")
        .agg(
            rounded_sum("rain_sum").alias("total_rainfall"),
            rounded_mean("rain_sum").alias("avg_daily_rainfall"),
            F.count(F.lit(1)).alias("total_days"),
            _rainy_days().alias("num_rainy_days_per_year"),
        )
    )


def seasonal_rainfall(current: DataFrame) -> DataFrame:
    """Per city, year and season: rainfall total and rainy days."""
    return (
        with_periods(current)
        .groupBy("city", "year", "season")
        .agg(rounded_sum("rain_sum").alias("seasonal_rainfall"), _rainy_days().alias("rainy_days"))
    )


def seasonal_temperature(current: DataFrame) -> DataFrame:
    """Per city, year and season: mean daily high and low."""
    return (
        with_periods(current)
        .groupBy("city", "year", "season")
        .agg(rounded_mean(HIGH).alias("avg_max_temp"), rounded_mean(LOW).alias("avg_min_temp"))
    )


def seasonal_wind(current: DataFrame) -> DataFrame:
    """Per city, year and season: mean top wind speed and the top gust."""
    return (
        with_periods(current)
        .groupBy("city", "year", "season")
        .agg(
            rounded_mean("wind_speed_10m_max").alias("avg_wind_speed"),
            F.max("wind_gusts_10m_max").alias("max_wind_gust"),
        )
    )


def rows_per_city(df: DataFrame) -> DataFrame:
    """Row count per exact city value (NULL is a group), largest first."""
    return df.groupBy("city").count().orderBy(F.desc("count"), F.asc_nulls_first("city"))


# Stored name of each summary, in the order they are written.
SUMMARY_TABLES = {
    "city_summary_yearly": yearly_summary,
    "city_summary_monthly": monthly_summary,
    "city_summary_weekly": weekly_summary,
    "city_year_rainfall": yearly_rainfall,
    "city_seasonal_rainfall": seasonal_rainfall,
    "city_seasonal_temp": seasonal_temperature,
    "city_seasonal_wind": seasonal_wind,
}


def sorted_summary(summary: DataFrame) -> DataFrame:
    """A summary in order of city and period, so that stored files hold few cities each."""
    order = [season_order(c) if c == "season" else F.col(c) for c in ("year", "month", "week", "season") if c in summary.columns]
    return summary.orderBy("city", *order)


# Reference SQL (DuckDB, raw tables as views) for the summaries.

_CORE_SQL = f"""
  {_q.rounded_mean('temperature_2m_max')} AS avg_max_temp,
  {_q.rounded_mean('temperature_2m_min')} AS avg_min_temp,
  {_q.rounded_max('temperature_2m_max')} AS highest_temp,
  {_q.rounded_min('temperature_2m_min')} AS lowest_temp,
  {_q.rounded_mean('temperature_2m_max', 'temperature_2m_min')} AS temp_range"""

_STRESS_SQL = _q.exact_mean("temperature_2m_max", "apparent_temperature_max")
_PERIODS_CTE = f"""periods AS (
  SELECT *, year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS week,
         {_q.season_of('month(date)')} AS season
  FROM current_rows
)"""

YEARLY_SUMMARY_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year,{_CORE_SQL},
  {_STRESS_SQL} AS heat_stress,
  {_q.heat_stress_type(_STRESS_SQL)} AS heat_stress_type,
  {_q.rounded_sum('rain_sum')} AS yearly_rainfall,
  max(wind_gusts_10m_max) AS max_wind_gust
FROM periods GROUP BY city, year"""

MONTHLY_SUMMARY_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year, month,{_CORE_SQL},
  {_q.heat_stress_type(_STRESS_SQL)} AS heat_stress_type,
  {_q.rounded_sum('rain_sum')} AS monthly_rainfall,
  max(wind_gusts_10m_max) AS max_wind_gust
FROM periods GROUP BY city, year, month"""

WEEKLY_SUMMARY_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year, week,{_CORE_SQL},
  {_q.heat_stress_type(_STRESS_SQL)} AS heat_stress_type,
  {_q.rounded_sum('rain_sum')} AS weekly_rainfall,
  max(wind_gusts_10m_max) AS max_wind_gust
FROM periods GROUP BY city, year, week"""

_RAINY_SQL = "count(*) FILTER (WHERE rain_sum > 0 AND NOT isnan(rain_sum))"

YEARLY_RAINFALL_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year,
  {_q.rounded_sum('rain_sum')} AS total_rainfall,
  {_q.rounded_mean('rain_sum')} AS avg_daily_rainfall,
  count(*) AS total_days,
  {_RAINY_SQL} AS num_rainy_days_per_year
FROM periods GROUP BY city, year"""

SEASONAL_RAINFALL_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year, season,
  {_q.rounded_sum('rain_sum')} AS seasonal_rainfall,
  {_RAINY_SQL} AS rainy_days
FROM periods GROUP BY city, year, season"""

SEASONAL_TEMPERATURE_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year, season,
  {_q.rounded_mean('temperature_2m_max')} AS avg_max_temp,
  {_q.rounded_mean('temperature_2m_min')} AS avg_min_temp
FROM periods GROUP BY city, year, season"""

SEASONAL_WIND_SQL = f"""WITH {_q.CURRENT_ROWS_CTE}, {_PERIODS_CTE}
SELECT city, year, season,
  {_q.rounded_mean('wind_speed_10m_max')} AS avg_wind_speed,
  max(wind_gusts_10m_max) AS max_wind_gust
FROM periods GROUP BY city, year, season"""

ROWS_PER_CITY_SQL = "SELECT city, count(*) AS count FROM observations GROUP BY city"
