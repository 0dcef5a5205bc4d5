"""Dashboard queries over the summaries: menus, slices and trends.

Each is a filter and a projection over a stored or freshly computed summary.
Equality filters on the city and year reach the parquet scan when the
summary is read from storage, so a dashboard never loads a whole summary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql
from panelcast.functions.seasons import season_order
from panelcast.operators import summaries as _summaries


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def slice_summary(summary: DataFrame, city: str, year: int | None = None) -> DataFrame:
    """Rows of one city (exact match) and, when given, one year."""
    cond = F.col("city") == F.lit(city)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    return summary.where(cond)


def _trend(summary, city, year, by, measures):
    return slice_summary(summary, city, year).select(by, *measures).orderBy(by)


def yearly_trend(yearly: DataFrame, city: str) -> DataFrame:
    """One city's mean high and low by year."""
    return _trend(yearly, city, None, "year", ["avg_max_temp", "avg_min_temp"])


def monthly_trend(monthly: DataFrame, city: str, year: int) -> DataFrame:
    """One city's mean high and low by month of one year."""
    return _trend(monthly, city, year, "month", ["avg_max_temp", "avg_min_temp"])


def weekly_trend(weekly: DataFrame, city: str, year: int) -> DataFrame:
    """One city's mean high and low by ISO week of one calendar year."""
    return _trend(weekly, city, year, "week", ["avg_max_temp", "avg_min_temp"])


def _seasonal_trend(summary, city, year, measures):
    return (
        slice_summary(summary, city, year)
        .select("season", season_order("season").alias("season_order"), *measures)
        .orderBy("season_order")
    )


def seasonal_temperature_trend(seasonal: DataFrame, city: str, year: int) -> DataFrame:
    """Mean high and low per season of one city and year, in seasonal order."""
    return _seasonal_trend(seasonal, city, year, ["avg_max_temp", "avg_min_temp"])


def seasonal_rainfall_trend(seasonal: DataFrame, city: str, year: int) -> DataFrame:
    """Rainfall per season of one city and year, in seasonal order."""
    return _seasonal_trend(seasonal, city, year, ["seasonal_rainfall"])


def seasonal_wind_trend(seasonal: DataFrame, city: str, year: int) -> DataFrame:
    """Mean wind speed and top gust per season of one city and year, in seasonal order."""
    return _seasonal_trend(seasonal, city, year, ["avg_wind_speed", "max_wind_gust"])


# Reference SQL (DuckDB, raw tables as views), with the dashboard defaults.

_CUR = f"WITH {_sql.CURRENT_ROWS_CTE}"
_CITY, _YEAR = "'Marevona Bay'", 2026

DISTINCT_CITIES_SQL = f"{_CUR} SELECT DISTINCT city FROM current_rows WHERE city IS NOT NULL"
DISTINCT_YEARS_SQL = f"{_CUR} SELECT DISTINCT year(date)::INT AS year FROM current_rows"

SLICE_MONTHLY_SUMMARY_SQL = (
    f"SELECT * FROM ({_summaries.MONTHLY_SUMMARY_SQL}) WHERE city = {_CITY} AND year = {_YEAR}"
)
YEARLY_TREND_SQL = (
    f"SELECT year, avg_max_temp, avg_min_temp FROM ({_summaries.YEARLY_SUMMARY_SQL}) WHERE city = {_CITY}"
)
MONTHLY_TREND_SQL = (
    f"SELECT month, avg_max_temp, avg_min_temp FROM ({_summaries.MONTHLY_SUMMARY_SQL}) "
    f"WHERE city = {_CITY} AND year = {_YEAR}"
)
WEEKLY_TREND_SQL = (
    f"SELECT week, avg_max_temp, avg_min_temp FROM ({_summaries.WEEKLY_SUMMARY_SQL}) "
    f"WHERE city = {_CITY} AND year = {_YEAR}"
)
_ORDER = "(CASE season WHEN 'Winter' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Monsoon' THEN 3 WHEN 'Post-Monsoon' THEN 4 END)::INT"
SEASONAL_TEMPERATURE_TREND_SQL = (
    f"SELECT season, {_ORDER} AS season_order, avg_max_temp, avg_min_temp "
    f"FROM ({_summaries.SEASONAL_TEMPERATURE_SQL}) WHERE city = {_CITY} AND year = {_YEAR}"
)
SEASONAL_RAINFALL_TREND_SQL = (
    f"SELECT season, {_ORDER} AS season_order, seasonal_rainfall "
    f"FROM ({_summaries.SEASONAL_RAINFALL_SQL}) WHERE city = {_CITY} AND year = {_YEAR}"
)
SEASONAL_WIND_TREND_SQL = (
    f"SELECT season, {_ORDER} AS season_order, avg_wind_speed, max_wind_gust "
    f"FROM ({_summaries.SEASONAL_WIND_SQL}) WHERE city = {_CITY} AND year = {_YEAR}"
)
SEASON_LABELS_SQL = (
    f"{_CUR} SELECT location_id, date, month(date)::INT AS month, "
    f"{_sql.season_of('month(date)')} AS season FROM current_rows"
)
