"""The points of all dashboard charts of one city and year, read from stored summaries.

Stored summaries are sorted by city and period, so the filter on the city skips
the files and row groups of all others: a page costs the same however long the
history is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.seasons import season_order
from panelcast.operators import slices
from panelcast.operators import summaries as _summaries

TEMPERATURES = ("avg_max_temp", "avg_min_temp")


@dataclass(frozen=True)
class Chart:
    """A stored summary, the period that a chart runs over and the columns it plots."""

    table: str
    period: str
    series: tuple[str, ...]
    every_year: bool = False


CHARTS = {
    "yearly": Chart("city_summary_yearly", "year", TEMPERATURES, every_year=True),
    "monthly": Chart("city_summary_monthly", "month", TEMPERATURES),
    "weekly": Chart("city_summary_weekly", "week", TEMPERATURES),
    "seasonal_temperature": Chart("city_seasonal_temp", "season", TEMPERATURES),
    "seasonal_rainfall": Chart("city_seasonal_rainfall", "season", ("seasonal_rainfall",)),
    "seasonal_wind": Chart("city_seasonal_wind", "season", ("avg_wind_speed", "max_wind_gust")),
}


def chart_points(summary: DataFrame, name: str, city: str, year: int) -> DataFrame:
    """chart, position, series and value of one chart; a NULL value keeps its point.

    The position is the year, month or week, or the place of the season in the
    year. The yearly chart shows all years, the others only `year`.
    """
    chart = CHARTS[name]
    rows = slices.slice_summary(summary, city, None if chart.every_year else year)
    position = season_order("season") if chart.period == "season" else F.col(chart.period)
    values = rows.select(position.cast("int").alias("position"), *chart.series)
    points = values.unpivot(["position"], list(chart.series), "series", "value")
    return points.select(F.lit(name).alias("chart"), "position", "series", "value")


def dashboard_page(read: Callable[[str], DataFrame], city: str, year: int) -> DataFrame:
    """The points of every chart; `read` gives a stored summary by its name."""
    charts = [chart_points(read(chart.table), name, city, year) for name, chart in CHARTS.items()]
    return reduce(DataFrame.unionByName, charts)


# Reference SQL (DuckDB, raw tables as views), with the dashboard defaults.

_SUMMARIES_SQL = {
    "city_summary_yearly": _summaries.YEARLY_SUMMARY_SQL,
    "city_summary_monthly": _summaries.MONTHLY_SUMMARY_SQL,
    "city_summary_weekly": _summaries.WEEKLY_SUMMARY_SQL,
    "city_seasonal_temp": _summaries.SEASONAL_TEMPERATURE_SQL,
    "city_seasonal_rainfall": _summaries.SEASONAL_RAINFALL_SQL,
    "city_seasonal_wind": _summaries.SEASONAL_WIND_SQL,
}
_SEASON_SQL = "list_position(['Winter', 'Summer', 'Monsoon', 'Post-Monsoon'], season)"
DASHBOARD_PAGE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS chart, {_SEASON_SQL if c.period == 'season' else c.period}::INT AS position, "
    f"'{series}' AS series, {series} AS value FROM ({_SUMMARIES_SQL[c.table]}) "
    f"WHERE city = 'Marevona Bay'{'' if c.every_year else ' AND year = 2026'}"
    for name, c in CHARTS.items()
    for series in c.series
)
