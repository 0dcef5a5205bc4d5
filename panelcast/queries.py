"""The panel's named queries, each a function of a session and a table folder.

`root` is a folder of parquet tables named `<table>.parquet`: `observations`
(the raw history), `responses` (raw API answers), `landing_lines` (landed
daily CSV lines) and `locations`. Every function reads whole tables and
returns a lazy DataFrame; jobs that also write take their output folder from
the session's checkpoint folder, which a cluster points at shared storage.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schema
from panelcast.functions.seasons import season_of
from panelcast.operators import (
    anomalies,
    climate,
    coverage,
    features,
    fetches,
    forecasts,
    outliers,
    quality,
    slices,
    spells,
    summaries,
)
from panelcast.operators.current import current_rows
from panelcast.plans import preprocess as preprocess_plan
from panelcast.plans import refresh as refresh_plan
from panelcast.session import materialize, work_folder
from panelcast.sources import payloads, tables
from panelcast.sources.tables import read_table

# Dashboard defaults: the city and year a trend shows first.
DEFAULT_CITY = "Marevona Bay"
DEFAULT_YEAR = 2026


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The raw history table of a folder."""
    return read_table(spark, root, "observations")


def current_history(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The current history of a folder: one row per location and valid day.

    `columns` names the columns a query reads, so the rest are never scanned.
    """
    return current_rows(observations(spark, root), columns)


# Columns each family of queries reads from the current history.
SUMMARY_COLUMNS = [
    "city", "temperature_2m_max", "temperature_2m_min", "apparent_temperature_max",
    "rain_sum", "wind_speed_10m_max", "wind_gusts_10m_max",
]
FEATURE_COLUMNS = ["city"] + schema.FEATURES[:6] + ["precipitation_sum", "rain_sum"]


# Raw-history queries -------------------------------------------------------


def rows_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count per exact city name, largest first."""
    return summaries.rows_per_city(observations(spark, root))


# Current-history queries ---------------------------------------------------


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (location_id, day): latest revision, copies removed."""
    return current_history(spark, root)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Day of month, month, day of week (Sunday = 1) and year of every current row."""
    cur = current_history(spark, root, [])
    return cur.select(
        "location_id",
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.dayofweek("date").alias("day_of_week"),
        F.year("date").alias("year"),
    )


def season_labels(spark: SparkSession, root: str) -> DataFrame:
    """Month and Indian season of every current row."""
    cur = current_history(spark, root, []).select("location_id", "date", F.month("date").alias("month"))
    return cur.withColumn("season", season_of("month"))


def log_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + x) copies of rain and precipitation beside the originals."""
    cur = current_history(spark, root, ["rain_sum", "precipitation_sum"])
    return features.log_precipitation(cur).select(
        "location_id", "date", "rain_sum", "precipitation_sum", "rain_sum_log", "precipitation_sum_log"
    )


def distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities offered in the dashboard's city menu."""
    return slices.distinct_values(current_history(spark, root, ["city"]), "city")


def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    """Years offered in the dashboard's year menu, over all cities."""
    years = current_history(spark, root, []).select(F.year("date").alias("year"))
    return slices.distinct_values(years, "year")


# Summaries -----------------------------------------------------------------


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and year: temperatures, heat stress, rainfall total and top gust."""
    return summaries.yearly_summary(current_history(spark, root, SUMMARY_COLUMNS))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city, year and month: temperatures, heat-stress label, rainfall and top gust."""
    return summaries.monthly_summary(current_history(spark, root, SUMMARY_COLUMNS))


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city, calendar year and ISO week: temperatures, heat-stress label, rainfall, gust."""
    return summaries.weekly_summary(current_history(spark, root, SUMMARY_COLUMNS))


def yearly_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Per city and year: rainfall total, daily mean, day count and rainy days."""
    return summaries.yearly_rainfall(current_history(spark, root, SUMMARY_COLUMNS))


def seasonal_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Per city, year and season: rainfall total and rainy days."""
    return summaries.seasonal_rainfall(current_history(spark, root, SUMMARY_COLUMNS))


def seasonal_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per city, year and season: mean daily high and low."""
    return summaries.seasonal_temperature(current_history(spark, root, SUMMARY_COLUMNS))


def seasonal_wind(spark: SparkSession, root: str) -> DataFrame:
    """Per city, year and season: mean top wind speed and the top gust."""
    return summaries.seasonal_wind(current_history(spark, root, SUMMARY_COLUMNS))


# Dashboard slices ----------------------------------------------------------


def slice_monthly_summary(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Monthly summary rows of one city and year."""
    return slices.slice_summary(monthly_summary(spark, root), city, year)


def yearly_trend(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's mean daily high and low, year by year."""
    return slices.yearly_trend(yearly_summary(spark, root), city)


def monthly_trend(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One city's mean daily high and low by month of one year."""
    return slices.monthly_trend(monthly_summary(spark, root), city, year)


def weekly_trend(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One city's mean daily high and low by ISO week of one year."""
    return slices.weekly_trend(weekly_summary(spark, root), city, year)


def seasonal_temperature_trend(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One city's mean high and low per season of one year, in seasonal order."""
    return slices.seasonal_temperature_trend(seasonal_temperature(spark, root), city, year)


def seasonal_rainfall_trend(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One city's rainfall per season of one year, in seasonal order."""
    return slices.seasonal_rainfall_trend(seasonal_rainfall(spark, root), city, year)


def seasonal_wind_trend(
    spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One city's mean wind speed and top gust per season of one year, in seasonal order."""
    return slices.seasonal_wind_trend(seasonal_wind(spark, root), city, year)


# City encoding ---------------------------------------------------------------


def index_city(spark: SparkSession, root: str) -> DataFrame:
    """The fitted city index: one row per city value with its index and row count."""
    obs = observations(spark, root)
    counts = obs.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return features.fit_city_index(obs).transform(counts).select("city", "city_index", "rows")


def one_hot_city(spark: SparkSession, root: str) -> DataFrame:
    """Vector size and hot slot of each city's one-hot encoding."""
    obs = observations(spark, root)
    indexer = features.fit_city_index(obs)
    known = len(indexer.labels)
    encoded = indexer.transform(obs.select("city").distinct())
    slot = F.when(F.col("city_index") < known, F.col("city_index").cast("int"))
    return encoded.select("city", F.lit(known).alias("vector_size"), slot.alias("hot_slot"))


# Series features -------------------------------------------------------------


def _windowed(spark: SparkSession, root: str) -> DataFrame:
    return features.with_features(current_history(spark, root, FEATURE_COLUMNS))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """The previous two daily highs of every current row's series."""
    return features.lag_features(current_history(spark, root, ["city", "temperature_2m_max"])).select(
        "location_id", "date", "city", "temperature_2m_max", "temp_lag_1", "temp_lag_2"
    )


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Three-row rolling mean of the daily high of every current row."""
    return features.rolling_mean(current_history(spark, root, ["temperature_2m_max"])).select(
        "location_id", "date", "temperature_2m_max", "temp_rolling_3"
    )


def previous_date(spark: SparkSession, root: str) -> DataFrame:
    """Day of the previous current row of the series, and the gap in days."""
    return features.previous_date(current_history(spark, root, [])).select(
        "location_id", "date", "prev_date", F.col("gap_days").cast("int").alias("gap_days")
    )


def preview_features(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n current rows by city, date and location with their series features."""
    rows = features.calendar_features(_windowed(spark, root))
    return rows.orderBy(F.asc_nulls_first("city"), "date", "location_id").limit(n).select(
        "city", "date", "location_id", "temperature_2m_max", "temp_lag_1", "temp_lag_2",
        "temp_rolling_3", "day", "month", "day_of_week",
    )


def feature_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each of the ten model features over current rows."""
    return features.feature_null_profile(_windowed(spark, root))


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot minimum and maximum of the features over complete current rows."""
    return features.feature_ranges(_windowed(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten-slot feature array of every complete current row."""
    return features.assemble_features(_windowed(spark, root)).select("location_id", "date", "features")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled feature arrays of complete current rows."""
    # The scaler is fitted and applied over the same rows: store them once.
    complete = features.complete_feature_rows(_windowed(spark, root))
    rows = materialize(complete.select("location_id", "date", *schema.FEATURES), "scale_input")
    ranges = features.fit_feature_ranges(rows)
    return features.scale_features(rows, ranges).select("location_id", "date", "scaled_features")


# Outliers --------------------------------------------------------------------


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Approximate (1% rank error) IQR fences of every audited measure."""
    return outliers.iqr_fences(observations(spark, root), rel_error=0.01)


def exact_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact IQR fences of every audited measure."""
    return outliers.iqr_fences(observations(spark, root), rel_error=0.0)


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the approximate fences, per audited measure."""
    obs = observations(spark, root)
    return outliers.outlier_counts(obs, outliers.fit_fences(obs))


def residual_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outliers left after clipping, against fences refitted on the clipped history."""
    return outliers.residual_outlier_counts(observations(spark, root))


# Quality ---------------------------------------------------------------------


def check_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose high or low lies outside -10..60 degrees."""
    return quality.check_temperature_range(observations(spark, root))


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row data-quality report on the raw history."""
    return quality.raw_quality_report(observations(spark, root))


# API answers -------------------------------------------------------------------


def flatten_daily_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per array position of every accepted API answer."""
    return payloads.flatten_daily_payloads(read_table(spark, root, "responses"))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """API answers that cannot be loaded, each with its first failing reason."""
    return payloads.rejected_payloads(read_table(spark, root, "responses"))


def missing_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Active locations and fetch-window days without an accepted API answer."""
    return fetches.missing_fetches(read_table(spark, root, "locations"), read_table(spark, root, "responses"))


def plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The day ranges to request so that no due day of an active location is missing."""
    return fetches.plan_backfill(*(read_table(spark, root, t) for t in ("locations", "observations", "responses")))


# Landed lines ------------------------------------------------------------------


# Jobs ----------------------------------------------------------------------------


def write_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven summaries of the current history; rows per table as read back."""
    current = current_history(spark, root, SUMMARY_COLUMNS)
    return refresh_plan.write_summaries(current, work_folder(spark, "summaries"))


def preprocess_history(spark: SparkSession, root: str) -> DataFrame:
    """The processed feature table, written if the history passes the quality checks and read back.

    Vectors come as arrays; the stored table also has the one-hot city vector.
    """
    path = work_folder(spark, "processed")
    processed = preprocess_plan.preprocess(observations(spark, root), read_table(spark, root, "locations"))
    refresh_plan.write_processed(processed, path)
    arrays = {c: vector_to_array(c) for c in ("features", "scaled_features")}
    return tables.read_version(spark, path).withColumns(arrays).drop("city_vector", "source_file", "loaded_at")


def refresh_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a new folder: processed table and seven summaries; rows per summary."""
    locations = read_table(spark, root, "locations")
    return refresh_plan.refresh(observations(spark, root), locations, work_folder(spark, "refresh"))


def dashboard_page(spark: SparkSession, root: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR) -> DataFrame:
    """Store the summaries of the current history, then read all charts of a city and year from them."""
    out = work_folder(spark, "dashboard")
    refresh_plan.write_summaries(current_history(spark, root, SUMMARY_COLUMNS), out)
    return refresh_plan.read_page(spark, out, city, year)


# Coverage audits -------------------------------------------------------------


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location: first and last day, days present and missing, longest gap."""
    return coverage.location_coverage(current_history(spark, root, []))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Written city names that differ from another only by case or spaces."""
    return coverage.city_name_variants(current_history(spark, root, ["city"]))


def daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each day's high against the mean high of its location and month in earlier years."""
    return anomalies.daily_anomalies(current_history(spark, root, ["city", "temperature_2m_max"]))


def rain_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every dry and every wet spell of each location."""
    return spells.rain_spells(current_history(spark, root, ["rain_sum"]))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of a stored day whose values changed, with what changed."""
    return spells.revision_audit(observations(spark, root))


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Every run of days that are unusually hot for their place and time of year."""
    return climate.heat_waves(current_history(spark, root, ["temperature_2m_max"]))


def climate_trends(spark: SparkSession, root: str) -> DataFrame:
    """How each location's highs, lows and rain changed over the years."""
    return climate.climate_trends(current_history(spark, root, ["temperature_2m_max", "temperature_2m_min", "rain_sum"]))


# Forecasts -------------------------------------------------------------------


def forecast_daily_high(spark: SparkSession, root: str) -> DataFrame:
    """Each location's high one day ahead, for the latest 30 days and the next."""
    return forecasts.forecast_daily_high(current_history(spark, root, ["temperature_2m_max"]))


def forecast_rain_chance(spark: SparkSession, root: str) -> DataFrame:
    """Each location's chance of rain one day ahead, for the latest 30 days and the next."""
    return forecasts.forecast_rain_chance(current_history(spark, root, ["rain_sum"]))
