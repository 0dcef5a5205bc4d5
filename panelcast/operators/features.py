"""Model features: city encoding, calendar parts, logs, series windows, vectors.

A series is one location ordered by day. Window features count rows, not
days: a gap in the dates is ignored and a NULL high stays in the series. All
window columns share one window specification, so Spark runs them in one
shuffle by location and one sort by day. A location's series holds one row
per day, so no window partition grows with the number of locations.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import sqltext as _sql
from panelcast.schema import FEATURES

HIGH = "temperature_2m_max"


def series_window(key: str = "location_id", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def calendar_features(df: DataFrame) -> DataFrame:
    """Add day of month, month, day of week (Sunday = 1) and year."""
    return df.withColumns(
        {
            "day": F.dayofmonth("date"),
            "month": F.month("date"),
            "day_of_week": F.dayofweek("date"),
            "year": F.year("date"),
        }
    )


def _log1p_above_minus_one(c: str):
    # ln(1 + x) exists only above -1; NULL elsewhere, NaN stays NaN.
    return F.when(F.col(c) > -1, F.log1p(c))


def log_precipitation(df: DataFrame) -> DataFrame:
    """Add rain_sum_log and precipitation_sum_log; the originals stay as they are."""
    return df.withColumns(
        {
            "rain_sum_log": _log1p_above_minus_one("rain_sum"),
            "precipitation_sum_log": _log1p_above_minus_one("precipitation_sum"),
        }
    )


def lag_features(df: DataFrame, column: str = HIGH, offsets=(1, 2), key: str = "location_id"):
    """Add temp_lag_<n>: the value n rows earlier in the series; NULL at its start."""
    w = series_window(key)
    return df.withColumns({f"temp_lag_{n}": F.lag(column, n).over(w) for n in offsets})


def rolling_mean(df: DataFrame, column: str = HIGH, rows: int = 3, key: str = "location_id"):
    """Add temp_rolling_<rows>: mean of this row and the rows-1 before, NULLs skipped."""
    w = series_window(key).rowsBetween(-(rows - 1), 0)
    return df.withColumn(f"temp_rolling_{rows}", F.avg(column).over(w))


def window_features(df: DataFrame, key: str = "location_id") -> DataFrame:
    """Lags 1 and 2 and the three-row rolling mean of the high, in one window pass."""
    w = series_window(key)
    return df.withColumns(
        {
            "temp_lag_1": F.lag(HIGH, 1).over(w),
            "temp_lag_2": F.lag(HIGH, 2).over(w),
            "temp_rolling_3": F.avg(HIGH).over(w.rowsBetween(-2, 0)),
        }
    )


def previous_date(df: DataFrame, key: str = "location_id") -> DataFrame:
    """Add prev_date, the day of the previous row of the series, and gap_days."""
    prev = F.lag("date").over(series_window(key))
    return df.withColumn("prev_date", prev).withColumn(
        "gap_days", F.datediff("date", "prev_date")
    )


def with_features(current: DataFrame, key: str = "location_id") -> DataFrame:
    """Current rows with rain_sum_log and the window features added."""
    return window_features(log_precipitation(current), key)


def _complete(columns):
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return cond


def complete_feature_rows(df: DataFrame, features=FEATURES) -> DataFrame:
    """Rows whose features are all neither NULL nor NaN."""
    return df.where(_complete(features))


def assemble_features(df: DataFrame, features=FEATURES, output: str = "features") -> DataFrame:
    """Pack the features of complete rows into an array column, in slot order."""
    return complete_feature_rows(df, features).withColumn(
        output, F.array(*[F.col(c).cast("double") for c in features])
    )


def feature_null_profile(df: DataFrame, features=FEATURES) -> DataFrame:
    """NULL count of each feature (NaN is not NULL), one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features])
    return counts.unpivot([], features, "feature", "null_count")


def feature_ranges(df: DataFrame, features=FEATURES) -> DataFrame:
    """Per-slot least and greatest value over complete rows, one scan."""
    kept = complete_feature_rows(df, features)
    stats = kept.agg(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                     F.min(c).cast("double").alias("min_value"),
                     F.max(c).cast("double").alias("max_value")).alias(f"s{i}")
            for i, c in enumerate(features)
        ]
    )
    slots = F.array(*[F.col(f"s{i}") for i in range(len(features))])
    return stats.select(F.inline(slots))


def fit_feature_ranges(df: DataFrame, features=FEATURES) -> list[tuple[float, float]]:
    """The (min, max) of every slot over complete rows: a fitted scaler model."""
    rows = feature_ranges(df, features).orderBy("slot").collect()
    return [(r["min_value"], r["max_value"]) for r in rows]


def scale_features(
    df: DataFrame,
    ranges: list[tuple[float, float]],
    features=FEATURES,
    output: str = "scaled_features",
) -> DataFrame:
    """Min-max scale each feature of complete rows to [0, 1]; 0.5 when a slot is constant."""
    scaled = []
    for c, (lo, hi) in zip(features, ranges):
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            scaled.append(F.lit(None).cast("double"))
        elif hi == lo:
            scaled.append(F.lit(0.5))
        else:
            scaled.append((x - F.lit(lo)) / F.lit(hi - lo))
    return complete_feature_rows(df, features).withColumn(output, F.array(*scaled))


def fit_city_index(df: DataFrame, column: str = "city"):
    """Fit the city label index: 0, 1, ... by falling row count, ties by name.

    NULL and names unseen in fitting get the index n, the number of names.
    The fitted model holds one label per distinct city, which is bounded by
    the number of locations, not by the number of rows.
    """
    indexer = StringIndexer(
        inputCol=column,
        outputCol=f"{column}_index",
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    return indexer.fit(df)


def index_city(df: DataFrame, model=None, column: str = "city") -> DataFrame:
    """Add city_index from a fitted (or freshly fitted) label index."""
    model = model or fit_city_index(df, column)
    return model.transform(df)


def one_hot_city(df: DataFrame, column: str = "city") -> DataFrame:
    """Add city_vector: one slot per known city; NULL or unseen cities are all zeros."""
    encoder = OneHotEncoder(
        inputCol=f"{column}_index", outputCol=f"{column}_vector", dropLast=True
    )
    return encoder.fit(df).transform(df)


def as_vector(df: DataFrame, column: str) -> DataFrame:
    """Replace an array<double> column by an ML vector column."""
    return df.withColumn(column, array_to_vector(column))


def as_array(df: DataFrame, column: str) -> DataFrame:
    """Replace an ML vector column by an array<double> column."""
    return df.withColumn(column, vector_to_array(column))


# Reference SQL (DuckDB, raw tables as views).

_W = "OVER (PARTITION BY location_id ORDER BY date)"
_R3 = "OVER (PARTITION BY location_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
_FEATURES_CTE = f"""{_sql.CURRENT_ROWS_CTE},
featured AS (
  SELECT *,
    CASE WHEN rain_sum > -1 THEN ln(1 + rain_sum) END AS rain_sum_log,
    CASE WHEN precipitation_sum > -1 THEN ln(1 + precipitation_sum) END AS precipitation_sum_log,
    lag(temperature_2m_max, 1) {_W} AS temp_lag_1,
    lag(temperature_2m_max, 2) {_W} AS temp_lag_2,
    avg(temperature_2m_max) {_R3} AS temp_rolling_3
  FROM current_rows
)"""
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)

CALENDAR_FEATURES_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE}
SELECT location_id, date, day(date)::INT AS day, month(date)::INT AS month,
  (dayofweek(date) + 1)::INT AS day_of_week, year(date)::INT AS year FROM current_rows"""

LOG_PRECIPITATION_SQL = f"""WITH {_FEATURES_CTE}
SELECT location_id, date, rain_sum, precipitation_sum, rain_sum_log, precipitation_sum_log FROM featured"""

LAG_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT location_id, date, city, temperature_2m_max, temp_lag_1, temp_lag_2 FROM featured"""

ROLLING_MEAN_SQL = f"""WITH {_FEATURES_CTE}
SELECT location_id, date, temperature_2m_max, temp_rolling_3 FROM featured"""

PREVIOUS_DATE_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE}
SELECT location_id, date, lag(date) {_W} AS prev_date,
  (date - lag(date) {_W})::INT AS gap_days FROM current_rows"""

PREVIEW_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT city, date, location_id, temperature_2m_max, temp_lag_1, temp_lag_2, temp_rolling_3,
  day(date)::INT AS day, month(date)::INT AS month, (dayofweek(date) + 1)::INT AS day_of_week
FROM featured ORDER BY city ASC NULLS FIRST, date, location_id LIMIT 5"""

FEATURE_NULL_PROFILE_SQL = f"WITH {_FEATURES_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM featured"
    for c in FEATURES
)

FEATURE_RANGES_SQL = f"WITH {_FEATURES_CTE}, kept AS (SELECT * FROM featured WHERE {_COMPLETE}) " + (
    " UNION ALL ".join(
        f"SELECT {i}::INT AS slot, '{c}' AS feature, min({c})::DOUBLE AS min_value, "
        f"max({c})::DOUBLE AS max_value FROM kept"
        for i, c in enumerate(FEATURES)
    )
)

ASSEMBLE_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT location_id, date, [{', '.join(f'{c}::DOUBLE' for c in FEATURES)}] AS features
FROM featured WHERE {_COMPLETE}"""

INDEX_CITY_SQL = """WITH counts AS (SELECT city, count(*) AS rows FROM observations GROUP BY city),
named AS (SELECT count(*) AS n FROM counts WHERE city IS NOT NULL)
SELECT city, (CASE WHEN city IS NULL THEN (SELECT n FROM named)
  ELSE row_number() OVER (ORDER BY city IS NULL, rows DESC, city) - 1 END)::DOUBLE AS city_index,
  rows
FROM counts"""

ONE_HOT_CITY_SQL = f"""WITH idx AS ({INDEX_CITY_SQL}),
named AS (SELECT count(*) AS n FROM idx WHERE city IS NOT NULL)
SELECT city, (SELECT n FROM named)::INT AS vector_size,
  CASE WHEN city IS NOT NULL THEN city_index::INT END AS hot_slot FROM idx"""

SCALE_FEATURES_SQL = f"""WITH {_FEATURES_CTE}, kept AS (SELECT * FROM featured WHERE {_COMPLETE})
SELECT location_id, date, [{', '.join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    for c in FEATURES)}] AS scaled_features
FROM kept"""
