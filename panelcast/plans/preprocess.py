"""Raw history to the cleaned, clipped, windowed, encoded and scaled feature table.

Order of steps, which fixes the results:
  1. current rows: one per (location_id, valid day), the latest revision;
  2. fill missing cities from the list of locations;
  3. fit the city index on all raw rows and add city_index and city_vector;
  4. fit IQR fences on all raw rows and clip temperatures and winds;
  5. add ln(1 + x) copies of rain and precipitation (originals unclipped);
  6. add day, month, day_of_week and year;
  7. add the lags and rolling mean of the clipped high, per location;
  8. keep rows whose ten features are present and not NaN;
  9. assemble `features` and min-max scale it into `scaled_features`.

The quality gate belongs to the write (panelcast.plans.refresh.write_processed).
Fitted statistics (city labels, fences, slot ranges) are the only values that
reach the driver. The windowed table is written once to the session's checkpoint
folder, so the scaler fit and the write start from it instead of recomputing
the windows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from panelcast.operators import features as feat
from panelcast.operators import outliers
from panelcast.operators.cleaning import fill_city
from panelcast.operators.current import current_rows
from panelcast.schema import CLIPPED, HISTORY_COLUMNS
from panelcast.session import materialize

PROCESSED_COLUMNS = HISTORY_COLUMNS + [
    "city_index",
    "city_vector",
    "rain_sum_log",
    "precipitation_sum_log",
    "day",
    "month",
    "day_of_week",
    "year",
    "temp_lag_1",
    "temp_lag_2",
    "temp_rolling_3",
    "features",
    "scaled_features",
]


def preprocess(raw: DataFrame, locations: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """The feature table of a raw history, with gap_days for the gate; not yet checked."""
    named = fill_city(raw, locations)
    # The city decides between revisions loaded at one instant, so it is filled only once they are chosen.
    current = fill_city(current_rows(raw), locations)
    encoded = feat.one_hot_city(feat.fit_city_index(named).transform(current))
    clipped = outliers.clip(encoded, outliers.fit_fences(raw, CLIPPED, rel_error=rel_error), CLIPPED)
    enriched = feat.previous_date(feat.window_features(feat.calendar_features(feat.log_precipitation(clipped))))
    kept = materialize(feat.complete_feature_rows(enriched), "preprocess_windows")
    scaled = feat.scale_features(feat.assemble_features(kept), feat.fit_feature_ranges(kept))
    vectors = {c: array_to_vector(c) for c in ("features", "scaled_features")}
    return scaled.withColumns(vectors).select(*PROCESSED_COLUMNS, "gap_days")
