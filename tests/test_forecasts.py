"""Forecasts are better than repeating yesterday, and look only at earlier days."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import queries as q
from panelcast.operators import forecasts
from tests.rows import history, obs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_simple_ones(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    high = q.forecast_daily_high(spark, folder).toPandas()
    assert high["predicted_high"].notna().all() and not high.duplicated(["location_id", "date"]).any()
    known = high.dropna(subset=["actual_high"])
    error = lambda column: (known[column] - known["actual_high"]).abs().mean()
    assert error("predicted_high") <= 0.9 * error("previous_high")
    rain = q.forecast_rain_chance(spark, folder).toPandas()
    assert rain["rain_chance"].between(0, 1).all() and len(rain) % 31 == 0
    known = rain.dropna(subset=["rained"])
    error = lambda column: ((known[column] - known["rained"]) ** 2).mean()
    assert error("rain_chance") <= 0.9 * error("usual_chance")


def _year(spark, change=None):
    """Two made-up places; the second has too few days to be forecast. `change` is added to the last high."""
    rng, first = np.random.default_rng(3), dt.date(2023, 1, 1)
    rows = [
        [1, first + dt.timedelta(days=d), float(25 + 5 * np.sin(d / 58) + rng.normal()), float(rng.integers(0, 2))] for d in range(400)
    ]
    rows[-1][2] += change or 0
    rows[390][2] = float("nan")
    rows.append([2, rows[-1][1], 20.0, None])
    return spark.createDataFrame(rows, "location_id long, date date, temperature_2m_max double, rain_sum double")


def test_a_forecast_uses_earlier_days_only(spark):
    plain, changed = (forecasts.forecast_daily_high(_year(spark, c)).orderBy("date").collect() for c in (None, 8.0))
    assert len(plain) == 31 and {r["location_id"] for r in plain} == {1}
    assert [r["predicted_high"] for r in plain[:-1]] == [r["predicted_high"] for r in changed[:-1]]
    assert plain[-1]["predicted_high"] != changed[-1]["predicted_high"] and plain[-1]["actual_high"] is None
    nan = 390 - 370
    assert plain[nan]["actual_high"] is None and plain[nan + 1]["previous_high"] == plain[nan - 1]["actual_high"]


def test_constant_and_empty_histories(spark):
    same = _year(spark).withColumn("temperature_2m_max", F.lit(20.0)).withColumn("rain_sum", F.lit(0.0))
    assert {r["predicted_high"] for r in forecasts.forecast_daily_high(same).collect()} == {20.0}
    assert {r["rain_chance"] for r in forecasts.forecast_rain_chance(same).collect()} == {0.0}
    assert forecasts.forecast_daily_high(same.limit(0)).count() == 0
    assert forecasts.forecast_rain_chance(same.limit(0)).count() == 0
