"""Preprocessing and the refresh on hand-worked rows (all made up for the test)."""

import math

import pytest

from panelcast.operators.quality import QualityGateError
from panelcast.plans import refresh
from panelcast.plans.preprocess import preprocess
from panelcast.sources import tables
from tests.rows import T0, history, obs

DAYS = [f"2024-01-0{d}" for d in range(1, 6)]


@pytest.fixture
def raw(spark):
    rows = [obs(date=d, tmax=20.0 + 2 * i, rain=float(i), wind=5.0) for i, d in enumerate(DAYS)]
    rows[3] = obs(city=None, date=DAYS[3], tmax=26.0, rain=3.0)
    rows.append(obs(date=DAYS[2], tmax=99.0, loaded=T0.replace(hour=0, minute=5)))  # an earlier revision
    return history(spark, rows)


@pytest.fixture
def locations(spark):
    return spark.createDataFrame([(1, "A"), (2, "B")], "location_id long, city string")


def test_processed_rows(spark, raw, locations, tmp_path):
    path = str(tmp_path / "processed")
    refresh.write_processed(preprocess(raw, locations, rel_error=0), path)
    rows = tables.read_version(spark, path).orderBy("date").collect()
    assert [str(r["date"]) for r in rows] == DAYS[2:]  # the first two lack a lag
    assert [r["city"] for r in rows] == ["A"] * 3 and {r["city_index"] for r in rows} == {0.0}
    assert [r["temp_lag_1"] for r in rows] == [22.0, 24.0, 26.0]
    assert [r["temp_lag_2"] for r in rows] == [20.0, 22.0, 24.0]
    assert [r["temp_rolling_3"] for r in rows] == [22.0, 24.0, 26.0]
    assert rows[1]["rain_sum_log"] == pytest.approx(math.log(4))
    first = [24.0, 10.0, 20.0, 10.0, 5.0, 10.0, math.log(3), 22.0, 20.0, 22.0]
    assert list(rows[0]["features"]) == pytest.approx(first)
    assert list(rows[1]["scaled_features"]) == pytest.approx([0.5] * 6 + [math.log(4 / 3) / math.log(5 / 3)] + [0.5] * 3)
    assert rows[0]["city_vector"].toArray().tolist() == [1.0]
    assert "gap_days" not in rows[0].asDict()


def test_refresh_stores_summaries_of_the_processed_rows(spark, raw, locations, tmp_path):
    out = str(tmp_path)
    counts = {r["table_name"]: r["rows"] for r in refresh.refresh(raw, locations, out, rel_error=0).collect()}
    assert len(counts) == 7 and set(counts.values()) == {1}
    month = refresh.read_summary(spark, out, "city_summary_monthly").first()
    assert (month["city"], month["avg_max_temp"], month["monthly_rainfall"], month["highest_temp"]) == ("A", 26.0, 9.0, 28.0)
    points = {(r["chart"], r["position"], r["series"]): r["value"] for r in refresh.read_page(spark, out, "A", 2024).collect()}
    assert points["monthly", 1, "avg_max_temp"] == 26.0 and points["seasonal_rainfall", 1, "seasonal_rainfall"] == 9.0
    assert len(points) == 11 and refresh.read_page(spark, out, "a", 2024).count() == 0


def test_failed_gate_keeps_the_tables(spark, raw, locations, tmp_path):
    """A location that is on no list has no city."""
    out = str(tmp_path)
    refresh.refresh(raw, locations, out, rel_error=0)
    before = {name: tables.table_state(spark, f"{out}/{name}") for name in (refresh.PROCESSED, "city_summary_monthly")}
    nameless = raw.union(history(spark, [obs(city=None, date=d, loc=9) for d in DAYS]))
    with pytest.raises(QualityGateError, match="null_critical found rows: 3"):
        refresh.refresh(nameless, locations, out, rel_error=0)
    assert before == {name: tables.table_state(spark, f"{out}/{name}") for name in before}


def test_residual_outliers_after_clipping(spark):
    """Nine equal highs and one spike: it is clipped to the fence, and refitted fences find nothing. Rain stays as it is."""
    from panelcast.operators.outliers import residual_outlier_counts

    rows = [obs(date=f"2024-01-{d:02}", tmax=20.0 + d % 3, rain=0.0) for d in range(1, 10)] + [obs(date="2024-01-10", tmax=90.0, rain=50.0)]
    found = {r["column_name"]: r["outliers"] for r in residual_outlier_counts(history(spark, rows), rel_error=0).collect()}
    assert found["temperature_2m_max"] == 0 and found["rain_sum"] == 1
