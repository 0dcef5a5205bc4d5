import datetime as dt
import json
import math

import pytest

from panelcast import queries as q
from panelcast.functions.dates import valid_day
from panelcast.operators import features, outliers, quality, summaries
from panelcast.operators.current import current_rows
from panelcast.sources.payloads import daily_batch, flatten_daily_payloads, rejected_payloads
from tests.rows import T0, history, obs, responses

NAN = float("nan")


def test_valid_day_accepts_only_real_yyyy_m_d(spark):
    texts = ["2022-06-01", " 2022-06-01", "2022-6-1", "2023-02-30", "2021-13-01", "31/12/2022", "", None, "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(valid_day("t")).collect()]
    d = dt.date(2022, 6, 1)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_mean_rounds_exact_decimal_half_away_from_zero(spark):
    rows = [obs(date=f"2024-01-0{i + 1}", tmax=v) for i, v in enumerate([1.1, 1.0, 1.0, 1.0])]
    row = summaries.yearly_summary(current_rows(history(spark, rows))).first()
    assert row["avg_max_temp"] == 1.03
    neg = [obs(date=f"2024-01-0{i + 1}", tmax=-v) for i, v in enumerate([1.1, 1.0, 1.0, 1.0])]
    assert summaries.yearly_summary(current_rows(history(spark, neg))).first()["avg_max_temp"] == -1.03


def test_nan_makes_means_nan_and_wins_max_and_min(spark):
    rows = [obs(date="2024-01-01", tmin=NAN, gust=NAN), obs(date="2024-01-02", tmin=5.0, gust=3.0)]
    row = summaries.yearly_summary(current_rows(history(spark, rows))).first()
    assert math.isnan(row["avg_min_temp"]) and math.isnan(row["lowest_temp"])
    assert math.isnan(row["max_wind_gust"]) and row["avg_max_temp"] == 20.0


def test_rainy_days_skip_nan_and_null(spark):
    rows = [obs(date="2024-01-01", rain=NAN), obs(date="2024-01-02", rain=None), obs(date="2024-01-03", rain=2.0)]
    row = summaries.yearly_rainfall(current_rows(history(spark, rows))).first()
    assert row["num_rainy_days_per_year"] == 1 and row["total_days"] == 3


def test_current_rows_latest_revision_then_least_row_nulls_last(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        obs(tmax=1.0, loaded=T0),
        obs(tmax=2.0, loaded=later),  # revision loaded later wins
        obs(loc=2, tmax=None, loaded=T0),
        obs(loc=2, tmax=5.0, loaded=T0),  # a value beats NULL at the same instant
        obs(loc=3, city="Marevona Bay", loaded=T0),
        obs(loc=3, city="MAREVONA BAY", loaded=T0),  # code-point least name
        obs(loc=4, date="bad", loaded=T0),
    ]
    got = {r["location_id"]: r for r in current_rows(history(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["temperature_2m_max"] == 2.0
    assert got[2]["temperature_2m_max"] == 5.0
    assert got[3]["city"] == "MAREVONA BAY"


def test_week_pairs_calendar_year_with_iso_week_and_december_is_same_year_winter(spark):
    rows = [obs(date="2024-12-30"), obs(date="2024-01-01", loc=2), obs(date="2021-01-01", loc=3)]
    weeks = {(r["year"], r["week"]) for r in summaries.weekly_summary(current_rows(history(spark, rows))).collect()}
    assert weeks == {(2024, 1), (2021, 53)}
    seasons = summaries.seasonal_temperature(current_rows(history(spark, [obs(date="2024-12-05")]))).first()
    assert (seasons["year"], seasons["season"]) == (2024, "Winter")


def test_rolling_mean_and_lags_count_rows_not_days(spark):
    highs = [10.0, 12.0, 14.0, None, 18.0, 20.0, 22.0]
    days = ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-06", "2024-01-07", "2024-02-01", "2024-02-02"]
    rows = [obs(date=d, tmax=h) for d, h in zip(days, highs)]
    out = features.window_features(current_rows(history(spark, rows))).orderBy("date").collect()
    assert [r["temp_rolling_3"] for r in out] == [10.0, 11.0, 12.0, 13.0, 16.0, 19.0, 20.0]
    assert [r["temp_lag_1"] for r in out] == [None] + highs[:-1]
    assert [r["temp_lag_2"] for r in out] == [None, None] + highs[:-2]


def test_exact_fences_example(spark):
    vals = [-40, 10, 11, 12, 13, 14, 15, 90, None, NAN]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "x double")
    row = outliers.iqr_fences(df, ["x"], rel_error=0.0).first()
    assert (row["q1"], row["q3"], row["lower"], row["upper"]) == (10.0, 14.0, 4.0, 20.0)


def test_approximate_quartiles_within_one_percent_rank(spark, sf_small):
    obs_df = spark.read.parquet(f"{sf_small}/observations.parquet")
    fences = outliers.fit_fences(obs_df)
    for col, fence in fences.items():
        values = sorted(
            r[0] for r in obs_df.select(col).collect() if r[0] is not None and not math.isnan(r[0])
        )
        n = len(values)
        for p, q in ((0.25, fence.q1), (0.75, fence.q3)):
            lo, hi = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
            allowed = set(values[max(lo, 1) - 1 : hi])
            assert q in allowed, (col, p, q)
        assert fence.lower == fence.q1 - 1.5 * (fence.q3 - fence.q1)


def test_clip_keeps_null_and_sends_nan_to_upper(spark):
    df = spark.createDataFrame([(None,), (NAN,), (-100.0,), (100.0,), (5.0,)], "x double")
    fence = outliers.Fence(0.0, 10.0, -15.0, 25.0)
    got = [r[0] for r in outliers.clip(df, {"x": fence}, ["x"]).collect()]
    assert got == [None, 25.0, -15.0, 25.0, 5.0]


def test_temperature_range_bounds_are_valid_and_nan_counts(spark):
    rows = [obs(date=f"2024-01-0{i + 1}", tmax=v) for i, v in enumerate([-10.0, 60.0, -10.1, 60.1, NAN, None])]
    assert quality.check_temperature_range(history(spark, rows)).first()[0] == 3


def test_date_order_counts_late_arrivals(spark):
    rows = [
        obs(date="2024-01-01", loaded=T0),
        obs(date="2024-01-03", loaded=T0 + dt.timedelta(hours=1)),
        obs(date="2024-01-02", loaded=T0 + dt.timedelta(hours=2)),
    ]
    dated = history(spark, rows).withColumn("date", valid_day("date"))
    assert quality.check_date_order(dated).first()[0] == 1
    assert quality.check_date_order(dated, order_by="date").first()[0] == 0


def test_gate_fails_inside_the_job_and_passes_clean_history(spark):
    bad = history(spark, [obs(city=None)]).withColumn("date", valid_day("date"))
    with pytest.raises(Exception, match="critical"):
        quality.quality_gate(bad).collect()
    good = history(spark, [obs()]).withColumn("date", valid_day("date"))
    assert quality.quality_gate(good).collect()[0].asDict() == {
        "null_critical": 0, "invalid_temp": 0, "non_monotonic_time": 0
    }


def _daily(n=2, **overrides):
    d = {
        "time": [f"2026-08-0{i + 1}" for i in range(n)],
        "temperature_2m_max": [30.5] * n, "temperature_2m_min": [20.0] * n,
        "apparent_temperature_max": [31.0] * n, "apparent_temperature_min": [21.0] * n,
        "precipitation_sum": [0.0] * n, "rain_sum": [0.0] * n, "weathercode": [3] * n,
        "wind_speed_10m_max": [9.0] * n, "wind_gusts_10m_max": [20.0] * n,
        "wind_direction_10m_dominant": [180] * n,
    }
    d.update(overrides)
    return json.dumps({"latitude": 1.0, "daily": d})


def test_payload_rejection_reasons_and_accepted_rows(spark):
    # Bodies below are made up for the test, including the broken ones.
    short = json.loads(_daily())
    short["daily"]["rain_sum"] = [0.0]
    missing = json.loads(_daily())
    del missing["daily"]["weathercode"]
    rows = [
        (1, None, None), (2, 502, "<html>bad gateway</html>"), (3, 200, '{"daily": {"time": ["2026-'),
        (4, 200, "{}"), (5, 200, json.dumps(missing)), (6, 200, json.dumps(short)),
        (7, 200, _daily(rain_sum=[None, "x"], weathercode=[3.0, 2.5])), (8, 200, "[1, 2]"),
    ]
    df = responses(spark, rows)
    reasons = {r["response_id"]: r["reason"] for r in rejected_payloads(df).collect()}
    assert reasons == {1: "no_response", 2: "http_error", 3: "bad_json", 4: "missing_field",
                       5: "missing_field", 6: "length_mismatch", 8: "bad_json"}
    flat = flatten_daily_payloads(df).collect()
    assert len(flat) == 2 and all(r["response_id"] == 7 and r["rain_sum"] is None for r in flat)
    codes = sorted((r["date"], r["weather_code"]) for r in flat)
    assert codes == [(dt.date(2026, 8, 1), 3), (dt.date(2026, 8, 2), None)]


def test_daily_batch_keeps_latest_fetch_per_day(spark):
    rows = [(1, 200, _daily(temperature_2m_max=[1.0, 1.0])), (2, 200, _daily(temperature_2m_max=[2.0, 2.0]))]
    got = daily_batch(responses(spark, rows)).collect()
    assert len(got) == 2 and {r["temperature_2m_max"] for r in got} == {2.0}


def test_scaled_features_lie_in_unit_interval_and_constant_slot_is_half(spark):
    rows = [obs(date=f"2024-01-{i + 1:02d}", tmax=10.0 + i, tmin=5.0) for i in range(6)]
    windowed = features.with_features(current_rows(history(spark, rows)))
    ranges = features.fit_feature_ranges(windowed)
    out = features.scale_features(windowed, ranges).collect()
    assert out and all(0.0 <= v <= 1.0 for r in out for v in r["scaled_features"])
    assert all(r["scaled_features"][1] == 0.5 for r in out)


def test_raw_csv_reader_applies_the_fixed_schema(spark, tmp_path):
    from panelcast.sources.tables import query_weather, read_raw_csv

    # A made-up two-line history file with a header.
    text = (
        "city,date,temperature_2m_max,temperature_2m_min,apparent_temperature_max,apparent_temperature_min,"
        "precipitation_sum,rain_sum,weather_code,wind_speed_10m_max,wind_gusts_10m_max,wind_direction_10m_dominant\n"
        "Pune,2026-01-30,31.2,15.0,30.1,14.2,0.0,0.0,1,9.5,20.1,290\n"
        '"Sa""o, Bay",2026-01-30,oops,15.0,30.1,14.2,0.0,0.0,1,9.5,20.1,290\n'
    )
    (tmp_path / "raw.csv").write_text(text)
    df = read_raw_csv(spark, str(tmp_path))
    assert dict(df.dtypes)["temperature_2m_max"] == "double" and dict(df.dtypes)["date"] == "string"
    rows = df.orderBy("city").collect()
    assert rows[0]["city"] == "Pune" and rows[1]["city"] == 'Sa"o, Bay' and rows[1]["temperature_2m_max"] is None
    assert query_weather(df, "SELECT count(*) AS n FROM weather").first()["n"] == 2


def test_date_order_across_load_months(spark):
    jan31, feb1, mar2 = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 2)
    rows = [
        obs(date="2024-01-10", loaded=jan31),
        obs(date="2024-01-05", loaded=feb1),  # first of its month, earlier than January's last day
        obs(date="2024-01-06", loaded=feb1),
        obs(date="2024-01-06", loaded=feb1),  # a copy: equal days never violate
        obs(date="2024-01-01", loaded=mar2),  # first of March, earlier than February's last day
        obs(loc=2, date="2024-01-01", loaded=mar2),  # another series starts fresh
    ]
    dated = history(spark, rows).withColumn("date", valid_day("date"))
    assert quality.check_date_order(dated).first()[0] == 2


def test_daily_anomalies_use_only_earlier_years(spark):
    from panelcast.operators.anomalies import daily_anomalies

    rows = [
        obs(date="2022-05-01", tmax=30.0), obs(date="2022-05-02", tmax=32.0),
        obs(date="2023-05-01", tmax=34.0), obs(date="2024-05-03", tmax=40.0),
        obs(date="2024-06-01", tmax=None),
    ]
    got = {r["date"].year: r for r in daily_anomalies(current_rows(history(spark, rows))).collect()
           if r["date"].day in (1, 3)}
    assert got[2022]["baseline_high"] is None and got[2022]["anomaly"] is None
    assert (got[2023]["baseline_high"], got[2023]["anomaly"], got[2023]["baseline_years"]) == (31.0, 3.0, 1)
    assert (got[2024]["baseline_high"], got[2024]["baseline_years"]) == (32.0, 2)


def test_narrowed_current_rows_equal_the_projected_full_choice(spark):
    rows = [
        obs(loc=1, tmax=1.0, src="b.csv"), obs(loc=1, tmax=1.0, src="a.csv"),  # differ after tmax
        obs(loc=2, city="B", tmax=None), obs(loc=2, city="B", tmax=3.0),
        obs(loc=3, city="b"), obs(loc=3, city="B", wdir=None),
        obs(loc=4, date="2024-01-01"), obs(loc=4, date=" 2024-01-01", tmax=9.0),
    ]
    raw = history(spark, rows)
    for cols in (["city"], ["city", "temperature_2m_max"], ["rain_sum"], []):
        full = current_rows(raw).select("location_id", "date", *cols).collect()
        narrow = current_rows(raw, cols).select("location_id", "date", *cols).collect()
        assert sorted(map(tuple, full), key=str) == sorted(map(tuple, narrow), key=str), cols
