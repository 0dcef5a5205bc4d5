"""Physical plans: no Python in any query, fused series windows, pushed slice filters."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from panelcast import queries as q
from panelcast import session
from panelcast.functions.seasons import SEASON_NAMES
from panelcast.operators import forecasts, slices
from panelcast.operators.current import current_rows
from panelcast.operators.dashboard import CHARTS
from panelcast.plans.refresh import read_summary, write_summaries
from panelcast.session import work_folder


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_series_features_share_one_window(spark, sf_small, capsys):
    plan = _plan(q.feature_null_profile(spark, sf_small), capsys)
    windows = [line for line in plan.splitlines() if line.strip().startswith("(") and line.endswith(" Window")]
    # One window picks the current rows, one computes both lags and the rolling mean.
    assert len(windows) == 2


def test_slice_filters_reach_the_summary_scan(spark, sf_small, capsys):
    out = work_folder(spark, "plan_slices")
    write_summaries(q.current_history(spark, sf_small), out)
    sliced = slices.monthly_trend(read_summary(spark, out, "city_summary_monthly"), "Marevona Bay", 2026)
    plan = _plan(sliced, capsys)
    assert "PushedFilters: [IsNotNull(city), IsNotNull(year), EqualTo(city,Marevona Bay), EqualTo(year,2026)]" in plan


def test_no_chart_reads_the_history(spark, sf_small, capsys):
    page = q.dashboard_page(spark, sf_small)
    files = [os.path.basename(os.path.dirname(os.path.dirname(f))) for f in page.inputFiles()]
    assert {f for f in files} == {chart.table for chart in CHARTS.values()}
    assert "EqualTo(city,Marevona Bay)" in _plan(page, capsys)


def test_stored_summaries_are_sorted_by_city_and_period(spark, sf_small):
    out = work_folder(spark, "plan_sorted")
    write_summaries(q.current_history(spark, sf_small), out)
    for name, period in (("city_summary_monthly", "month"), ("city_seasonal_wind", "season")):
        files = sorted(read_summary(spark, out, name).inputFiles())
        stored = [r for f in files for r in spark.read.parquet(f).coalesce(1).select("city", "year", period).collect()]
        place = lambda r: SEASON_NAMES.index(r[2]) if period == "season" else r[2]
        order = [((r[0] or "").encode(), r[1], place(r)) for r in stored]
        assert order == sorted(order) and order


def _parts(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_parts_of_the_current_history_stay_small(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 1000)
    # The session alone would make four at most.
    assert _parts(current_rows(q.observations(spark, sf_small))) > 4


def test_parts_of_a_forecast_stay_small(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 1000)
    highs = current_rows(q.observations(spark, sf_small)).select("location_id", "date", F.col("temperature_2m_max").alias("value"))
    assert _parts(forecasts._test_days(highs)[0]) > 4


def test_the_quality_report_groups_rows_in_small_parts(spark, sf_small, capsys):
    assert "REPARTITION_BY_NUM" in _plan(q.raw_quality_report(spark, sf_small), capsys)
