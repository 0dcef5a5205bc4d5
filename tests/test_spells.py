"""Spells and revisions on hand-worked rows, made up for the test."""

from datetime import date, datetime, timedelta

from panelcast.operators import climate
from panelcast.operators.spells import rain_spells, revision_audit
from panelcast.schema import HISTORY_SCHEMA


def _row(day, rain, high=30.0, hour=1):
    return ("A", day, high, None, None, None, None, rain, None, None, float("nan"), None, 1, "f", datetime(2024, 6, 1, hour))


def test_spells_end_at_gaps_and_changes(spark):
    days = [(1, 0.0), (2, -1.0), (3, 1.1), (4, 2.25), (6, 3.0), (7, None), (8, 0.5), (9, float("nan")), (10, 0.0)]
    rows = spark.createDataFrame([(1, date(2024, 1, d), r) for d, r in days], "location_id long, date date, rain_sum double")
    found = [(r.start_date.day, r.end_date.day, r.kind, r.days, r.rainfall) for r in rain_spells(rows).orderBy("start_date").collect()]
    assert found == [(1, 2, "dry", 2, 0.0), (3, 4, "wet", 2, 3.35), (6, 6, "wet", 1, 3.0), (8, 8, "wet", 1, 0.5), (10, 10, "dry", 1, 0.0)]


def test_only_changed_values_make_a_revision(spark):
    rows = [_row("2024-1-1", 1.0), _row("2024-01-01", 1.0, hour=2), _row("2024-01-01", None, 31.0, 3), _row("2024-01-01", 1.0, hour=4), _row("2024-01-02", 1.0)]
    found = revision_audit(spark.createDataFrame(rows, HISTORY_SCHEMA)).orderBy("revision").collect()
    assert [(r.revision, r.loaded_at.hour, r.changed, r.before, r.after) for r in found] == [
        (1, 1, [], [], []),
        (2, 3, ["temperature_2m_max", "rain_sum"], [30.0, 1.0], [31.0, None]),
        (3, 4, ["temperature_2m_max", "rain_sum"], [31.0, None], [30.0, 1.0]),
    ]


def test_heat_waves_read_the_days_once_and_compare_across_new_year(spark):
    # Made-up highs: mild Decembers and Januaries, but for two hot days around one new year.
    first = date(2001, 12, 20)
    days = [first.replace(year=year) + timedelta(days=n) for year in range(2001, 2007) for n in range(24)]
    hot = (date(2003, 12, 31), date(2004, 1, 1))
    rows = [(1, day, 30.0 if day in hot else 10.0 + day.day % 2) for day in days]
    current = spark.createDataFrame(rows, "location_id long, date date, temperature_2m_max double")
    found = climate.heat_waves(current)
    assert [tuple(r) for r in found.collect()] == [(1, *hot, 2, 30.0, 38.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
