import pytest

from panelcast import queries as q
from panelcast.operators import summaries as s
from tests.compare import assert_same_rows

CASES = [
    ("yearly_summary", s.YEARLY_SUMMARY_SQL),
    ("monthly_summary", s.MONTHLY_SUMMARY_SQL),
    ("weekly_summary", s.WEEKLY_SUMMARY_SQL),
    ("yearly_rainfall", s.YEARLY_RAINFALL_SQL),
    ("seasonal_rainfall", s.SEASONAL_RAINFALL_SQL),
    ("seasonal_temperature", s.SEASONAL_TEMPERATURE_SQL),
    ("seasonal_wind", s.SEASONAL_WIND_SQL),
    ("rows_per_city", s.ROWS_PER_CITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_summary_matches_reference_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(q, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES[:3])
def test_summary_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, sql)
