"""Properties: totals agree across grains, partitioning changes nothing, rounding is exact."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast import queries as q
from panelcast.functions.exact import exact_mean, rounded_mean, rounded_sum
from panelcast.operators import outliers, summaries
from panelcast.operators.current import current_rows


def test_monthly_and_seasonal_rain_add_up_to_yearly(spark, sf_small):
    yearly = {(r["city"], r["year"]): r["yearly_rainfall"] for r in q.yearly_summary(spark, sf_small).collect()}
    for name, column in (("monthly_summary", "monthly_rainfall"), ("seasonal_rainfall", "seasonal_rainfall")):
        totals = {}
        for r in getattr(q, name)(spark, sf_small).collect():
            if r[column] is not None:
                totals[(r["city"], r["year"])] = totals.get((r["city"], r["year"]), 0.0) + r[column]
        for key, total in totals.items():
            assert abs(total - yearly[key]) <= 0.005 * 13, (name, key)


def test_partitioning_changes_no_exact_result(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/observations.parquet")
    a = summaries.weekly_summary(current_rows(raw.repartition(3))).collect()
    b = summaries.weekly_summary(current_rows(raw.repartition(11, "city"))).collect()

    def key(r):
        return (r["city"] or "", r["year"], r["week"])

    assert [tuple(map(repr, r)) for r in sorted(a, key=key)] == [tuple(map(repr, r)) for r in sorted(b, key=key)]
    fa = outliers.iqr_fences(raw.repartition(2), rel_error=0.0).collect()
    fb = outliers.iqr_fences(raw.repartition(9), rel_error=0.0).collect()
    assert sorted(fa) == sorted(fb)


def _half_away(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


tenths = st.integers(min_value=-600, max_value=600).map(lambda v: v / 10)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(tenths, min_size=1, max_size=9), min_size=1, max_size=40))
def test_rounded_aggregates_equal_decimal_arithmetic(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {
        r["g"]: r
        for r in df.groupBy("g").agg(
            rounded_mean("x").alias("mean"), rounded_sum("x").alias("total"), exact_mean("x").alias("raw")
        ).collect()
    }
    for g, values in enumerate(groups):
        exact = [Decimal(repr(v)) for v in values]
        assert got[g]["mean"] == float(_half_away(sum(exact) / len(exact)))
        assert got[g]["total"] == float(_half_away(sum(exact)))
        assert abs(got[g]["raw"] - float(sum(exact) / len(exact))) < 1e-9
