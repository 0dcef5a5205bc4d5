"""Exact quartiles found by bracketing, against sorting (all rows made up for the test)."""

import math
import random

import pytest

from panelcast.functions import quantiles
from panelcast.operators.outliers import iqr_fences


def _expected(values, share):
    numbers = sorted(v for v in values if v is not None and not math.isnan(v))
    return numbers[max(1, math.ceil(share * len(numbers))) - 1] if numbers else None


@pytest.mark.parametrize("fetched,accuracy", [(10_000, 10_000), (3, 20), (1, 5)])
def test_quantiles_equal_sorting(spark, monkeypatch, fetched, accuracy):
    monkeypatch.setattr(quantiles, "FETCHED", fetched)
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = random.Random(5)
    columns = {
        "spread": [rng.gauss(0, 5) for _ in range(400)],
        "ties": [float(rng.randrange(4)) for _ in range(400)],
        "mostly_one": [rng.choice([7.5, 7.5, 7.5, rng.random()]) for _ in range(400)],
        "gaps": [rng.choice([None, math.nan, math.inf, -math.inf, -0.0, 0.0, rng.random()]) for _ in range(400)],
        "single": [None] * 399 + [3.0],
        "none": [rng.choice([None, math.nan]) for _ in range(400)],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    found = quantiles.exact_quantiles(df, list(columns), shares)
    assert found == {c: [_expected(v, s) for s in shares] for c, v in columns.items()}


def test_fences_of_eight_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (90, 11, -40, 13, 10, 15, 12, 14)], "x double")
    assert [tuple(r) for r in iqr_fences(df, ["x"], rel_error=0).collect()] == [("x", 10.0, 14.0, 4.0, 20.0)]
    assert [tuple(r) for r in iqr_fences(df.limit(0), ["x"], rel_error=0).collect()] == [("x", None, None, None, None)]
