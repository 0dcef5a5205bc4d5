"""Approximate fence queries stay within the allowed rank error (1%)."""

import math
import os

import pyarrow.parquet as pq
import pytest

from panelcast import queries as q
from panelcast.schema import AUDITED


@pytest.fixture(scope="module")
def raw():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, pq.read_table(f"{folder}/observations.parquet").to_pylist()


def _allowed(values, p):
    n = len(values)
    lo, hi = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
    return values[max(lo, 1) - 1 : hi]


def _count(column_values, lower, upper):
    return sum(1 for v in column_values if v is not None and (math.isnan(v) or v < lower or v > upper))


def test_outlier_counts_between_widest_and_narrowest_fences(spark, raw):
    folder, rows = raw
    got = {r["column_name"]: r["outliers"] for r in q.outlier_counts(spark, folder).collect()}
    for c in AUDITED:
        col = [r[c] for r in rows]
        vals = sorted(v for v in col if v is not None and not math.isnan(v))
        q1s, q3s = _allowed(vals, 0.25), _allowed(vals, 0.75)
        wide = (min(q1s) - 1.5 * (max(q3s) - min(q1s)), max(q3s) + 1.5 * (max(q3s) - min(q1s)))
        narrow = (max(q1s) - 1.5 * (min(q3s) - max(q1s)), min(q3s) + 1.5 * (min(q3s) - max(q1s)))
        assert _count(col, *wide) <= got[c] <= _count(col, *narrow), c
