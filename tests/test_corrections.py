"""Corrections, backfill plans and stored fences on hand-worked rows (all made up for the test)."""

import datetime as dt
import json
import math
import random

import duckdb
import pytest

from panelcast import queries as q
from panelcast.operators import fetches
from panelcast.plans import fences
from panelcast.schema import PAYLOAD_ARRAYS
from panelcast.sources import tables
from panelcast.sources.payloads import classify
from tests.compare import _norm
from tests.rows import history, obs, responses

DAY = dt.date(2026, 8, 1)


def _body(**values):
    """An answer for two days; every measure is 1 unless given."""
    arrays = {a: [1, 1] for a in PAYLOAD_ARRAYS} | {"time": ["2026-08-01", "2026-08-02"]} | values
    return json.dumps({"daily": arrays})


def test_backfill_ranges_of_small_tables(spark):
    place = lambda i, added, active=True: (i, f"C{i}", 1.0, 2.0, "UTC", active, added)
    locations = spark.createDataFrame(
        [place(1, DAY), place(2, DAY), place(3, DAY, False), place(4, dt.date(2026, 8, 9)), place(5, dt.date(2026, 9, 1))],
        "location_id long, city string, latitude double, longitude double, timezone string, active boolean, added_on date",
    )
    blank = dict(tmax=None, tmin=None, amax=None, amin=None, prcp=None, rain=None, code=None, wind=None, gust=None, wdir=None)
    stored = [obs(date=d) for d in ("2026-07-20", "2026-08-04", "2026-08-05", "2026-08-10")] + [obs(date="2026-08-07", **blank), obs(date="bad")]
    answers = responses(spark, [(1, 200, _body()), (2, 404, _body())])  # location 1, the first two days
    rows = fetches.plan_backfill(locations, history(spark, stored), answers).collect()
    found = sorted((r["location_id"], r["start_date"].day, r["end_date"].day, r["days"]) for r in rows)
    assert found == [(1, 3, 3, 1), (1, 6, 9, 4), (2, 1, 10, 10), (4, 9, 10, 2)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_backfill_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("locations", "observations"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    accepted = classify(tables.read_table(spark, folder, "responses")).where("reason IS NULL")
    accepted = accepted.select("location_id", "start_date", "end_date").toPandas()
    con.register("accepted", accepted)
    expected = con.execute(fetches.PLAN_BACKFILL_SQL).fetchall()
    key = lambda row: tuple(map(str, row))
    assert sorted((_norm(tuple(r)) for r in q.plan_backfill(spark, folder).collect()), key=key) == sorted(map(_norm, expected), key=key)
