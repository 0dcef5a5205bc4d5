"""Small hand-built histories for edge-case tests (all values made up for the tests)."""

import datetime as dt

from panelcast.schema import HISTORY_SCHEMA, LANDING_SCHEMA, RESPONSE_SCHEMA

T0 = dt.datetime(2024, 1, 2, 0, 30)


def obs(city="A", date="2024-01-01", tmax=20.0, tmin=10.0, amax=20.0, amin=10.0, prcp=0.0, rain=0.0,
        code=1, wind=5.0, gust=10.0, wdir=90, loc=1, src="f.csv", loaded=T0):
    return (city, date, tmax, tmin, amax, amin, prcp, rain, code, wind, gust, wdir, loc, src, loaded)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def landing(spark, lines, file_name="weather_20261101.csv", landed=T0):
    rows = [(file_name, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def responses(spark, rows):
    """rows: (response_id, status, body); other fields are fixed."""
    full = [
        (rid, 1, "A", dt.date(2026, 8, 1), dt.date(2026, 8, 2), status, body, None,
         dt.datetime(2026, 8, 1, 0, 0) + dt.timedelta(minutes=rid))
        for rid, status, body in rows
    ]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)
