"""Structured Streaming loads on hand-built landing files (all rows made up for the test)."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from panelcast.schema import INTEGER_MEASURES, MEASURES
from panelcast.sources import tables
from panelcast.streaming.response_stream import merge_latest, read_latest_rows, start_response_stream

LINE = "Gababa,{day},30.3,17.4,31.4,18.1,12.5,12.5,63,6.9,{gust},180,{loc}"


def _land(folder, name, lines, landed):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "file_name": [name] * len(lines),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
        "line": lines,
        "landed_at": pa.array([landed] * len(lines), pa.timestamp("us")),
    })
    path = os.path.join(folder, f"{landed:%Y%m%d%H%M%S}-{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (landed.timestamp(), landed.timestamp()))


def test_response_stream_keeps_latest_fetch(spark, tmp_path):
    folder = str(tmp_path / "responses")
    os.makedirs(folder)
    arrays = ["temperature_2m_max", "temperature_2m_min", "apparent_temperature_max",
              "apparent_temperature_min", "precipitation_sum", "rain_sum", "weathercode",
              "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant"]

    def answer(rid, high, fetched):
        daily = {"time": ["2026-08-01"], **{a: [high if a == "temperature_2m_max" else 1] for a in arrays}}
        return {"response_id": rid, "location_id": 1, "city": "A", "start_date": dt.date(2026, 8, 1),
                "end_date": dt.date(2026, 8, 1), "status": 200, "body": json.dumps({"daily": daily}),
                "error": None, "fetched_at": fetched}

    schema = pa.schema([("response_id", pa.int64()), ("location_id", pa.int64()), ("city", pa.string()),
                        ("start_date", pa.date32()), ("end_date", pa.date32()), ("status", pa.int32()),
                        ("body", pa.string()), ("error", pa.string()), ("fetched_at", pa.timestamp("us"))])
    run = dict(rows_path=str(tmp_path / "rows"), quarantine_path=str(tmp_path / "q"),
               checkpoint_path=str(tmp_path / "ck"))
    for i, (rid, high) in enumerate([(1, 20.0), (2, 25.0)]):
        fetched = dt.datetime(2026, 8, 1, 1 + i)
        pq.write_table(pa.Table.from_pylist([answer(rid, high, fetched)], schema), f"{folder}/r{i}.parquet")
        start_response_stream(spark, folder, **run).awaitTermination()
    got = read_latest_rows(spark, run["rows_path"]).collect()
    assert [(r["date"], r["temperature_2m_max"]) for r in got] == [(dt.date(2026, 8, 1), 25.0)]
    # The earlier fetch is gone from the table, not only from what readers make of it.
    assert tables.read_version(spark, run["rows_path"]).count() == 1


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    path = str(tmp_path / "rows")

    def merge(*rows):
        """(response_id, day, high) of location 1; fetched in the order of ids."""
        full = [(rid, 1, "A", dt.datetime(2026, 9, 1, rid), dt.date.fromisoformat(day), high, *[1.0] * 9) for rid, day, high in rows]
        columns = "response_id long, location_id long, city string, fetched_at timestamp_ntz, date date, " + ", ".join(
            f"{m} double" for m in MEASURES)
        typed = spark.createDataFrame(full, columns).withColumns({m: F.col(m).cast("int") for m in INTEGER_MEASURES})
        merge_latest(typed, path)

    merge((1, "2026-07-31", 10.0), (2, "2026-08-01", 11.0), (3, "2026-08-02", 12.0))
    july = [p for p in tables.table_state(spark, path).parts if "2026-07" in p]
    merge((5, "2026-08-01", 15.0), (0, "2026-08-02", 9.0), (4, "2026-09-01", 14.0))
    merge((5, "2026-08-01", 15.0))
    assert [p for p in tables.table_state(spark, path).parts if "2026-07" in p] == july
    found = {str(r["date"]): r["temperature_2m_max"] for r in read_latest_rows(spark, path).collect()}
    assert found == {"2026-07-31": 10.0, "2026-08-01": 15.0, "2026-08-02": 12.0, "2026-09-01": 14.0}
    assert tables.read_version(spark, path).count() == 4
