"""Parsing queries against straightforward Python versions over whole tables."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from panelcast import queries as q

ARRAYS = ["time", "temperature_2m_max", "temperature_2m_min", "apparent_temperature_max",
          "apparent_temperature_min", "precipitation_sum", "rain_sum", "weathercode",
          "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant"]
INTS = {"weathercode", "wind_direction_10m_dominant"}


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reason(r):
    if r["status"] is None:
        return "no_response"
    if r["status"] != 200:
        return "http_error"
    try:
        body = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "bad_json"
    daily = body.get("daily")
    if not isinstance(daily, dict) or any(not isinstance(daily.get(a), list) for a in ARRAYS):
        return "missing_field"
    if len({len(daily[a]) for a in ARRAYS}) != 1:
        return "length_mismatch"
    return None


def _day(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _num(v, name):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if name in INTS:
        return int(v) if float(v).is_integer() else None
    return float(v)


def _norm(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_rejected_payloads(spark, folder):
    expected = sorted(
        (r["response_id"], r["location_id"], r["city"], r["status"], _reason(r))
        for r in _table(folder, "responses") if _reason(r) is not None
    )
    got = sorted(tuple(r) for r in q.rejected_payloads(spark, folder).collect())
    assert got == expected


def test_flatten_daily_payloads(spark, folder):
    expected = []
    for r in _table(folder, "responses"):
        if _reason(r) is not None:
            continue
        daily = json.loads(r["body"])["daily"]
        for i in range(len(daily["time"])):
            expected.append(_norm((r["response_id"], r["location_id"], r["city"], _day(daily["time"][i]),
                                   *[_num(daily[a][i], a) for a in ARRAYS[1:]])))
    got = [_norm(r) for r in q.flatten_daily_payloads(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _split(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f.replace('"', ""))
    return out


def _valid_day(text):
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _typed(text, integer):
    t = text.strip()
    if t == "" or t.lower() == "null":
        return True, None
    try:
        return True, (int(t) if integer else float(t))
    except ValueError:
        return False, None


def test_missing_fetches(spark, folder):
    responses = _table(folder, "responses")
    lo = min(r["start_date"] for r in responses)
    hi = max(r["start_date"] for r in responses)
    expected = []
    for loc in _table(folder, "locations"):
        if not loc["active"]:
            continue
        mine = [r for r in responses if r["location_id"] == loc["location_id"]]
        day = lo
        while day <= hi:
            cover = [r for r in mine if r["start_date"] <= day <= r["end_date"]]
            if not any(_reason(r) is None for r in cover):
                last = max(cover, key=lambda r: (r["fetched_at"], r["response_id"]), default=None)
                expected.append((loc["location_id"], loc["city"], day, last["status"] if last else None))
            day += dt.timedelta(days=1)
    got = sorted(tuple(r) for r in q.missing_fetches(spark, folder).collect())
    assert got == sorted(expected)


def test_daily_batch_keeps_latest_accepted_fetch(spark, folder):
    from panelcast.sources.payloads import daily_batch
    from panelcast.sources.tables import read_table

    best = {}
    for r in _table(folder, "responses"):
        if _reason(r) is not None:
            continue
        daily = json.loads(r["body"])["daily"]
        for i in range(len(daily["time"])):
            day = _day(daily["time"][i])
            if day is None:
                continue
            rank = (r["fetched_at"], r["response_id"])
            key = (r["location_id"], day)
            if key not in best or rank > best[key][0]:
                values = [_num(daily[a][i], a) for a in ARRAYS[1:]]
                best[key] = (rank, _norm((r["city"], day, *values, r["location_id"])))
    expected = sorted((v for _, v in best.values()), key=str)
    got = [_norm(r) for r in daily_batch(read_table(spark, folder, "responses")).collect()]
    assert sorted(got, key=str) == expected
