"""Input that loads must not lose, misread or choke on. All rows are made up."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from panelcast.functions.exact import rounded_mean, rounded_sum
from panelcast.schema import LANDING_SCHEMA, PAYLOAD_ARRAYS
from panelcast.sources.payloads import flatten_daily_payloads, rejected_payloads
from panelcast.streaming.landing_stream import landing_stream

GOOD = "Aville,2024-05-01,30.5,20,31,19,0,0,3,10,20,180,7"


def test_answers_keep_json_types_and_end_where_they_end(spark):
    highs = [1.5, "30.5", None, "NaN", 3]
    daily = {a: highs if a != "time" else [f"2024-05-0{i}" for i in range(1, 6)] for a in PAYLOAD_ARRAYS}
    body = json.dumps({"daily": daily})
    rows = [(i, 1, "A", 200, b) for i, b in enumerate([body, body + " x", body + "," + body, "[1]", body + "\n"])]
    answers = spark.createDataFrame(rows, "response_id long, location_id long, city string, status int, body string")
    assert {r.response_id: r.reason for r in rejected_payloads(answers).collect()} == {1: "bad_json", 2: "bad_json", 3: "bad_json"}
    found = flatten_daily_payloads(answers).where("response_id = 0").orderBy("date").collect()
    assert [r.temperature_2m_max for r in found] == [1.5, None, None, None, 3.0]


def test_rounding_follows_one_rule_at_every_size(spark):
    sums = spark.createDataFrame([(0.0049999,)], "x double").agg(rounded_sum("x")).first()[0]
    large = spark.range(9300).select(F.lit(999_999_999.0).alias("x")).agg(rounded_sum("x"), rounded_mean("x")).first()
    assert sums == 0.0 and tuple(large) == (9300 * 999_999_999.0, 999_999_999.0)


def test_stream_loads_files_much_older_than_the_newest(spark, tmp_path):
    landed = str(tmp_path / "landed")
    for day, age in ((1, 0), (2, 40)):
        spark.createDataFrame([("f", day, GOOD, datetime(2024, 5, day))], LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        for name in set(os.listdir(landed)) - {"_SUCCESS"}:
            if not name.startswith(".") and os.path.getmtime(f"{landed}/{name}") > 1.7e9 and age:
                os.utime(f"{landed}/{name}", (1.6e9 - age * 86400,) * 2)
        found = landing_stream(spark, landed).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "progress"))
        found.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
