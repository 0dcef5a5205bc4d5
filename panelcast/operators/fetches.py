"""Days that are still to be fetched, per active location.

missing_fetches looks at the answers alone. Its fetch window runs from the least to the greatest requested start day.
Each response is expanded to the days of its requested range; one aggregate
per (location, day) then says whether any accepted answer covers the day
and what the latest request covering it returned.

plan_backfill subtracts all that is held, by history or answers, from the days
that are due, and returns what is left as ranges to request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import valid_day
from panelcast.functions import sqltext as _sql
from panelcast.operators.current import current_rows
from panelcast.schema import MEASURES
from panelcast.sources.payloads import classify


def fetch_window(responses: DataFrame):
    """(first, last) requested start day; two dates reach the driver."""
    row = responses.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi")).first()
    return row["lo"], row["hi"]


def covered_days(responses: DataFrame) -> DataFrame:
    """Per (location_id, day): accepted coverage and the status of the latest covering request."""
    expanded = classify(responses).select(
        "location_id",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
        F.col("reason").isNull().alias("accepted"),
        "fetched_at",
        "response_id",
        "status",
    )
    return expanded.groupBy("location_id", "date").agg(
        F.max(F.col("accepted").cast("int")).alias("accepted"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )


def missing_fetches(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per active location and window day with no accepted answer."""
    lo, hi = fetch_window(responses)
    if lo is None:
        return locations.where(F.lit(False)).select(
            "location_id", "city", F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("int").alias("last_status"),
        )
    days = locations.where(F.col("active")).select(
        "location_id", "city", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date")
    )
    cover = covered_days(responses)
    joined = days.join(cover, ["location_id", "date"], "left")
    return joined.where(F.coalesce(F.col("accepted"), F.lit(0)) == 0).select(
        "location_id", "city", "date", F.col("last_status").cast("int").alias("last_status")
    )


def plan_backfill(locations: DataFrame, observations: DataFrame, responses: DataFrame) -> DataFrame:
    """The longest ranges of days, for each active location, that neither history nor answers hold.

    Due is every day from the location's added_on to the latest valid day of all
    observations. A day is held if its current row has any measure, or if an accepted
    answer covers it. Held days are ranges, and one window over a location's ranges in
    order finds the gaps between them, so no calendar is built. Ranges of a
    location neither overlap nor touch.
    """
    has_measure = reduce(lambda a, b: a | b, (F.col(m).isNotNull() for m in MEASURES))
    held = current_rows(observations, MEASURES).where(has_measure).select("location_id", F.col("date").alias("first"), F.col("date").alias("last"))
    answered = classify(responses).where(F.col("reason").isNull() & (F.col("start_date") <= F.col("end_date")))
    held = held.unionByName(answered.select("location_id", F.col("start_date").alias("first"), F.col("end_date").alias("last")))

    latest = observations.agg(F.max(valid_day(F.col("date")))).first()[0]
    due = locations.where("active").withColumn("latest", F.lit(latest).cast("date")).where(F.col("added_on") <= F.col("latest"))
    # The days around the due ones close the first and the last gap.
    ends = due.select("location_id", F.explode(F.array(F.date_sub("added_on", 1), F.date_add("latest", 1))).alias("first"))
    ranges = held.unionByName(ends.withColumn("last", F.col("first")))
    before = Window.partitionBy("location_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ranges.withColumn("start_date", F.date_add(F.max("last").over(before), 1)).withColumn("end_date", F.date_sub("first", 1))
    gaps = gaps.select("location_id", "start_date", "end_date").where(F.col("start_date") <= F.col("end_date"))
    # Held days outside the due ones may leave gaps there, which are cut off.
    found = gaps.join(due, "location_id").withColumns(
        {"start_date": F.greatest("start_date", "added_on"), "end_date": F.least("end_date", "latest")}
    )
    return found.where(F.col("start_date") <= F.col("end_date")).select(
        "location_id", "city", "latitude", "longitude", "timezone", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
    )


# Reference SQL (DuckDB, raw tables as views, and `accepted`, the answers that can be loaded).

PLAN_BACKFILL_SQL = f"""WITH {_sql.CURRENT_ROWS_CTE},
due AS (
  SELECT l.*, unnest(generate_series(added_on, (SELECT max(day) FROM parsed), INTERVAL 1 DAY))::DATE AS day
  FROM locations l WHERE active
),
open AS (
  SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INT AS run FROM due d
  WHERE NOT EXISTS (SELECT 1 FROM current_rows c WHERE c.location_id = d.location_id AND c.date = d.day
                    AND coalesce({', '.join(f'{m}::DOUBLE' for m in MEASURES)}) IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.location_id = d.location_id AND d.day BETWEEN a.start_date AND a.end_date)
)
SELECT location_id, city, latitude, longitude, timezone, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
FROM open GROUP BY location_id, city, latitude, longitude, timezone, run"""
