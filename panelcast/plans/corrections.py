"""Stored days corrected by what the API answered later.

A first reading can be partial or early. A later answer for the same location and
day replaces each measure that it has; one that it lacks keeps the stored value.
The corrected day is appended as its latest revision, so earlier ones stay for
audits, and a second run finds nothing newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import history as hist
from panelcast.operators.current import current_rows
from panelcast.schema import HISTORY_COLUMNS, MEASURES, OBSERVATION_FIELDS
from panelcast.session import materialize
from panelcast.sources.payloads import flatten_daily_payloads, latest_per_day

SOURCE = "correction"


def corrections(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Current rows that later answers change, as they should be, with the names of the changed measures.

    NULL or NaN to a number is a change. Days that the history lacks are left out.
    """
    fetched = latest_per_day(flatten_daily_payloads(responses, keep=["fetched_at"]), keep_fetch=True)
    fetched = fetched.select("location_id", "date", "fetched_at", F.struct("city", *MEASURES).alias("new"))
    rows = current_rows(history).join(fetched, ["location_id", "date"]).where(F.col("fetched_at") > F.col("loaded_at"))
    merged = {m: F.coalesce(F.col(f"new.{m}"), F.col(m)) for m in MEASURES}
    names = F.array(*(F.when(~F.col(m).eqNullSafe(merged[m]), F.lit(m)) for m in MEASURES))
    rows = rows.withColumn("changed", F.array_compact(names)).where(F.size("changed") > 0)
    rows = rows.withColumns(merged | {"city": F.col("new.city"), "loaded_at": F.col("fetched_at")})
    return rows.select(*OBSERVATION_FIELDS, "location_id", "loaded_at", "changed")


def correct_history(responses: DataFrame, history_path: str) -> DataFrame:
    """Append the corrections that `responses` hold to the stored history; returns them.

    Only the months that answers cover are read. The history may be rewritten meanwhile.
    """
    spark = responses.sparkSession
    span = responses.select(F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    months = [r[0] for r in span.select(F.date_format("m", "yyyy-MM")).distinct().collect()]
    history = hist.read_history(spark, history_path).where(F.col(hist.DAY_MONTH).isin(months))
    found = materialize(corrections(history, responses), "corrections")
    hist.append_history(hist.as_history_text(found.withColumn("source_file", F.lit(SOURCE)).select(*HISTORY_COLUMNS)), history_path)
    return found
