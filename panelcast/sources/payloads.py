"""Raw API answers: accept or reject each one, and flatten accepted ones to days.

An answer is accepted when its status is 200 and its body is a JSON object
whose `daily` object holds the eleven daily arrays, all of equal length.
Anything else is rejected whole, with the first reason that applies, so one
bad location never stops the others. Array elements keep their JSON type, so a
JSON null, a quoted number or anything else that is no number becomes NULL
instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.schema import INTEGER_MEASURES, MEASURES, PAYLOAD_ARRAYS

# Reasons a response cannot be loaded, in the order they are tested.
REJECT_REASONS = ["no_response", "http_error", "bad_json", "missing_field", "length_mismatch"]

# Name of each observation measure in the API's daily object.
API_NAME = {m: ("weathercode" if m == "weather_code" else m) for m in MEASURES}

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The part of a body that is read: the daily arrays, elements with their JSON type.
_DAILY_SCHEMA = "struct<" + ", ".join(f"{a}: array<variant>" for a in PAYLOAD_ARRAYS) + ">"


def _all_equal(values: list[Column]) -> Column:
    cond = None
    for v in values[1:]:
        eq = v == values[0]
        cond = eq if cond is None else cond & eq
    return cond


def classify(responses: DataFrame) -> DataFrame:
    """Add `reason` (NULL for accepted answers) and `_daily`, the typed daily arrays.

    The body is parsed as the only element of an array, since a parser would
    otherwise stop after the first object and take any text behind it.
    """
    # Generating the parse as a one-row inline keeps it a single evaluation:
    # predicates on its fields cannot be pushed below a generator and copied.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = responses.select("*", F.inline(F.array(F.struct(whole.alias("_body")))))
    alone = F.size(F.try_variant_get("_body", "$", "array<variant>")) == 1
    parse = F.struct(
        F.coalesce(alone & F.json_object_keys("body").isNotNull(), F.lit(False)).alias("_object"),
        F.try_variant_get("_body", "$[0].daily", _DAILY_SCHEMA).alias("_daily"),
    )
    parsed = parsed.select("*", F.inline(F.array(parse))).drop("_body")
    arrays = [F.col("_daily")[a] for a in PAYLOAD_ARRAYS]
    missing = F.col("_daily").isNull()
    for arr in arrays:
        missing = missing | arr.isNull()
    reason = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(~F.col("_object"), "bad_json")
        .when(missing, "missing_field")
        .when(~_all_equal([F.size(a) for a in arrays]), "length_mismatch")
    )
    return parsed.withColumn("reason", reason)


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """One row per response that cannot be loaded, with its reason."""
    return classify(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "location_id", "city", "status", "reason"
    )


def _element(value: Column, measure: str) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    number = F.when(is_number, F.try_variant_get(value, "$", "double"))
    if measure not in INTEGER_MEASURES:
        return number
    # An integer field takes any integral JSON number (3 or 3.0) within int range.
    integral = (number == F.floor(number)) & (F.abs(number) <= 2147483647)
    return F.when(integral, number.cast("int"))


def flatten_daily_payloads(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array position of every accepted response.

    `date` is `time[i]` when it is a valid yyyy-MM-dd day, else NULL; measures
    are element i of their arrays. Columns named in `keep` are carried from
    the response row after response_id, location_id and city.
    """
    keep = keep or []
    accepted = classify(responses).where(F.col("reason").isNull())
    zipped = F.arrays_zip(*[F.col("_daily")[a].alias(a) for a in PAYLOAD_ARRAYS])
    days = accepted.select("response_id", "location_id", "city", *keep, F.inline(zipped))
    time = F.when(F.schema_of_variant("time") == "STRING", F.try_variant_get("time", "$", "string"))
    day = F.when(time.rlike(DAY_PATTERN), F.try_to_date(time, "yyyy-MM-dd"))
    return days.select(
        "response_id",
        "location_id",
        "city",
        *keep,
        day.alias("date"),
        *[_element(F.col(API_NAME[m]), m).alias(m) for m in MEASURES],
    )


def latest_per_day(rows: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """One row per (location_id, date): the greatest fetched_at, ties to the greater response_id.

    One aggregate keyed by location and day; its partial step folds retries
    and overlapping catch-up ranges before the shuffle. `keep_fetch` adds fetched_at.
    """
    dated = rows.where(F.col("date").isNotNull())
    payload = F.struct("city", *MEASURES)
    best = dated.groupBy("location_id", "date").agg(
        F.max(F.struct("fetched_at", "response_id", payload.alias("p"))).alias("_b")
    )
    return best.select(
        F.col("_b.p.city").alias("city"),
        "date",
        *[F.col(f"_b.p.{m}").alias(m) for m in MEASURES],
        "location_id",
        *([F.col("_b.fetched_at")] if keep_fetch else []),
    )


def daily_batch(responses: DataFrame) -> DataFrame:
    """The day's batch: one row per (location_id, date) from the latest covering answer."""
    return latest_per_day(flatten_daily_payloads(responses, keep=["fetched_at"]))
