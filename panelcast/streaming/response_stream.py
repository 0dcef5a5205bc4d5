"""Continuously turn arriving API answers into daily batch rows.

Each micro-batch quarantines rejected answers and merges the days of accepted ones
into a table that is partitioned by month and holds one row per location and day:
that of the greatest fetched_at, ties to the greater response_id. Only the months
that the batch touches are rewritten, so reading is a plain scan however many
fetches there were. A replayed micro-batch merges the same rows and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.history import DAY_MONTH, month_of
from panelcast.schema import DAILY_BATCH_SCHEMA, RESPONSE_SCHEMA
from panelcast.sources import tables
from panelcast.streaming.landing_stream import ANY_AGE
from panelcast.sources.payloads import flatten_daily_payloads, rejected_payloads


# What readers see of a stored row; which answer it comes from is stored too.
ROWS_SCHEMA = T.StructType(DAILY_BATCH_SCHEMA.fields + [T.StructField(DAY_MONTH, T.StringType())])


def response_stream(spark: SparkSession, responses_dir: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(responses_dir)


def start_response_stream(
    spark: SparkSession,
    responses_dir: str,
    rows_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once the arrived answers are done."""

    def load(batch: DataFrame, batch_id: int) -> None:
        tables.append_to_version(rejected_payloads(batch), quarantine_path)
        rows = flatten_daily_payloads(batch, keep=["fetched_at"]).where(F.col("date").isNotNull())
        merge_latest(rows, rows_path)

    writer = (
        response_stream(spark, responses_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_path)
        .queryName("responses_to_rows")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def merge_latest(rows: DataFrame, rows_path: str) -> None:
    """Merge flattened answer rows into the stored ones, month by month; the latest fetch of a day wins."""
    spark = rows.sparkSession
    rows = rows.withColumn(DAY_MONTH, F.date_format("date", "yyyy-MM"))
    months = {r[0] for r in rows.select(DAY_MONTH).distinct().collect()}
    touched = tables.table_state(spark, rows_path).only(lambda part: month_of(part) in months)
    if touched.parts:
        rows = rows.unionByName(tables.read_version(spark, rows_path, rows.schema, touched))
    ranked = Window.partitionBy("location_id", "date").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    winners = rows.withColumn("_rank", F.row_number().over(ranked)).where("_rank = 1").drop("_rank")
    tables.write_version(winners.hint("rebalance", DAY_MONTH), rows_path, note="merge", partition_by=DAY_MONTH, replaces=touched.parts)


def read_latest_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """One row per (location_id, date): the latest fetch."""
    return tables.read_version(spark, rows_path, ROWS_SCHEMA).select(*DAILY_BATCH_SCHEMA.names)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected answers, once each even when a micro-batch was replayed."""
    return tables.read_version(spark, quarantine_path).distinct()
