"""Continuously load landed daily CSV lines into the history, exactly once.

The landing zone holds one file per landing, each with the rows of the
landing-lines table (file_name, line_no, line, landed_at). The stream picks
files up in arrival order and, per micro-batch, quarantines bad lines and
appends the good ones whose (location_id, day) the history lacks, the
earliest landing of a key winning. Progress lives in the checkpoint: after a
stop, a restart resumes with the first unprocessed file. A micro-batch that
is replayed after a crash finds its keys already stored and appends nothing,
so the history holds each key once however the stream was cut into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.plans.ingest import append_landed_lines
from panelcast.schema import LANDING_SCHEMA

# By default a file stream skips files much older than the newest one it has
# read, so a backfill would be lost.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the load; with `available_now` it stops once the landed files are done."""

    def load(batch: DataFrame, batch_id: int) -> None:
        append_landed_lines(batch, history_path, quarantine_path)

    writer = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_path)
        .queryName("landing_to_history")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
