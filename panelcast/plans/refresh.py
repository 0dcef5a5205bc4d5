"""Writing the summaries and the daily full refresh.

Every table is written as a new version and committed only once its files
are in place (see panelcast.sources.tables), so a failure at any step leaves
the previous versions readable and nothing is ever deleted.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import quality
from panelcast.operators.dashboard import dashboard_page
from panelcast.operators.summaries import SUMMARY_TABLES, sorted_summary
from panelcast.plans.preprocess import PROCESSED_COLUMNS, preprocess
from panelcast.session import materialize
from panelcast.sources import tables

PROCESSED = "weather_processed"

# Columns of the processed table the summaries read.
SUMMARY_INPUTS = [
    "city", "date", "temperature_2m_max", "temperature_2m_min", "apparent_temperature_max",
    "rain_sum", "wind_speed_10m_max", "wind_gusts_10m_max",
]


def write_summaries(current: DataFrame, out_root: str) -> DataFrame:
    """Write all seven summaries of a dated current history; report rows per table.

    Each table is sorted by city and period, so readers of one city skip the rest.
    The report reads every table back, so its counts are what readers see.
    """
    spark = current.sparkSession
    version = tables.new_version_id()
    # The seven summaries share one input; cut its lineage once so each
    # aggregate starts from the stored rows instead of redoing the dedupe.
    current = materialize(current, "summary_input")
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in SUMMARY_TABLES}

    replaces = {name: tables.table_state(spark, path).parts for name, path in paths.items()}

    def write(name: str) -> None:
        out = tables.version_path(paths[name], version)
        sorted_summary(SUMMARY_TABLES[name](current)).write.mode("errorifexists").parquet(out)

    # Each summary is small next to its input, so the seven jobs run side by
    # side and keep the cluster busy; commits follow only when all succeeded.
    with ThreadPoolExecutor(max_workers=len(SUMMARY_TABLES)) as pool:
        list(pool.map(write, SUMMARY_TABLES))
    for name, path in paths.items():
        tables.commit_version(spark, path, version, replaces[name], note="summaries")
    return read_summary_counts(spark, out_root)


def read_summary(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The committed version of one summary table."""
    return tables.read_version(spark, f"{out_root.rstrip('/')}/{name}")


def read_page(spark: SparkSession, out_root: str, city: str, year: int) -> DataFrame:
    """All dashboard charts of one city and year, from the stored summaries alone."""
    return dashboard_page(lambda name: read_summary(spark, out_root, name), city, year)


def read_summary_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(table_name, rows) of the committed version of every summary."""
    counts = None
    for name in SUMMARY_TABLES:
        part = read_summary(spark, out_root, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def write_processed(processed: DataFrame, path: str) -> str:
    """Write the feature table if it passes the quality gate; returns its version.

    The checks are counted while the rows are written, so the table is computed
    once. If one fails, QualityGateError is raised and nothing is committed:
    readers keep the table that they had.
    """
    spark, counts = processed.sparkSession, Observation("quality_gate")
    replaces, version = tables.table_state(spark, path).parts, tables.new_version_id()
    gated = processed.observe(counts, *quality.series_checks()).select(*PROCESSED_COLUMNS)
    gated.write.mode("errorifexists").parquet(tables.version_path(path, version))
    quality.enforce(counts.get)
    tables.commit_version(spark, path, version, replaces, note="processed")
    return version


def refresh(raw: DataFrame, locations: DataFrame, out_root: str, rel_error: float = 0.01) -> DataFrame:
    """History -> preprocessing -> gated processed table -> seven summaries; reports rows per summary.

    A history that fails the gate changes no table under `out_root`.
    """
    path = f"{out_root.rstrip('/')}/{PROCESSED}"
    write_processed(preprocess(raw, locations, rel_error=rel_error), path)
    stored = tables.read_version(raw.sparkSession, path).select(*SUMMARY_INPUTS)
    return write_summaries(stored, out_root)
