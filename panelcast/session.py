"""Where jobs keep their own files.

Jobs that write intermediate or output tables without an explicit path use a
fresh folder under the session's checkpoint folder (`spark.checkpoint.dir`),
which a cluster points at shared storage that survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import new_version_id

#: Rows that one task sorts or groups at once, about.
PART_ROWS = 250_000
#: With more parts, a task that deals rows out would sort them in memory first.
MOST_PARTS = 200


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name`, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast/{name}/{new_version_id()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as parquet under a fresh work folder and read it back.

    This cuts the lineage: later actions start from the stored columns, and a
    lost executor costs a re-read instead of a recomputation. Parquet keeps
    the columnar scan, unlike an RDD checkpoint.
    """
    path = work_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_parts(rows: DataFrame, key: str, like: DataFrame | None = None) -> DataFrame:
    """`rows` dealt out by `key` into parts that don't grow with the table, up to MOST_PARTS of them.

    Windows and groups within `key` then need no further shuffle, and no task sorts a
    whole split of a large file. `like` has about as many rows and is quicker to count,
    as a stored table is: its file footers tell.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(MOST_PARTS, max(least, (like or rows).count() // PART_ROWS)), key)
