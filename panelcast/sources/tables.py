"""Table access and a versioned layout that replaces and extends tables without deleting.

A stored table is a folder with one sub-folder per write and a small log,
`_versions`. Its parts are these sub-folders or, if a write was partitioned, their
partitions. A commit adds parts to the table and names those that it replaces: an
append replaces none, a full write replaces all, and a rewrite replaces what it has
read, down to single partitions. Readers take the parts that are live by the log, so
they see whole commits only. A job that fails half way leaves the table as it was, and
no run ever deletes files. Pruning is left to the operator of the storage.

Writers need no lock. Rows appended while a table is being rewritten stay live,
since the rewrite doesn't name them. If two rewrites replace the same part,
only the first in the log counts; the other raises WriteConflict and changes
nothing. Whichever counts, each committed row stays in the table exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schema import HISTORY_SCHEMA, OBSERVATION_FIELDS

LOG = "_versions"

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        # One more than the largest number that the writer saw: no clock decides the order.
        T.StructField("number", T.LongType()),
        T.StructField("adds", T.ArrayType(T.StringType())),
        T.StructField("replaces", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)


class WriteConflict(RuntimeError):
    """Another writer replaced what this one has read; run it again on the new state."""


@dataclass(frozen=True)
class TableState:
    """What the log says about a table.

    `parts` are its live sub-folders or partitions, each with the note of its commit.
    `version` and `note` are those of the last commit that replaced any (or the first
    one), `last_note` that of the last commit of any kind. Commits in `void` came too late.
    """

    parts: dict[str, str]
    version: str | None = None
    note: str | None = None
    number: int = 0
    last_note: str | None = None
    void: frozenset[str] = frozenset()

    def only(self, keep: Callable[[str], bool]) -> TableState:
        """The same state with those parts that `keep` takes by name."""
        return replace(self, parts={part: note for part, note in self.parts.items() if keep(part)})


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as one parquet file or folder under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table `name` of a folder of parquet tables."""
    return spark.read.parquet(table_path(root, name))


def new_version_id() -> str:
    """A version id that sorts by creation time and never repeats."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_state(spark: SparkSession, path: str) -> TableState:
    """The state of the table at `path` after all commits so far.

    Each commit is one small row, so the log is read whole by the driver.
    """
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{path.rstrip('/')}/{LOG}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = []
    return _replay(log)


def _replay(log) -> TableState:
    state, void = TableState({}), set()
    for commit in sorted(log, key=lambda c: (c["number"], c["version"])):
        state = replace(state, number=commit["number"])
        if not set(commit["replaces"]) <= state.parts.keys():
            void.add(commit["version"])
            continue
        state = state.only(lambda part: part not in commit["replaces"])
        state = replace(state, parts=state.parts | dict.fromkeys(commit["adds"], commit["note"]), last_note=commit["note"])
        if commit["replaces"] or state.version is None:
            state = replace(state, version=commit["version"], note=commit["note"])
    return replace(state, void=frozenset(void))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The last full write or rewrite of the table at `path`, or None without any commit."""
    return table_state(spark, path).version


def current_note(spark: SparkSession, path: str) -> str | None:
    """The note of the last full write or rewrite, or None."""
    return table_state(spark, path).note


def version_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/version={version}"


def commit_version(
    spark: SparkSession, path: str, version: str, replaces: Iterable[str] = (), note: str = "", adds: Iterable[str] | None = None
) -> None:
    """Put the written parts (by default the sub-folder `version`) in place of `replaces`: one tiny append to the log."""
    stamp, number = datetime.now(timezone.utc).replace(tzinfo=None), table_state(spark, path).number + 1
    row = (version, number, [version] if adds is None else list(adds), list(replaces), stamp, note)
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{LOG}")
    if replaces and version in table_state(spark, path).void:
        raise WriteConflict(f"{path} was rewritten by another job; {version} is not part of it")


def _write_parts(df: DataFrame, path: str, version: str, partition_by: str | None) -> list[str]:
    """Write the sub-folder `version`; returns the parts that it holds."""
    folder, writer = version_path(path, version), df.write.mode("errorifexists")
    if partition_by is None:
        writer.parquet(folder)
        return [version]
    writer.partitionBy(partition_by).parquet(folder)
    # Only names of partitions are read.
    values = df.sparkSession.read.schema(df.schema).parquet(folder).select(partition_by).distinct().collect()
    return sorted(f"{version}/{partition_by}={value[0]}" for value in values)


def write_version(
    df: DataFrame,
    path: str,
    version: str | None = None,
    note: str = "",
    partition_by: str | None = None,
    replaces: Iterable[str] | None = None,
) -> str:
    """Write `df` in place of the table's content and commit it; returns its version.

    A job that rewrites what it has read passes the `parts` of that state as
    `replaces`, so rows appended since then stay. By default all that the table
    holds when the write starts is replaced.
    """
    spark, version = df.sparkSession, version or new_version_id()
    replaces = table_state(spark, path).parts if replaces is None else replaces
    commit_version(spark, path, version, replaces, note, _write_parts(df, path, version, partition_by))
    return version


def read_version(
    spark: SparkSession, path: str, schema: T.StructType | None = None, state: TableState | None = None
) -> DataFrame:
    """Read the table at `path` as of now, or the parts of `state`; without any, there are no rows of `schema`."""
    found = state or table_state(spark, path)
    if not found.parts:
        if schema is None or (state is None and found.version is None):
            raise FileNotFoundError(f"no committed version under {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    # With the table as base path, each sub-folder's name is a partition value, which is no part of the rows.
    stored = reader.option("basePath", path).parquet(*(version_path(path, part) for part in found.parts))
    return stored.drop("version")


def append_to_version(df: DataFrame, path: str, partition_by: str | None = None, note: str = "append") -> TableState:
    """Add the rows of `df` to the table at `path`, also while another job rewrites it; returns what was added."""
    version = new_version_id()
    adds = _write_parts(df, path, version, partition_by)
    commit_version(df.sparkSession, path, version, note=note, adds=adds)
    return TableState(dict.fromkeys(adds, note))


def read_raw_csv(
    spark: SparkSession, path: str, header: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """Scan a folder of raw history CSV files.

    With the default fixed schema (the twelve observation fields, the day
    kept as text) nothing is inferred and bad numbers become NULL; pass
    `schema=False` to infer types as a one-off exploration would.
    """
    reader = spark.read.option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if schema is False:
        return reader.option("inferSchema", "true").csv(path)
    if schema is None:
        schema = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name in OBSERVATION_FIELDS])
    return reader.schema(schema).option("quote", '"').option("escape", '"').csv(path)


def query_weather(df: DataFrame, sql: str, view: str = "weather") -> DataFrame:
    """Run SQL over `df` exposed as the temporary view `weather`."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
