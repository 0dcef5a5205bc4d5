"""The current history: one row per location and day, latest revision first.

The raw history receives exact copies, replays loaded an hour later and
revisions loaded days later. The current row of a (location_id, day) is the
one with the latest `loaded_at`; rows loaded at the same instant are ordered
column by column in table order, NULL after every value, and the least wins.

The choice is a first-row-per-key window. Rows are dealt out by location before
they are sorted, into parts of bounded size, so a task holds few locations at a
time however large the history is. A series that outgrows memory is sorted on disk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import valid_day
from panelcast.functions.sqltext import CURRENT_ROWS_CTE
from panelcast.schema import HISTORY_COLUMNS
from panelcast.session import in_small_parts


def with_valid_day(observations: DataFrame, name: str = "date") -> DataFrame:
    """Replace the date text by its valid day (NULL when malformed)."""
    return observations.withColumn(name, valid_day(F.col("date")))


def current_rows(observations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current revision of every (location_id, valid day) of a raw history.

    Rows without a valid day are dropped. All fifteen history columns are kept,
    with `date` read as a date and every value copied unchanged.

    `columns` narrows the result to the named columns (keys always kept).
    Columns after the last named one in table order can only break ties
    between rows that agree on every named column, so they are left out of
    the ordering and never read or shuffled; with keys alone no ordering is
    needed and the result is the distinct keys.
    """
    cols = [c for c in HISTORY_COLUMNS if c in observations.columns]
    keys = ["location_id", "date"]
    wanted = cols if columns is None else [c for c in cols if c in set(columns) | set(keys)]
    payload = [c for c in wanted if c not in keys]
    dated = observations.withColumn("_day", valid_day(F.col("date"))).where(
        F.col("_day").isNotNull()
    )
    if not payload:
        return dated.select("location_id", F.col("_day").alias("date")).distinct().select(*wanted)
    last = max(cols.index(c) for c in payload)
    ties = [c for c in cols[: last + 1] if c != "loaded_at"]
    read = [c for c in observations.columns if c in {*wanted, *ties, "location_id", "loaded_at"} - {"date"}]
    # The text of the day breaks ties as well.
    dated = in_small_parts(dated.select(*read, "date", "_day"), "location_id", observations)
    order = [F.desc_nulls_last("loaded_at")] + [F.asc_nulls_last(c) for c in ties]
    latest_first = Window.partitionBy("location_id", "_day").orderBy(*order)
    first = dated.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1)
    return first.select(*[F.col("_day").alias("date") if c == "date" else c for c in wanted])


# Reference SQL (DuckDB, raw tables as views): the current history.
CURRENT_ROWS_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT * FROM current_rows"
