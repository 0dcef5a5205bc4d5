"""Stored tables under appends, rewrites and failures (all rows made up for the test)."""

import pytest
from pyspark.sql import functions as F
from panelcast.sources import tables

LINE = "A,{day},20,10,20,10,0,0,1,5,10,90,1"


def _ids(spark, path):
    return sorted(r[0] for r in tables.read_version(spark, path).collect())


def test_rows_appended_during_a_rewrite_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_version(spark.range(3), path)
    tables.append_to_version(spark.range(3, 5), path)
    state = tables.table_state(spark, path)
    tables.append_to_version(spark.range(10, 12), path)
    rewritten = tables.read_version(spark, path, state=state).where("id <> 1")
    version = tables.write_version(rewritten, path, note="clean", replaces=state.parts)
    assert _ids(spark, path) == [0, 2, 3, 4, 10, 11]
    assert tables.current_version(spark, path) == version and tables.current_note(spark, path) == "clean"


def test_second_of_two_rewrites_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_version(spark.range(4), path)
    state = tables.table_state(spark, path)
    tables.write_version(spark.range(2), path, replaces=state.parts)
    with pytest.raises(tables.WriteConflict):
        tables.write_version(spark.range(9), path, replaces=state.parts)
    tables.append_to_version(spark.range(7, 8), path)
    assert _ids(spark, path) == [0, 1, 7]


def test_log_order_decides_whichever_commit_arrives_first():
    commit = lambda version, number, *replaces: {"version": version, "number": number, "adds": [version], "replaces": list(replaces), "note": version}
    log = [commit("a", 1), commit("b", 2), commit("x", 3, "a", "b"), commit("c", 3), commit("y", 4, "a"), commit("z", 5, "x")]
    for order in (log, log[::-1]):
        state = tables._replay(order)
        assert set(state.parts) == {"c", "z"} and state.version == "z" and state.number == 5


def test_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_version(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        tables.write_version(spark.range(2).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert _ids(spark, path) == [0, 1, 2]
