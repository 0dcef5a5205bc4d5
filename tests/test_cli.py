from panelcast.__main__ import _named_queries, main
from panelcast.sources import tables


def test_cli_lists_and_runs_a_query(spark, sf_small, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out
    assert "monthly_trend:" in listed and len(listed.splitlines()) == len(_named_queries())
    out = str(tmp_path / "trend")
    main(["run", "seasonal_rainfall_trend", sf_small, out])
    assert tables.read_version(spark, out).count() == 4
