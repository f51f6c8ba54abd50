"""The command-line runner."""

import os

from citylake.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "medallion_refresh" in names and "weather_dashboard" in names and len(names) >= 76


def test_runs_a_job_and_writes_its_result(spark, data_root, scratch, capsys):
    out = f"{scratch}/cli/kpi"
    assert main(["kpi_summary", os.path.join(data_root, "sf0.001"), "--out", out, "--format", "json", "--show", "1"]) == 0
    assert "total_trips" in capsys.readouterr().out
    assert spark.read.json(out).count() == 1
