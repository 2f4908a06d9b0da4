"""The command-line runner."""

import os

from feedloom.__main__ import _jobs, main


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "campaign_daily_report" in names and "launch_content_report" in names
    assert len(names) == len(_jobs())


def test_runs_and_writes_a_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["anchor_days", sf0001, "--out", out]) == 0
    assert any(f.endswith(".parquet") for f in os.listdir(out))
    assert spark.read.parquet(out).count() > 0
