"""The command-line runner lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from emporium.__main__ import available_jobs, main
from tests.compare import data_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert "refresh_warehouse" in listed and "approved_before_purchase" in listed
    assert sorted(listed) == sorted(available_jobs())
    described = [line for line in lines if len(line.split()) > 1]
    assert len(described) >= len(lines) // 2


def test_runs_a_job_into_parquet(spark):
    out = tempfile.mkdtemp(prefix="emporium-cli-") + "/fills"
    assert main(["run", "category_fill_counts", "--source", data_dir("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["total_rows"] >= row["rows_with_category"] > 0
