"""The command-line runner writes a job's result as a Parquet table."""

from __future__ import annotations

import os
import tempfile

import pytest

from crewlens.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "invoice_lines" in names and "login_stream_hourly" in names
    assert set(names) == set(jobs())


def test_runs_a_job(spark, data_root):
    out = tempfile.mkdtemp() + "/safe_totals"
    assert main(["invoice_safe_totals", os.path.join(data_root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["id", "amount_paid", "amount_authorized", "safe_total"]
    assert written.count() > 0


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "a", "b"])
