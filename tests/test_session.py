"""Session settings and the command-line runner."""

from __future__ import annotations

from jobpulse.__main__ import jobs, main
from jobpulse.session import MIB, recommended_conf, shuffle_partitions_for


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 * MIB) == 400
    tb100 = 100 * 1024 * 1024 * MIB
    assert shuffle_partitions_for(tb100) == 409600
    conf = recommended_conf(tb100)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"


def test_command_line_lists_and_runs_jobs(spark, small_tables, capsys):
    names = jobs()
    assert "report_single_pass_rows" in names and "sync_gate" in names
    assert main(["sync_gate", small_tables]) == 0
    assert "increment_rows" in capsys.readouterr().out
