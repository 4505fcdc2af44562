"""Physical plans: the flagship rollup scans the event store once, pushes
its filters into the scan, broadcasts the small dimension and runs no
Python code; date-scoped reads push their ts ranges to Parquet."""

from __future__ import annotations

from jobpulse.functions.events import ts_on_dates
from jobpulse.operators import rollups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_tables):
    tracking = spark.read.parquet(f"{small_tables}/tracking.parquet")
    job = spark.read.parquet(f"{small_tables}/job.parquet")
    plan = _plan(rollups.report_single_pass(tracking, job))
    assert plan.count("tracking.parquet") == 1
    assert "IsNotNull(job_id)" in plan
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    # De-duplication and the grain aggregate: two hash shuffles, no sort-merge join.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan


def test_split_report_needs_no_join_of_rollups(spark, small_tables):
    tracking = spark.read.parquet(f"{small_tables}/tracking.parquet")
    job = spark.read.parquet(f"{small_tables}/job.parquet")
    plan = _plan(rollups.report_split(tracking, job))
    assert plan.count("tracking.parquet") == 1
    assert "FullOuter" not in plan


def test_date_ranges_reach_the_scan(spark, small_tables):
    tracking = spark.read.parquet(f"{small_tables}/tracking.parquet")
    df = tracking.where(ts_on_dates(["2025-06-02", "2025-06-05"]))
    scan = [line for line in _plan(df).split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [Or(" in scan or "GreaterThanOrEqual(ts" in scan
