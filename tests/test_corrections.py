"""Correction rows bring the report to the stored events, once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobpulse.operators.audits import METRICS
from jobpulse.operators.cursor import read_cursor
from jobpulse.operators.rollups import hourly_kpis
from jobpulse.plans import sync
from jobpulse.schemas import GRAIN


def _sums(df):
    rows = df.groupBy(*GRAIN).agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in METRICS]).collect()
    found = {tuple(r[c] for c in GRAIN): tuple(round(float(r[m]), 2) + 0.0 for m in METRICS) for r in rows}
    return {grain: sums for grain, sums in found.items() if any(sums)}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_corrected_report_equals_the_events(spark, request, workdir, tables):
    d = request.getfixturevalue(tables)
    tracking, job = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("tracking", "job"))
    path = f"{workdir}/report"
    spark.read.parquet(f"{d}/hourly_report.parquet").write.partitionBy("dates").parquet(path)
    old, cursor = sync.read_report(spark, path).count(), read_cursor(sync.read_report(spark, path))
    rows = sync.correct_report(tracking, job, path, f"{workdir}/first")
    after = sync.read_report(spark, path)
    assert rows.count() > 0 and after.count() == old + rows.count()
    assert read_cursor(after) == cursor
    got, want = _sums(after), _sums(hourly_kpis(tracking.where(F.col("ts") < cursor)))
    assert got.keys() == want.keys()
    assert all(got[grain] == pytest.approx(want[grain], abs=0.011) for grain in want)
    assert sync.correct_report(tracking, job, path, f"{workdir}/second").isEmpty()
