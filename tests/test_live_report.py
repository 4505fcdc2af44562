"""The live report equals the report that a sync cycle would leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobpulse.operators.reports import live_report
from jobpulse.plans import sync
from jobpulse.sources.bindings import EventRows, ParquetReport
from tests.helpers import assert_rows


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_a_sync_changes_only_what_is_live(spark, request, workdir, tables):
    d = request.getfixturevalue(tables)
    tracking, job, *others = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("tracking", "job", "company", "master_publisher"))
    path = f"{workdir}/report"
    spark.read.parquet(f"{d}/hourly_report.parquet").write.partitionBy("dates").parquet(path)
    report = ParquetReport(spark, path)

    def served():
        return live_report(report.read(), sync.unsynced_rows(EventRows(tracking), job, report), job, *others)

    before, old = served().collect(), report.read().distinct().agg(F.sum("clicks")).first()[0]
    added = sync.incremental_sync(tracking, job, path, f"{workdir}/run", "2099-01-01 00:00:00")
    assert sum(r.clicks for r in before) == old + added.agg(F.sum("clicks")).first()[0]
    assert sum(r.live for r in before) == added.count() > 0
    after = served().collect()
    assert not any(r.live for r in after)
    assert_rows([r[:-1] for r in after], [r[:-1] for r in before])
    titles = {r.id: (r.title, r.company_id) for r in job.collect()}
    assert all((r.title, r.company_id) == titles.get(r.job_id, (None, None)) for r in before)
