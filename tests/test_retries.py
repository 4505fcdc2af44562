"""Jobs that stop between the store write and the refresh, and are run again;
and the jobs that change tables in place.

The events are made up for the test: one click first seen on 1 June and then
corrected to 2 June."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobpulse.__main__ import main
from jobpulse.operators import audits, events, merge
from jobpulse.operators.rollups import report_single_pass
from jobpulse.plans import maintenance, sync
from jobpulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from jobpulse.sources.version_store import VersionStore
from jobpulse.streaming import jobs
from tests.helpers import normalized
from tests.test_sync import TRACKING_SCHEMA

EVENT = ("0000000f-0000-1000-8000-000000000000", "1", 10, "click", 100, 1, 1, "2024-06-01 08:00:00")
JOB_SCHEMA = "id bigint, company_id bigint, group_id int, campaign_id int"


def _rows(df, columns):
    return normalized(tuple(r[c] for c in columns) for r in df.collect())


def _message(spark, ts: str, offset: int):
    event = spark.createDataFrame([EVENT], TRACKING_SCHEMA).withColumn("ts", F.lit(ts))
    return event.select(
        F.lit("2024-06-03 00:00:00").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("partition"),
        F.lit(offset).cast("bigint").alias("offset"),
        F.to_json(F.struct(*event.columns)).alias("value"),
    )


def test_retried_message_batch_names_the_same_dates(spark, workdir):
    paths = [os.path.join(workdir, name) for name in ("store", "quarantine", "scratch")]
    assert jobs.ingest_batch(_message(spark, "2024-06-01 08:00:00", 0), 0, *paths) == ["2024-06-01"]
    moved = _message(spark, "2024-06-02 08:00:00", 1)
    for _ in range(2):
        assert sorted(jobs.ingest_batch(moved, 1, *paths)) == ["2024-06-01", "2024-06-02"]
        assert [r["ts"] for r in jobs.read_store(spark, paths[0]).collect()] == ["2024-06-02 08:00:00"]


def test_refresh_finishes_after_a_stop(spark, workdir, monkeypatch):
    stored = spark.createDataFrame([EVENT], TRACKING_SCHEMA)
    job = spark.createDataFrame([(1, 500, 100, 10)], JOB_SCHEMA)
    store, report = VersionStore(spark, os.path.join(workdir, "store")), os.path.join(workdir, "report")
    store.append(stored, "history")
    sync.full_rebuild_report(stored, job, report, "2024-06-01 09:00:00")
    writes = stored.withColumn("ts", F.lit("2024-06-02 08:00:00")).withColumn(
        "write_time", F.lit("2024-06-03 00:00:00").cast("timestamp")
    )

    def refresh():
        return sync.merge_and_refresh(
            store, writes, job, report, os.path.join(workdir, "run"), "2024-06-03 01:00:00", "writes"
        )

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sync, "report_single_pass", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh()
    refresh()
    expected = report_single_pass(merge.upsert_events(stored, writes), job)
    assert _rows(sync.read_report(spark, report), REPORT_COLUMNS) == _rows(expected, REPORT_COLUMNS)


def test_merge_and_refresh_can_be_repeated_after_a_stop(spark, workdir, monkeypatch):
    stored = spark.createDataFrame([EVENT], TRACKING_SCHEMA)
    stored.write.parquet(f"{workdir}/tracking.parquet")
    job = spark.createDataFrame([(1, 500, 100, 10)], JOB_SCHEMA)
    job.write.parquet(f"{workdir}/job.parquet")
    writes = stored.withColumn("ts", F.lit("2024-06-02 08:00:00")).withColumn(
        "write_time", F.lit("2024-06-03 00:00:00").cast("timestamp")
    )
    writes.write.parquet(f"{workdir}/tracking_writes.parquet")
    report = f"{workdir}/hourly_report.parquet"
    report_single_pass(stored, job).withColumn("updated_at", F.lit(None).cast("timestamp")).write.parquet(report)

    # A flat report is refused before anything changes.
    with pytest.raises(ValueError, match="date folders"):
        maintenance.merge_writes_and_refresh(spark, workdir)
    assert [r["ts"] for r in spark.read.parquet(f"{workdir}/tracking.parquet").collect()] == [EVENT[-1]]
    maintenance.lay_out_report(spark, workdir)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sync, "report_single_pass", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.merge_writes_and_refresh(spark, workdir)
    maintenance.merge_writes_and_refresh(spark, workdir)
    expected = report_single_pass(merge.upsert_events(stored, writes), job)
    assert _rows(sync.read_report(spark, report), REPORT_COLUMNS) == _rows(expected, REPORT_COLUMNS)


def test_sync_from_the_command_line_appends_to_the_report(spark, workdir):
    spark.createDataFrame([EVENT], TRACKING_SCHEMA).write.parquet(f"{workdir}/tracking.parquet")
    spark.createDataFrame([(1, 500, 100, 10)], JOB_SCHEMA).write.parquet(f"{workdir}/job.parquet")
    spark.createDataFrame([], REPORT_SCHEMA).write.partitionBy("dates").parquet(f"{workdir}/hourly_report.parquet")
    assert main(["sync_report", workdir]) == 0
    rows = sync.read_report(spark, f"{workdir}/hourly_report.parquet").collect()
    assert [(r["dates"], r["hours"], r["clicks"], r["company_id"]) for r in rows] == [("2024-06-01", 8, 1, 500)]


def test_event_filters_and_fills(spark):
    made_up = [
        ("a", None, None, "click", 1, 1, None, "2024-06-01 08:00:00"),
        ("b", None, 1, "Click", 1, 1, 1, "2024-06-01 08:00:00"),
        ("c", "2", 1, None, 1, 1, 1, "2024-06-01 08:00:00"),
        ("d", "2", 1, "click", 1, None, 1, "2024-06-01 08:00:00"),
    ]
    tracking = spark.createDataFrame(made_up, TRACKING_SCHEMA)
    assert events.project_valid_jobs(tracking).count() == 3
    assert {r[0] for r in events.clean_tracking(tracking).collect()} == {"a", "b"}
    assert {r[0] for r in events.filter_event_type(tracking, "click").collect()} == {"a", "d"}
    filled = {r["create_time"]: r for r in events.fill_null_keys(tracking).collect()}
    assert (filled["a"]["bid"], filled["a"]["campaign_id"], filled["a"]["publisher_id"]) == ("0", 0, 0)
    assert (filled["b"]["bid"], filled["d"]["job_id"]) == (None, 0)
    assert [r[0] for r in events.limit_rows(tracking, 2).collect()] == ["a", "b"]


def test_orphans_are_found_in_one_scan(spark, odd_tables):
    tracking, job, publisher = (
        spark.read.parquet(f"{odd_tables}/{name}.parquet") for name in ("tracking", "job", "master_publisher")
    )
    found = audits.orphan_references(tracking, job, publisher)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [create_time") == 1
    known = {"job": {r["id"] for r in job.collect()}, "publisher": {r["id"] for r in publisher.collect()}}
    counts: dict[tuple, set] = {}
    for r in tracking.collect():
        for kind in known:
            if (value := r[f"{kind}_id"]) is not None and value not in known[kind]:
                counts.setdefault((kind, value), set()).add(r["create_time"])
    assert {(r["kind"], r["id"]): r["events"] for r in found.collect()} == {k: len(v) for k, v in counts.items()}
