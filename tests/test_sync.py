"""Cursor, sync cycle, stamping, merges and refreshes on hand-made tables.

The events are made up for the test (see test_variants): ten events on
2024-01-01 between 10:00 and 11:08."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobpulse.operators import cursor, merge
from jobpulse.plans import sync
from jobpulse.schemas import REPORT_SCHEMA
from tests.helpers import normalized
from tests.test_variants import EVENTS

TRACKING_SCHEMA = (
    "create_time string, bid string, campaign_id int, custom_track string, group_id int, "
    "job_id bigint, publisher_id bigint, ts string"
)


@pytest.fixture()
def tracking(spark):
    rows = [
        (f"{i:08x}-0000-1000-8000-000000000000", bid, 10, track, group, job, 1, f"2024-01-01 {t}")
        for i, (t, track, job, group, bid) in enumerate(EVENTS)
    ]
    return spark.createDataFrame(rows, TRACKING_SCHEMA)


@pytest.fixture()
def job(spark):
    return spark.createDataFrame(
        [(1, 500, 900, 90), (2, 501, None, 91)], "id bigint, company_id bigint, group_id int, campaign_id int"
    )


def _report(spark, path, updated_at):
    rows = [] if updated_at is None else [
        (1, "2024-01-01", 9, 1, 500, 10, 100, 0, 0, 0, 1, 1.0, 1.0, "Cassandra", None)
    ]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    if updated_at is not None:
        df = df.withColumn("updated_at", sync.stamp(updated_at))
    df.write.parquet(path)
    return path


@pytest.mark.parametrize(
    "updated_at, expected_cursor, selected",
    [
        (None, "1998-01-01 00:00:00", 10),
        ("2024-01-01 11:00:00", "2024-01-01 11:00:00", 5),
    ],
)
def test_cursor_selects_from_cursor_on(spark, tracking, workdir, updated_at, expected_cursor, selected):
    path = _report(spark, os.path.join(workdir, "report"), updated_at)
    c = cursor.read_cursor(sync.read_report(spark, path))
    assert c == expected_cursor
    assert cursor.events_since(tracking, c).count() == selected
    gate = cursor.sync_gate(tracking, c).first()
    assert gate["runs"] and gate["increment_rows"] == selected


def test_gate_closed_when_newest_equals_cursor(spark, tracking, job, workdir):
    path = _report(spark, os.path.join(workdir, "report"), "2024-01-01 11:08:00")
    before = sync.read_report(spark, path).count()
    out = sync.incremental_sync(tracking, job, path, workdir, "2024-01-02 00:00:00")
    assert out.count() == 0
    assert sync.read_report(spark, path).count() == before
    assert cursor.sync_gate(tracking, "2024-01-01 11:08:00").first()["runs"] is False


def test_gate_on_empty_store(spark):
    empty = spark.createDataFrame([], TRACKING_SCHEMA)
    gate = cursor.sync_gate(empty, "1998-01-01 00:00:00").first()
    assert gate["runs"] is False and gate["increment_rows"] == 0 and gate["latest_event"] is None


def test_incremental_sync_appends_increment(spark, tracking, job, workdir):
    path = _report(spark, os.path.join(workdir, "report"), "2024-01-01 11:00:00")
    sync.partition_report(spark, path)
    out = sync.incremental_sync(tracking, job, path, os.path.join(workdir, "run"), "2024-01-02 00:00:00")
    rows = out.collect()
    assert sum(r["clicks"] for r in rows) == 1  # only the 11:05 click of a known job
    assert {str(r["updated_at"]) for r in rows} == {"2024-01-02 00:00:00"}
    assert sync.read_report(spark, path).count() == 1 + len(rows)
    # The cursor moved to the stamp, so the next cycle does nothing.
    assert sync.incremental_sync(tracking, job, path, os.path.join(workdir, "run2"), "2024-01-03 00:00:00").count() == 0


def test_stamp_is_idempotent(spark, workdir):
    rows = [(1, "2024-01-01", 9, 1, 500, 10, 100, 0, 0, 0, 1, 1.0, 1.0, "Cassandra", None)] * 2
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    once = sync.stamp_updated_at(report, "2024-02-01 00:00:00")
    twice = sync.stamp_updated_at(once, "2024-03-01 00:00:00")
    assert once.count() == 2
    assert normalized(once.collect()) == normalized(twice.collect())
    assert {str(r["updated_at"]) for r in once.collect()} == {"2024-02-01 00:00:00"}
    no_column = sync.stamp_updated_at(report.drop("updated_at"), "2024-02-01 00:00:00")
    assert no_column.where(F.col("updated_at").isNull()).count() == 0


def test_upsert_latest_write_wins_with_tie_break(spark, tracking):
    writes = spark.createDataFrame(
        [
            ("00000000-0000-1000-8000-000000000000", "5", 10, "click", 100, 1, 1, "2024-01-01 10:00:00", "2024-01-05 00:00:00"),
            ("00000000-0000-1000-8000-000000000000", "7", 10, "click", 100, 1, 1, "2024-01-01 10:00:00", "2024-01-05 00:00:00"),
            ("00000000-0000-1000-8000-000000000000", "9", 10, "click", 100, 1, 1, "2024-01-01 10:00:00", "2024-01-04 00:00:00"),
            ("ffffffff-0000-1000-8000-000000000000", None, 10, "view", 100, 1, 1, "2024-01-03 10:00:00", "2024-01-05 00:00:00"),
        ],
        TRACKING_SCHEMA + ", write_time_text string",
    ).withColumn("write_time", F.col("write_time_text").cast("timestamp")).drop("write_time_text")
    merged = {r["create_time"]: r for r in merge.upsert_events(tracking, writes).collect()}
    assert len(merged) == 11
    assert merged["00000000-0000-1000-8000-000000000000"]["bid"] == "7"
    assert merged["ffffffff-0000-1000-8000-000000000000"]["custom_track"] == "view"
    dates = {r["dates"] for r in merge.touched_dates(tracking, writes).collect()}
    assert dates == {"2024-01-01", "2024-01-03"}
    conflicts = merge.write_conflicts(writes, tracking).collect()
    assert len(conflicts) == 1
    c = conflicts[0]
    assert (c["writes"], c["versions"], c["tied"], c["in_store"]) == (3, 3, True, True)


def test_refresh_touched_dates_equals_full_rollup(spark, tracking, job, workdir):
    store = os.path.join(workdir, "store")
    tracking.write.parquet(store)
    report = os.path.join(workdir, "report")
    spark.createDataFrame([], REPORT_SCHEMA).write.partitionBy("dates").parquet(report)
    writes = spark.createDataFrame(
        [("00000000-0000-1000-8000-000000000000", "3", 10, "click", 100, 1, 1, "2024-01-02 10:00:00")],
        TRACKING_SCHEMA,
    ).withColumn("write_time", F.lit("2024-01-05 00:00:00").cast("timestamp"))
    out = sync.refresh_touched_dates(spark, store, writes, job, report, "2024-01-06 00:00:00")
    from jobpulse.operators.rollups import report_single_pass

    expected = report_single_pass(merge.upsert_events(tracking, writes), job)
    cols = expected.columns
    assert normalized(tuple(r[c] for c in cols) for r in out.collect()) == normalized(
        tuple(r) for r in expected.collect()
    )


def test_full_rebuild_replaces_report(spark, tracking, job, workdir):
    path = _report(spark, os.path.join(workdir, "report"), "2024-01-01 11:00:00")
    out = sync.full_rebuild_report(tracking, job, path, "2024-01-06 00:00:00")
    assert out.count() == 4
    assert sync.read_report(spark, path).count() == 4


def test_refresh_empties_a_date_whose_events_moved(spark, tracking, job, workdir):
    from jobpulse.operators.rollups import report_single_pass

    lone = spark.createDataFrame(
        [("0000000f-0000-1000-8000-000000000000", "1", 10, "click", 100, 1, 1, "2024-01-05 08:00:00")],
        TRACKING_SCHEMA,
    )
    store_rows = tracking.unionByName(lone)
    store = os.path.join(workdir, "store")
    store_rows.write.parquet(store)
    report = os.path.join(workdir, "report")
    report_single_pass(store_rows, job).withColumn("updated_at", sync.stamp("2024-01-05 09:00:00")).write.partitionBy(
        "dates"
    ).parquet(report)
    writes = lone.withColumn("ts", F.lit("2024-01-06 08:00:00")).withColumn(
        "write_time", F.lit("2024-01-07 00:00:00").cast("timestamp")
    )
    out = sync.refresh_touched_dates(spark, store, writes, job, report, "2024-01-07 01:00:00")
    assert {r["dates"] for r in out.collect()} == {"2024-01-06"}
    after = sync.read_report(spark, report)
    assert after.where("dates = '2024-01-05'").count() == 0
    assert after.where("dates = '2024-01-06'").count() == 1
    assert after.where("dates = '2024-01-01'").count() == 4


def test_merge_into_the_version_store_equals_upsert(spark, odd_tables, workdir):
    from jobpulse.operators.rollups import report_single_pass
    from jobpulse.sources.version_store import VersionStore

    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    writes = spark.read.parquet(f"{odd_tables}/tracking_writes.parquet")
    job = spark.read.parquet(f"{odd_tables}/job.parquet")
    store = VersionStore(spark, os.path.join(workdir, "store"), "day")
    store.append(tracking, "history")
    report = os.path.join(workdir, "report")
    spark.read.parquet(f"{odd_tables}/hourly_report.parquet").write.partitionBy("dates").parquet(report)
    out = sync.merge_and_refresh(store, writes, job, report, os.path.join(workdir, "run"), "2025-07-05 00:00:00", "writes")
    merged = merge.upsert_events(tracking, writes)
    cols = ["create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id", "ts"]
    got = store.read().select(*cols)
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in merged.select(*cols).collect())
    dates = {r["dates"] for r in merge.touched_dates(tracking, writes).collect()}
    expected = report_single_pass(merged, job).where(F.col("dates").isin(sorted(dates)))
    assert normalized(tuple(r[c] for c in expected.columns) for r in out.collect()) == normalized(
        tuple(r) for r in expected.collect()
    )


def test_late_event_before_cursor_is_never_loaded_by_the_cycle(spark, tracking, job, workdir):
    late = spark.createDataFrame(
        [("0000000e-0000-1000-8000-000000000000", "1", 10, "click", 100, 1, 1, "2024-01-01 11:30:00")],
        TRACKING_SCHEMA,
    )
    path = _report(spark, os.path.join(workdir, "report"), "2024-01-01 12:00:00")
    out = sync.incremental_sync(tracking.unionByName(late), job, path, os.path.join(workdir, "run"), "2024-01-02 00:00:00")
    assert out.count() == 0
    # The full rebuild counts it.
    rebuilt = sync.full_rebuild_report(tracking.unionByName(late), job, path, "2024-01-02 00:00:00")
    assert rebuilt.where("hours = 11 AND job_id = 1").first()["clicks"] == 1
