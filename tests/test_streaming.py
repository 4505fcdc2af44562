"""Streaming jobs: results equal the batch computation over the whole input,
however the input is split into batches and across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobpulse.operators.messages import ingest_events
from jobpulse.operators.rollups import report_single_pass
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, REPORT_COLUMNS
from jobpulse.sources.streams import file_stream, message_stream
from jobpulse.streaming import jobs
from tests.helpers import normalized


def _split(df, folder, parts, column):
    """Write ``df`` as ``parts`` files in ``folder``, one per slice of ``column``."""
    os.makedirs(folder, exist_ok=True)
    bucket = F.pmod(F.xxhash64(column), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _stage(spark, parts, folder, upto):
    """Expose the first ``upto`` slices as files of one streaming source folder."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dest = os.path.join(folder, f"slice{i}-{name}")
                if not os.path.exists(dest):
                    os.link(os.path.join(p, name), dest)


def _same(a, b, cols):
    assert normalized(tuple(r[c] for c in cols) for r in a.collect()) == normalized(
        tuple(r[c] for c in cols) for r in b.collect()
    )


def test_replicate_resumes_without_loss_or_doubles(spark, odd_tables, workdir):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    parts = _split(tracking, os.path.join(workdir, "parts"), 3, "create_time")
    src = os.path.join(workdir, "src")
    target, ck = os.path.join(workdir, "target"), os.path.join(workdir, "ck")
    _stage(spark, parts, src, 2)
    jobs.replicate_events(file_stream(spark, src, EVENT_SCHEMA, 1), target, ck)
    _stage(spark, parts, src, 3)
    jobs.replicate_events(file_stream(spark, src, EVENT_SCHEMA, 1), target, ck)
    jobs.replicate_events(file_stream(spark, src, EVENT_SCHEMA, 1), target, ck)
    _same(spark.read.parquet(target), tracking, EVENT_COLUMNS)


def test_ingest_and_derived_tables_across_restart(spark, odd_tables, workdir):
    messages = spark.read.parquet(f"{odd_tables}/tracking_messages.parquet")
    job = spark.read.parquet(f"{odd_tables}/job.parquet")
    parts = _split(messages, os.path.join(workdir, "parts"), 3, "offset")
    src = os.path.join(workdir, "src")
    store, quarantine = os.path.join(workdir, "store"), os.path.join(workdir, "quarantine")
    report, ck = os.path.join(workdir, "report"), os.path.join(workdir, "ck")
    counts_store, counts, ck2 = os.path.join(workdir, "store2"), os.path.join(workdir, "counts"), os.path.join(workdir, "ck2")
    for upto in (1, 3):
        _stage(spark, parts, src, upto)
        jobs.stream_report_from_messages(
            message_stream(spark, path=src, max_files_per_trigger=1), job, store, quarantine, report, ck
        )
        jobs.stream_hourly_type_counts(
            message_stream(spark, path=src, max_files_per_trigger=1),
            counts_store, os.path.join(workdir, "quarantine2"), counts, ck2,
        )
    expected_events = ingest_events(messages)
    _same(jobs.read_store(spark, store), expected_events, EVENT_COLUMNS)
    _same(jobs.read_stream_report(spark, report), report_single_pass(expected_events, job), REPORT_COLUMNS)
    _same(jobs.read_counts(spark, counts), jobs.hourly_type_counts(expected_events), ["dates", "hours", "custom_track", "events"])
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("partition", "offset").distinct().count()


def test_continuous_sync_counts_late_and_replayed_events_once(spark, odd_tables, workdir):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    job = spark.read.parquet(f"{odd_tables}/job.parquet")
    parts = _split(tracking, os.path.join(workdir, "parts"), 3, "create_time")
    # Replay the first slice again later, as a resend would.
    parts.append(parts[0])
    src = os.path.join(workdir, "src")
    staged, report, ck = os.path.join(workdir, "staged"), os.path.join(workdir, "report"), os.path.join(workdir, "ck")
    for upto in (2, 4):
        _stage(spark, parts, src, upto)
        jobs.continuous_sync(file_stream(spark, src, EVENT_SCHEMA, 1), job, staged, report, ck)
    _same(jobs.read_stream_report(spark, report), report_single_pass(tracking, job), REPORT_COLUMNS)


def test_publish_then_ingest_gives_the_deduplicated_store(spark, odd_tables, workdir):
    from jobpulse.operators.events import dedupe_events
    from jobpulse.operators.messages import publish_events
    from jobpulse.sources.streams import write_messages

    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    folder = os.path.join(workdir, "messages")
    write_messages(publish_events(tracking), path=folder)
    store = os.path.join(workdir, "store")
    jobs.ingest_messages(
        message_stream(spark, path=folder), store, os.path.join(workdir, "quarantine"),
        os.path.join(workdir, "ck"), arrival_period="day",
    )
    _same(jobs.read_store(spark, store), dedupe_events(tracking), EVENT_COLUMNS)


def test_compacting_staged_dates_keeps_the_report(spark, odd_tables, workdir):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    job = spark.read.parquet(f"{odd_tables}/job.parquet")
    parts = _split(tracking, os.path.join(workdir, "parts"), 2, "create_time")
    parts.append(parts[0])
    src = os.path.join(workdir, "src")
    staged, report, ck = os.path.join(workdir, "staged"), os.path.join(workdir, "report"), os.path.join(workdir, "ck")
    _stage(spark, parts, src, 3)
    jobs.continuous_sync(file_stream(spark, src, EVENT_SCHEMA, 1), job, staged, report, ck)
    schema = EVENT_SCHEMA + ", dates STRING, batch_id BIGINT"
    before = spark.read.schema(schema).parquet(staged)
    dates = sorted(r["dates"] for r in before.select("dates").distinct().collect())
    assert before.select("batch_id").distinct().count() > 1
    rows_before = normalized(tuple(r) for r in before.select(*EVENT_COLUMNS).distinct().collect())
    jobs.compact_staged_dates(spark, staged, dates, os.path.join(workdir, "compact"))
    after = spark.read.schema(schema).parquet(staged)
    assert {r["batch_id"] for r in after.select("batch_id").distinct().collect()} == {-1}
    assert normalized(tuple(r) for r in after.select(*EVENT_COLUMNS).collect()) == rows_before
    for d in dates[:3]:
        assert sorted(os.listdir(os.path.join(staged, f"dates={d}"))) == ["batch_id=-1"]
