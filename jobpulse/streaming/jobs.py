"""Structured Streaming jobs.

* ``replicate_events``: mirror a table of events into another, exactly once.
* ``ingest_messages``: decode broker messages into the event store, one row
  per event id (latest version wins), rejects to a quarantine table.
* ``ingest_and_sync``: one run of the whole flow, from messages to the report.
* ``recover_events``: add what can be read of quarantined messages to the store.
* ``continuous_sync``: keep the hourly report current from an event stream.
* ``stream_report_from_messages``: ingest plus report refresh in one stream.
* ``stream_hourly_type_counts``: per-hour type counts from the message stream.

Stateful results are kept in tables, not in streaming state: each
micro-batch adds its rows and recomputes derived rows for the event dates it
touched, from the folders that hold their events.  A retried batch writes the
same files again, so late or resent events are counted exactly once.  Run with
``trigger(availableNow=True)`` for a catch-up run, or a processing-time
trigger for a continuous one; both resume from the checkpoint.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text, event_hour, ts_on_dates, valid_ts
from jobpulse.functions.payload import salvage_messages
from jobpulse.operators.messages import VERSION_ORDER, classify_messages, latest_versions
from jobpulse.operators.rollups import report_single_pass
from jobpulse.plans.sync import read_report, stamp, sync_cycle, utc_now
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, QUARANTINE_SCHEMA, REPORT_COLUMNS, STAMPED_REPORT_COLUMNS
from jobpulse.sources.bindings import Report
from jobpulse.sources.tables import fold_folders, materialize, overwrite_partitions, path_exists, replace_partitions
from jobpulse.sources.version_store import VersionStore

def _run(query_builder, checkpoint: str, trigger: dict[str, object] | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _await(query, wait: bool):
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def replicate_events(
    source: DataFrame,
    target_path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    wait: bool = True,
):
    """Append every row of the event stream ``source`` to ``target_path``.

    The file sink records each committed batch in its own log, so after a
    stop the stream resumes from the checkpoint with no row lost or doubled;
    repeated rows in the source stay repeated."""
    query = _run(
        source.select(*EVENT_COLUMNS).writeStream.format("parquet").outputMode("append").option(
            "path", target_path
        ),
        checkpoint,
        trigger,
    )
    return _await(query, wait)


def _scratch(base: str, batch_id: int, name: str) -> str:
    return os.path.join(base, f"batch={batch_id}-{uuid.uuid4().hex[:8]}", name)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    store: VersionStore | str,
    quarantine_path: str,
    scratch_dir: str,
    arrival_period: str = "hour",
) -> list[str]:
    """Apply one micro-batch of messages to the event store.

    Rejected messages go to the quarantine table (partition per batch id), the
    latest good version of each event to the store, an object or a path.  Returns
    the event dates whose content may have changed.  A retried batch writes the
    same rows again and names the same dates."""
    spark = batch.sparkSession
    classified = materialize(classify_messages(batch), _scratch(scratch_dir, batch_id, "classified"))
    rejected = classified.where(F.col("reason").isNotNull()).drop(*EVENT_COLUMNS, "corrupt")
    overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")), quarantine_path, ["batch_id"])
    good = classified.where(F.col("reason").isNull())
    return _opened(spark, store, arrival_period).append(good, f"{batch_id:012d}")


def _opened(spark: SparkSession, store: VersionStore | str, arrival_period: str = "hour") -> VersionStore:
    return VersionStore(spark, store, arrival_period) if isinstance(store, str) else store


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The ingested event store as event rows (one per event id)."""
    return VersionStore(spark, store_path).read()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected messages as they came, each with its reason and the batch
    that read it."""
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def ingest_messages(
    messages: DataFrame,
    store: VersionStore | str,
    quarantine_path: str,
    checkpoint: str,
    on_dates: Callable[[SparkSession, list[str], int], None] | None = None,
    trigger: dict[str, object] | None = None,
    wait: bool = True,
    arrival_period: str = "hour",
):
    """Continuously decode the message stream into the event store.

    ``on_dates(spark, dates, batch_id)`` runs after each batch with the event
    dates that batch changed, to refresh tables derived from the store.
    ``arrival_period`` ('day', 'hour' or 'minute') sets the store's
    partition cut; choose 'minute' for a large live stream."""
    scratch_dir = os.path.join(checkpoint, "scratch")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dates = ingest_batch(batch, batch_id, store, quarantine_path, scratch_dir, arrival_period)
        if on_dates is not None and dates:
            on_dates(batch.sparkSession, dates, batch_id)

    query = _run(messages.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return _await(query, wait)


def ingest_and_sync(
    messages: DataFrame,
    store: VersionStore,
    quarantine_path: str,
    job: DataFrame,
    report: Report,
    checkpoint: str,
    work_dir: str,
    now: str | None = None,
) -> DataFrame:
    """The whole flow: read the messages that arrived since the last run into the
    event store, then sync new events into the report.  Returns the report."""
    ingest_messages(messages, store, quarantine_path, checkpoint)
    sync_cycle(store, job, report, work_dir, now or utc_now())
    return report.read()


def recover_events(quarantine: DataFrame, store: VersionStore, work_dir: str) -> DataFrame:
    """Add the events of quarantined messages whose only fault is a mistyped or
    oversized field to the store, and return them.

    An id that the store holds is left alone, so a second run adds nothing.  The
    messages stay in the quarantine table; any good message replaces what was
    recovered."""
    faulty = quarantine.where(F.col("reason") == "malformed")
    found = latest_versions(salvage_messages(faulty, VERSION_ORDER)).select(*EVENT_COLUMNS)
    new = materialize(found.join(store.read().select("create_time"), "create_time", "left_anti"), os.path.join(work_dir, "recovered"))
    store.append(new, f"recovered-{uuid.uuid4().hex}")
    return new.select(*EVENT_COLUMNS)


def refresh_report_dates(
    spark: SparkSession,
    events: DataFrame,
    job: DataFrame,
    report_path: str,
    dates: list[str],
    staging_path: str,
    now: str | None = None,
    unique: bool = False,
) -> None:
    """Recompute the report for ``dates`` from ``events`` (all stored
    events) and make those date partitions of the report hold exactly the
    result (a date left without events is emptied).  ``unique`` says the
    events hold one row per event id already."""
    scoped = events.where(ts_on_dates(dates))
    rows = report_single_pass(scoped, job, unique=unique).withColumn("updated_at", stamp(now or utc_now()))
    replace_partitions(rows.select(*STAMPED_REPORT_COLUMNS), report_path, "dates", dates, staging_path)


def stream_report_from_messages(
    messages: DataFrame,
    job: DataFrame,
    store_path: str,
    quarantine_path: str,
    report_path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    wait: bool = True,
    arrival_period: str = "hour",
):
    """Decode messages into the event store and keep the hourly report
    current: every batch recomputes the event dates it changed."""

    def on_dates(spark: SparkSession, dates: list[str], batch_id: int) -> None:
        # The ingested store keeps one row per event id.
        refresh_report_dates(
            spark,
            VersionStore(spark, store_path).read(dates),
            job,
            report_path,
            dates,
            _scratch(os.path.join(checkpoint, "scratch"), batch_id, "report"),
            unique=True,
        )

    return ingest_messages(
        messages, store_path, quarantine_path, checkpoint, on_dates, trigger, wait, arrival_period
    )


def hourly_type_counts(events: DataFrame) -> DataFrame:
    """Events per (dates, hours, custom_track) over events with a valid ts,
    custom_track exactly as sent (NULL is a value)."""
    return (
        events.where(valid_ts("ts"))
        .groupBy(event_date_text("ts").alias("dates"), event_hour("ts").alias("hours"), "custom_track")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def stream_hourly_type_counts(
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    counts_path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    wait: bool = True,
    arrival_period: str = "hour",
):
    """Keep per-hour event counts by type current from the message stream;
    resent messages count once and late ones in their event hour."""

    def on_dates(spark: SparkSession, dates: list[str], batch_id: int) -> None:
        counts = hourly_type_counts(VersionStore(spark, store_path).read(dates))
        replace_partitions(
            counts, counts_path, "dates", dates, _scratch(os.path.join(checkpoint, "scratch"), batch_id, "counts")
        )

    return ingest_messages(
        messages, store_path, quarantine_path, checkpoint, on_dates, trigger, wait, arrival_period
    )


def continuous_sync(
    events: DataFrame,
    job: DataFrame,
    staged_path: str,
    report_path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    wait: bool = True,
):
    """Keep the hourly report current from a stream of stored event rows.

    Each batch's rows are staged by event date (partition per batch id, so a
    retried batch overwrites its own files), then every event date the batch
    touched is recomputed from all staged rows and its report partition
    replaced.  Replayed copies collapse in the recount, and a late event
    simply touches an older date again."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(valid_ts("ts") & F.col("job_id").isNotNull()).select(
            *EVENT_COLUMNS,
            event_date_text("ts").alias("dates"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        rows = materialize(rows, _scratch(os.path.join(checkpoint, "scratch"), batch_id, "rows"))
        dates = [r["dates"] for r in rows.select("dates").distinct().collect()]
        if not dates:
            return
        overwrite_partitions(rows, staged_path, ["dates", "batch_id"])
        stored = (
            spark.read.schema(EVENT_SCHEMA + ", dates STRING, batch_id BIGINT")
            .parquet(staged_path)
            .where(F.col("dates").isin(dates))
            .select(*EVENT_COLUMNS)
        )
        refresh_report_dates(
            spark, stored, job, report_path, dates, _scratch(os.path.join(checkpoint, "scratch"), batch_id, "report")
        )

    query = _run(events.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return _await(query, wait)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema("hours INT, custom_track STRING, events BIGINT, dates STRING").parquet(
        counts_path
    ).select("dates", "hours", "custom_track", "events")


def read_stream_report(spark: SparkSession, report_path: str) -> DataFrame:
    return read_report(spark, report_path).select(*REPORT_COLUMNS)


def compact_staged_dates(spark: SparkSession, staged_path: str, dates: list[str], work_dir: str) -> None:
    """Fold the per-batch folders of ``dates`` in a continuous-sync staging
    table into one folder per date, replayed copies removed.

    Run it for dates that no longer receive events.  The folded rows are
    staged first; then each date's batch folders are replaced at once."""
    if not dates:
        return
    schema = EVENT_SCHEMA + ", dates STRING, batch_id BIGINT"
    folded = materialize(
        spark.read.schema(schema)
        .parquet(staged_path)
        .where(F.col("dates").isin(dates))
        .select(*EVENT_COLUMNS, "dates")
        .distinct()
        .withColumn("batch_id", F.lit(-1).cast("bigint")),
        os.path.join(work_dir, f"folded-{uuid.uuid4().hex[:8]}"),
    )
    fold_folders(folded, staged_path, "dates", "batch_id")
