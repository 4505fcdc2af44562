"""Batch jobs that keep the hourly report and the event store up to date.

Each job takes DataFrames for its inputs and paths for the tables it writes.
Rows that are about to be appended are first written once to a staging
folder under the run's folder (cutting the lineage), then appended from
there, so the job's result and the appended rows are the same files and a
lost executor never forces a recomputation from the raw store.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text, ts_on_dates, utc_instant, valid_ts
from jobpulse.operators.audits import metric_corrections
from jobpulse.operators.cursor import latest_event_time, read_cursor, events_since
from jobpulse.operators.events import dedupe_events
from jobpulse.operators.merge import latest_writes, touched_dates, upsert_events
from jobpulse.operators.rollups import enrich_company, hourly_kpis, report_single_pass, report_split, tag_source
from jobpulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA, STAMPED_REPORT_COLUMNS
from jobpulse.sources.batch_plan import planned_dates, record_plan
from jobpulse.sources.bindings import EventRows, Events, ParquetReport, Report
from jobpulse.sources.tables import (
    has_flat_files,
    has_folders,
    replace_partitions,
    replace_table,
    run_dir,
    shared_dir,
)
from jobpulse.sources.version_store import VersionStore


def utc_now() -> str:
    """The current UTC time as 'yyyy-MM-dd HH:mm:ss'."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def stamp(now: str) -> Column:
    """``now`` ('yyyy-MM-dd HH:mm:ss', UTC) as a TIMESTAMP, whatever the session zone."""
    return utc_instant(F.lit(now).cast("timestamp_ntz"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table with its declared types (``dates`` stays text even
    when the table is partitioned by it)."""
    return ParquetReport(spark, path).read()


def empty_report(spark: SparkSession, stamped: bool = True) -> DataFrame:
    df = spark.createDataFrame([], REPORT_SCHEMA)
    return df if stamped else df.select(*REPORT_COLUMNS)


def require_dated_report(spark: SparkSession, report_path: str) -> None:
    ParquetReport(spark, report_path).require_dated()


def partition_report(spark: SparkSession, report_path: str) -> None:
    """Lay a flat report out by date, which all jobs here expect.  A report
    that already mixes both layouts is refused: its parts need a look first."""
    if not has_flat_files(spark, report_path):
        return
    if has_folders(spark, report_path):
        raise ValueError(f"{report_path} mixes flat files and date folders")
    replace_table(read_report(spark, report_path), report_path, partition_by=["dates"])


def append_report(rows: DataFrame, report_path: str, staging_path: str) -> DataFrame:
    """Stage ``rows`` once, append the staged rows to the report, and return them."""
    return ParquetReport(rows.sparkSession, report_path).append(rows, staging_path)


def run_report_single_pass(
    tracking: DataFrame, job: DataFrame, report_path: str, work_dir: str, now: str | None = None
) -> DataFrame:
    """Roll up the whole event store in one pass and append it to the report."""
    rows = report_single_pass(tracking, job).withColumn("updated_at", stamp(now or utc_now()))
    return append_report(rows, report_path, os.path.join(work_dir, "appended")).select(*REPORT_COLUMNS)


def run_report_split(
    tracking: DataFrame, job: DataFrame, report_path: str, work_dir: str, now: str | None = None
) -> DataFrame:
    """Roll up the whole event store as the split report and append it."""
    rows = report_split(tracking, job).withColumn("updated_at", stamp(now or utc_now()))
    return append_report(rows, report_path, os.path.join(work_dir, "appended")).select(*REPORT_COLUMNS)


def unsynced_rows(events: Events, job: DataFrame, report: Report) -> DataFrame | None:
    """What the next sync cycle would append, without its time; None if the
    newest valid event time is not after the report's cursor."""
    cursor = report.cursor()
    # Only events at or after the cursor can decide the gate, so the check
    # reads the increment alone rather than the whole store.
    increment = events_since(events.read(since=cursor), cursor)
    latest = latest_event_time(increment).first()["latest_event"]
    return None if latest is None or latest <= cursor else report_single_pass(increment, job)


def sync_cycle(events: Events, job: DataFrame, report: Report, work_dir: str, now: str) -> DataFrame:
    """One scheduled sync cycle between an event store and a report.

    Reads the cursor (latest ``updated_at``) from the report.  If the newest
    valid event time is strictly after it, rolls up the events whose ``ts``
    is at or after the cursor, stamps them with ``now`` and appends them;
    otherwise the report is left unchanged and no rows are returned."""
    rows = unsynced_rows(events, job, report)
    if rows is None:
        return empty_report(job.sparkSession)
    return report.append(rows.withColumn("updated_at", stamp(now)), os.path.join(work_dir, "increment"))


def incremental_sync(
    tracking: DataFrame, job: DataFrame, report_path: str, work_dir: str, now: str
) -> DataFrame:
    """``sync_cycle`` from a table of events to a report in files."""
    return sync_cycle(EventRows(tracking), job, ParquetReport(tracking.sparkSession, report_path), work_dir, now)


def correct_report(tracking: DataFrame, job: DataFrame, report_path: str, work_dir: str) -> DataFrame:
    """Append rows, possibly negative, that bring the report's sums to those of
    the stored events before its cursor: late, lost and doubled counts are
    mended without rewriting a row.

    The new rows carry the cursor as their time, so the next sync reads what it
    would have read anyway, and a second run finds nothing to correct."""
    report = read_report(tracking.sparkSession, report_path)
    cursor = read_cursor(report)
    before = tracking.where((F.col("ts") < F.lit(cursor)) & valid_ts("ts"))
    rows = enrich_company(metric_corrections(report, hourly_kpis(before)), job)
    rows = tag_source(rows).withColumn("bid_set", F.lit(None).cast("double")).withColumn("updated_at", stamp(cursor))
    return append_report(rows, report_path, os.path.join(work_dir, "corrections"))


def full_rebuild_report(
    tracking: DataFrame, job: DataFrame, report_path: str, now: str
) -> DataFrame:
    """Rebuild the whole report from all stored events, partitioned by date,
    and swap it in only once it is complete (a failed run leaves the old
    report in place)."""
    spark = tracking.sparkSession
    rows = report_single_pass(tracking, job).withColumn("updated_at", stamp(now))
    replace_table(rows.select(*STAMPED_REPORT_COLUMNS), report_path, partition_by=["dates"])
    return read_report(spark, report_path)


def stamp_updated_at(report: DataFrame, now: str) -> DataFrame:
    """Every report row with an ``updated_at``: missing values (or a missing
    column) become ``now``; rows and other columns are unchanged, so running
    it again changes nothing."""
    if "updated_at" not in report.columns:
        report = report.withColumn("updated_at", F.lit(None).cast("timestamp"))
    return report.withColumn("updated_at", F.coalesce(F.col("updated_at"), stamp(now))).select(
        *STAMPED_REPORT_COLUMNS
    )


def run_stamp_updated_at(spark: SparkSession, report_path: str, now: str) -> DataFrame:
    """Stamp the report table in place (a full copy is written, then swapped in)."""
    require_dated_report(spark, report_path)
    replace_table(stamp_updated_at(read_report(spark, report_path), now), report_path, partition_by=["dates"])
    return read_report(spark, report_path)


def run_upsert_events(
    spark: SparkSession, store_path: str, writes: DataFrame
) -> DataFrame:
    """Merge a batch of direct writes into the event store at ``store_path``;
    the old store is replaced only once the merged table is complete."""
    merged = upsert_events(spark.read.parquet(store_path), writes)
    replace_table(merged, store_path)
    return spark.read.parquet(store_path)


def refresh_touched_dates(
    spark: SparkSession,
    store_path: str,
    writes: DataFrame,
    job: DataFrame,
    report_path: str,
    now: str,
) -> DataFrame:
    """Merge a batch of direct writes into the event store, then recompute
    the report for exactly the event dates the batch touched and overwrite
    those date partitions of the report.

    The touched dates are few (bounded by the calendar), so they are brought
    to the driver and used as a filter that prunes both the recount and the
    report overwrite.  Once the store has changed, the dates of replaced rows are
    gone, so they are recorded first, under a print of the batch: a run that
    stopped halfway can be repeated with the same writes."""
    require_dated_report(spark, report_path)
    store = spark.read.parquet(store_path)
    size, batch = writes.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(writes.columns)).cast("decimal(38,0)"))).first()
    plan_path = os.path.join(shared_dir(spark), "jobpulse", "touched_dates", f"{size}-{batch}")
    dates = sorted({r["dates"] for r in touched_dates(store, writes).collect()} | planned_dates(spark, plan_path))
    record_plan(spark, plan_path, dates)
    replace_table(upsert_events(store, writes), store_path)
    if not dates:
        return empty_report(spark, stamped=False)
    merged = spark.read.parquet(store_path)
    in_scope = merged.where(ts_on_dates(dates))
    # The merged store holds one row per event id, so no de-duplication is needed.
    rows = report_single_pass(in_scope, job, unique=True).withColumn("updated_at", stamp(now))
    staging = os.path.join(run_dir(spark, "refresh_touched_dates"), "report_rows")
    replace_partitions(rows.select(*STAMPED_REPORT_COLUMNS), report_path, "dates", dates, staging)
    return read_report(spark, report_path).where(F.col("dates").isin(dates)).select(*REPORT_COLUMNS)


def write_deduplicated(tracking: DataFrame, out_path: str) -> DataFrame:
    """Write the event store with replayed copies removed."""
    dedupe_events(tracking).write.mode("errorifexists").parquet(out_path)
    return tracking.sparkSession.read.parquet(out_path)


def merge_writes(store: VersionStore, writes: DataFrame, batch: str) -> list[str]:
    """Merge a batch of direct writes into the event store, which only takes the
    rows that win.  Returns the event dates the batch touched: those of all its
    writes and of the rows they replace.  The same batch may be merged again."""
    dates = writes.select(event_date_text("ts").alias("dates")).where("dates IS NOT NULL").distinct()
    replaced = store.append(latest_writes(writes, "timestamp"), batch)
    return sorted({*replaced, *(r["dates"] for r in dates.collect())})


def merge_and_refresh(
    store: VersionStore, writes: DataFrame, job: DataFrame, report_path: str, work_dir: str, now: str, batch: str
) -> DataFrame:
    """Merge a batch of direct writes and recompute the report for the event
    dates it touched, from the parts of the store that hold their events.  A run
    that stopped halfway can be repeated with the same ``batch``."""
    spark = writes.sparkSession
    require_dated_report(spark, report_path)
    dates = merge_writes(store, writes, batch)
    if not dates:
        return empty_report(spark, stamped=False)
    rows = report_single_pass(store.read(dates), job, unique=True).withColumn("updated_at", stamp(now))
    staging = os.path.join(work_dir, f"report-rows-{uuid.uuid4().hex[:8]}")
    replace_partitions(rows.select(*STAMPED_REPORT_COLUMNS), report_path, "dates", dates, staging)
    return read_report(spark, report_path).where(F.col("dates").isin(dates)).select(*REPORT_COLUMNS)
