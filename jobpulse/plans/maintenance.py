"""Scheduled jobs that change the tables of a folder in place.

The folder holds ``tracking``, ``job``, ``hourly_report`` (laid out by date)
and, for the merges, ``tracking_writes``.  Each job returns the rows it
appended or refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators.cursor import read_cursor
from jobpulse.plans import archive, sync
from jobpulse.sources.tables import read_table, run_dir, table_path


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.all_events(spark, table_path(tables_dir, "tracking"), table_path(tables_dir, "tracking_archive"))


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move events of long-synced days from ``tracking`` to ``tracking_archive``."""
    cursor = read_cursor(sync.read_report(spark, table_path(tables_dir, "hourly_report")))
    return archive.archive_events(spark, table_path(tables_dir, "tracking"), table_path(tables_dir, "tracking_archive"), cursor)


def lay_out_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert a report of flat files to the layout by date, once."""
    report = table_path(tables_dir, "hourly_report")
    sync.partition_report(spark, report)
    return sync.read_report(spark, report)


def sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sync cycle: append the rollup of the events since the report's cursor."""
    return sync.incremental_sync(
        read_table(spark, tables_dir, "tracking"),
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        run_dir(spark, "sync_report"),
        sync.utc_now(),
    )


def correct_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rows that bring the report's sums to the stored events."""
    return sync.correct_report(
        _all_events(spark, tables_dir),
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        run_dir(spark, "correct_report"),
    )


def rebuild_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the report by one made from all stored events."""
    return sync.full_rebuild_report(
        _all_events(spark, tables_dir),
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        sync.utc_now(),
    )


def stamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give report rows without a load time the current one."""
    return sync.run_stamp_updated_at(spark, table_path(tables_dir, "hourly_report"), sync.utc_now())


def append_single_pass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the single-pass rollup of all stored events to the report."""
    return sync.run_report_single_pass(
        read_table(spark, tables_dir, "tracking"),
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        run_dir(spark, "append_single_pass_report"),
    )


def append_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the split rollup of all stored events to the report."""
    return sync.run_report_split(
        read_table(spark, tables_dir, "tracking"),
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        run_dir(spark, "append_split_report"),
    )


def merge_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``tracking_writes`` into the event store."""
    writes = read_table(spark, tables_dir, "tracking_writes")
    archive.require_open_days(writes, table_path(tables_dir, "tracking_archive"))
    return sync.run_upsert_events(spark, table_path(tables_dir, "tracking"), writes)


def merge_writes_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``tracking_writes`` into the event store and recompute the report
    for the event dates they touch."""
    writes = read_table(spark, tables_dir, "tracking_writes")
    archive.require_open_days(writes, table_path(tables_dir, "tracking_archive"))
    return sync.refresh_touched_dates(
        spark,
        table_path(tables_dir, "tracking"),
        writes,
        read_table(spark, tables_dir, "job"),
        table_path(tables_dir, "hourly_report"),
        sync.utc_now(),
    )
