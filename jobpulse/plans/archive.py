"""Moving events of long-synced days out of the event store.

Sync cycles then scan recent events only, while rebuilds and corrections read
``all_events``, the store and the archive together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text, valid_ts
from jobpulse.operators.events import dedupe_events
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from jobpulse.sources.tables import append_table, path_exists, replace_table


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived events with their date; no rows if nothing was archived yet."""
    schema = f"{EVENT_SCHEMA}, dates STRING"
    if not path_exists(spark, archive_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(archive_path)


def all_events(spark: SparkSession, store_path: str, archive_path: str) -> DataFrame:
    """Every event ever stored.  If an archiving run stopped halfway, some stand
    in both places, as the copies that every rollup counts once."""
    return spark.read.parquet(store_path).select(*EVENT_COLUMNS).unionByName(read_archive(spark, archive_path).select(*EVENT_COLUMNS))


def is_closed(cursor: str, keep_days: int) -> Column:
    """Whether an event's date lies more than ``keep_days`` days before the
    date of ``cursor``.  Compared as text, so that the scan can skip files."""
    first_kept = dt.date.fromisoformat(cursor[:10]) - dt.timedelta(days=keep_days)
    return F.coalesce(F.col("ts") < F.lit(first_kept.isoformat()), F.lit(False)) & valid_ts("ts")


def archive_events(spark: SparkSession, store_path: str, archive_path: str, cursor: str, keep_days: int = 7) -> DataFrame:
    """Move the events that are closed at the report's ``cursor`` to the archive,
    partitioned by date, and return the archive.

    The store gives them up only once the archive holds them all.  A run that
    stopped at any point can be repeated: what the archive already has is not
    added again.  Other rows stay as they are.  No other job may write to the
    store meanwhile."""
    store, closed = spark.read.parquet(store_path), is_closed(cursor, keep_days)
    if not store.where(closed).isEmpty():
        leaving = dedupe_events(store.where(closed)).withColumn("dates", event_date_text("ts"))
        archived = read_archive(spark, archive_path).select("dates", "create_time")
        append_table(leaving.join(archived, ["dates", "create_time"], "left_anti"), archive_path, ["dates"])
        replace_table(store.where(~closed), store_path)
    return read_archive(spark, archive_path)


def require_open_days(writes: DataFrame, archive_path: str) -> None:
    """Refuse writes on archived days: a refresh would count these days from the
    store alone."""
    archived = read_archive(writes.sparkSession, archive_path)
    on_day = writes.select(event_date_text("ts").alias("dates")).join(archived.select("dates").distinct(), "dates", "left_semi")
    if not on_day.isEmpty() or not writes.join(archived, "create_time", "left_semi").isEmpty():
        raise ValueError("some writes change archived days; merge them into the archive and rebuild the report")
