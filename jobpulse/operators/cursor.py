"""The incremental sync cursor and the gate that decides whether a cycle runs.

The report's cursor is the latest ``updated_at`` it holds (load time); the
event store is filtered on event time ``ts`` from that cursor on.  Both are
one-row global aggregates: each task reduces its rows to one partial max, so
nothing but a handful of values reaches the final task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.events import format_ntz, utc_ntz, valid_ts
from jobpulse.schemas import CURSOR_FLOOR


def cursor_text(report: DataFrame) -> Column:
    """Aggregate: latest non-NULL ``updated_at`` as 'yyyy-MM-dd HH:mm:ss'
    (fractions dropped), or the floor '1998-01-01 00:00:00' when none."""
    return F.coalesce(format_ntz(utc_ntz(F.max("updated_at"))), F.lit(CURSOR_FLOOR))


def report_watermark(report: DataFrame) -> DataFrame:
    """One row, column ``cursor``: the report's sync cursor, in UTC whatever
    the session time zone."""
    return report.agg(cursor_text(report).alias("cursor"))


def latest_event_time(tracking: DataFrame) -> DataFrame:
    """One row, column ``latest_event``: the greatest valid ``ts``, NULL when none."""
    return tracking.agg(F.max(F.when(valid_ts("ts"), F.col("ts"))).alias("latest_event"))


def read_cursor(report: DataFrame) -> str:
    """The report cursor as a Python string (one aggregated value reaches the driver)."""
    return report_watermark(report).first()["cursor"]


def sync_gate(tracking: DataFrame, cursor: str) -> DataFrame:
    """Whether a sync cycle must run: the newest valid event time against the
    report cursor, and how many distinct events the increment holds.

    Columns: cursor, latest_event, runs (latest_event strictly after cursor),
    increment_rows (distinct create_time with a valid ts at or after cursor,
    whatever their job, type or bid).  A global aggregate, so an empty store
    still gives its one row."""
    vts = F.when(valid_ts("ts"), F.col("ts"))
    stats = tracking.agg(
        F.max(vts).alias("latest_event"),
        F.count_distinct(F.when(vts >= F.lit(cursor), F.col("create_time"))).alias("increment_rows"),
    )
    return stats.select(
        F.lit(cursor).alias("cursor"),
        "latest_event",
        F.coalesce(F.col("latest_event") > F.lit(cursor), F.lit(False)).alias("runs"),
        F.col("increment_rows").cast("bigint").alias("increment_rows"),
    )


def events_since(tracking: DataFrame, cursor: str) -> DataFrame:
    """Tracking rows whose valid ``ts`` is at or after ``cursor``.  The
    comparison is on text, which orders like time for valid ``ts``, and is
    pushed to the Parquet scan as a range filter."""
    return tracking.where((F.col("ts") >= F.lit(cursor)) & valid_ts("ts"))
