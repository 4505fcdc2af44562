"""Merging direct row writes into the raw event store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text
from jobpulse.schemas import EVENT_COLUMNS

# Tie-break among writes of one event that share the latest write_time:
# greatest value first in this column order (NULL lowest, text by code point).
WRITE_TIE_BREAK = ["bid", "custom_track", "ts", "campaign_id", "group_id", "job_id", "publisher_id"]


def latest_writes(writes: DataFrame, time_as: str | None = None) -> DataFrame:
    """One row per ``create_time`` of a batch of direct writes: the write with
    the latest ``write_time``, ties broken by the greatest bid, then
    custom_track, ts, campaign_id, group_id, job_id, publisher_id (NULL
    lowest, text by code point).  The max of an ordered struct, so repeated
    writes of one id collapse map-side.  ``time_as`` names a column for the
    winner's ``write_time``."""
    rest = [c for c in EVENT_COLUMNS if c not in WRITE_TIE_BREAK and c != "create_time"]
    order = ["write_time", *WRITE_TIE_BREAK, *rest]
    winners = writes.groupBy("create_time").agg(F.max(F.struct(*order)).alias("w"))
    return winners.select(
        *[F.col("create_time") if c == "create_time" else F.col(f"w.{c}").alias(c) for c in EVENT_COLUMNS],
        *([F.col("w.write_time").alias(time_as)] if time_as else []),
    )


def upsert_events(tracking: DataFrame, writes: DataFrame) -> DataFrame:
    """The event store with a batch of direct writes merged in: one row per
    ``create_time`` found in either.  A key that was written takes its
    latest write (``latest_writes``); other keys keep the store's row.
    Values are copied unchanged.

    The store is de-duplicated with a buffer-free hash aggregate (its copies
    are identical rows), its written keys are removed with an anti-join
    against the batch's ids (broadcast when the batch is small, as it
    usually is), and the batch's winners are added."""
    winners = latest_writes(writes)
    kept = (
        tracking.select(*EVENT_COLUMNS)
        .distinct()
        .join(winners.select("create_time"), "create_time", "left_anti")
    )
    return kept.unionByName(winners)


def touched_dates(tracking: DataFrame, writes: DataFrame) -> DataFrame:
    """Event dates (column ``dates``) a batch of writes touches: the valid
    event dates of the writes and of the stored rows they replace.

    The stored side is a semi-join of the store against the batch's keys;
    Spark broadcasts the keys when the batch is small, so the store is
    scanned without being shuffled."""
    keys = writes.select("create_time").distinct()
    replaced = tracking.select("create_time", "ts").join(keys, "create_time", "left_semi")
    both = writes.select("ts").unionByName(replaced.select("ts"))
    return both.select(event_date_text("ts").alias("dates")).where(F.col("dates").isNotNull()).distinct()


def write_conflicts(writes: DataFrame, tracking: DataFrame) -> DataFrame:
    """Event ids written more than once in a batch of direct writes.

    Columns: create_time, writes (rows), versions (distinct rows ignoring
    write_time, NULL equal to NULL), latest_write, tied (two or more differing
    rows share the latest write_time) and in_store (the store holds the id).

    Three aggregates and no window: versions, then versions per latest
    write time, then per id the max of (latest write time, versions at it).
    An id written very many times is reduced map-side at every step."""
    per_version = writes.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.max("write_time").alias("version_latest")
    )
    per_latest = per_version.groupBy("create_time", "version_latest").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")
    )
    conflicts = (
        per_latest.groupBy("create_time")
        .agg(
            F.sum("n").alias("writes"),
            F.sum("versions").alias("versions"),
            F.max(F.struct("version_latest", "versions")).alias("top"),
        )
        .where(F.col("writes") > 1)
    )
    present = (
        tracking.select("create_time")
        .join(conflicts.select("create_time"), "create_time", "left_semi")
        .distinct()
        .withColumn("in_store", F.lit(True))
    )
    return conflicts.join(present, "create_time", "left").select(
        "create_time",
        F.col("writes").cast("bigint").alias("writes"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("top.version_latest").alias("latest_write"),
        (F.col("top.versions") >= 2).alias("tied"),
        F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
    )


# Reference SQL (DuckDB): the store with a batch of writes merged in.
UPSERT_EVENTS_DUCKDB = """
SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY create_time
    ORDER BY from_write DESC, write_time DESC NULLS LAST, bid DESC NULLS LAST, custom_track DESC NULLS LAST,
             ts DESC NULLS LAST, campaign_id DESC NULLS LAST, group_id DESC NULLS LAST,
             job_id DESC NULLS LAST, publisher_id DESC NULLS LAST) AS rn
  FROM (SELECT 0 AS from_write, CAST(NULL AS TIMESTAMPTZ) AS write_time, create_time, bid, campaign_id,
               custom_track, group_id, job_id, publisher_id, ts FROM tracking
        UNION ALL
        SELECT 1, write_time, create_time, bid, campaign_id, custom_track, group_id, job_id,
               publisher_id, ts FROM tracking_writes) u
) r WHERE rn = 1
"""
