"""An event store that only grows: versions of events, the latest one counts.

Writing a batch adds its rows and touches no others.  Versions lie by the time
in their event id, so that all versions of an event share a folder; which one
counts is decided when they are read.  A second, small table tells for each event
date in which of these folders its events lie, as late events lie elsewhere.

    <path>/versions/arrival=<period>/batch=<name>/
    <path>/dates/batch=<name>/            event_date, arrival

A batch that is written again replaces its own folders.  ``compact`` folds the
batches of periods that no longer grow into one."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text, timeuuid_time, ts_on_dates
from jobpulse.operators.messages import VERSION_ORDER, latest_versions
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from jobpulse.sources.tables import fold_folders, materialize, overwrite_partitions, path_exists

# A live stream receives the current period, so a finer cut keeps folders small;
# a replay of history spreads over all periods, where a coarser one makes fewer.
ARRIVAL_FORMATS = {"day": "yyyy-MM-dd", "hour": "yyyy-MM-dd'T'HH", "minute": "yyyy-MM-dd'T'HH:mm"}
# Ids without a time are spread over so many folders.
UNTIMED_FOLDERS = 64

_VERSIONS = f"timestamp TIMESTAMP, partition INT, offset BIGINT, {EVENT_SCHEMA}, arrival STRING, batch STRING"
_DATES = "event_date STRING, arrival STRING, batch STRING"
_SETTLED = "settled"


class VersionStore:
    def __init__(self, spark: SparkSession, path: str, period: str = "hour"):
        self.spark, self.period = spark, period
        self.versions_path, self.dates_path = os.path.join(path, "versions"), os.path.join(path, "dates")

    def _arrival(self) -> Column:
        bucket = F.pmod(F.xxhash64("create_time"), F.lit(UNTIMED_FOLDERS)).cast("string")
        return F.coalesce(F.date_format(timeuuid_time("create_time"), ARRIVAL_FORMATS[self.period]), F.concat(F.lit("id-"), bucket))

    def _table(self, path: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def versions(self) -> DataFrame:
        """Every stored version, with the folders it lies in."""
        return self._table(self.versions_path, _VERSIONS)

    def append(self, events: DataFrame, batch: str) -> list[str]:
        """Store the events of a batch: the latest version of each id.  Rows
        without the columns of ``VERSION_ORDER`` come before all versions that
        have them.  Returns the event dates whose content may have changed: those
        of the batch's rows and of the versions that counted before.  The same
        batch may be written again; it names the same dates."""
        for column, kind in zip(VERSION_ORDER, ("timestamp", "int", "long")):
            if column not in events.columns:
                events = events.withColumn(column, F.lit(None).cast(kind))
        rows = events.select(*VERSION_ORDER, *EVENT_COLUMNS, self._arrival().alias("arrival"))
        rows = latest_versions(rows, folder="arrival").withColumn("batch", F.lit(batch))
        overwrite_partitions(rows, self.versions_path, ["arrival", "batch"], gather=False)

        added = self.versions().where(F.col("batch") == batch)
        dated = added.select(event_date_text("ts").alias("event_date"), "arrival", "batch").where("event_date IS NOT NULL")
        overwrite_partitions(dated.distinct(), self.dates_path, ["batch"])
        arrivals = [row["arrival"] for row in added.select("arrival").distinct().collect()]
        others = self.versions().where(F.col("arrival").isin(arrivals) & (F.col("batch") != batch))
        before = latest_versions(others.join(added.select("create_time"), "create_time", "left_semi"))
        dates = before.select(event_date_text("ts").alias("event_date")).where("event_date IS NOT NULL")
        return [row["event_date"] for row in dates.unionByName(dated.select("event_date")).distinct().collect()]

    def read(self, dates: list[str] | None = None, since: str | None = None) -> DataFrame:
        """The events, one row per id.  With ``dates``, or with the time ``since``
        which ('yyyy-MM-dd HH:mm:ss'), only folders that hold such events are read."""
        versions, index = self.versions(), self._table(self.dates_path, _DATES)
        if dates is not None:
            index, wanted = index.where(F.col("event_date").isin(dates)), ts_on_dates(dates)
        elif since is not None:
            index, wanted = index.where(F.col("event_date") >= since[:10]), F.col("ts") >= since
        else:
            return latest_versions(versions).select(*EVENT_COLUMNS)
        arrivals = [row["arrival"] for row in index.select("arrival").distinct().collect()]
        return latest_versions(versions.where(F.col("arrival").isin(arrivals))).where(wanted).select(*EVENT_COLUMNS)

    def compact(self, before: str, work_dir: str) -> None:
        """Fold the batches of every period before ``before`` (such as
        '2025-06-01'), and those of ids without a time, into one that holds what
        counts.  Run it while no batch is being written."""
        no_longer = (F.col("arrival") < before) | F.col("arrival").startswith("id-")
        closed = self.versions().where(no_longer & (F.col("batch") != _SETTLED))
        arrivals = [row["arrival"] for row in closed.select("arrival").distinct().collect()]
        if not arrivals:
            return
        kept = latest_versions(self.versions().where(F.col("arrival").isin(arrivals))).withColumn("arrival", self._arrival())
        kept = materialize(kept.withColumn("batch", F.lit(_SETTLED)), os.path.join(work_dir, "settled"))
        fold_folders(kept, self.versions_path, "arrival", "batch")
