"""The tables that the sync jobs work on, wherever they are kept.

An event store can be read from some event time on, and can take the events of a
batch.  A report can be read, appended to and asked for its cursor, the time of
its latest load.  Jobs only use these methods:

    events   read(since=None), append(events, batch)
    report   read(), cursor(), append(rows, staging_path)

``VersionStore`` is the event store in files."""

from __future__ import annotations

from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators.cursor import events_since, read_cursor
from jobpulse.operators.messages import latest_versions
from jobpulse.schemas import REPORT_SCHEMA, STAMPED_REPORT_COLUMNS
from jobpulse.sources.event_store import read_event_store, write_event_store
from jobpulse.sources.jdbc import read_jdbc_query, read_jdbc_table, write_jdbc
from jobpulse.sources.tables import append_table, has_flat_files, materialize


class Events(Protocol):
    def read(self, *, since: str | None = None) -> DataFrame: ...

    def append(self, events: DataFrame, batch: str) -> Any: ...


class Report(Protocol):
    def read(self) -> DataFrame: ...

    def cursor(self) -> str: ...

    def append(self, rows: DataFrame, staging_path: str) -> DataFrame: ...


class EventRows:
    """Events of a table that is only read."""

    def __init__(self, events: DataFrame):
        self.events = events

    def read(self, *, since: str | None = None) -> DataFrame:
        return self.events if since is None else events_since(self.events, since)

    def append(self, events: DataFrame, batch: str) -> None:
        raise TypeError("this event table is only read")


class CassandraEvents:
    """Events in a Cassandra table, where a row replaces that of the same id."""

    def __init__(self, spark: SparkSession, keyspace: str, table: str):
        self.spark, self.place = spark, {"keyspace": keyspace, "table": table}

    def read(self, *, since: str | None = None) -> DataFrame:
        return read_event_store(self.spark, since=since, **self.place)

    def append(self, events: DataFrame, batch: str) -> None:
        write_event_store(latest_versions(events), **self.place)


class ParquetReport:
    """The report in files, laid out by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """The report with its declared types (``dates`` stays text)."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.path).select(*STAMPED_REPORT_COLUMNS)

    def cursor(self) -> str:
        return read_cursor(self.read())

    def require_dated(self) -> None:
        """Refuse a report that is not laid out by date.  Spark would hide either
        its flat files or its date folders from every later read."""
        if has_flat_files(self.spark, self.path):
            raise ValueError(f"{self.path} holds files outside its date folders; convert it with partition_report")

    def append(self, rows: DataFrame, staging_path: str) -> DataFrame:
        """Stage ``rows`` once, append the staged rows, and return them."""
        self.require_dated()
        staged = materialize(rows.select(*STAMPED_REPORT_COLUMNS), staging_path)
        append_table(staged, self.path, partition_by=["dates"])
        return staged


class JdbcReport:
    """The report in a relational table, with the options of ``sources.jdbc``."""

    def __init__(self, spark: SparkSession, url: str, table: str, **options: Any):
        self.spark, self.url, self.table, self.options = spark, url, table, options

    def read(self) -> DataFrame:
        return read_jdbc_table(self.spark, self.url, self.table, **self.options).select(*STAMPED_REPORT_COLUMNS)

    def cursor(self) -> str:
        """The database finds the latest load time; one row is read."""
        query = f"SELECT MAX(updated_at) AS updated_at FROM {self.table}"
        return read_cursor(read_jdbc_query(self.spark, self.url, query, **self.options))

    def append(self, rows: DataFrame, staging_path: str) -> DataFrame:
        staged = materialize(rows.select(*STAMPED_REPORT_COLUMNS), staging_path)
        write_jdbc(staged, self.url, self.table, **self.options)
        return staged
