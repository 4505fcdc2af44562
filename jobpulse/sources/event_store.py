"""The raw event store.

Deployed, the store is a Cassandra table read through the Spark Cassandra
connector; locally it is Parquet.  Both give the same eight event columns.
For large stores, a Parquet copy partitioned by event date lets date filters
prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import event_date_text
from jobpulse.schemas import EVENT_COLUMNS

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def read_event_store(
    spark: SparkSession,
    path: str | None = None,
    keyspace: str | None = None,
    table: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """The event store from a Parquet path, or from Cassandra when
    ``keyspace`` and ``table`` are given (the connector must be installed).

    ``since`` ('yyyy-MM-dd HH:mm:ss') keeps events whose ``ts`` is at or
    after it.  On a Parquet store partitioned by ``event_date`` (as
    ``write_event_store`` lays it out) the same bound also prunes whole date
    folders before any file is opened; the ``ts`` bound itself reaches the
    Parquet reader as a pushed filter."""
    if keyspace and table:
        df = spark.read.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).load()
    elif path:
        df = spark.read.parquet(path)
    else:
        raise ValueError("give a path, or a keyspace and table")
    if since is not None:
        if "event_date" in df.columns:
            df = df.where(F.col("event_date") >= F.lit(since[:10]))
        df = df.where(F.col("ts") >= F.lit(since))
    return df.select(*EVENT_COLUMNS)


def write_event_store(
    events: DataFrame,
    path: str | None = None,
    keyspace: str | None = None,
    table: str | None = None,
    mode: str = "append",
) -> None:
    """Append events to Cassandra (rows with the same key overwrite each
    other there) or to Parquet partitioned by event date."""
    if keyspace and table:
        events.select(*EVENT_COLUMNS).write.format(CASSANDRA_FORMAT).options(
            keyspace=keyspace, table=table
        ).mode(mode).save()
        return
    if not path:
        raise ValueError("give a path, or a keyspace and table")
    (
        events.select(*EVENT_COLUMNS, F.coalesce(event_date_text("ts"), F.lit("none")).alias("event_date"))
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path)
    )
