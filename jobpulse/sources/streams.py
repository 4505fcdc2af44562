"""Streaming sources and sinks.

Deployed, the event stream is a Kafka topic and the event store a table; the
local binding is a folder of Parquet files with the same columns (Kafka rows:
key, value, topic, partition, offset, timestamp, timestampType).  Every
streaming job keeps a checkpoint, so a restart resumes from the last
committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.schemas import MESSAGE_SCHEMA
from jobpulse.sources.tables import is_file

# Topic the event messages are published to.
EVENT_TOPIC = "tracking_data"


def file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder (or one Parquet file) as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The event message stream from the earliest offset.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers`` and
    ``subscribe``) it reads the topic; otherwise it reads a message folder."""
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    if path is None:
        raise ValueError("give a message folder path or kafka_options")
    return file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    topic: str = EVENT_TOPIC,
) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic (``kafka_options``
    with ``kafka.bootstrap.servers`` and ``topic``) or to a message folder."""
    if kafka_options:
        writer = messages.write.format("kafka").option("topic", topic)
        for key, value in kafka_options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if path is None:
        raise ValueError("give a message folder path or kafka_options")
    # A folder gets the columns a broker would add, so a message stream can
    # read it back: one partition per task, increasing offsets, append time.
    (
        messages.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"),
        )
        .write.mode("errorifexists")
        .parquet(path)
    )
