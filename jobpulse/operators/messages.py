"""Operators over broker messages (Kafka rows: key, value, topic, partition,
offset, timestamp, timestampType)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.events import utc_ntz
from jobpulse.functions.payload import decode_messages, encode_payload
from jobpulse.schemas import EVENT_COLUMNS

# Order in which versions of one event win: latest broker time, then the
# greatest partition, then the greatest offset.
VERSION_ORDER = ["timestamp", "partition", "offset"]

# The events of one folder are dealt out to so many tasks, and files, at most.
FOLDER_SHARES = 16


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields, ``corrupt`` and ``reason`` (NULL
    for a good message), keeping topic, partition, offset, timestamp and value."""
    kept = ["topic", "partition", "offset", "timestamp", "value"]
    return decode_messages(messages, [c for c in kept if c in messages.columns])


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """The messages ingestion must reject, with their raw bytes and a reason:
    'empty', 'malformed' or 'no_key'."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "value", "reason")
    )


def good_versions(messages: DataFrame) -> DataFrame:
    """Decoded good messages: the event fields plus the version order columns."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNull())
        .select(*VERSION_ORDER, *EVENT_COLUMNS)
    )


def latest_versions(versions: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per ``create_time``: the version that wins by latest
    timestamp, then greatest partition, then greatest offset.

    An aggregate taking the max of an ordered struct.  It sorts its rows, so
    they are dealt out by event id first: then they are sorted once, in shuffle
    partitions and not in whole input splits as well.  The order columns are
    kept so later versions can be compared.

    ``folder`` names a column to keep that follows from the event id.  Rows of
    a folder then end up in at most ``FOLDER_SHARES`` tasks, so they can be
    written by folder without another shuffle."""
    dealt = ["create_time"]
    if folder:
        share = F.pmod(F.xxhash64("create_time"), F.lit(FOLDER_SHARES))
        versions, dealt = versions.withColumn("share", share), [folder, "share"]
    keyed = versions.repartition(*dealt).groupBy(*dict.fromkeys([*dealt, "create_time"])).agg(
        F.max(F.struct(*VERSION_ORDER, *[c for c in EVENT_COLUMNS if c != "create_time"])).alias("w")
    )
    return keyed.select(
        *[F.col(f"w.{c}").alias(c) for c in VERSION_ORDER],
        *[F.col("create_time") if c == "create_time" else F.col(f"w.{c}").alias(c) for c in EVENT_COLUMNS],
        *([folder] if folder else []),
    )


def ingest_events(messages: DataFrame) -> DataFrame:
    """The event rows ingestion keeps: good messages, one per create_time,
    values exactly as sent."""
    return latest_versions(good_versions(messages)).select(*EVENT_COLUMNS)


def message_resend_audit(messages: DataFrame) -> DataFrame:
    """Per broker partition and UTC day: messages, resends (a later message
    byte-identical to an earlier non-NULL one) and empty payloads.

    Resends are counted as messages minus originals, where each distinct
    payload has exactly one original (its earliest message).  That needs two
    aggregates and no join, so a payload repeated millions of times is
    reduced in the map-side partial aggregate instead of skewing a join.
    Payloads are told apart by SHA-256 digest and length, so two different
    payloads count as one only on a SHA-256 collision."""
    m = messages.select(
        "partition",
        F.to_date(utc_ntz(F.col("timestamp"))).alias("day"),
        "timestamp",
        "offset",
        "value",
    )
    totals = m.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("value").alias("with_value"),
        F.count_if(F.col("value").isNull() | (F.length("value") == F.lit(0))).alias("empty"),
    )
    # Payloads are grouped by their SHA-256 digest and length: 36 bytes per
    # message move through the shuffle instead of the payload itself.
    firsts = (
        m.where(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("size"))
        .agg(F.min(F.struct("timestamp", "partition", "offset", "day")).alias("first"))
        .groupBy(F.col("first.partition").alias("partition"), F.col("first.day").alias("day"))
        .agg(F.count(F.lit(1)).alias("originals"))
    )
    return totals.join(firsts, ["partition", "day"], "left").select(
        "partition",
        "day",
        "messages",
        (F.col("with_value") - F.coalesce(F.col("originals"), F.lit(0))).alias("resends"),
        "empty",
    )


def publish_events(tracking: DataFrame) -> DataFrame:
    """One message (key NULL, value JSON) per stored event row, copies included."""
    return encode_payload(tracking)
