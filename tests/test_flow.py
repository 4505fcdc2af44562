"""The whole flow from messages to the report, the store behind it, and what
becomes of bad messages.  All events and messages are made up for the test."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.events import mint_timeuuid
from jobpulse.operators.rollups import report_single_pass
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from jobpulse.sources.bindings import ParquetReport
from jobpulse.sources.streams import message_stream
from jobpulse.sources.version_store import UNTIMED_FOLDERS, VersionStore
from jobpulse.streaming import jobs

NOW = "2025-07-01 00:00:00"


def event(number: int, ts: str = "2025-06-20 10:00:00", job_id: int | None = 1, bid: str = "1") -> dict:
    return dict(zip(EVENT_COLUMNS, (f"id-{number}", bid, 1, "click", 1, job_id, 1, ts)))


def put(spark, folder: str, first_offset: int, values: list[str | bytes | None]) -> None:
    rows = [
        (None, v.encode() if isinstance(v, str) else v, "events", 0, first_offset + i, None, 0) for i, v in enumerate(values)
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_750_000_000))
    messages.coalesce(1).write.mode("append").parquet(folder)


def events_of(df) -> set[tuple]:
    return {tuple(row[c] for c in EVENT_COLUMNS) for row in df.collect()}


def test_messages_reach_the_report_also_after_a_stop(spark, workdir, monkeypatch):
    folder, quarantine, report_path, checkpoint = (os.path.join(workdir, n) for n in ("m", "quarantine", "report", "ck"))
    job = spark.createDataFrame([(1, 5)], "id long, company_id long")
    history = [event(0, "2025-06-01 10:00:00"), event(1), event(2)]
    store = VersionStore(spark, os.path.join(workdir, "store"))
    store.append(spark.createDataFrame(history, EVENT_SCHEMA), "history")
    stored = spark.createDataFrame([(1, "2025-06-01", 10)], "job_id long, dates string, hours int")
    for field in REPORT_SCHEMA.split(", ")[3:]:
        name, kind = field.split(" ")
        value = "2025-06-10 00:00:00" if name == "updated_at" else None
        stored = stored.withColumn(name, F.lit(value).cast(kind))
    stored.unionByName(stored).withColumn("sources", F.lit("old")).write.partitionBy("dates").parquet(report_path)
    report = ParquetReport(spark, report_path)

    def run():
        messages = message_stream(spark, path=folder, max_files_per_trigger=1)
        return jobs.ingest_and_sync(messages, store, quarantine, job, report, checkpoint, os.path.join(workdir, f"run-{len(runs)}"), NOW)

    # One message corrects a stored event, one is new, one is a resend, one is bad.
    runs: list = []
    put(spark, folder, 0, [json.dumps(event(1, bid="7")), "{"])
    append = VersionStore.append

    def stop(self, events, batch):
        append(self, events, batch)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(VersionStore, "append", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    runs.append(1)
    put(spark, folder, 5, [json.dumps(event(3)), json.dumps(event(1, bid="7"))])
    rows = run().collect()
    kept = [event(0, "2025-06-01 10:00:00"), event(1, bid="7"), event(2), event(3)]
    assert events_of(store.read()) == {tuple(e.values()) for e in kept}
    assert [row["sources"] for row in rows].count("old") == 2
    new = [tuple(row[c] for c in REPORT_COLUMNS) for row in rows if row["sources"] != "old"]
    assert new == [tuple(r) for r in report_single_pass(spark.createDataFrame(kept[1:], EVENT_SCHEMA), job).collect()]

    # Nothing is newer than the last load, so another run changes nothing.
    runs.append(2)
    assert run().count() == len(rows)
    bad = jobs.read_quarantine(spark, quarantine).collect()
    assert [(row["topic"], row["offset"], bytes(row["value"]), row["reason"], row["batch_id"]) for row in bad] == [("events", 1, b"{", "malformed", 0)]


def test_quarantined_events_are_recovered_once(spark, workdir):
    good = event(1)
    values = [
        json.dumps(good),
        json.dumps(good | {"job_id": "12"}),
        json.dumps(event(2) | {"job_id": "0012", "group_id": "99999999999", "publisher_id": 2**70, "ts": [1], "bid": True}),
        json.dumps(event(3) | {"campaign_id": " 7"}),
        json.dumps(event(3) | {"campaign_id": "7", "bid": 1.50}),
        json.dumps(event(4) | {"create_time": 4, "job_id": "1"}),
        "[]",
        None,
        b"\xff",
    ]
    folder, quarantine = os.path.join(workdir, "m"), os.path.join(workdir, "quarantine")
    put(spark, folder, 0, values)
    store = VersionStore(spark, os.path.join(workdir, "store"))
    jobs.ingest_messages(message_stream(spark, path=folder), store, quarantine, os.path.join(workdir, "ck"))
    found = jobs.recover_events(jobs.read_quarantine(spark, quarantine), store, os.path.join(workdir, "first"))
    two = event(2) | {"job_id": 12, "group_id": None, "publisher_id": None, "ts": None, "bid": None}
    three = event(3) | {"campaign_id": 7, "bid": "1.5"}
    assert events_of(found) == {tuple(two.values()), tuple(three.values())}
    assert events_of(store.read()) == {tuple(e.values()) for e in (good, two, three)}
    assert jobs.recover_events(jobs.read_quarantine(spark, quarantine), store, os.path.join(workdir, "second")).count() == 0
    assert jobs.read_quarantine(spark, quarantine).count() == 8


def test_only_the_folders_of_a_date_are_read(spark, workdir):
    store = VersionStore(spark, os.path.join(workdir, "store"), "day")
    # One event a day for 100 days from 1 June; that of day 50 arrives 40 days late.
    day = F.col("id") + F.when(F.col("id") == 50, 40).otherwise(0)
    ids = mint_timeuuid((day * 86_400 + 1_748_736_000) * 1_000_000, F.col("id"))
    ts = F.date_format(F.timestamp_seconds(F.col("id") * 86_400 + 1_748_736_000), "yyyy-MM-dd HH:mm:ss")
    fields = {"create_time": ids, "ts": ts, "custom_track": F.lit("click")}
    kinds = dict(field.split(" ") for field in EVENT_SCHEMA.split(", "))
    events = spark.range(100).select(*[fields.get(c, F.lit(None).cast(kinds[c])).alias(c) for c in EVENT_COLUMNS])
    assert len(store.append(events, "history")) == 100
    found = store.read(dates=["2025-07-21"])
    assert [row["ts"] for row in found.collect()] == ["2025-07-21 00:00:00"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    (pruned,) = set(re.findall(r"PartitionFilters: \[(.*?)\], Pushed", plan))
    assert re.findall(r"\d{4}-\d{2}-\d{2}", pruned) == ["2025-08-30"]
    assert store.read(since="2025-09-08 00:00:00").count() == 1


def test_a_batch_writes_its_own_rows_and_can_be_folded(spark, workdir):
    store = VersionStore(spark, os.path.join(workdir, "store"))
    many = [event(number) for number in range(500)]
    store.append(spark.createDataFrame(many, EVENT_SCHEMA), "history")
    assert 1 < store.versions().select("arrival").distinct().count() <= UNTIMED_FOLDERS
    moved = spark.createDataFrame([event(7, "2025-06-21 10:00:00")], EVENT_SCHEMA)
    moved = moved.withColumn("offset", F.lit(1).cast("long")).withColumn("partition", F.lit(0))
    moved = moved.withColumn("timestamp", F.lit(NOW).cast("timestamp"))
    for _ in range(2):
        assert sorted(store.append(moved, "one")) == ["2025-06-20", "2025-06-21"]
    assert store.versions().count() == 501
    before = events_of(store.read())
    store.compact("2025-07-01", os.path.join(workdir, "fold"))
    assert store.versions().count() == 500 and events_of(store.read()) == before
    assert {row["batch"] for row in store.versions().select("batch").distinct().collect()} == {"settled"}
