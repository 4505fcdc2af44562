"""Single steps against what they are made to replace."""

from __future__ import annotations

import os

from jobpulse.operators import rollups
from jobpulse.plans import catalog
from jobpulse.schemas import EVENT_COLUMNS
from jobpulse.sources.event_store import read_event_store, write_event_store
from tests import brute
from tests.helpers import normalized


def test_metrics_merged_in_one_scan_equal_the_joins(spark, odd_tables):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    single = [rollups.hourly_clicks, rollups.hourly_conversions, rollups.hourly_qualified, rollups.hourly_unqualified]
    joined = rollups.merge_all_metrics([rollup(tracking) for rollup in single])
    merged = catalog.merge_all_metrics(spark, odd_tables)
    assert merged.columns == joined.columns
    assert normalized(map(tuple, merged.collect())) == normalized(map(tuple, joined.collect()))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [create_time") == 1


def test_dated_events_have_valid_times(spark, odd_tables):
    rows = brute.records(f"{odd_tables}/tracking.parquet")
    want = sorted((r["create_time"], r["ts"][:10], int(r["ts"][11:13])) for r in rows if brute.valid_ts(r["ts"]))
    found = catalog.dated_events(spark, odd_tables).collect()
    assert sorted((r["create_time"], r["dates"], r["hours"]) for r in found) == want


def test_the_event_store_is_read_from_a_time_on(spark, odd_tables, workdir):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    path, since = os.path.join(workdir, "store"), "2025-06-15 12:30:00"
    write_event_store(tracking, path)
    rows = [tuple(r[c] for c in EVENT_COLUMNS) for r in tracking.collect()]
    assert normalized(map(tuple, read_event_store(spark, path).collect())) == normalized(rows)
    later = read_event_store(spark, path, since=since)
    valid = [r for r in rows if brute.valid_ts(r[-1]) and r[-1] >= since]
    assert 0 < len(valid) < len(rows)
    assert normalized(tuple(r) for r in later.collect() if brute.valid_ts(r["ts"])) == normalized(valid)
    assert "event_date" in later._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
