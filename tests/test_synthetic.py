"""Seeded synthetic events: determinism, pools, type mix and UUID times."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobpulse.functions.events import format_ntz, is_timeuuid, timeuuid_time
from jobpulse.operators.synthetic import load_test_shape, synthesize_events


def test_synthetic_events(spark, small_tables):
    job = spark.read.parquet(f"{small_tables}/job.parquet")
    pubs = spark.read.parquet(f"{small_tables}/master_publisher.parquet")
    n = 100_000
    a = synthesize_events(spark, job, pubs, n, 7, "2025-06-01 00:00:00", "2025-06-08 00:00:00").cache()
    b = synthesize_events(spark, job, pubs, n, 7, "2025-06-01 00:00:00", "2025-06-08 00:00:00")
    assert a.count() == n
    assert a.select("create_time").distinct().count() == n
    assert sorted(a.collect()) == sorted(b.collect())
    shares = {r["custom_track"]: r["c"] / n for r in a.groupBy("custom_track").agg(F.count("*").alias("c")).collect()}
    for name, p in [("click", 0.7), ("conversion", 0.1), ("qualified", 0.1), ("unqualified", 0.1)]:
        assert abs(shares[name] - p) < 0.01
    assert abs(a.where("bid = '1'").count() / n - 0.5) < 0.01
    assert a.where(~is_timeuuid("create_time") | (format_ntz(timeuuid_time("create_time")) != F.col("ts"))).count() == 0
    assert a.where((F.col("ts") < "2025-06-01 00:00:00") | (F.col("ts") >= "2025-06-08 00:00:00")).count() == 0
    for col, pool in [("job_id", job.select("id")), ("publisher_id", pubs.select("id")),
                      ("campaign_id", job.select("campaign_id")), ("group_id", job.select("group_id"))]:
        assert a.where(F.col(col).isNull()).count() == 0
        assert a.select(col).distinct().join(pool.withColumnRenamed(pool.columns[0], col), col, "left_anti").count() == 0


def test_load_test_shape(spark, small_tables):
    tracking = spark.read.parquet(f"{small_tables}/tracking.parquet")
    n, start, end = load_test_shape(tracking)
    assert n == tracking.count()
    assert start < end and start.endswith("00:00:00")
