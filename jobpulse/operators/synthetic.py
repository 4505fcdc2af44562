"""Id pools from the dimensions and seeded synthetic event tables for load tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.events import epoch_micros, format_ntz, mint_timeuuid, valid_ts
from jobpulse.schemas import CLICK, CONVERSION, EVENT_COLUMNS, QUALIFIED, UNQUALIFIED
from jobpulse.sources.tables import materialize, run_dir

# Event type mix of generated traffic, as cumulative probabilities:
# click 70%, conversion 10%, qualified 10%, unqualified 10%.
TYPE_MIX = [(CLICK, 0.70), (CONVERSION, 0.80), (QUALIFIED, 0.90), (UNQUALIFIED, 1.00)]


def distinct_publishers(publisher: DataFrame) -> DataFrame:
    """Distinct non-NULL publisher ids events may be attributed to."""
    return publisher.select(F.col("id").alias("publisher_id")).where(F.col("publisher_id").isNotNull()).distinct()


def job_key_pools(job: DataFrame) -> DataFrame:
    """Weighted id pools from the job dimension: 'job', 'campaign', 'company'
    and 'group', one row per (pool, id) with the number of job rows giving it."""
    pools = job.select(
        F.col("id").cast("bigint").alias("job"),
        F.col("campaign_id").cast("bigint").alias("campaign"),
        F.col("company_id").cast("bigint").alias("company"),
        F.col("group_id").cast("bigint").alias("group"),
    ).unpivot([], ["job", "campaign", "company", "group"], "pool", "id")
    return (
        pools.where(F.col("id").isNotNull())
        .groupBy("pool", "id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def load_test_shape(tracking: DataFrame) -> tuple[int, str, str]:
    """Size and window of a load-test table mirroring ``tracking``: its row
    count and the whole days its valid event times cover, from one aggregate."""
    vts = F.when(valid_ts("ts"), F.col("ts"))
    row = tracking.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.substring(vts, 1, 10)).alias("first_day"),
        F.date_add(F.to_date(F.max(F.substring(vts, 1, 10))), 1).cast("string").alias("end_day"),
    ).first()
    if row["first_day"] is None:
        raise ValueError("the event table has no valid event time")
    return int(row["n"]), f"{row['first_day']} 00:00:00", f"{row['end_day']} 00:00:00"


def _indexed(values: DataFrame, column: str) -> DataFrame:
    """Give a pool's rows the positions 0..n-1 in the order of their values.

    The sorted rows are stored once with their place in their partition; the
    rows of the partitions before it are then added.  Spark knows the stored
    table's size and broadcasts small pools."""
    place = F.monotonically_increasing_id()
    parts = values.select(column).orderBy(column).select(column, F.shiftright(place, 33).alias("part"), place.alias("place"))
    stored = materialize(parts, f"{run_dir(values.sparkSession, 'pools')}/{column}")
    before, shifts = 0, []
    for row in stored.groupBy("part").count().orderBy("part").collect():
        shifts += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    shift = F.create_map(*shifts)[F.col("part")] if shifts else F.lit(0)
    return stored.select((F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + shift).cast("bigint").alias("pos"), column)


def _uniform(seed: int, stream: int) -> Column:
    """A deterministic value in [0, 1) per row id, one independent stream per ``stream``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("row_id"))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def _pick(events: DataFrame, pool: DataFrame, column: str, seed: int, stream: int) -> DataFrame:
    """Attach a uniformly drawn row of ``pool`` (by position) to every event."""
    indexed = _indexed(pool, column)
    size = indexed.count()
    if size == 0:
        raise ValueError(f"the {column} pool is empty")
    pos = F.floor(_uniform(seed, stream) * F.lit(size)).cast("bigint")
    return events.withColumn("pos", pos).join(indexed, "pos", "left").drop("pos")


def synthesize_events(
    spark: SparkSession,
    job: DataFrame,
    publisher: DataFrame,
    n: int,
    seed: int,
    start: str,
    end: str,
) -> DataFrame:
    """``n`` seeded synthetic events in the window [start, end) ('yyyy-MM-dd
    HH:mm:ss', UTC); the same arguments give the same rows.

    Types are drawn 70/10/10/10, bids '0' or '1' evenly; job_id uniformly from
    job ids, campaign_id and group_id from job rows (so frequent values weigh
    more; NULL groups left out), publisher_id uniformly from publisher ids,
    all independently.  create_time is a distinct version-1 UUID whose time
    is ``ts`` plus a sub-second offset.  Row ids come from ``spark.range``, so
    generation is spread over the cluster; the pools are joined by position."""
    start_us = F.lit(start).cast("timestamp_ntz")
    end_us = F.lit(end).cast("timestamp_ntz")
    base = spark.range(n).withColumnRenamed("id", "row_id")
    lo = epoch_micros(start_us)
    span_s = F.floor((epoch_micros(end_us) - lo) / F.lit(1_000_000))
    second = F.floor(_uniform(seed, 1) * span_s).cast("bigint")
    ts_us = lo + second * F.lit(1_000_000)
    u_type = _uniform(seed, 2)
    track = F.when(u_type < TYPE_MIX[0][1], TYPE_MIX[0][0])
    for name, upper in TYPE_MIX[1:]:
        track = track.when(u_type < upper, name)
    events = base.select(
        "row_id",
        ts_us.alias("ts_us"),
        track.alias("custom_track"),
        F.when(_uniform(seed, 3) < 0.5, F.lit("0")).otherwise(F.lit("1")).alias("bid"),
    )
    jobs = job.select(F.col("id").alias("job_id")).where(F.col("job_id").isNotNull()).distinct()
    campaigns = job.select("campaign_id").where(F.col("campaign_id").isNotNull())
    groups = job.select("group_id").where(F.col("group_id").isNotNull())
    pubs = distinct_publishers(publisher)
    events = _pick(events, jobs, "job_id", seed, 4)
    events = _pick(events, campaigns, "campaign_id", seed, 5)
    events = _pick(events, groups, "group_id", seed, 6)
    events = _pick(events, pubs, "publisher_id", seed, 7)
    sub_second = F.pmod(F.xxhash64(F.lit(seed), F.lit(8), F.col("row_id")), F.lit(1_000_000))
    epoch_ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return events.select(
        mint_timeuuid(F.col("ts_us") + sub_second, F.col("row_id")).alias("create_time"),
        "bid",
        F.col("campaign_id").cast("int"),
        "custom_track",
        F.col("group_id").cast("int"),
        F.col("job_id").cast("bigint"),
        F.col("publisher_id").cast("bigint"),
        format_ntz(F.timestamp_add("MICROSECOND", F.col("ts_us"), epoch_ntz)).alias("ts"),
    ).select(*EVENT_COLUMNS)


# Reference SQL (DuckDB) for the id pools above.
DISTINCT_PUBLISHERS_DUCKDB = "SELECT DISTINCT id AS publisher_id FROM master_publisher WHERE id IS NOT NULL"

JOB_KEY_POOLS_DUCKDB = """
SELECT pool, id, count(*) AS weight FROM (
  SELECT 'job' AS pool, CAST(id AS BIGINT) AS id FROM job
  UNION ALL SELECT 'campaign', CAST(campaign_id AS BIGINT) FROM job
  UNION ALL SELECT 'company', CAST(company_id AS BIGINT) FROM job
  UNION ALL SELECT 'group', CAST(group_id AS BIGINT) FROM job
) p WHERE id IS NOT NULL GROUP BY pool, id
"""
