"""Suspicious and broken traffic: bursts of clicks, and publishers whose
clicks jump or collapse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.amounts import as_double, bid_amount, total
from jobpulse.functions.events import DUCKDB_TIMED_EVENTS, epoch_micros, event_time, is_type, valid_ts
from jobpulse.operators.events import timed_events
from jobpulse.schemas import CLICK

# Days that make up a publisher's recent norm.
NORM_DAYS = 7


def _join_close(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans of clicks with the same ``keys``, those joined into one that start
    at most ``gap`` seconds after the one before ends."""
    order = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    away = epoch_micros(event_time("burst_start")) - epoch_micros(event_time(F.lag("burst_end").over(order)))
    marked = spans.withColumn("first", F.coalesce(away > gap * 1_000_000, F.lit(True)).cast("long"))
    numbered = marked.withColumn("burst", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("clicks").alias("clicks"),
        total("amount").alias("amount"),
    )


def click_bursts(tracking: DataFrame, gap: int = 600, min_clicks: int = 2) -> DataFrame:
    """Bursts of clicks on one job from one publisher, with what they cost.

    In a burst each click comes at most ``gap`` seconds after the one before.
    Clicks are joined within each hour first, so that a job with a large share
    of all clicks is spread over as many tasks as it has hours; only the few
    spans left of an hour are then joined across hours."""
    clicks = tracking.where(is_type(CLICK) & F.col("job_id").isNotNull() & F.col("publisher_id").isNotNull() & valid_ts("ts"))
    clicks = clicks.select("create_time", "job_id", "publisher_id", "ts", "bid").distinct()
    spans = clicks.select(
        "job_id",
        "publisher_id",
        F.substring("ts", 1, 13).alias("hour"),
        F.col("ts").alias("burst_start"),
        F.col("ts").alias("burst_end"),
        F.lit(1).cast("long").alias("clicks"),
        bid_amount("bid").alias("amount"),
    )
    pair = ["job_id", "publisher_id"]
    bursts = _join_close(_join_close(spans, [*pair, "hour"], gap), pair, gap).where(F.col("clicks") >= min_clicks)
    return bursts.select(*pair, "burst_start", "burst_end", "clicks", as_double(F.col("amount")).alias("spend"))


def publisher_traffic_shifts(tracking: DataFrame, publisher: DataFrame) -> DataFrame:
    """Days on which a publisher had less than half ('drop') or more than twice
    ('jump') its usual clicks, the median of the seven days before.

    Days are those on which any publisher was clicked.  A publisher counts from
    its first click on, silent days included, and is judged once it has seven
    days behind it.  Events are summed per publisher and day first; all later
    steps run over these sums."""
    clicks = timed_events(tracking, require_job=False, keep=["publisher_id", "custom_track"])
    clicks = clicks.where(is_type(CLICK) & F.col("publisher_id").isNotNull())
    daily = clicks.groupBy("publisher_id", "dates").agg(F.count(F.lit(1)).alias("clicks"))
    # One row per day passes here.
    days = daily.select("dates").distinct()
    days = days.select("dates", F.row_number().over(Window.orderBy("dates")).alias("day"), F.count(F.lit(1)).over(Window.partitionBy()).alias("days"))

    # Each row stands for its own day and the silent ones up to the next row's.
    by_day = Window.partitionBy("publisher_id").orderBy("day")
    upto = F.coalesce(F.lead("day").over(by_day) - 1, F.col("days").cast("int"))
    series = daily.join(days, "dates").withColumn("upto", upto)
    series = series.withColumn("on", F.explode(F.sequence("day", "upto")))
    series = series.select("publisher_id", F.col("on").alias("day"), F.when(F.col("on") == F.col("day"), F.col("clicks")).otherwise(0).alias("clicks"))

    before = F.collect_list("clicks").over(by_day.rowsBetween(-NORM_DAYS, -1))
    judged = series.withColumn("before", before).where(F.size("before") == NORM_DAYS)
    judged = judged.withColumn("usual", F.sort_array("before")[NORM_DAYS // 2])
    shift = F.when(2 * F.col("clicks") < F.col("usual"), "drop").when(F.col("clicks") > 2 * F.col("usual"), "jump")
    names = publisher.select(F.col("id").alias("publisher_id"), "publisher_name")
    shifted = judged.withColumn("shift", shift).where(F.col("shift").isNotNull())
    return (
        shifted.join(days.select("day", "dates"), "day")
        .join(names, "publisher_id", "left")
        .select("publisher_id", "dates", "publisher_name", "clicks", "usual", "shift")
    )


CLICK_BURSTS_DUCKDB = f"""
WITH clicks AS (
  SELECT job_id, publisher_id, ts, amount FROM ({DUCKDB_TIMED_EVENTS}) e JOIN (SELECT DISTINCT create_time, ts FROM tracking) USING (create_time)
  WHERE custom_track = 'click' AND job_id IS NOT NULL AND publisher_id IS NOT NULL
), marked AS (
  SELECT *, coalesce(date_diff('second', lag(ts::TIMESTAMP) OVER w, ts::TIMESTAMP) > 600, true) AS first
  FROM clicks WINDOW w AS (PARTITION BY job_id, publisher_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY job_id, publisher_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT job_id, publisher_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS clicks, CAST(sum(amount) AS DOUBLE) AS spend
FROM numbered GROUP BY job_id, publisher_id, burst HAVING count(*) >= 2
"""

PUBLISHER_TRAFFIC_SHIFTS_DUCKDB = f"""
WITH daily AS (
  SELECT publisher_id, dates, count(*) AS clicks FROM ({DUCKDB_TIMED_EVENTS}) e
  WHERE custom_track = 'click' AND publisher_id IS NOT NULL GROUP BY ALL
), series AS (
  SELECT p.publisher_id, d.dates, coalesce(c.clicks, 0) AS clicks
  FROM (SELECT publisher_id, min(dates) AS since FROM daily GROUP BY ALL) p
  JOIN (SELECT DISTINCT dates FROM daily) d ON d.dates >= p.since
  LEFT JOIN daily c ON c.publisher_id = p.publisher_id AND c.dates = d.dates
), judged AS (
  SELECT *, median(clicks) OVER w AS usual, count(*) OVER w AS days
  FROM series WINDOW w AS (PARTITION BY publisher_id ORDER BY dates ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT publisher_id, dates, publisher_name, clicks, CAST(usual AS BIGINT) AS usual,
       CASE WHEN 2 * clicks < usual THEN 'drop' ELSE 'jump' END AS shift
FROM judged LEFT JOIN master_publisher m ON m.id = publisher_id
WHERE days = 7 AND (2 * clicks < usual OR clicks > 2 * usual)
"""
