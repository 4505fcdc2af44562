"""Data-quality audits of the event store, the dimensions and the report.

Counting audits are written as two-level aggregates (first per event id,
then per reporting key) instead of ``count(DISTINCT ...)``: each level is a
partial+final hash aggregate, so repeated keys collapse map-side.
Comparisons between the report and a recount are a union of signed
contributions grouped once, rather than a full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.amounts import as_double, bid_amount, is_bid, total
from jobpulse.functions.events import (
    DUCKDB_AMOUNT,
    DUCKDB_DISTINCT_TRACKING,
    DUCKDB_VALID_TS,
    arrival_lag_seconds,
    count_type,
    event_date_text,
    is_timeuuid,
    timeuuid_time,
    valid_ts,
)
from jobpulse.operators.events import distinct_events, timed_events
from jobpulse.schemas import (
    CLICK,
    CONVERSION,
    GRAIN,
    KNOWN_TYPES,
    QUALIFIED,
    STAMPED_REPORT_COLUMNS,
    UNQUALIFIED,
)


def duplicate_event_audit(tracking: DataFrame) -> DataFrame:
    """Per event date (NULL for rows without a valid ts): rows, distinct
    events, events stored more than once and the extra rows they add."""
    per_event = tracking.groupBy(event_date_text("ts").alias("dates"), "create_time").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_event.groupBy("dates").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("n") > 1).alias("repeated_events"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"),
    )


def tracking_quality_profile(tracking: DataFrame) -> DataFrame:
    """Daily profile of every stored row: missing job and publisher ids,
    unknown types, unreadable bids and rows repeating an earlier event id."""
    unknown = F.col("custom_track").isNull() | ~F.col("custom_track").isin(KNOWN_TYPES)
    per_event = tracking.groupBy(event_date_text("ts").alias("dates"), "create_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("job_id").isNull()).alias("null_job_id"),
        F.count_if(F.col("publisher_id").isNull()).alias("null_publisher_id"),
        F.count_if(unknown).alias("unknown_type"),
        F.count_if(~is_bid("bid")).alias("bad_bid"),
    )
    return per_event.groupBy("dates").agg(
        F.sum("n").alias("rows"),
        F.sum("null_job_id").alias("null_job_id"),
        F.sum("null_publisher_id").alias("null_publisher_id"),
        F.sum("unknown_type").alias("unknown_type"),
        F.sum("bad_bid").alias("bad_bid"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def event_type_mix(tracking: DataFrame) -> DataFrame:
    """Daily mix of event types exactly as sent (NULL, case and space variants
    kept apart), each event once, with its share of the day and whether the
    type is one the funnel counts."""
    ev = distinct_events(tracking, ["ts", "custom_track"]).select(
        event_date_text("ts").alias("dates"), "custom_track"
    )
    counts = ev.groupBy("dates", "custom_track").agg(F.count(F.lit(1)).alias("events"))
    day = Window.partitionBy("dates")
    return counts.select(
        "dates",
        "custom_track",
        "events",
        (F.col("events") / F.sum("events").over(day)).alias("share"),
        F.coalesce(F.col("custom_track").isin(KNOWN_TYPES), F.lit(False)).alias("known"),
    )


def orphan_references(tracking: DataFrame, job: DataFrame, publisher: DataFrame) -> DataFrame:
    """Job and publisher ids that events carry but the dimensions lack, with
    the number of events and the first and last valid event time.

    The store is read and de-duplicated once; each event then gives one row
    per kind of id.  These are reduced to one row per id before the anti-join
    with the dimensions, so a hot id costs one row in the join, not a skewed
    partition."""
    ev = distinct_events(tracking, ["job_id", "publisher_id", "ts"])

    def reference(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("id"))

    named = ev.select(
        F.inline(F.array(reference("job", "job_id"), reference("publisher", "publisher_id"))),
        F.when(valid_ts("ts"), F.col("ts")).alias("vts"),
    )
    per_id = (
        named.where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("vts").alias("first_ts"), F.max("vts").alias("last_ts"))
    )
    known = job.select(F.lit("job").alias("kind"), "id").unionByName(publisher.select(F.lit("publisher").alias("kind"), "id"))
    return per_id.join(known, ["kind", "id"], "left_anti")


def _lagged_events(tracking: DataFrame) -> DataFrame:
    ev = distinct_events(tracking.where(is_timeuuid("create_time") & valid_ts("ts")), ["ts"])
    return ev.select(
        event_date_text("ts").alias("dates"),
        F.substring("ts", 12, 2).cast("int").alias("hours"),
        arrival_lag_seconds("create_time", "ts").alias("lag"),
    )


def ingest_lag(tracking: DataFrame) -> DataFrame:
    """Per event date and hour: events, events arriving over an hour late,
    and the mean and greatest delay in seconds (arrival time is the one in
    the version-1 UUID event id)."""
    return _lagged_events(tracking).groupBy("dates", "hours").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > 3600).alias("late_events"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )


def approx_lag_percentiles(tracking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event date: events and approximate 50th, 90th and 99th percentile
    arrival delays.  ``percentile_approx`` keeps a bounded sketch per group
    (rank error about 1/accuracy of the group), merged map-side."""
    pct = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        _lagged_events(tracking)
        .groupBy("dates")
        .agg(F.count(F.lit(1)).alias("events"), pct.alias("p"))
        .select(
            "dates",
            "events",
            F.col("p")[0].alias("p50_lag_s"),
            F.col("p")[1].alias("p90_lag_s"),
            F.col("p")[2].alias("p99_lag_s"),
        )
    )


def approx_distinct_jobs_per_publisher(tracking: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily reach per publisher: exact distinct events and an approximate
    (HyperLogLog++) count of distinct jobs."""
    ev = timed_events(tracking.where(F.col("publisher_id").isNotNull()), keep=["publisher_id", "job_id"])
    return ev.groupBy("dates", "publisher_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("job_id", rsd).alias("jobs"),
    )


def dimension_integrity(job: DataFrame, company: DataFrame) -> DataFrame:
    """Jobs with a problem: 'no_company' (NULL owner), else 'unknown_company'
    (owner missing from the company table), else 'no_group'."""
    companies = company.select(F.col("id").alias("company_id"), F.lit(True).alias("_known")).distinct()
    checked = job.select(F.col("id").alias("job_id"), "company_id", "group_id").join(
        companies, "company_id", "left"
    )
    problem = (
        F.when(F.col("company_id").isNull(), F.lit("no_company"))
        .when(F.col("_known").isNull(), F.lit("unknown_company"))
        .when(F.col("group_id").isNull(), F.lit("no_group"))
    )
    return checked.select("job_id", "company_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def report_retry_duplicates(report: DataFrame) -> DataFrame:
    """Report rows written more than once (all columns equal, NULL equal to
    NULL), with how many copies exist."""
    return (
        report.groupBy(*STAMPED_REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _zero_if_null(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def _event_type_counts(tracking: DataFrame, keys: list[str]) -> DataFrame:
    ev = timed_events(tracking, keep=[*keys, "custom_track"])
    return ev.groupBy(*keys).agg(
        count_type(CLICK).alias("e_clicks"),
        count_type(CONVERSION).alias("e_conversion"),
        count_type(QUALIFIED).alias("e_qualified"),
        count_type(UNQUALIFIED).alias("e_unqualified"),
    )


def report_grain_drift(report: DataFrame, tracking: DataFrame) -> DataFrame:
    """Report grains whose appended counts (exact repeats once, NULL as 0)
    differ from a recount of stored events, as report minus events per type.

    Both sides are turned into signed per-grain contributions and grouped
    once; NULL grain values group together, as the grain requires."""
    z = _zero_if_null
    rep = (
        report.select(*STAMPED_REPORT_COLUMNS)
        .distinct()
        .select(
            *GRAIN,
            z("clicks").alias("d_clicks"),
            z("conversion").alias("d_conversion"),
            z("qualified_application").alias("d_qualified"),
            z("disqualified_application").alias("d_unqualified"),
        )
    )
    ev = _event_type_counts(tracking, GRAIN).select(
        *GRAIN,
        (-F.col("e_clicks")).alias("d_clicks"),
        (-F.col("e_conversion")).alias("d_conversion"),
        (-F.col("e_qualified")).alias("d_qualified"),
        (-F.col("e_unqualified")).alias("d_unqualified"),
    )
    diff = rep.unionByName(ev).groupBy(*GRAIN).agg(
        F.sum("d_clicks").cast("bigint").alias("clicks_diff"),
        F.sum("d_conversion").cast("bigint").alias("conversion_diff"),
        F.sum("d_qualified").cast("bigint").alias("qualified_diff"),
        F.sum("d_unqualified").cast("bigint").alias("unqualified_diff"),
    )
    return diff.where(
        (F.col("clicks_diff") != 0)
        | (F.col("conversion_diff") != 0)
        | (F.col("qualified_diff") != 0)
        | (F.col("unqualified_diff") != 0)
    )


METRICS = ["clicks", "conversion", "qualified_application", "disqualified_application", "spend_hour"]


def metric_corrections(report: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per grain, what must be added to the report's sums (every row, NULL as
    0) to equal the metrics of ``kpis``.  Grains that agree are left out; a
    spend difference below 0.001 counts as none."""
    sides = [
        side.select(*GRAIN, *[(sign * F.coalesce(F.col(m), F.lit(0))).alias(m) for m in METRICS])
        for side, sign in ((kpis, 1), (report, -1))
    ]
    missing = sides[0].unionByName(sides[1]).groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in METRICS])
    spend = F.when(F.abs("spend_hour") < 0.001, F.lit(0.0)).otherwise(F.col("spend_hour"))
    missing = missing.withColumn("spend_hour", spend)
    return missing.where(" OR ".join(f"{m} <> 0" for m in METRICS))


def report_reconciliation(report: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per date: the report's appended totals (every row, NULL as 0) beside a
    recount from stored events, and whether all three pairs agree."""
    z = _zero_if_null
    zero = F.lit(0).cast("bigint")
    rep = report.select(
        "dates",
        z("clicks").alias("report_clicks"),
        zero.alias("event_clicks"),
        z("conversion").alias("report_conversions"),
        zero.alias("event_conversions"),
        (z("qualified_application") + z("disqualified_application")).alias("report_applications"),
        zero.alias("event_applications"),
    )
    ev = _event_type_counts(tracking, ["dates"]).select(
        "dates",
        zero.alias("report_clicks"),
        F.col("e_clicks").alias("event_clicks"),
        zero.alias("report_conversions"),
        F.col("e_conversion").alias("event_conversions"),
        zero.alias("report_applications"),
        (F.col("e_qualified") + F.col("e_unqualified")).alias("event_applications"),
    )
    cols = [
        "report_clicks",
        "event_clicks",
        "report_conversions",
        "event_conversions",
        "report_applications",
        "event_applications",
    ]
    sums = rep.unionByName(ev).groupBy("dates").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return sums.withColumn(
        "matches",
        (F.col("report_clicks") == F.col("event_clicks"))
        & (F.col("report_conversions") == F.col("event_conversions"))
        & (F.col("report_applications") == F.col("event_applications")),
    )


def late_events_missed(tracking: DataFrame, cursor: str) -> DataFrame:
    """Per event date: events the cursor-based sync can never load, because
    they arrived (UUID time) at or after the cursor while their event time is
    before it; with the clicks among them and their counted spend."""
    arrived_after = timeuuid_time("create_time") >= F.lit(cursor).cast("timestamp_ntz")
    candidates = tracking.where(
        F.col("job_id").isNotNull()
        & valid_ts("ts")
        & (F.col("ts") < F.lit(cursor))
        & is_timeuuid("create_time")
        & arrived_after
    )
    return (
        distinct_events(candidates, ["ts", "custom_track", "bid"])
        .groupBy(event_date_text("ts").alias("dates"))
        .agg(
            F.count(F.lit(1)).alias("missed_events"),
            count_type(CLICK).alias("missed_clicks"),
            as_double(total(bid_amount("bid"))).alias("missed_spend"),
        )
    )


# Reference SQL (DuckDB, over views named as the tables) stating what the
# audits above return; the tests compare each audit with it.
_DATES_OR_NULL = f"CASE WHEN {DUCKDB_VALID_TS} THEN substr(ts, 1, 10) END"

DUPLICATE_EVENT_AUDIT_DUCKDB = f"""
SELECT dates, sum(n) AS rows, count(*) AS events, count(*) FILTER (WHERE n > 1) AS repeated_events,
       sum(n) - count(*) AS extra_rows
FROM (SELECT {_DATES_OR_NULL} AS dates, create_time, count(*) AS n FROM tracking GROUP BY ALL) g
GROUP BY dates
"""

TRACKING_QUALITY_PROFILE_DUCKDB = f"""
SELECT {_DATES_OR_NULL} AS dates, count(*) AS rows,
       count(*) FILTER (WHERE job_id IS NULL) AS null_job_id,
       count(*) FILTER (WHERE publisher_id IS NULL) AS null_publisher_id,
       count(*) FILTER (WHERE custom_track IS NULL
                        OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')) AS unknown_type,
       count(*) FILTER (WHERE ({DUCKDB_AMOUNT}) IS NULL) AS bad_bid,
       count(*) - count(DISTINCT create_time) AS repeated_rows
FROM tracking GROUP BY 1
"""

EVENT_TYPE_MIX_DUCKDB = f"""
SELECT dates, custom_track, events, events / sum(events) OVER (PARTITION BY dates) AS share,
       coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS known
FROM (SELECT {_DATES_OR_NULL} AS dates, custom_track, count(*) AS events
      FROM {DUCKDB_DISTINCT_TRACKING} t GROUP BY ALL) g
"""

DIMENSION_INTEGRITY_DUCKDB = """
SELECT j.id AS job_id, j.company_id,
       CASE WHEN j.company_id IS NULL THEN 'no_company'
            WHEN NOT EXISTS (SELECT 1 FROM company c WHERE c.id = j.company_id) THEN 'unknown_company'
            WHEN j.group_id IS NULL THEN 'no_group' END AS problem
FROM job j
WHERE j.company_id IS NULL OR j.group_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM company c WHERE c.id = j.company_id)
"""

REPORT_RETRY_DUPLICATES_DUCKDB = """
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       disqualified_application, qualified_application, conversion, clicks, bid_set, spend_hour,
       sources, updated_at, count(*) AS copies
FROM hourly_report GROUP BY ALL HAVING count(*) > 1
"""
