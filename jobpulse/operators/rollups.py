"""Hourly rollups of tracking events on the report grain.

Three report variants exist and give different numbers on the same events:

* single pass (``report_single_pass``): one aggregate over every event type;
  bids of all types feed ``bid_set``/``spend_hour``; absent types count 0;
  unknown types still form groups.
* split (``report_split``): clicks, conversions, qualified and unqualified
  rolled up separately and merged on the grain; spend from clicks only;
  absent metrics are NULL; a grain holding a NULL never merges.
* zero-filled (``report_zero_filled``): NULL ids and NULL click bids become 0,
  ``dates`` is a DATE and ``bid_set`` is not rounded.

All of them run as one partial+final hash aggregate on the grain after the
``create_time`` de-duplication, so a hot job is absorbed by the map-side
partial aggregate instead of landing in one task.  The job dimension is
attached after aggregation, when the rows are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.amounts import as_double, bid_amount, mean, total
from jobpulse.functions.events import DUCKDB_TIMED_EVENTS, count_type, duckdb_mean_bid, is_type
from jobpulse.operators.events import ID_COLUMNS, timed_events
from jobpulse.schemas import (
    CLICK,
    CONVERSION,
    GRAIN,
    KNOWN_TYPES,
    QUALIFIED,
    REPORT_COLUMNS,
    SOURCE_LABEL,
    UNQUALIFIED,
)

KPI_COLUMNS = [
    "job_id",
    "dates",
    "hours",
    "publisher_id",
    "campaign_id",
    "group_id",
    "disqualified_application",
    "qualified_application",
    "conversion",
    "clicks",
    "bid_set",
    "spend_hour",
]


def mean_bid(amount: Column) -> Column:
    """Aggregate: mean of the counted bids, half-up to 2 places, as DOUBLE.
    Rounding happens on the exact decimal mean; only the result is a double."""
    return mean(total(amount))


def total_bid(amount: Column) -> Column:
    """Aggregate: exact sum of the counted bids, as DOUBLE (NULL when none)."""
    return as_double(total(amount))


def _funnel_counts(absent_as_null: bool = False) -> list[Column]:
    def c(t: str) -> Column:
        n = count_type(t)
        return F.nullif(n, F.lit(0)) if absent_as_null else n

    return [
        c(UNQUALIFIED).alias("disqualified_application"),
        c(QUALIFIED).alias("qualified_application"),
        c(CONVERSION).alias("conversion"),
        c(CLICK).alias("clicks"),
    ]


def hourly_kpis(tracking: DataFrame, spend_scope: str = "all", unique: bool = False) -> DataFrame:
    """Per grain, in one pass over every event type: the four funnel counts
    (0 when absent) and ``bid_set``/``spend_hour`` from the counted bids.

    ``spend_scope='all'`` takes bids of every event type (the scheduled
    job's meaning); ``'click'`` takes click bids only.  ``unique=True`` skips
    the de-duplication for a store that holds one row per event id."""
    ev = timed_events(tracking, unique=unique)
    if spend_scope == "all":
        amount = F.col("amount")
    elif spend_scope == "click":
        amount = F.when(is_type(CLICK), F.col("amount"))
    else:
        raise ValueError("spend_scope must be 'all' or 'click'")
    return (
        ev.groupBy(*GRAIN)
        .agg(*_funnel_counts(), mean_bid(amount).alias("bid_set"), total_bid(amount).alias("spend_hour"))
        .select(*KPI_COLUMNS)
    )


def enrich_company(metrics: DataFrame, job: DataFrame) -> DataFrame:
    """Attach the owning company of each row's job (NULL for unknown jobs).

    The event's own campaign and group ids are kept; the dimension's are not
    read.  Spark broadcasts the two-column dimension side when its measured
    size is under the broadcast threshold and otherwise shuffles both sides;
    adaptive execution splits a hot job's partition if one dominates."""
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    return metrics.join(companies, on="job_id", how="left")


def tag_source(df: DataFrame, label: str = SOURCE_LABEL) -> DataFrame:
    """Add the constant lineage column ``sources``."""
    return df.withColumn("sources", F.lit(label))


def report_single_pass(
    tracking: DataFrame, job: DataFrame, spend_scope: str = "all", unique: bool = False
) -> DataFrame:
    """The scheduled hourly report: ``hourly_kpis`` with the job's company and
    the lineage label, in report column order."""
    kpis = hourly_kpis(tracking, spend_scope, unique)
    return tag_source(enrich_company(kpis, job)).select(*REPORT_COLUMNS)


def hourly_clicks(tracking: DataFrame) -> DataFrame:
    """Clicks per grain with the rounded mean and the total of their counted bids."""
    ev = timed_events(tracking).where(is_type(CLICK))
    return ev.groupBy(*GRAIN).agg(
        mean_bid(F.col("amount")).alias("bid_set"),
        total_bid(F.col("amount")).alias("spend_hour"),
        F.count(F.lit(1)).alias("clicks"),
    )


def hourly_type_count(tracking: DataFrame, event_type: str, name: str) -> DataFrame:
    """Events of one exact type per grain, counted as ``name``."""
    ev = timed_events(tracking).where(is_type(event_type))
    return ev.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias(name))


def hourly_conversions(tracking: DataFrame) -> DataFrame:
    return hourly_type_count(tracking, CONVERSION, "conversions")


def hourly_qualified(tracking: DataFrame) -> DataFrame:
    return hourly_type_count(tracking, QUALIFIED, "qualified")


def hourly_unqualified(tracking: DataFrame) -> DataFrame:
    return hourly_type_count(tracking, UNQUALIFIED, "unqualified")


def merge_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join of two metric tables on the grain.  Grain columns are
    coalesced; a NULL grain value never matches, so such rows stay apart."""
    return left.join(right, on=GRAIN, how="full")


def merge_all_metrics(tables: list[DataFrame]) -> DataFrame:
    """Fold ``merge_metrics`` over several metric tables; missing metrics stay NULL."""
    return reduce(merge_metrics, tables)


def _split_projection(df: DataFrame, job: DataFrame) -> DataFrame:
    return tag_source(enrich_company(df, job)).select(*REPORT_COLUMNS)


def merged_metrics(tracking: DataFrame) -> DataFrame:
    """The four per-type rollups, merged on the grain, in one aggregate.

    Equivalent to rolling up the four types separately and merging them with
    full outer joins on the grain (``merge_all_metrics``): rows whose six
    grain values are all non-NULL merge across types, while a grain holding a
    NULL keeps one row per type, because the event type joins the grouping
    key exactly for those rows.  Absent metrics are NULL.  One shuffle
    replaces four aggregates and three sort-merge joins."""
    ev = timed_events(tracking).where(F.col("custom_track").isin(KNOWN_TYPES))
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GRAIN])
    click_amount = F.when(is_type(CLICK), F.col("amount"))
    return (
        ev.groupBy(*GRAIN, F.when(has_null, F.col("custom_track")).alias("_split_type"))
        .agg(
            *_funnel_counts(absent_as_null=True),
            mean_bid(click_amount).alias("bid_set"),
            total_bid(click_amount).alias("spend_hour"),
        )
        .drop("_split_type")
    )


def report_split(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """The split report: ``merged_metrics`` with the job's company."""
    return _split_projection(merged_metrics(tracking), job)


def report_split_by_joins(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """The split report exactly as its definition reads: four per-type
    rollups merged by full outer joins on the grain.  Kept as the reference
    form of ``report_split``; prefer that one, which needs a single shuffle."""
    merged = merge_all_metrics(
        [
            hourly_clicks(tracking),
            hourly_conversions(tracking),
            hourly_qualified(tracking),
            hourly_unqualified(tracking),
        ]
    )
    renamed = merged.select(
        *GRAIN,
        F.col("unqualified").alias("disqualified_application"),
        F.col("qualified").alias("qualified_application"),
        F.col("conversions").alias("conversion"),
        "clicks",
        "bid_set",
        "spend_hour",
    )
    return _split_projection(renamed, job)


def _zero_filled_events(tracking: DataFrame) -> DataFrame:
    """Known-type events with NULL ids as 0 and a click's NULL bid as 0."""
    ev = timed_events(tracking, require_job=False, date_as="date").where(
        F.col("custom_track").isin(KNOWN_TYPES)
    )
    ev = ev.fillna(0, subset=ID_COLUMNS)
    bid = F.when(is_type(CLICK), F.coalesce("bid", F.lit("0"))).otherwise(F.col("bid"))
    return ev.withColumn("amount", bid_amount(bid))


def _unrounded_mean(amount: Column) -> Column:
    return F.try_divide(total_bid(amount), F.count(amount))


def report_zero_filled(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """The zero-filled report: one row per grain with a known-type event, ids
    and click bids filled with 0, DATE ``dates``, unrounded click ``bid_set``
    and counts that are NULL instead of 0."""
    ev = _zero_filled_events(tracking)
    click_amount = F.when(is_type(CLICK), F.col("amount"))
    rolled = ev.groupBy(*GRAIN).agg(
        *_funnel_counts(absent_as_null=True),
        _unrounded_mean(click_amount).alias("bid_set"),
        total_bid(click_amount).alias("spend_hour"),
    )
    return tag_source(enrich_company(rolled, job)).select(*REPORT_COLUMNS)


# Clicks per grain after zero-filling, as the SQL rollup states it.
HOURLY_CLICKS_SPARK_SQL = """
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
       struct(sum(amount.low) AS low, sum(amount.high) AS high, sum(amount.vast) AS vast) AS spend,
       count(amount) AS bids,
       count(*) AS clicks
FROM {clicks}
GROUP BY dates, hours, job_id, publisher_id, campaign_id, group_id
"""

# Conversion, qualified and unqualified counts per grain after zero-filling.
HOURLY_COUNTS_SPARK_SQL = """
SELECT custom_track AS event_type, dates, hours, job_id, publisher_id, campaign_id, group_id,
       count(*) AS events
FROM {events}
WHERE custom_track IN ('conversion', 'qualified', 'unqualified')
GROUP BY custom_track, dates, hours, job_id, publisher_id, campaign_id, group_id
"""


def hourly_clicks_sql(tracking: DataFrame) -> DataFrame:
    """Zero-filled clicks per grain through Spark SQL: unrounded mean bid,
    total bid and click count, DATE ``dates``."""
    clicks = _zero_filled_events(tracking).where(is_type(CLICK))
    rolled = tracking.sparkSession.sql(HOURLY_CLICKS_SPARK_SQL, clicks=clicks)
    spend = as_double(F.col("spend"))
    return rolled.select(*GRAIN, F.try_divide(spend, F.col("bids")).alias("bid_set"), spend.alias("spend_hour"), "clicks")


def hourly_counts_sql(tracking: DataFrame) -> DataFrame:
    """Zero-filled conversion, qualified and unqualified counts per type and
    grain through Spark SQL."""
    events = _zero_filled_events(tracking)
    return tracking.sparkSession.sql(HOURLY_COUNTS_SPARK_SQL, events=events)


# Reference SQL (DuckDB, over views tracking and job) stating what the
# rollups above return; the tests compare each rollup with it.
_EV = f"({DUCKDB_TIMED_EVENTS} AND job_id IS NOT NULL)"
_GRAIN_SQL = "dates, hours, job_id, publisher_id, campaign_id, group_id"

HOURLY_KPIS_DUCKDB = f"""
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       {duckdb_mean_bid('amount')} AS bid_set,
       CAST(sum(amount) AS DOUBLE) AS spend_hour
FROM {_EV} e
GROUP BY {_GRAIN_SQL}
"""

HOURLY_KPIS_CLICK_SPEND_DUCKDB = f"""
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       {duckdb_mean_bid("CASE WHEN custom_track = 'click' THEN amount END")} AS bid_set,
       CAST(sum(amount) FILTER (WHERE custom_track = 'click') AS DOUBLE) AS spend_hour
FROM {_EV} e
GROUP BY {_GRAIN_SQL}
"""

REPORT_SINGLE_PASS_DUCKDB = f"""
SELECT k.job_id, k.dates, k.hours, k.publisher_id, j.company_id, k.campaign_id, k.group_id,
       k.disqualified_application, k.qualified_application, k.conversion, k.clicks,
       k.bid_set, k.spend_hour, 'Cassandra' AS sources
FROM ({HOURLY_KPIS_DUCKDB}) k LEFT JOIN job j ON j.id = k.job_id
"""

HOURLY_CLICKS_DUCKDB = f"""
SELECT {_GRAIN_SQL}, {duckdb_mean_bid('amount')} AS bid_set,
       CAST(sum(amount) AS DOUBLE) AS spend_hour, count(*) AS clicks
FROM {_EV} e WHERE custom_track = 'click'
GROUP BY {_GRAIN_SQL}
"""


def _type_count_duckdb(event_type: str, name: str) -> str:
    return (
        f"SELECT {_GRAIN_SQL}, count(*) AS {name} FROM {_EV} e "
        f"WHERE custom_track = '{event_type}' GROUP BY {_GRAIN_SQL}"
    )


HOURLY_CONVERSIONS_DUCKDB = _type_count_duckdb("conversion", "conversions")
HOURLY_QUALIFIED_DUCKDB = _type_count_duckdb("qualified", "qualified")
HOURLY_UNQUALIFIED_DUCKDB = _type_count_duckdb("unqualified", "unqualified")

_ZERO_FILLED_EV = f"""(
SELECT CAST(dates AS DATE) AS dates, hours,
       coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
       coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
       custom_track,
       CASE WHEN custom_track = 'click' AND bid IS NULL THEN CAST(0 AS DECIMAL(24,8)) ELSE amount END AS amount
FROM ({DUCKDB_TIMED_EVENTS}) x
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified'))"""

REPORT_ZERO_FILLED_DUCKDB = f"""
SELECT k.job_id, k.dates, k.hours, k.publisher_id, j.company_id, k.campaign_id, k.group_id,
       k.disqualified_application, k.qualified_application, k.conversion, k.clicks,
       k.bid_set, k.spend_hour, 'Cassandra' AS sources
FROM (
  SELECT {_GRAIN_SQL},
         nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS disqualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversion,
         nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
         CAST(sum(amount) FILTER (WHERE custom_track = 'click') AS DOUBLE)
           / nullif(count(amount) FILTER (WHERE custom_track = 'click'), 0) AS bid_set,
         CAST(sum(amount) FILTER (WHERE custom_track = 'click') AS DOUBLE) AS spend_hour
  FROM {_ZERO_FILLED_EV} e GROUP BY {_GRAIN_SQL}
) k LEFT JOIN job j ON j.id = k.job_id
"""

HOURLY_CLICKS_ZERO_FILLED_DUCKDB = f"""
SELECT {_GRAIN_SQL},
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS bid_set,
       CAST(sum(amount) AS DOUBLE) AS spend_hour, count(*) AS clicks
FROM {_ZERO_FILLED_EV} e WHERE custom_track = 'click'
GROUP BY {_GRAIN_SQL}
"""

HOURLY_COUNTS_ZERO_FILLED_DUCKDB = f"""
SELECT custom_track AS event_type, {_GRAIN_SQL}, count(*) AS events
FROM {_ZERO_FILLED_EV} e WHERE custom_track IN ('conversion', 'qualified', 'unqualified')
GROUP BY custom_track, {_GRAIN_SQL}
"""
