"""Dashboard reports over stored events and over the hourly report.

Reports that need a dimension attribute (company, category) aggregate the
events per (date, job) first and join the dimension to that much smaller
table, then aggregate again.  The event table is never joined row by row,
so a job holding a large share of all events cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.amounts import as_double, sort_key, total
from jobpulse.functions.events import DUCKDB_DISTINCT_TRACKING, DUCKDB_TIMED_EVENTS, count_type, utc_instant, valid_ts
from jobpulse.operators.events import distinct_events, timed_events
from jobpulse.schemas import CLICK, CONVERSION, GRAIN, QUALIFIED, STAMPED_REPORT_COLUMNS, UNQUALIFIED


def _spend(amount: str | Column = "amount") -> Column:
    return as_double(total(amount))


def _per_job_day(tracking: DataFrame) -> DataFrame:
    """Per (dates, job_id): events, the four type counts and the exact bid sum."""
    return (
        timed_events(tracking, keep=["job_id", "custom_track", "bid"])
        .groupBy("dates", "job_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            count_type(CLICK).alias("clicks"),
            count_type(CONVERSION).alias("conversions"),
            count_type(QUALIFIED).alias("qualified"),
            count_type(UNQUALIFIED).alias("unqualified"),
            total("amount").alias("spend_exact"),
        )
    )


def daily_job_report(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Daily spend and funnel totals per job, with the job's company and the
    number of distinct publishers that sent its events."""
    per_job = (
        timed_events(tracking, keep=["job_id", "publisher_id", "custom_track", "bid"])
        .groupBy("dates", "job_id")
        .agg(
            _spend().alias("spend"),
            count_type(CLICK).alias("clicks"),
            count_type(CONVERSION).alias("conversion"),
            count_type(QUALIFIED).alias("qualified_application"),
            count_type(UNQUALIFIED).alias("disqualified_application"),
            F.count_distinct("publisher_id").alias("publishers"),
        )
    )
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    return per_job.join(companies, "job_id", "left").select(
        "dates",
        "job_id",
        "company_id",
        "spend",
        "clicks",
        "conversion",
        "qualified_application",
        "disqualified_application",
        "publishers",
    )


def top_jobs_by_spend(tracking: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` jobs with the greatest exact spend (ties: smaller
    job_id first), numbered 1..k.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so at most ``k`` rows per day and partition move."""
    spend = (
        timed_events(tracking, keep=["job_id", "bid"])
        .groupBy("dates", "job_id")
        .agg(total("amount").alias("spend_exact"))
        .where(F.col("spend_exact.n") > 0)
    )
    w = Window.partitionBy("dates").orderBy(sort_key(F.col("spend_exact")).desc(), F.col("job_id").asc())
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dates", F.col("rank").cast("int"), "job_id", as_double(F.col("spend_exact")).alias("spend"))
    )


def category_daily_summary(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Daily funnel and spend totals per job category (NULL for unknown jobs
    or jobs without a category), with the number of distinct jobs."""
    categories = job.select(F.col("id").alias("job_id"), "category")
    return (
        _per_job_day(tracking)
        .join(categories, "job_id", "left")
        .groupBy("dates", "category")
        .agg(
            F.sum("events").alias("events"),
            F.sum("clicks").alias("clicks"),
            F.sum("qualified").alias("qualified"),
            F.sum("unqualified").alias("unqualified"),
            _spend("spend_exact").alias("spend"),
            F.count(F.lit(1)).alias("jobs"),
        )
    )


def company_daily_spend(tracking: DataFrame, job: DataFrame, company: DataFrame) -> DataFrame:
    """Daily spend and funnel totals per owning company (NULL for unknown
    jobs), with the company's name."""
    owners = job.select(F.col("id").alias("job_id"), "company_id")
    names = company.select(F.col("id").alias("company_id"), "company_name")
    per_company = (
        _per_job_day(tracking)
        .join(owners, "job_id", "left")
        .groupBy("dates", "company_id")
        .agg(
            _spend("spend_exact").alias("spend"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
            F.sum("qualified").alias("qualified"),
            F.sum("unqualified").alias("unqualified"),
        )
    )
    return per_company.join(names, "company_id", "left").select(
        "dates", "company_id", "company_name", "spend", "clicks", "conversions", "qualified", "unqualified"
    )


def campaign_daily_summary(tracking: DataFrame) -> DataFrame:
    """Daily events, clicks, spend and distinct jobs per campaign code sent
    with the events (events without a job count too)."""
    return (
        timed_events(tracking, require_job=False, keep=["campaign_id", "job_id", "custom_track", "bid"])
        .groupBy("dates", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            count_type(CLICK).alias("clicks"),
            _spend().alias("spend"),
            F.count_distinct("job_id").alias("jobs"),
        )
    )


def publisher_daily_summary(tracking: DataFrame, publisher: DataFrame) -> DataFrame:
    """Daily traffic, spend and applications per publisher id, with the
    publisher's name and channel and whether it is a known publisher.

    The publisher list is broadcast when its counted size is small."""
    per_pub = (
        timed_events(tracking, require_job=False, keep=["publisher_id", "custom_track", "bid"])
        .groupBy("dates", "publisher_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            count_type(CLICK).alias("clicks"),
            (count_type(QUALIFIED) + count_type(UNQUALIFIED)).alias("applications"),
            _spend().alias("spend"),
        )
    )
    pubs = publisher.select(
        F.col("id").alias("publisher_id"), "publisher_name", "channel", F.lit(True).alias("_known")
    )
    return per_pub.join(pubs, "publisher_id", "left").select(
        "dates",
        "publisher_id",
        "publisher_name",
        "channel",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "events",
        "clicks",
        "applications",
        "spend",
    )


def _per_job_counts(tracking: DataFrame, impression_type: str | None = None) -> DataFrame:
    ev = distinct_events(tracking.where(F.col("job_id").isNotNull()), ["job_id", "custom_track"])
    aggs = [
        count_type(CLICK).alias("clicks"),
        count_type(CONVERSION).alias("conversions"),
        count_type(QUALIFIED).alias("qualified"),
        count_type(UNQUALIFIED).alias("unqualified"),
    ]
    if impression_type is not None:
        aggs.append(count_type(impression_type).alias("impressions"))
    return ev.groupBy("job_id").agg(*aggs)


def engagement_rates(tracking: DataFrame, impression_type: str = "view") -> DataFrame:
    """Per job: impressions, clicks, conversions, clicks per impression and
    conversions per click (NULL when the denominator is 0)."""
    c = _per_job_counts(tracking, impression_type)
    return c.select(
        "job_id",
        "impressions",
        "clicks",
        "conversions",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("click_rate"),
        F.try_divide(F.col("conversions").cast("double"), F.col("clicks")).alias("conversion_rate"),
    )


def conversion_funnel(tracking: DataFrame) -> DataFrame:
    """Per job funnel: clicks, conversions, qualified and unqualified
    applications with step rates and the qualified share."""
    c = _per_job_counts(tracking).withColumn("applications", F.col("qualified") + F.col("unqualified"))
    return c.select(
        "job_id",
        "clicks",
        "conversions",
        "qualified",
        "unqualified",
        "applications",
        F.try_divide(F.col("conversions").cast("double"), F.col("clicks")).alias("click_to_conversion"),
        F.try_divide(F.col("applications").cast("double"), F.col("conversions")).alias(
            "conversion_to_application"
        ),
        F.try_divide(F.col("qualified").cast("double"), F.col("applications")).alias("qualified_share"),
    )


def _z(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def cost_efficiency(report: DataFrame) -> DataFrame:
    """Per job and campaign over every report row: spend, qualified and
    unqualified applications, spend per qualified application and the
    qualified share of applications."""
    sums = report.groupBy("job_id", "campaign_id").agg(
        F.sum(_z("spend_hour").cast("double")).alias("spend"),
        F.sum(_z("qualified_application")).cast("bigint").alias("qualified"),
        F.sum(_z("disqualified_application")).cast("bigint").alias("unqualified"),
    )
    return sums.select(
        "job_id",
        "campaign_id",
        "spend",
        "qualified",
        "unqualified",
        F.try_divide(F.col("spend"), F.col("qualified")).alias("cost_per_qualified"),
        F.try_divide(F.col("qualified").cast("double"), F.col("qualified") + F.col("unqualified")).alias(
            "qualified_share"
        ),
    )


def publisher_performance(report: DataFrame, job: DataFrame) -> DataFrame:
    """Publishers ranked within each job category by qualified applications
    (ties: smaller publisher id), with their clicks; NULL is a category."""
    per_job = (
        report.where(F.col("publisher_id").isNotNull())
        .groupBy("job_id", "publisher_id")
        .agg(F.sum(_z("qualified_application")).alias("qualified"), F.sum(_z("clicks")).alias("clicks"))
    )
    categories = job.select(F.col("id").alias("job_id"), "category")
    per_cat = (
        per_job.join(categories, "job_id", "left")
        .groupBy("category", "publisher_id")
        .agg(F.sum("qualified").cast("bigint").alias("qualified"), F.sum("clicks").cast("bigint").alias("clicks"))
    )
    w = Window.partitionBy("category").orderBy(F.col("qualified").desc(), F.col("publisher_id").asc())
    return per_cat.withColumn("rank", F.row_number().over(w).cast("int"))


def _activity(report: DataFrame, keys: list[str]) -> DataFrame:
    return (
        report.where(F.col("dates").isNotNull() & F.col("hours").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(_z("clicks")).cast("bigint").alias("clicks"),
            F.sum(_z("conversion")).cast("bigint").alias("conversion"),
            F.sum(_z("qualified_application")).cast("bigint").alias("qualified_application"),
            F.sum(_z("disqualified_application")).cast("bigint").alias("disqualified_application"),
            F.sum(_z("spend_hour").cast("double")).alias("spend_hour"),
        )
    )


def _with_change(series: DataFrame) -> DataFrame:
    # The aggregated series has one row per observed period (hours or days),
    # so ordering it in one window partition is cheap.
    w = Window.orderBy("period_start")
    return series.select(
        "period_start",
        "clicks",
        "conversion",
        "qualified_application",
        "disqualified_application",
        "spend_hour",
        (F.col("clicks") - F.lag("clicks").over(w)).alias("clicks_change"),
        (F.col("spend_hour") - F.lag("spend_hour").over(w)).alias("spend_change"),
    )


def activity_trend(report: DataFrame, period: str = "hour") -> DataFrame:
    """Hourly (``period='hour'``, TIMESTAMP period_start in UTC) or daily
    (``'day'``, DATE) activity totals from the report, with the change in
    clicks and spend from the previous observed period."""
    if period == "hour":
        series = _activity(report, ["dates", "hours"]).withColumn(
            "period_start",
            utc_instant(
                F.timestamp_add(
                    "HOUR",
                    F.col("hours"),
                    F.try_to_date(F.col("dates")).cast("timestamp_ntz"),
                )
            ),
        )
    elif period == "day":
        series = _activity(report, ["dates"]).withColumn("period_start", F.try_to_date(F.col("dates")))
    else:
        raise ValueError("period must be 'hour' or 'day'")
    return _with_change(series)


def live_report(
    report: DataFrame, unsynced: DataFrame | None, job: DataFrame, company: DataFrame, publisher: DataFrame
) -> DataFrame:
    """The hourly report up to the newest event, one row per grain, with job,
    company and publisher details.

    ``unsynced`` holds what the next sync will append, if anything; ``live``
    marks the grains it adds to.  Report rows that a retried append wrote twice
    count once.  Details are joined to the sums, not to the appended rows."""
    synced = report.distinct()
    sums = ["clicks", "conversion", "qualified_application", "disqualified_application", "spend_hour"]
    rows = synced.select(*GRAIN, *sums, F.lit(False).alias("live"))
    if unsynced is not None:
        rows = rows.unionByName(unsynced.select(*GRAIN, *sums, F.lit(True).alias("live")))
    grains = rows.groupBy(*GRAIN).agg(*[F.sum(_z(c)).alias(c) for c in sums], F.bool_or("live").alias("live"))
    companies = company.select(F.col("id").alias("company_id"), "company_name")
    jobs = job.select(F.col("id").alias("job_id"), "title", "category", "company_id").join(companies, "company_id", "left")
    publishers = publisher.select(F.col("id").alias("publisher_id"), "publisher_name")
    return (
        grains.join(jobs, "job_id", "left")
        .join(publishers, "publisher_id", "left")
        .select(
            *("dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id"),
            *("title", "category", "company_id", "company_name", "publisher_name", *sums, "live"),
        )
    )


def ad_schedule_profile(report: DataFrame, job: DataFrame) -> DataFrame:
    """At which weekday (1 is Monday) and hour each job category draws clicks
    and qualified applications, and at what cost.

    Rates are per day: the dates of that weekday in the report, whatever their
    category or hour.  Rows without an hour or a real date are left out.  The
    report is summed per job before categories are joined."""
    kept = report.where(F.col("hours").isNotNull() & valid_ts(F.concat("dates", F.lit(" 00:00:00"))))
    kept = kept.withColumn("weekday", F.weekday(F.to_date("dates")) + 1)
    days = kept.select("weekday", "dates").distinct().groupBy("weekday").agg(F.count(F.lit(1)).alias("days"))
    per_job = kept.groupBy("job_id", "weekday", "hours").agg(
        F.sum(_z("clicks")).alias("clicks"), F.sum(_z("qualified_application")).alias("qualified"), F.sum(_z("spend_hour")).alias("spend")
    )
    categories = job.select(F.col("id").alias("job_id"), "category")
    profile = per_job.join(categories, "job_id", "left").groupBy("category", "weekday", "hours")
    profile = profile.agg(*[F.sum(c).alias(c) for c in ("clicks", "qualified", "spend")])
    return profile.join(days, "weekday").select(
        "category",
        "weekday",
        "hours",
        "days",
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("qualified").cast("bigint").alias("qualified"),
        F.col("spend").cast("double").alias("spend"),
        (F.col("clicks") / F.col("days")).cast("double").alias("clicks_per_day"),
        (F.col("qualified") / F.col("days")).cast("double").alias("qualified_per_day"),
        F.try_divide(F.col("spend"), F.col("qualified")).cast("double").alias("cost_per_qualified"),
    )


AD_SCHEDULE_PROFILE_DUCKDB = r"""
WITH kept AS (
    SELECT r.*, isodow(CAST(r.dates AS DATE)) AS weekday
    FROM (SELECT * FROM hourly_report
          WHERE hours IS NOT NULL AND regexp_full_match(dates, '\d{4}-\d\d-\d\d')
            AND try_cast(dates AS DATE) IS NOT NULL) r),
days AS (SELECT weekday, count(DISTINCT dates) AS days FROM kept GROUP BY weekday),
summed AS (
    SELECT j.category, k.weekday, k.hours, CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
           CAST(sum(coalesce(qualified_application, 0)) AS BIGINT) AS qualified,
           CAST(sum(coalesce(spend_hour, 0)) AS DOUBLE) AS spend
    FROM kept k LEFT JOIN job j ON j.id = k.job_id GROUP BY ALL)
SELECT category, CAST(weekday AS INTEGER) AS weekday, hours, days, clicks, qualified, spend,
       clicks / days AS clicks_per_day, qualified / days AS qualified_per_day,
       spend / nullif(qualified, 0) AS cost_per_qualified
FROM summed JOIN days USING (weekday)
"""


def report_compaction(report: DataFrame) -> DataFrame:
    """One row per grain from the report's partial appended rows, exact
    repeats dropped: summed counts and spend (NULL if all NULL), cost per
    click (half-up to 2 places), the greatest company id and the latest
    ``updated_at``."""
    rows = report.select(*STAMPED_REPORT_COLUMNS).distinct()
    compact = rows.groupBy(*GRAIN).agg(
        F.max("company_id").alias("company_id"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversion").cast("bigint").alias("conversion"),
        F.sum("qualified_application").cast("bigint").alias("qualified_application"),
        F.sum("disqualified_application").cast("bigint").alias("disqualified_application"),
        F.sum("spend_hour").alias("spend_hour"),
        F.max("updated_at").alias("updated_at"),
    )
    cpc = F.round(F.try_divide(F.col("spend_hour"), F.col("clicks")), 2)
    return compact.select(
        *GRAIN,
        "company_id",
        "clicks",
        "conversion",
        "qualified_application",
        "disqualified_application",
        "spend_hour",
        cpc.alias("cost_per_click"),
        "updated_at",
    )


# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with it.
_EV = f"({DUCKDB_TIMED_EVENTS} AND job_id IS NOT NULL)"
_ANY_EV = f"({DUCKDB_TIMED_EVENTS})"

DAILY_JOB_REPORT_DUCKDB = f"""
SELECT e.dates, e.job_id, j.company_id, CAST(sum(amount) AS DOUBLE) AS spend,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
       count(DISTINCT publisher_id) AS publishers
FROM {_EV} e LEFT JOIN job j ON j.id = e.job_id
GROUP BY e.dates, e.job_id, j.company_id
"""

TOP_JOBS_BY_SPEND_DUCKDB = f"""
SELECT dates, CAST(rank AS INTEGER) AS rank, job_id, CAST(spend AS DOUBLE) AS spend FROM (
  SELECT dates, job_id, spend,
         row_number() OVER (PARTITION BY dates ORDER BY spend DESC, job_id) AS rank
  FROM (SELECT dates, job_id, sum(amount) AS spend FROM {_EV} e GROUP BY ALL) s
  WHERE spend IS NOT NULL
) r WHERE rank <= 10
"""

CAMPAIGN_DAILY_SUMMARY_DUCKDB = f"""
SELECT dates, campaign_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       CAST(sum(amount) AS DOUBLE) AS spend, count(DISTINCT job_id) AS jobs
FROM {_ANY_EV} e GROUP BY dates, campaign_id
"""

_PER_JOB_DUCKDB = f"""
SELECT job_id,
       count(*) FILTER (WHERE custom_track = 'view') AS impressions,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified
FROM {DUCKDB_DISTINCT_TRACKING} t WHERE job_id IS NOT NULL GROUP BY job_id
"""

ENGAGEMENT_RATES_DUCKDB = f"""
SELECT job_id, impressions, clicks, conversions,
       CAST(clicks AS DOUBLE) / nullif(impressions, 0) AS click_rate,
       CAST(conversions AS DOUBLE) / nullif(clicks, 0) AS conversion_rate
FROM ({_PER_JOB_DUCKDB}) c
"""

CONVERSION_FUNNEL_DUCKDB = f"""
SELECT job_id, clicks, conversions, qualified, unqualified, qualified + unqualified AS applications,
       CAST(conversions AS DOUBLE) / nullif(clicks, 0) AS click_to_conversion,
       CAST(qualified + unqualified AS DOUBLE) / nullif(conversions, 0) AS conversion_to_application,
       CAST(qualified AS DOUBLE) / nullif(qualified + unqualified, 0) AS qualified_share
FROM ({_PER_JOB_DUCKDB}) c
"""

COST_EFFICIENCY_DUCKDB = """
SELECT job_id, campaign_id, spend, qualified, unqualified,
       spend / nullif(qualified, 0) AS cost_per_qualified,
       CAST(qualified AS DOUBLE) / nullif(qualified + unqualified, 0) AS qualified_share
FROM (SELECT job_id, campaign_id, CAST(sum(coalesce(spend_hour, 0)) AS DOUBLE) AS spend,
             CAST(sum(coalesce(qualified_application, 0)) AS BIGINT) AS qualified,
             CAST(sum(coalesce(disqualified_application, 0)) AS BIGINT) AS unqualified
      FROM hourly_report GROUP BY job_id, campaign_id) s
"""
