"""Stored events with their job, company and publisher details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.events import event_time, utc_instant
from jobpulse.operators.events import dedupe_events


def enriched_events(tracking: DataFrame, job: DataFrame, company: DataFrame, publisher: DataFrame) -> DataFrame:
    """One wide row per event id, for ad hoc reporting.  No event is dropped:
    what is unreadable or unknown is NULL in the added columns.

    Companies are joined to jobs first, so events meet two tables, not three.
    Both are on the unique side; adaptive execution splits a hot job's events."""
    companies = company.select(F.col("id").alias("company_id"), "company_name", "industry", "country_code")
    jobs = job.select(F.col("id").alias("job_id"), "title", "category", "company_id").join(companies, "company_id", "left")
    publishers = publisher.select(F.col("id").alias("publisher_id"), "publisher_name", "channel")
    events = dedupe_events(tracking)
    return (
        events.withColumn("event_time", utc_instant(event_time("ts")))
        .join(jobs, "job_id", "left")
        .join(publishers, "publisher_id", "left")
        .select(
            *events.columns,
            "event_time",
            "title",
            "category",
            "company_id",
            "company_name",
            "industry",
            "country_code",
            "publisher_name",
            "channel",
        )
    )


ENRICHED_EVENTS_DUCKDB = r"""
SELECT t.*,
       CASE WHEN regexp_full_match(t.ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(t.ts, '%Y-%m-%d %H:%M:%S') END AS event_time,
       j.title, j.category, j.company_id, c.company_name, c.industry, c.country_code,
       p.publisher_name, p.channel
FROM (SELECT DISTINCT * FROM tracking) t
LEFT JOIN job j ON j.id = t.job_id
LEFT JOIN company c ON c.id = j.company_id
LEFT JOIN master_publisher p ON p.id = t.publisher_id
"""
