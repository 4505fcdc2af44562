"""Each query against its reference SQL, run by DuckDB over the same tables,
on the small table set and on the set with NULLs, copies and repeated keys."""

from __future__ import annotations

import pytest

from jobpulse.operators import audits, enrichment, events, merge, reports, rollups, synthetic, traffic
from tests.helpers import assert_same_rows, duck_rows


def _t(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet")


CASES = {
    "hourly_kpis": (lambda s, d: rollups.hourly_kpis(_t(s, d, "tracking")), rollups.HOURLY_KPIS_DUCKDB),
    "hourly_kpis_click_spend": (
        lambda s, d: rollups.hourly_kpis(_t(s, d, "tracking"), spend_scope="click"),
        rollups.HOURLY_KPIS_CLICK_SPEND_DUCKDB,
    ),
    "report_single_pass": (
        lambda s, d: rollups.report_single_pass(_t(s, d, "tracking"), _t(s, d, "job")),
        rollups.REPORT_SINGLE_PASS_DUCKDB,
    ),
    "hourly_clicks": (lambda s, d: rollups.hourly_clicks(_t(s, d, "tracking")), rollups.HOURLY_CLICKS_DUCKDB),
    "hourly_conversions": (
        lambda s, d: rollups.hourly_conversions(_t(s, d, "tracking")),
        rollups.HOURLY_CONVERSIONS_DUCKDB,
    ),
    "hourly_qualified": (
        lambda s, d: rollups.hourly_qualified(_t(s, d, "tracking")),
        rollups.HOURLY_QUALIFIED_DUCKDB,
    ),
    "hourly_unqualified": (
        lambda s, d: rollups.hourly_unqualified(_t(s, d, "tracking")),
        rollups.HOURLY_UNQUALIFIED_DUCKDB,
    ),
    "report_zero_filled": (
        lambda s, d: rollups.report_zero_filled(_t(s, d, "tracking"), _t(s, d, "job")),
        rollups.REPORT_ZERO_FILLED_DUCKDB,
    ),
    "hourly_clicks_sql": (
        lambda s, d: rollups.hourly_clicks_sql(_t(s, d, "tracking")),
        rollups.HOURLY_CLICKS_ZERO_FILLED_DUCKDB,
    ),
    "hourly_counts_sql": (
        lambda s, d: rollups.hourly_counts_sql(_t(s, d, "tracking")),
        rollups.HOURLY_COUNTS_ZERO_FILLED_DUCKDB,
    ),
    "distinct_publishers": (
        lambda s, d: synthetic.distinct_publishers(_t(s, d, "master_publisher")),
        synthetic.DISTINCT_PUBLISHERS_DUCKDB,
    ),
    "job_key_pools": (lambda s, d: synthetic.job_key_pools(_t(s, d, "job")), synthetic.JOB_KEY_POOLS_DUCKDB),
    "dimension_integrity": (
        lambda s, d: audits.dimension_integrity(_t(s, d, "job"), _t(s, d, "company")),
        audits.DIMENSION_INTEGRITY_DUCKDB,
    ),
    "duplicate_event_audit": (
        lambda s, d: audits.duplicate_event_audit(_t(s, d, "tracking")),
        audits.DUPLICATE_EVENT_AUDIT_DUCKDB,
    ),
    "tracking_quality_profile": (
        lambda s, d: audits.tracking_quality_profile(_t(s, d, "tracking")),
        audits.TRACKING_QUALITY_PROFILE_DUCKDB,
    ),
    "event_type_mix": (lambda s, d: audits.event_type_mix(_t(s, d, "tracking")), audits.EVENT_TYPE_MIX_DUCKDB),
    "report_retry_duplicates": (
        lambda s, d: audits.report_retry_duplicates(_t(s, d, "hourly_report")),
        audits.REPORT_RETRY_DUPLICATES_DUCKDB,
    ),
    "daily_job_report": (
        lambda s, d: reports.daily_job_report(_t(s, d, "tracking"), _t(s, d, "job")),
        reports.DAILY_JOB_REPORT_DUCKDB,
    ),
    "top_jobs_by_spend": (
        lambda s, d: reports.top_jobs_by_spend(_t(s, d, "tracking")),
        reports.TOP_JOBS_BY_SPEND_DUCKDB,
    ),
    "campaign_daily_summary": (
        lambda s, d: reports.campaign_daily_summary(_t(s, d, "tracking")),
        reports.CAMPAIGN_DAILY_SUMMARY_DUCKDB,
    ),
    "engagement_rates": (
        lambda s, d: reports.engagement_rates(_t(s, d, "tracking")),
        reports.ENGAGEMENT_RATES_DUCKDB,
    ),
    "conversion_funnel": (
        lambda s, d: reports.conversion_funnel(_t(s, d, "tracking")),
        reports.CONVERSION_FUNNEL_DUCKDB,
    ),
    "cost_efficiency": (
        lambda s, d: reports.cost_efficiency(_t(s, d, "hourly_report")),
        reports.COST_EFFICIENCY_DUCKDB,
    ),
    "ad_schedule_profile": (
        lambda s, d: reports.ad_schedule_profile(_t(s, d, "hourly_report"), _t(s, d, "job")),
        reports.AD_SCHEDULE_PROFILE_DUCKDB,
    ),
    "enriched_events": (
        lambda s, d: enrichment.enriched_events(*[_t(s, d, name) for name in ("tracking", "job", "company", "master_publisher")]),
        enrichment.ENRICHED_EVENTS_DUCKDB,
    ),
    "click_bursts": (lambda s, d: traffic.click_bursts(_t(s, d, "tracking")), traffic.CLICK_BURSTS_DUCKDB),
    "publisher_traffic_shifts": (
        lambda s, d: traffic.publisher_traffic_shifts(_t(s, d, "tracking"), _t(s, d, "master_publisher")),
        traffic.PUBLISHER_TRAFFIC_SHIFTS_DUCKDB,
    ),
    "dedupe_events": (lambda s, d: events.dedupe_events(_t(s, d, "tracking")), None),
    "upsert_events": (
        lambda s, d: merge.upsert_events(_t(s, d, "tracking"), _t(s, d, "tracking_writes")),
        merge.UPSERT_EVENTS_DUCKDB,
    ),
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, tables, name):
    d = request.getfixturevalue(tables)
    build, sql = CASES[name]
    df = build(spark, d)
    if sql is None:
        # Copies are identical, so the de-duplicated store is the distinct rows.
        sql = "SELECT DISTINCT * FROM tracking"
    assert_same_rows(df, duck_rows(d, sql, df.columns))
