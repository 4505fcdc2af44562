"""Every job as a function of (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
tracking, tracking_messages, tracking_writes, job, company,
master_publisher and hourly_report.  Jobs that write a new table write it
under a fresh run folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.amounts import as_double, bid_amount
from jobpulse.functions.events import (
    epoch_micros,
    event_date,
    event_date_text,
    event_hour,
    event_time,
    format_ntz,
    timeuuid_time,
    valid_ts,
)
from jobpulse.functions.events import mint_timeuuid as mint
from jobpulse.functions.payload import decode_payload as decode_messages
from jobpulse.operators import audits, cursor, messages, planning, reports, rollups, synthetic, traffic
from jobpulse.operators import events as events_ops
from jobpulse.operators.enrichment import enriched_events as enriched
from jobpulse.operators.merge import write_conflicts as conflicts
from jobpulse.plans import sync
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, GRAIN
from jobpulse.sources.bindings import EventRows, ParquetReport
from jobpulse.sources.event_store import read_event_store
from jobpulse.sources.streams import file_stream, message_stream, write_messages
from jobpulse.sources.tables import materialize, read_table, run_dir, table_path
from jobpulse.streaming import jobs as streams

# Seed of the generated load-test table.
SYNTHETIC_SEED = 42


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Rollups -----------------------------------------------------------------


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_kpis(_t(spark, tables_dir, "tracking"))


def hourly_kpis_click_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_kpis(_t(spark, tables_dir, "tracking"), spend_scope="click")


def hourly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_clicks(_t(spark, tables_dir, "tracking"))


def hourly_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_conversions(_t(spark, tables_dir, "tracking"))


def hourly_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_qualified(_t(spark, tables_dir, "tracking"))


def hourly_unqualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_unqualified(_t(spark, tables_dir, "tracking"))


def hourly_clicks_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_clicks_sql(_t(spark, tables_dir, "tracking"))


def hourly_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_counts_sql(_t(spark, tables_dir, "tracking"))


def report_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.report_zero_filled(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"))


def report_single_pass_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-pass rollup without appending it anywhere."""
    return rollups.report_single_pass(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"))


# Dimensions and pools ------------------------------------------------------


def distinct_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.distinct_publishers(_t(spark, tables_dir, "master_publisher"))


def job_key_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.job_key_pools(_t(spark, tables_dir, "job"))


def dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dimension_integrity(_t(spark, tables_dir, "job"), _t(spark, tables_dir, "company"))


def synthesize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load-test table as large as the stored event table, spread over the
    whole days its valid event times cover."""
    out = os.path.join(run_dir(spark, "synthesize_events"), "tracking")
    n, start, end = synthetic.load_test_shape(_t(spark, tables_dir, "tracking"))
    events = synthetic.synthesize_events(
        spark,
        _t(spark, tables_dir, "job"),
        _t(spark, tables_dir, "master_publisher"),
        n,
        SYNTHETIC_SEED,
        start,
        end,
    )
    events.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Dashboards ------------------------------------------------------------------


def daily_job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_job_report(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"))


def top_jobs_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_jobs_by_spend(_t(spark, tables_dir, "tracking"))


def category_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_daily_summary(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"))


def company_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_daily_spend(
        _t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"), _t(spark, tables_dir, "company")
    )


def campaign_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_daily_summary(_t(spark, tables_dir, "tracking"))


def publisher_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publisher_daily_summary(
        _t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "master_publisher")
    )


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_rates(_t(spark, tables_dir, "tracking"))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_funnel(_t(spark, tables_dir, "tracking"))


def cost_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_efficiency(_t(spark, tables_dir, "hourly_report"))


def publisher_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publisher_performance(_t(spark, tables_dir, "hourly_report"), _t(spark, tables_dir, "job"))


def activity_trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_trend(_t(spark, tables_dir, "hourly_report"), "hour")


def activity_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_trend(_t(spark, tables_dir, "hourly_report"), "day")


def report_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "report_compaction"), "hourly_report_compacted")
    reports.report_compaction(_t(spark, tables_dir, "hourly_report")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Audits ------------------------------------------------------------------------


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_event_audit(_t(spark, tables_dir, "tracking"))


def tracking_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.tracking_quality_profile(_t(spark, tables_dir, "tracking"))


def event_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.event_type_mix(_t(spark, tables_dir, "tracking"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_references(
        _t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"), _t(spark, tables_dir, "master_publisher")
    )


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ingest_lag(_t(spark, tables_dir, "tracking"))


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_lag_percentiles(_t(spark, tables_dir, "tracking"))


def approx_distinct_jobs_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_distinct_jobs_per_publisher(_t(spark, tables_dir, "tracking"))


def report_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.report_retry_duplicates(_t(spark, tables_dir, "hourly_report"))


def ad_schedule_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_schedule_profile(_t(spark, tables_dir, "hourly_report"), _t(spark, tables_dir, "job"))


def live_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracking, job, company, publisher = [_t(spark, tables_dir, name) for name in ("tracking", "job", "company", "master_publisher")]
    report = ParquetReport(spark, table_path(tables_dir, "hourly_report"))
    return reports.live_report(report.read(), sync.unsynced_rows(EventRows(tracking), job, report), job, company, publisher)


def click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.click_bursts(_t(spark, tables_dir, "tracking"))


def publisher_traffic_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.publisher_traffic_shifts(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "master_publisher"))


def forecast_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.forecast_clicks(_t(spark, tables_dir, "tracking"), _t(spark, tables_dir, "job"))


def recommend_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.recommend_publishers(*[_t(spark, tables_dir, name) for name in ("tracking", "job", "master_publisher")])


def enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched event table and return it."""
    tables = [_t(spark, tables_dir, name) for name in ("tracking", "job", "company", "master_publisher")]
    return materialize(enriched(*tables), os.path.join(run_dir(spark, "enriched_events"), "events"))


def report_grain_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.report_grain_drift(_t(spark, tables_dir, "hourly_report"), _t(spark, tables_dir, "tracking"))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.report_reconciliation(
        _t(spark, tables_dir, "hourly_report"), _t(spark, tables_dir, "tracking")
    )


def late_events_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    report_cursor = cursor.read_cursor(_t(spark, tables_dir, "hourly_report"))
    return audits.late_events_missed(_t(spark, tables_dir, "tracking"), report_cursor)


def sync_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    report_cursor = cursor.read_cursor(_t(spark, tables_dir, "hourly_report"))
    return cursor.sync_gate(_t(spark, tables_dir, "tracking"), report_cursor)


def write_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicts(_t(spark, tables_dir, "tracking_writes"), _t(spark, tables_dir, "tracking"))


def timeuuid_to_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = _t(spark, tables_dir, "tracking").select("create_time").distinct()
    return ids.select("create_time", format_ntz(timeuuid_time("create_time")).alias("arrival_ts"))


# Event store and messages ------------------------------------------------------


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "dedupe_events"), "tracking")
    return sync.write_deduplicated(_t(spark, tables_dir, "tracking"), out)


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_t(spark, tables_dir, "tracking_messages"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "quarantine_bad_messages"), "quarantine")
    messages.quarantine_bad_messages(_t(spark, tables_dir, "tracking_messages")).write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out)


def message_resend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.message_resend_audit(_t(spark, tables_dir, "tracking_messages"))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "publish_events"), "messages")
    write_messages(messages.publish_events(_t(spark, tables_dir, "tracking")), path=out)
    return spark.read.parquet(out).select("key", "value")


# Streams -------------------------------------------------------------------------


def stream_replicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_replicate_events")
    target = os.path.join(base, "tracking_replica")
    source = file_stream(spark, table_path(tables_dir, "tracking"), EVENT_SCHEMA)
    streams.replicate_events(source, target, os.path.join(base, "_checkpoint"))
    return spark.read.schema(EVENT_SCHEMA).parquet(target).select(*EVENT_COLUMNS)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the whole message table through the ingest stream; a replay
    spreads over every arrival day, so the store is cut by day."""
    base = run_dir(spark, "stream_ingest")
    store = os.path.join(base, "tracking")
    source = message_stream(spark, path=table_path(tables_dir, "tracking_messages"))
    streams.ingest_messages(
        source, store, os.path.join(base, "quarantine"), os.path.join(base, "_checkpoint"), arrival_period="day"
    )
    return streams.read_store(spark, store)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table after the whole message table went through the ingest stream."""
    base = run_dir(spark, "stream_quarantine")
    quarantine = os.path.join(base, "quarantine")
    source = message_stream(spark, path=table_path(tables_dir, "tracking_messages"))
    streams.ingest_messages(source, os.path.join(base, "tracking"), quarantine, os.path.join(base, "_checkpoint"), arrival_period="day")
    return streams.read_quarantine(spark, quarantine)


def stream_report_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_report_from_messages")
    report = os.path.join(base, "hourly_report")
    source = message_stream(spark, path=table_path(tables_dir, "tracking_messages"))
    streams.stream_report_from_messages(
        source,
        _t(spark, tables_dir, "job"),
        os.path.join(base, "tracking"),
        os.path.join(base, "quarantine"),
        report,
        os.path.join(base, "_checkpoint"),
        arrival_period="day",
    )
    return streams.read_stream_report(spark, report)


def stream_hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_hourly_type_counts")
    counts = os.path.join(base, "hourly_type_counts")
    source = message_stream(spark, path=table_path(tables_dir, "tracking_messages"))
    streams.stream_hourly_type_counts(
        source,
        os.path.join(base, "tracking"),
        os.path.join(base, "quarantine"),
        counts,
        os.path.join(base, "_checkpoint"),
        arrival_period="day",
    )
    return streams.read_counts(spark, counts)


def continuous_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "continuous_sync")
    report = os.path.join(base, "hourly_report")
    source = file_stream(spark, table_path(tables_dir, "tracking"), EVENT_SCHEMA)
    streams.continuous_sync(
        source,
        _t(spark, tables_dir, "job"),
        os.path.join(base, "tracking_by_date"),
        report,
        os.path.join(base, "_checkpoint"),
    )
    return streams.read_stream_report(spark, report)


# Building blocks, each over the whole event store -------------------------------

# Rows shown by the preview job.
PREVIEW_ROWS = 20


def scan_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event store, its eight columns as stored."""
    return read_event_store(spark, path=table_path(tables_dir, "tracking"))


def project_valid_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_ops.project_valid_jobs(_t(spark, tables_dir, "tracking"))


def clean_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_ops.clean_tracking(_t(spark, tables_dir, "tracking"))


def filter_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_ops.filter_event_type(_t(spark, tables_dir, "tracking"), "click")


def events_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events at or after the report's cursor: what the next sync cycle reads."""
    report_cursor = cursor.read_cursor(_t(spark, tables_dir, "hourly_report"))
    return cursor.events_since(_t(spark, tables_dir, "tracking"), report_cursor)


def fill_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_ops.fill_null_keys(_t(spark, tables_dir, "tracking"))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's event time with its date text, DATE and hour (NULL when invalid)."""
    t = _t(spark, tables_dir, "tracking")
    return t.select(
        "create_time",
        "ts",
        event_date_text("ts").alias("dates"),
        event_date("ts").alias("event_date"),
        event_hour("ts").alias("hours"),
    )


def bid_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's bid text with the amount it counts as (NULL when unreadable)."""
    t = _t(spark, tables_dir, "tracking")
    return t.select("create_time", "bid", as_double(bid_amount("bid")).alias("amount"))


def mint_timeuuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh version-1 UUID for every stored row with a valid event time,
    carrying that time; the node field is a distinct per-row number."""
    t = _t(spark, tables_dir, "tracking").where(valid_ts("ts"))
    return t.select(
        "create_time",
        "ts",
        mint(epoch_micros(event_time("ts")), F.monotonically_increasing_id()).alias("minted"),
    )


def merge_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four per-type hourly rollups merged on the grain, from one scan."""
    names = {"disqualified_application": "unqualified", "qualified_application": "qualified", "conversion": "conversions"}
    merged = rollups.merged_metrics(_t(spark, tables_dir, "tracking")).withColumnsRenamed(names)
    return merged.select(*GRAIN, "bid_set", "spend_hour", "clicks", "conversions", "qualified", "unqualified")


def dated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows that fall on a date, with that date and their hour."""
    return events_ops.drop_null_date(time_buckets(spark, tables_dir))


def enrich_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-pass hourly rollup with each row's company attached."""
    return rollups.enrich_company(rollups.hourly_kpis(_t(spark, tables_dir, "tracking")), _t(spark, tables_dir, "job"))


def latest_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor.latest_event_time(_t(spark, tables_dir, "tracking"))


def report_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor.report_watermark(_t(spark, tables_dir, "hourly_report"))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable preview: the first rows of the event store by event id."""
    return events_ops.limit_rows(_t(spark, tables_dir, "tracking"), PREVIEW_ROWS)
