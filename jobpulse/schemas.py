"""Column names, schemas and fixed labels shared by every job."""

from __future__ import annotations

# Report grain: one report row per combination of these six columns.
GRAIN = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id"]

# The eight fields of a raw tracking event, in stored order.
EVENT_COLUMNS = [
    "create_time",
    "bid",
    "campaign_id",
    "custom_track",
    "group_id",
    "job_id",
    "publisher_id",
    "ts",
]

EVENT_SCHEMA = (
    "create_time STRING, bid STRING, campaign_id INT, custom_track STRING, "
    "group_id INT, job_id BIGINT, publisher_id BIGINT, ts STRING"
)

# Rows as a Kafka source delivers them; the local message folder uses the same shape.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Messages the ingest job rejects, with the reason and the batch that read them.
QUARANTINE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, reason STRING, batch_id BIGINT"
)

# Event types the funnel counts, matched exactly (case and spaces matter).
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
KNOWN_TYPES = [CLICK, CONVERSION, QUALIFIED, UNQUALIFIED]

# Lineage label written into the report's ``sources`` column.
SOURCE_LABEL = "Cassandra"

# Cursor used when the report has no stamped row yet.
CURSOR_FLOOR = "1998-01-01 00:00:00"

# Hourly report columns, in table order.
REPORT_COLUMNS = [
    "job_id",
    "dates",
    "hours",
    "publisher_id",
    "company_id",
    "campaign_id",
    "group_id",
    "disqualified_application",
    "qualified_application",
    "conversion",
    "clicks",
    "bid_set",
    "spend_hour",
    "sources",
]
STAMPED_REPORT_COLUMNS = REPORT_COLUMNS + ["updated_at"]

REPORT_SCHEMA = (
    "job_id BIGINT, dates STRING, hours INT, publisher_id BIGINT, company_id BIGINT, "
    "campaign_id INT, group_id INT, disqualified_application BIGINT, "
    "qualified_application BIGINT, conversion BIGINT, clicks BIGINT, bid_set DOUBLE, "
    "spend_hour DOUBLE, sources STRING, updated_at TIMESTAMP"
)
