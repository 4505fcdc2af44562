"""Preparing raw tracking events for rollups.

The raw store holds one row per stored write, so at-least-once delivery
leaves identical copies of an event.  Every rollup counts each
``create_time`` once.  Copies are identical, so filters may run before the
de-duplication; that keeps bad rows out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.amounts import bid_amount
from jobpulse.functions.events import valid_ts
from jobpulse.schemas import EVENT_COLUMNS

ID_COLUMNS = ["job_id", "publisher_id", "campaign_id", "group_id"]


def dedupe_events(tracking: DataFrame) -> DataFrame:
    """One row per distinct ``create_time``; nothing is parsed or dropped.

    The store guarantees that rows sharing a ``create_time`` are identical
    copies, so de-duplicating whole rows gives exactly one row per event id.
    Grouping on the row's own columns plans as a partial plus final hash
    aggregate with no aggregate buffers (``dropDuplicates`` on one column
    would need a sort-based ``first()`` per column), and the hash of the
    unique event id spreads rows evenly whatever the skew in other columns.
    A flood of copies of one event collapses in the map-side partial
    aggregate, so at most one copy per task reaches the shuffle."""
    return tracking.select(*EVENT_COLUMNS).distinct()


def distinct_events(tracking: DataFrame, columns: list[str]) -> DataFrame:
    """``create_time`` and ``columns``, one row per event id.

    Copies of an event are identical, so the distinct rows of any set of
    columns that includes ``create_time`` are one per event.  Carrying only
    the columns a job needs keeps the de-duplication shuffle narrow."""
    return tracking.select("create_time", *[c for c in columns if c != "create_time"]).distinct()


EVENT_FIELDS = [*ID_COLUMNS, "custom_track", "bid"]


def timed_events(
    tracking: DataFrame,
    *,
    require_job: bool = True,
    date_as: str = "text",
    keep: list[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Events with a valid event time, each ``create_time`` once.

    Columns: create_time, dates (text 'yyyy-MM-dd', or DATE when
    ``date_as='date'``), hours, then ``keep`` (default: the four ids,
    custom_track and bid) and, when bid is kept, amount (the bid in
    exact parts, NULL when unreadable).  Naming only the needed fields in
    ``keep`` narrows the de-duplication shuffle.  ``unique=True`` states
    that the input already holds one row per ``create_time`` (a merged or
    ingested store), which skips the de-duplication and its shuffle."""
    fields = EVENT_FIELDS if keep is None else [c for c in EVENT_FIELDS if c in keep]
    df = tracking.where(valid_ts("ts"))
    if require_job:
        df = df.where(F.col("job_id").isNotNull())
    # ts is known to be valid here, so its parts are read directly.
    day_text = F.substring("ts", 1, 10)
    dates = F.to_date(day_text) if date_as == "date" else day_text
    events = df.select(
        "create_time",
        dates.alias("dates"),
        F.substring("ts", 12, 2).cast("int").alias("hours"),
        *fields,
    )
    if not unique:
        events = events.distinct()
    # Copies of an event are identical rows, so whole-row distinct keeps one
    # per create_time; the bid is parsed after the shuffle, once per event.
    return events.withColumn("amount", bid_amount("bid")) if "bid" in fields else events


def project_valid_jobs(tracking: DataFrame) -> DataFrame:
    """Keep ts, custom_track, bid and the four ids of events that name a job."""
    return tracking.select("ts", "custom_track", "bid", *ID_COLUMNS).where(
        F.col("job_id").isNotNull()
    )


def clean_tracking(tracking: DataFrame) -> DataFrame:
    """Keep create_time, custom_track, bid and the ids; drop rows without a job or type."""
    return tracking.select("create_time", "custom_track", "bid", *ID_COLUMNS).dropna(
        subset=["job_id", "custom_track"]
    )


def filter_event_type(tracking: DataFrame, event_type: str) -> DataFrame:
    """Keep one event type, matched exactly."""
    return tracking.where(F.col("custom_track") == F.lit(event_type))


def fill_null_keys(events: DataFrame, fill_click_bid: bool = True) -> DataFrame:
    """Replace NULL ids with 0 and, for clicks, a NULL bid with '0'."""
    out = events.fillna(0, subset=ID_COLUMNS)
    if fill_click_bid:
        out = out.withColumn(
            "bid",
            F.when(
                (F.col("custom_track") == F.lit("click")) & F.col("bid").isNull(), F.lit("0")
            ).otherwise(F.col("bid")),
        )
    return out


def drop_null_date(events: DataFrame, column: str = "dates") -> DataFrame:
    """Drop rows without a date bucket."""
    return events.where(F.col(column).isNotNull())


def limit_rows(df: DataFrame, n: int, order_by: str = "create_time") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a preview; the order makes
    it repeatable).  Spark plans it as a per-partition top-n, then a merge."""
    return df.orderBy(order_by).limit(n)


# Reference SQL (DuckDB): the store with replayed copies removed.
DEDUPE_EVENTS_DUCKDB = (
    "SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts FROM "
    "tracking QUALIFY row_number() OVER (PARTITION BY create_time) = 1"
)
