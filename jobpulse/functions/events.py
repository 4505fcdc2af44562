"""Column expressions over raw event fields.

Every function returns a ``Column`` built from built-in Spark functions, so
the work stays inside whole-stage code generation.  None of them depends on
the session time zone: event times are zoneless UTC text and are handled as
``TIMESTAMP_NTZ`` or as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact event-time text: 'yyyy-MM-dd HH:mm:ss'.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A version-1 UUID in 8-4-4-4-12 hexadecimal form.
TIMEUUID_PATTERN = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)

# 100-ns ticks between the UUID epoch (1582-10-15) and the Unix epoch.
UUID_EPOCH_OFFSET_TICKS = 122192928000000000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: str | Column = "ts") -> Column:
    """``ts`` as TIMESTAMP_NTZ when it is exactly 'yyyy-MM-dd HH:mm:ss' and a
    real calendar time; NULL otherwise (bad text, impossible dates, hour 24)."""
    s = _col(ts)
    # Second 60 is rejected: Spark would roll it into the next minute.
    return F.when(
        s.rlike(TS_PATTERN) & (F.substring(s, 18, 2) < F.lit("60")),
        F.try_make_timestamp_ntz(
            years=F.substring(s, 1, 4).cast("int"),
            months=F.substring(s, 6, 2).cast("int"),
            days=F.substring(s, 9, 2).cast("int"),
            hours=F.substring(s, 12, 2).cast("int"),
            mins=F.substring(s, 15, 2).cast("int"),
            secs=F.substring(s, 18, 2).cast("int"),
        ),
    )


def valid_ts(ts: str | Column = "ts") -> Column:
    """True when ``ts`` is a well-formed, real event time."""
    return event_time(ts).isNotNull()


def event_date_text(ts: str | Column = "ts") -> Column:
    """'yyyy-MM-dd' of a valid ``ts``; NULL otherwise."""
    s = _col(ts)
    return F.when(valid_ts(s), F.substring(s, 1, 10))


def event_hour(ts: str | Column = "ts") -> Column:
    """Hour 0-23 of a valid ``ts``; NULL otherwise."""
    s = _col(ts)
    return F.when(valid_ts(s), F.substring(s, 12, 2).cast("int"))


def event_date(ts: str | Column = "ts") -> Column:
    """DATE of a valid ``ts``; NULL otherwise."""
    return F.to_date(event_time(ts))


def ts_on_dates(dates: list[str], ts: str = "ts") -> Column:
    """True for a valid ``ts`` on one of ``dates`` ('yyyy-MM-dd').  Written as
    text ranges (neighbouring dates share one) on the stored column, so the Parquet reader can skip row
    groups whose ``ts`` statistics fall outside every range."""
    ranges: list[list[str]] = []
    for d in sorted(set(dates)):
        if ranges and dt.date.fromisoformat(d) - dt.date.fromisoformat(ranges[-1][1]) == dt.timedelta(days=1):
            ranges[-1][1] = d
        else:
            ranges.append([d, d])
    cond = F.lit(False)
    for first, last in ranges:
        cond = cond | ((F.col(ts) >= F.lit(first)) & (F.col(ts) < F.lit(last + "~")))
    return cond & valid_ts(ts)


def epoch_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz)


def is_type(event_type: str, track: str | Column = "custom_track") -> Column:
    """Exact, case- and space-sensitive match of the event type; NULL never matches."""
    return F.coalesce(_col(track) == F.lit(event_type), F.lit(False))


def count_type(event_type: str, track: str | Column = "custom_track") -> Column:
    """Aggregate: number of rows of one exact event type (0 when none)."""
    return F.count_if(is_type(event_type, track))


def is_timeuuid(create_time: str | Column = "create_time") -> Column:
    """True when the text is a version-1 UUID."""
    return F.coalesce(_col(create_time).rlike(TIMEUUID_PATTERN), F.lit(False))


def timeuuid_micros(create_time: str | Column = "create_time") -> Column:
    """Microseconds since the Unix epoch embedded in a version-1 UUID, NULL for
    other text.  The 60-bit tick count is hex digits 16-18, 10-13 and 1-8."""
    u = _col(create_time)
    ticks_hex = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    ticks = F.conv(ticks_hex, 16, 10).cast("bigint") - F.lit(UUID_EPOCH_OFFSET_TICKS)
    # Floor division by 10, also for times before 1970.
    micros = (ticks - F.pmod(ticks, F.lit(10))).cast("decimal(20,0)") / F.lit(10)
    return F.when(is_timeuuid(u), micros.cast("bigint"))


def timeuuid_time(create_time: str | Column = "create_time") -> Column:
    """The UUID's embedded time as TIMESTAMP_NTZ (UTC), NULL for other text."""
    return F.timestamp_add("MICROSECOND", timeuuid_micros(create_time), _epoch_ntz())


def utc_ntz(instant: Column) -> Column:
    """A TIMESTAMP (instant) as TIMESTAMP_NTZ wall time in UTC, independent of
    the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def utc_instant(ntz: Column) -> Column:
    """A UTC wall time (TIMESTAMP_NTZ) as a TIMESTAMP instant, independent of
    the session time zone."""
    return F.timestamp_micros(epoch_micros(ntz))


def format_ntz(ntz: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ, fractions dropped."""
    return F.date_format(ntz, "yyyy-MM-dd HH:mm:ss")


def arrival_lag_seconds(create_time: str | Column = "create_time", ts: str | Column = "ts") -> Column:
    """Seconds from event time to arrival time (fractions kept, may be negative);
    NULL unless both the UUID and ``ts`` are valid."""
    return (timeuuid_micros(create_time) - epoch_micros(event_time(ts))) / F.lit(1_000_000.0)


def mint_timeuuid(epoch_us: Column, node: Column) -> Column:
    """A version-1 UUID whose embedded time is ``epoch_us`` (microseconds since
    1970).  The number ``node``, from 0 to 2**62 - 1, fills the node field and
    the 14 free bits before it, so distinct numbers give distinct ids."""
    ticks = epoch_us * F.lit(10) + F.lit(UUID_EPOCH_OFFSET_TICKS)
    hex15 = F.lower(F.lpad(F.hex(ticks), 15, "0"))
    node = node.cast("bigint")
    sequence = F.shiftright(node, 48).bitwiseAND(F.lit(0x3FFF)) + F.lit(0x8000)
    node_hex = F.lower(F.lpad(F.hex(node.bitwiseAND(F.lit((1 << 48) - 1))), 12, "0"))
    return F.concat_ws(
        "-",
        F.substring(hex15, 8, 8),
        F.substring(hex15, 4, 4),
        F.concat(F.lit("1"), F.substring(hex15, 1, 3)),
        F.lower(F.hex(sequence)),
        node_hex,
    )


# The same rules in DuckDB SQL, for reference queries over a view named
# ``tracking``: a valid event time, the counted bid amount, and the events
# each rollup starts from (each create_time once, valid ts, a job id).
DUCKDB_VALID_TS = (
    "(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
DUCKDB_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(bid), '[+-]?[0-9]+([.][0-9]+)?')"
    " THEN CAST(trim(bid) AS DECIMAL(24,8)) END"
)
DUCKDB_DISTINCT_TRACKING = "(SELECT * FROM tracking QUALIFY row_number() OVER (PARTITION BY create_time) = 1)"
DUCKDB_TIMED_EVENTS = (
    "SELECT create_time, substr(ts, 1, 10) AS dates, CAST(substr(ts, 12, 2) AS INTEGER) AS hours,"
    " job_id, publisher_id, campaign_id, group_id, custom_track, bid, "
    + DUCKDB_AMOUNT
    + " AS amount FROM "
    + DUCKDB_DISTINCT_TRACKING
    + " t WHERE "
    + DUCKDB_VALID_TS
)


def duckdb_mean_bid(amount: str) -> str:
    """DuckDB SQL for the mean of ``amount`` rounded half-up to 2 places,
    computed on exact integers (bids carry at most 8 decimals)."""
    s = f"sum({amount})"
    n = f"count({amount})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * CAST(abs({s}) * 100000000 AS HUGEINT) + {n} * 1000000)"
        f" // (2 * {n} * 1000000)) AS DOUBLE) / 100 END"
    )
