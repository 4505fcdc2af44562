"""Plain-Python statements of the event rules, for brute-force checks on
small tables read with pandas."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pandas as pd

TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
BID_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
UUID_RE = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
KNOWN = {"click", "conversion", "qualified", "unqualified"}


def none(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def valid_ts(ts) -> bool:
    ts = none(ts)
    if ts is None or not TS_RE.fullmatch(ts):
        return False
    try:
        dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def amount(bid):
    bid = none(bid)
    if bid is None:
        return None
    b = bid.strip(" ")
    return Decimal(b) if BID_RE.fullmatch(b) else None


def arrival_micros(ct):
    ct = none(ct)
    if ct is None or not UUID_RE.fullmatch(ct):
        return None
    ticks = int(ct[15:18] + ct[9:13] + ct[0:8], 16)
    return (ticks - 122192928000000000) // 10


def ts_micros(ts):
    t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def fmt_micros(us):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).strftime("%Y-%m-%d %H:%M:%S")


def records(path: str) -> list[dict]:
    df = pd.read_parquet(path, dtype_backend="numpy_nullable")
    return [{k: none(v) for k, v in r.items()} for r in df.to_dict("records")]


def distinct_events(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["create_time"], r)
    return list(seen.values())


STRING_FIELDS = ["create_time", "bid", "custom_track", "ts"]
INT_RANGES = {"campaign_id": 2**31, "group_id": 2**31, "job_id": 2**63, "publisher_id": 2**63}


def _number_literals(text: str) -> dict:
    """Literal text of top-level number values, by key (for number-as-text fields)."""
    out = {}

    def keep(pairs):
        d = {}
        for k, v in pairs:
            d[k] = v
        return d

    json.loads(text, object_pairs_hook=keep, parse_float=lambda s: ("num", s), parse_int=lambda s: ("int", s))
    return out


def classify(value) -> tuple[str | None, dict]:
    """(reason, fields) for one message, reason None for a good one."""
    if value is None or len(value) == 0:
        return "empty", {}
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_float=lambda s: ("float", s), parse_int=lambda s: ("int", s))
    except (UnicodeDecodeError, ValueError):
        return "malformed", {}
    if not isinstance(obj, dict):
        return "malformed", {}
    fields = {}
    for name in STRING_FIELDS:
        v = obj.get(name)
        if v is None:
            fields[name] = None
        elif isinstance(v, str):
            fields[name] = v
        elif isinstance(v, tuple):
            fields[name] = v[1]
        else:
            return "malformed", {}
    for name, limit in INT_RANGES.items():
        v = obj.get(name)
        if v is None:
            fields[name] = None
        elif isinstance(v, tuple) and v[0] == "int" and -limit <= int(v[1]) < limit:
            fields[name] = int(v[1])
        else:
            return "malformed", {}
    if fields["create_time"] is None:
        return "no_key", fields
    return None, fields
