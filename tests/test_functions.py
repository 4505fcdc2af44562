"""Event-field expressions and message decoding, on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobpulse.functions import events as E
from jobpulse.functions.amounts import as_double, bid_amount
from jobpulse.functions.payload import decode_messages, encode_payload
from jobpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def test_event_time_rules(spark):
    df = spark.createDataFrame(
        [
            ("2025-06-01 00:03:48", True),
            ("2025-06-31 11:17:10", False),
            ("2025-06-30 24:00:00", False),
            (" 2025-06-01 00:03:48", False),
            ("2025-06-01T00:03:48Z", False),
            ("2025/06/01 00:03:48", False),
            ("2025-06-01 00:03:48.123", False),
            ("", False),
            (None, False),
        ],
        "ts string, ok boolean",
    )
    out = df.select("ok", E.valid_ts("ts").alias("got"), E.event_date_text("ts").alias("d"), E.event_hour("ts").alias("h"))
    for r in out.collect():
        assert r["got"] == r["ok"]
        assert (r["d"] is not None) == r["ok"]
    first = out.first()
    assert first["d"] == "2025-06-01" and first["h"] == 0


def test_bid_amount(spark):
    df = spark.createDataFrame(
        [("1",), (" 0.50",), ("1.20 ",), ("-0.10",), ("n/a",), ("1,25",), ("NaN",), ("",), (None,), ("free",)],
        "bid string",
    )
    got = [r[0] for r in df.select(as_double(bid_amount("bid"))).collect()]
    assert got == [1.0, 0.5, 1.2, -0.1, None, None, None, None, None, None]


def test_timeuuid_time(spark):
    df = spark.createDataFrame(
        [
            ("c232ab00-9414-11ec-b3c8-9f6bdeced846", "2022-02-22 19:22:22"),
            ("C232AB00-9414-11EC-B3C8-9F6BDECED846", "2022-02-22 19:22:22"),
            ("not-a-uuid", None),
            ("c232ab00-9414-41ec-b3c8-9f6bdeced846", None),
            (None, None),
        ],
        "u string, want string",
    )
    for r in df.select("want", E.format_ntz(E.timeuuid_time("u")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_mint_timeuuid_round_trip(spark):
    df = spark.range(1000).select(
        (F.lit(1_750_000_000_000_000) + F.col("id") * 7_919_000_123).alias("us"), F.col("id").alias("node")
    )
    out = df.select("us", E.timeuuid_micros(E.mint_timeuuid(F.col("us"), F.col("node"))).alias("back"))
    assert out.where(F.col("us") != F.col("back")).count() == 0


def test_decode_cases(spark):
    # Made-up payloads covering each decoding rule.
    cases = [
        (b'{"create_time":"a","bid":1.0,"job_id":7,"extra":{"y":1}}', "a", "1.0", 7, False, None),
        (b'{"bid":1,"job_id":"7","ts":"a"}', None, "1", None, True, "malformed"),
        (b'{"job_id":3000000000,"campaign_id":3000000000,"ts":"a"}', None, None, 3000000000, True, "malformed"),
        (b'{"job_id":7,"z":1}', None, None, 7, False, "no_key"),
        (b"{}", None, None, None, False, "no_key"),
        (b"", None, None, None, False, "empty"),
        (None, None, None, None, False, "empty"),
        (b"{oops", None, None, None, True, "malformed"),
        (b'{"create_time":"b","bid":true}', "b", None, None, True, "malformed"),
        (b'{"create_time":" b ","bid":" 1.20 "}', " b ", " 1.20 ", None, False, None),
        (b'{"create_time":"c","bid":1.50}', "c", "1.50", None, False, None),
        (b'{"create_time":"d","extra":{"bid":9},"bid":2e1}', "d", "2e1", None, False, None),
        (b'{"create_time":5}', "5", None, None, False, None),
    ]
    df = spark.createDataFrame(
        [(bytearray(c[0]) if c[0] is not None else None, i) for i, c in enumerate(cases)], "value binary, i int"
    )
    got = {r["i"]: r for r in decode_messages(df, ["i"]).collect()}
    for i, (_, ct, bid, job, corrupt, reason) in enumerate(cases):
        r = got[i]
        assert (r["create_time"], r["bid"], r["job_id"], r["corrupt"], r["reason"]) == (ct, bid, job, corrupt, reason), i


def test_encode_then_decode_gives_rows_back(spark, odd_tables):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet").select(*EVENT_COLUMNS)
    back = decode_messages(encode_payload(tracking), []).select(*EVENT_COLUMNS)
    assert back.exceptAll(tracking).count() == 0
    assert tracking.exceptAll(back).count() == 0
    assert spark.createDataFrame([], EVENT_SCHEMA).columns == EVENT_COLUMNS
