"""Properties that must hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobpulse.functions.amounts import bid_amount
from jobpulse.functions.events import valid_ts
from jobpulse.operators import cursor, rollups
from tests import brute
from tests.helpers import exact

BID_ALPHABET = st.sampled_from(list("0123456789.,+- eE\tn/a"))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(BID_ALPHABET, max_size=8), min_size=1, max_size=200))
def test_bid_amount_matches_plain_decimal_rule(spark, bids):
    df = spark.createDataFrame([(b,) for b in bids], "bid string")
    got = [r[0] for r in df.select(exact(bid_amount("bid"))).collect()]
    for b, g in zip(bids, got):
        want = brute.amount(b)
        assert (g is None) == (want is None), b
        if want is not None:
            assert g == want, b


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
            st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_valid_ts_matches_calendar(spark, parts):
    texts = [f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in parts]
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = [r[0] for r in df.select(valid_ts("ts")).collect()]
    assert got == [brute.valid_ts(t) for t in texts]


def test_increments_add_up_to_one_full_run(spark, odd_tables):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    c = "2025-06-15 12:00:00"
    cols = ["clicks", "conversion", "qualified_application", "disqualified_application"]

    def totals(df):
        return df.agg(*[F.sum(x).alias(x) for x in cols]).first()

    full = totals(rollups.hourly_kpis(tracking))
    before = totals(rollups.hourly_kpis(tracking.where(F.col("ts") < c)))
    after = totals(rollups.hourly_kpis(cursor.events_since(tracking, c)))
    for x in cols:
        assert full[x] == before[x] + after[x]


def test_variants_agree_on_total_counts(spark, odd_tables):
    tracking = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    job = spark.read.parquet(f"{odd_tables}/job.parquet")
    cols = ["clicks", "conversion", "qualified_application", "disqualified_application"]
    single = rollups.report_single_pass(tracking, job).agg(*[F.sum(x).alias(x) for x in cols]).first()
    split = rollups.report_split(tracking, job).agg(*[F.sum(x).alias(x) for x in cols]).first()
    assert single == split


FIELDS = ["create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id", "ts"]
JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.dictionaries(st.sampled_from(["bid", "x"]), st.integers(0, 9), max_size=2),
)


def _payloads():
    import json

    obj = st.dictionaries(st.sampled_from(FIELDS + ["extra", "Bid"]), JSON_VALUES, max_size=6)
    text = st.builds(lambda d, a: json.dumps(d, ensure_ascii=a), obj, st.booleans())
    cut = st.builds(lambda t, n: t[: max(1, len(t) - n)], text, st.integers(1, 5))
    raw = st.one_of(text, text, text, cut, st.sampled_from(["", "[1]", '"s"', "{}", "null"]))
    return st.one_of(st.none(), raw.map(lambda t: t.encode("utf-8")))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_payloads(), min_size=1, max_size=150))
def test_decoding_matches_json_rules(spark, payloads):
    from jobpulse.functions.payload import decode_messages

    # Payloads are generated for the test, not taken from a real stream.
    df = spark.createDataFrame(
        [(bytearray(p) if p is not None else None, i) for i, p in enumerate(payloads)], "value binary, i int"
    )
    got = {r["i"]: r for r in decode_messages(df, ["i"]).collect()}
    for i, p in enumerate(payloads):
        reason, fields = brute.classify(p)
        row = got[i]
        assert row["reason"] == reason, (p, row)
        if reason is None or reason == "no_key":
            for name in FIELDS:
                assert row[name] == fields[name], (p, name, row[name], fields[name])
