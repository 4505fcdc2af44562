"""Sums and means of bids of any length against Python's decimals."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from jobpulse.functions import amounts
from jobpulse.operators import reports, rollups
from jobpulse.schemas import EVENT_SCHEMA


def sum_and_mean(bids: list[str]) -> tuple[float, float]:
    with localcontext() as context:
        context.prec = 200
        whole = sum(Decimal(bid) for bid in bids)
        return float(whole), float((whole / len(bids)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def made_up_bids(pick: random.Random) -> list[str]:
    length, decimals = pick.choice([2, 12, 13, 23, 26, 27, 40]), pick.choice([0, 2, 5, 15])

    def digits(n: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(n))

    point = "." if decimals else ""
    return [pick.choice(["", "", "-", "+"]) + digits(pick.randint(1, length)) + point + digits(decimals) for _ in range(pick.randint(1, 30))]


def test_sums_and_means_are_exact(spark):
    pick = random.Random(2)
    groups = {g: made_up_bids(pick) for g in range(300)}
    rows = [(g, bid) for g, bids in groups.items() for bid in [*bids, "n/a", None]]
    df = spark.createDataFrame(rows, "g int, bid string").withColumn("amount", amounts.bid_amount("bid"))
    sums = df.groupBy("g").agg(amounts.total().alias("t")).select(
        "g", amounts.as_double(F.col("t")).alias("sum"), amounts.mean(F.col("t")).alias("mean"), amounts.sort_key(F.col("t")).alias("key")
    )
    found = sums.collect()
    assert {row["g"]: (row["sum"], row["mean"]) for row in found} == {g: sum_and_mean(bids) for g, bids in groups.items()}
    with localcontext() as context:
        context.prec = 200
        by_value = sorted(groups, key=lambda g: sum(Decimal(bid) for bid in groups[g]))
    assert [row["g"] for row in sorted(found, key=lambda row: tuple(row["key"]))] == by_value


def test_no_bid_is_too_long(spark):
    bids = ["9" * 60, "-" + "9" * 60, "0" * 30 + "1.5", "999999999999.99999999999999999", "0.0000000000004", "x", None]
    df = spark.createDataFrame([(bid,) for bid in bids], "bid string")
    found = [row[0] for row in df.select(amounts.as_double(amounts.bid_amount("bid"))).collect()]
    assert found == [1e60, -1e60, 1.5, 1e12, 4e-13, None, None]


def test_reports_survive_very_large_bids(spark):
    # Made-up events: one job with a bid of 23 digits, one with two of 26 and one of 40.
    def event(number: int, job: int, bid: str):
        return (f"id-{number}", bid, 1, "click", 1, job, 1, "2025-06-01 10:00:00")

    bids = {1: ["12345678901234567890123"], 2: ["9" * 26, "9" * 26, "7" * 40], 3: ["0.000000000000015", "1"]}
    events = [event(job * 10 + i, job, bid) for job, held in bids.items() for i, bid in enumerate(held)]
    tracking = spark.createDataFrame(events, EVENT_SCHEMA)
    jobs = spark.createDataFrame([(1, 5)], "id long, company_id long")
    for report in (rollups.report_single_pass, rollups.report_split):
        found = {row["job_id"]: (row["spend_hour"], row["bid_set"]) for row in report(tracking, jobs).collect()}
        assert found == {job: sum_and_mean(held) for job, held in bids.items()}
    for rows in (rollups.report_zero_filled(tracking, jobs), rollups.hourly_clicks_sql(tracking)):
        found = {row["job_id"]: (row["spend_hour"], row["bid_set"]) for row in rows.collect()}
        assert found == {job: (s := sum_and_mean(held)[0], pytest.approx(s / len(held))) for job, held in bids.items()}
    assert [row["job_id"] for row in reports.top_jobs_by_spend(tracking).orderBy("rank").collect()] == [2, 1, 3]
