"""The three hourly report variants on a ten-event input where they differ.

The events are made up for the test: all on 2024-01-01, publisher 1,
campaign 10; job 1 belongs to company 500, job 2 to company 501, job 3 is
unknown, and one click has no job."""

from __future__ import annotations

import pytest

from jobpulse.operators import rollups
from tests.helpers import normalized

EVENTS = [
    ("10:00:00", "click", 1, 100, "1"),
    ("10:20:00", "click", 1, 100, "0"),
    ("10:30:00", "click", 1, 100, "1"),
    ("10:40:00", "click", 1, 100, None),
    ("10:59:59", "conversion", 1, 100, "1"),
    ("11:00:00", "qualified", 1, 100, "1"),
    ("11:05:00", "click", 2, None, "1"),
    ("11:06:00", "unqualified", 2, None, "0"),
    ("11:07:00", "view", 3, 100, "1"),
    ("11:08:00", "click", None, 100, "1"),
]

COLS = ["hours", "job_id", "group_id", "company_id", "bid_set", "spend_hour", "clicks", "conversion",
        "qualified_application", "disqualified_application"]

SPLIT = [
    (10, 1, 100, 500, 0.67, 2.0, 4, 1, None, None),
    (11, 1, 100, 500, None, None, None, None, 1, None),
    (11, 2, None, 501, 1.0, 1.0, 1, None, None, None),
    (11, 2, None, 501, None, None, None, None, None, 1),
]
SINGLE = [
    (10, 1, 100, 500, 0.75, 3.0, 4, 1, 0, 0),
    (11, 1, 100, 500, 1.0, 1.0, 0, 0, 1, 0),
    (11, 2, None, 501, 0.5, 1.0, 1, 0, 0, 1),
    (11, 3, 100, None, 1.0, 1.0, 0, 0, 0, 0),
]
ZERO_FILLED = [
    (10, 1, 100, 500, 0.5, 2.0, 4, 1, None, None),
    (11, 1, 100, 500, None, None, None, None, 1, None),
    (11, 2, 0, 501, 1.0, 1.0, 1, None, None, 1),
    (11, 0, 100, None, 1.0, 1.0, 1, None, None, None),
]


@pytest.fixture()
def tables(spark):
    rows = [
        (f"{i:08x}-0000-1000-8000-000000000000", bid, 10, track, group, job, 1, f"2024-01-01 {t}")
        for i, (t, track, job, group, bid) in enumerate(EVENTS)
    ]
    # Every event stored twice, as at-least-once delivery does.
    tracking = spark.createDataFrame(
        rows + rows,
        "create_time string, bid string, campaign_id int, custom_track string, group_id int, "
        "job_id bigint, publisher_id bigint, ts string",
    )
    job = spark.createDataFrame(
        [(1, 500, 900, 90), (2, 501, None, 91)], "id bigint, company_id bigint, group_id int, campaign_id int"
    )
    return tracking, job


def _rows(df):
    return normalized(tuple(r[c] for c in COLS) for r in df.collect())


def test_split(tables):
    assert _rows(rollups.report_split(*tables)) == normalized(SPLIT)


def test_split_by_joins_agrees(tables):
    assert _rows(rollups.report_split_by_joins(*tables)) == normalized(SPLIT)


def test_single_pass(tables):
    assert _rows(rollups.report_single_pass(*tables)) == normalized(SINGLE)


def test_zero_filled(tables):
    assert _rows(rollups.report_zero_filled(*tables)) == normalized(ZERO_FILLED)


def test_split_one_pass_equals_joins_on_real_tables(spark, odd_tables):
    t = spark.read.parquet(f"{odd_tables}/tracking.parquet")
    j = spark.read.parquet(f"{odd_tables}/job.parquet")
    a = normalized(tuple(r) for r in rollups.report_split(t, j).collect())
    b = normalized(tuple(r) for r in rollups.report_split_by_joins(t, j).collect())
    assert a == b
