"""Field rules at their limits, strict decoding, repeatable pools and the report's layout."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobpulse.functions import amounts
from jobpulse.functions import events as fields
from jobpulse.functions.payload import decode_columns_of
from jobpulse.operators.synthetic import synthesize_events
from jobpulse.plans import sync
from jobpulse.schemas import STAMPED_REPORT_COLUMNS
from jobpulse.sources.tables import read_table
from tests.helpers import exact


def test_large_and_fine_bids_count_in_full(spark):
    df = spark.createDataFrame([("12345678901234567",), ("0.123456789",), ("1\n2",)], "bid string")
    got = [r[0] for r in df.select(exact(amounts.bid_amount("bid"))).collect()]
    assert got == [Decimal("12345678901234567"), Decimal("0.123456789"), None]


def test_a_final_newline_is_not_part_of_a_time_or_id(spark):
    row = ("2025-06-01 10:00:00\n", "5d6e8c00-3e6f-11f0-8000-000000000001\n")
    df = spark.createDataFrame([row], "ts string, create_time string")
    assert df.select(fields.valid_ts("ts"), fields.is_timeuuid("create_time")).first()[:] == (False, False)


def test_minted_ids_differ_for_large_node_numbers(spark):
    nodes = [0, 1, (1 << 48) - 1, 1 << 48, (1 << 48) + 1, (1 << 61) + 5, (1 << 62) - 1]
    df = spark.createDataFrame([(n,) for n in nodes], "node long")
    ids = df.select(fields.mint_timeuuid(F.lit(1_750_000_000_000_000), F.col("node")).alias("u"))
    assert ids.distinct().count() == len(nodes)
    assert ids.where(~fields.is_timeuuid("u")).count() == 0


@pytest.mark.parametrize(
    ("text", "reason", "bid"),
    [
        ('{"create_time":"a","bid":1.50}', None, "1.50"),
        ('{"extra":{"bid":1.5},"create_time":"a","bid":1.50}', None, "1.50"),
        ('{"create_time":"a","b\\u0069d":1.50}', None, "1.50"),
        ('{"x":{"bid":1.5,"z":[[[[[[[[[[[[]]]]]]]]]]]]},"create_time":"a","bid":1.50}', None, "1.50"),
        ('{"create_time":"a","x":"say \\"\\\\\\" :7, bid","bid" : -1.5E+03}', None, "-1.5E+03"),
        ('{"create_time":"1","x":"' + "7 \\n" * 9000 + '","bid":0.10}', None, "0.10"),
        (' {"create_time":"a"} ', None, None),
        ('{"create_time":"a"} junk', "malformed", None),
        ('{"create_time":"a"}{"create_time":"b"}', "malformed", None),
        ('{"create_time":"a"}]', "malformed", None),
        ('{"create_time":"a"},1', "malformed", None),
        ('[{"create_time":"a"}]', "malformed", None),
    ],
)
def test_a_message_is_one_object(spark, text, reason, bid):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = decode_columns_of(df).first()
    assert (row["reason"], row["bid"]) == (reason, bid)


def test_synthetic_events_do_not_depend_on_shuffle_partitions(spark, small_tables):
    job, publisher = (read_table(spark, small_tables, t) for t in ("job", "master_publisher"))
    before, runs = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            made = synthesize_events(spark, job, publisher, 200, 5, "2025-06-01 00:00:00", "2025-06-02 00:00:00")
            runs.append(sorted(made.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]


def test_the_report_keeps_every_row_through_all_jobs(spark, small_tables, workdir):
    tracking, job = (read_table(spark, small_tables, t) for t in ("tracking", "job"))
    report = f"{workdir}/report"
    read_table(spark, small_tables, "hourly_report").select(*STAMPED_REPORT_COLUMNS).write.parquet(report)
    with pytest.raises(ValueError):
        sync.run_stamp_updated_at(spark, report, "2025-07-01 00:00:00")
    rows = sync.read_report(spark, report).count()
    sync.partition_report(spark, report)
    assert sync.read_report(spark, report).count() == rows
    rows = sync.full_rebuild_report(tracking, job, report, "2025-06-10 00:00:00").count()
    for step in range(2):
        added = sync.incremental_sync(tracking, job, report, f"{workdir}/sync-{step}", f"2025-06-2{step} 00:00:00").count()
        assert added > 0
        rows += added
        assert sync.read_report(spark, report).count() == rows
        assert sync.run_stamp_updated_at(spark, report, "2025-07-01 00:00:00").count() == rows
