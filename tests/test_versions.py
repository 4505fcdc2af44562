"""How the latest versions of events are found and stored: once sorted, once shuffled."""

from __future__ import annotations

from jobpulse.operators.messages import VERSION_ORDER, latest_versions
from jobpulse.schemas import EVENT_COLUMNS
from jobpulse.sources.tables import read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_versions_are_sorted_after_the_only_shuffle(spark, small_tables, capsys):
    events = read_table(spark, small_tables, "tracking")
    versions = events.selectExpr("current_timestamp() AS timestamp", "0 AS partition", "0L AS offset", *EVENT_COLUMNS)
    by_day = versions.selectExpr("*", "substr(create_time, 16, 3) AS day")
    for found in (latest_versions(versions), latest_versions(by_day, folder="day")):
        plan = _plan(found, capsys)
        assert plan.count("Exchange ") == 1 and plan.count(" Sort [") == 1
        assert plan.index(" Sort [") < plan.index("Exchange ")


def test_a_folder_column_changes_no_version(spark):
    # Made-up events: two versions of each id, the second one counts.
    rows = [(version, f"id-{n}", f"bid {version}", n % 3) for n in range(50) for version in (1, 2)]
    made = spark.createDataFrame(rows, "offset long, create_time string, bid string, day long")
    nothing = [f"CAST(NULL AS STRING) AS {c}" for c in (*VERSION_ORDER, *EVENT_COLUMNS) if c not in made.columns]
    found = latest_versions(made.selectExpr("*", *nothing), folder="day")
    assert found.columns == [*VERSION_ORDER, *EVENT_COLUMNS, "day"]
    assert {(r["create_time"], r["bid"], r["day"]) for r in found.collect()} == {(f"id-{n}", "bid 2", n % 3) for n in range(50)}
    assert found.count() == 50
