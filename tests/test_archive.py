"""Archiving closed days loses and doubles no event, also after a stop halfway."""

from __future__ import annotations

import pytest

from jobpulse.plans import archive
from jobpulse.operators.rollups import hourly_kpis
from tests.helpers import normalized

CURSOR = "2025-06-20 10:00:00"


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("stop", [False, True])
def test_archive_holds_closed_events_once(spark, request, workdir, monkeypatch, tables, stop):
    tracking = spark.read.parquet(f"{request.getfixturevalue(tables)}/tracking.parquet")
    store, old = f"{workdir}/tracking", f"{workdir}/archive"
    tracking.write.parquet(store)
    before = tracking.collect()
    if stop:
        with monkeypatch.context() as m:
            m.setattr(archive, "replace_table", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                archive.archive_events(spark, store, old, CURSOR)
        assert normalized(hourly_kpis(archive.all_events(spark, store, old)).collect()) == normalized(hourly_kpis(tracking).collect())
    closed = archive.is_closed(CURSOR, 7)
    moved = archive.archive_events(spark, store, old, CURSOR).collect()
    assert moved and max(r.dates for r in moved) == "2025-06-12" and all(r.dates == r.ts[:10] for r in moved)
    assert len({r.create_time for r in moved}) == len(moved) == tracking.where(closed).select("create_time").distinct().count()
    left = spark.read.parquet(store).collect()
    assert normalized(left) == normalized(tracking.where(~closed).collect())
    assert {r.create_time for r in before} == {r.create_time for r in left} | {r.create_time for r in moved}
    again = archive.archive_events(spark, store, old, CURSOR)
    assert normalized(again.collect()) == normalized(moved)
    assert normalized(hourly_kpis(archive.all_events(spark, store, old)).collect()) == normalized(hourly_kpis(tracking).collect())


def test_writes_on_archived_days_are_refused(spark, small_tables, workdir):
    tracking = spark.read.parquet(f"{small_tables}/tracking.parquet")
    tracking.write.parquet(f"{workdir}/tracking")
    archive.require_open_days(tracking, f"{workdir}/archive")
    archive.archive_events(spark, f"{workdir}/tracking", f"{workdir}/archive", CURSOR)
    archive.require_open_days(tracking.where("ts >= '2025-06-13'"), f"{workdir}/archive")
    with pytest.raises(ValueError):
        archive.require_open_days(tracking, f"{workdir}/archive")
