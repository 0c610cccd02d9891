"""Visits of a stream of events that lands in several files, late ones included. The events are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from orderlake.streaming.visits import VisitTable

START = datetime(2025, 3, 3, 10, 0)


def test_visits_do_not_depend_on_refreshes(spark, work_dir):
    def land(rows):
        made = [(1 if user else None, None if at is None else START + timedelta(minutes=at), kind, value) for user, at, kind, value in rows]
        spark.createDataFrame(made, "user_id long, ts timestamp, event_type string, value double").write.mode("append").parquet(f"{work_dir}/events")

    def found():
        table.refresh(max_files_per_trigger=1)
        minutes = lambda at: (at.replace(tzinfo=None) - START).total_seconds() / 60
        rows = sorted(table.sessions().collect(), key=lambda r: r["session_start"])
        return [(round(minutes(r["session_start"]), 2), round(minutes(r["session_end"]), 2), *r[3:]) for r in rows]

    table = VisitTable(spark, f"{work_dir}/events", f"{work_dir}/visits")
    land([(1, 0, "view", None), (1, 29.99, "purchase", 5.0), (1, 59.99, "purchase", None), (None, 3, "view", 1.0), (1, None, "view", 1.0)])
    assert found() == [(0, 29.99, 2, 1, 5.0), (59.99, 59.99, 1, 1, 0.0)]
    # A late event joins both visits; one at exactly half an hour begins another.
    land([(1, 45, None, 9.0), (1, 89.99, "click", 9.0)])
    assert found() == [(0, 59.99, 4, 2, 5.0), (89.99, 89.99, 1, 0, 0.0)]
    assert found() == found()
