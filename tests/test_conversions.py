"""Clicks joined with purchases while either stream runs ahead of the other. The events are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from orderlake.streaming.conversions import ConversionTable

START = datetime(2025, 3, 3, 10, 0)


def test_pairs_do_not_depend_on_which_stream_is_ahead(spark, work_dir):
    def land(kind, *events):
        rows = [(number, None if hour is None else START + timedelta(hours=hour), user, kind, None) for number, hour, user in events]
        frame = spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string, value double")
        frame.write.mode("append").parquet(f"{work_dir}/{kind}")

    def found():
        table.refresh()
        return sorted((r["click_id"], r["purchase_id"]) for r in table.conversions().collect())

    table = ConversionTable(spark, f"{work_dir}/click", f"{work_dir}/purchase", f"{work_dir}/table", lateness="1 hour")
    land("click", (1, 0, 7), (2, 5, 7), (2, 5, 7), (3, 5, None), (4, None, 7), (5, 5, 8))
    land("purchase", (10, 0, 7))
    assert found() == [(1, 10)]
    # Clicks run days ahead; the purchases that follow must still find the first ones.
    land("click", (6, 200, 7))
    assert found() == [(1, 10)]
    land("purchase", (11, 24, 7), (12, 24.001, 7), (13, 29, 8), (14, 4.9, 8))
    expected = [(1, 10), (1, 11), (2, 11), (2, 11), (2, 12), (2, 12), (5, 13)]
    assert found() == expected
    # Purchases run ahead; a click lands after its purchase.
    land("purchase", (15, 300, 7))
    assert found() == expected
    land("click", (7, 299, 7))
    assert found() == [*expected, (7, 15)]
    assert found() == [*expected, (7, 15)]
