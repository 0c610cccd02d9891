"""Feed reports recomputed in Python from validated bronze and cleaned rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import audit
from orderlake.plans import jobs
from orderlake.sources.json_feed import bronze_from_lines

SCALE = "odd"


def _nan_sum(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return float("nan") if any(math.isnan(v) for v in vals) else sum(vals)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9)
    return a == b


@pytest.fixture(scope="module")
def feed(spark, data_root):
    data_dir = f"{data_root}/{SCALE}"
    bronze = jobs.feed_bronze(spark, data_dir, with_object_flag=True)
    cleaned = jobs.backfill_clean_orders(jobs.feed_bronze(spark, data_dir), keep_arrival=True)
    return data_dir, bronze.collect(), cleaned.collect()


def test_late_row_report(spark, feed):
    data_dir, _, cleaned = feed
    groups = defaultdict(list)
    for r in cleaned:
        if r.order_date is not None:
            arrival = r.arrived_at.date()
            groups[(arrival, (arrival - r.order_date).days)].append(r.total_amount)
    got = {(r.arrival_date, r.lateness_days): (r.rows, r.revenue) for r in jobs.late_row_report(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for k, amounts in groups.items():
        assert got[k][0] == len(amounts) and _same(got[k][1], _nan_sum(amounts))


def test_daily_quality_metrics(spark, feed):
    data_dir, bronze, _ = feed
    expected = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in bronze:
        e = expected[r.arrived_at.date()]
        ok_id = r.order_id is not None
        ok_qty = r.quantity is not None and r.quantity > 0
        ok_price = r.unit_price is not None and (math.isnan(r.unit_price) or r.unit_price > 0)
        for i, bad in enumerate((False, not r.is_object, not ok_id, not ok_qty, not ok_price)):
            e[i] += 1 if i == 0 else int(bad)
        e[5] += int(ok_id and ok_qty and ok_price)
    got = {
        r.arrival_date: [r.lines, r.corrupt_lines, r.bad_order_id, r.bad_quantity, r.bad_price, r.kept_rows]
        for r in jobs.stream_daily_quality_metrics(spark, data_dir).collect()
    }
    assert got == dict(expected)


def test_landing_file_audit(spark, feed):
    data_dir, bronze, cleaned = feed
    kept = defaultdict(list)
    for r in cleaned:
        kept[r.file_name].append(r.order_date)
    lines, corrupt = defaultdict(int), defaultdict(int)
    for r in bronze:
        lines[r.file_name] += 1
        corrupt[r.file_name] += int(not r.is_object)
    for r in jobs.landing_file_audit(spark, data_dir).collect():
        dates = [d for d in kept[r.file_name] if d is not None]
        assert (r.lines, r.corrupt_lines, r.kept_rows) == (lines[r.file_name], corrupt[r.file_name], len(kept[r.file_name]))
        assert r.dropped_rows == r.lines - r.kept_rows
        assert (r.min_order_date, r.max_order_date) == ((min(dates), max(dates)) if dates else (None, None))


def test_channel_daily_revenue(spark, feed):
    data_dir, _, cleaned = feed
    groups = defaultdict(list)
    for r in cleaned:
        groups[(r.order_date, r.channel)].append(r)
    got = {(r.order_date, r.channel): r for r in jobs.channel_daily_revenue(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for k, rows in groups.items():
        g = got[k]
        assert g.total_orders == len(rows)
        assert _same(g.revenue, _nan_sum([r.total_amount for r in rows]))
        assert g.unique_customers == len({r.customer_id for r in rows if r.customer_id is not None})


def test_unified_daily_revenue(spark, feed):
    data_dir, _, cleaned = feed
    batch = jobs.batch_silver_rows(spark, data_dir).select("order_date", "order_id", "total_amount", "customer_id").collect()
    groups = defaultdict(lambda: {"rows": [], "batch": 0, "stream": 0})
    for source, rows in (("batch", batch), ("stream", cleaned)):
        for r in rows:
            g = groups[r.order_date]
            g["rows"].append(r)
            g[source] += int(r.order_id is not None)
    got = {r.order_date: r for r in jobs.unified_daily_revenue(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for d, g in groups.items():
        row = got[d]
        amounts = [r.total_amount for r in g["rows"]]
        assert row.total_orders == g["batch"] + g["stream"]
        assert (row.batch_orders, row.stream_orders) == (g["batch"], g["stream"])
        assert _same(row.daily_revenue, _nan_sum(amounts))
        assert row.unique_customers == len({r.customer_id for r in g["rows"] if r.customer_id is not None})


def test_a_file_of_blank_lines_is_audited(spark):
    """The lines are made up."""
    rows = [("blank.json", 1, ""), ("blank.json", 2, " \t"), ("mixed.json", 1, ""), ("mixed.json", 2, "<html>")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, body string").withColumn("arrived_at", F.lit("2025-03-03").cast("timestamp"))
    flagged = audit.flag_feed_rows(bronze_from_lines(lines, with_object_flag=True))
    found = {r["file_name"]: r for r in audit.landing_file_audit(flagged, lines).collect()}
    counts = ("lines", "corrupt_lines", "kept_rows", "dropped_rows")
    assert [found["blank.json"][c] for c in counts] == [0, 0, 0, 0] and found["blank.json"]["arrived_at"] is not None
    assert [found["mixed.json"][c] for c in counts] == [1, 1, 0, 1]
