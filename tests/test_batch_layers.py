"""Row order of the published gold tables, and bronze and silver rows against their input."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from orderlake.operators.enrich import to_bronze, to_silver
from orderlake.plans import jobs
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.batch_orders import read_batch_orders


@pytest.fixture()
def host_in_tokyo(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        yield
    time.tzset()


def test_gold_tables_come_back_sorted(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    days = [r["order_date"] for r in jobs.gold_daily_revenue(spark, data_dir).collect()]
    assert days == sorted(days, key=lambda d: (d is not None, d or dt.date.min))
    for job, measure in ((jobs.gold_category_summary, "total_revenue"), (jobs.gold_customer_ltv, "lifetime_value")):
        table = job(spark, data_dir).select(F.coalesce(measure, F.lit(float("-inf"))), F.isnan(measure))
        values = [float("inf") if nan else value for value, nan in table.collect()]
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("job", [jobs.batch_bronze_ingest, jobs.batch_silver_transform])
def test_layers_hold_every_input_row_and_one_stamp(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    orders = read_batch_orders(spark, f"{data_dir}/order_batch.parquet").select(*ORDER_COLUMNS)
    layer = job(spark, data_dir)
    rows = layer.select(*ORDER_COLUMNS)
    assert rows.exceptAll(orders).isEmpty() and orders.exceptAll(rows).isEmpty()
    stamp = "ingestion_timestamp" if "ingestion_timestamp" in layer.columns else "processing_timestamp"
    assert layer.select(stamp).distinct().count() == 1
    assert ("ingestion_timestamp" in layer.columns) == (job is jobs.batch_bronze_ingest)


def test_a_given_stamp_does_not_depend_on_the_hosts_zone(spark, data_root, host_in_tokyo):
    orders = read_batch_orders(spark, f"{data_root}/sf0.001/order_batch.parquet")
    as_of = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    for rows, column in (
        (to_bronze(orders, as_of), "ingestion_timestamp"),
        (to_silver(orders, as_of), "processing_timestamp"),
    ):
        assert rows.select(F.unix_timestamp(column)).first()[0] == int(as_of.timestamp())
