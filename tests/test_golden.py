"""The batch run on ten clean orders, against hand-derived gold tables."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.config import unique_name
from orderlake.plans.batch_etl import run_batch
from orderlake.schemas import BATCH_ORDER_SCHEMA
from orderlake.tables import Namespace

# Ten orders made up for this test, covering all four categories, with no defects.
TEN_ORDERS = [
    (1001, "K10", "Tablet", 2, 200.00, dt.datetime(2025, 3, 3, 8, 0)),
    (1002, "K11", "Monitor", 1, 310.00, dt.datetime(2025, 3, 3, 9, 5)),
    (1003, "K10", "Charger", 4, 12.50, dt.datetime(2025, 3, 3, 22, 40)),
    (1004, "K12", "Laptop", 1, 840.00, dt.datetime(2025, 3, 4, 12, 0)),
    (1005, "K11", "Mouse", 5, 18.00, dt.datetime(2025, 3, 5, 7, 30)),
    (1006, "K13", "Webcam", 2, 64.00, dt.datetime(2025, 3, 5, 7, 31)),
    (1007, "K13", "Keyboard", 1, 42.00, dt.datetime(2025, 3, 5, 19, 0)),
    (1008, "K12", "USB Hub", 3, 22.00, dt.datetime(2025, 3, 7, 10, 10)),
    (1009, "K14", "Headset", 2, 55.00, dt.datetime(2025, 3, 7, 10, 12)),
    (1010, "K10", "Laptop", 1, 760.00, dt.datetime(2025, 3, 8, 16, 0)),
]

DAILY = [
    (dt.date(2025, 3, 3), 3, 760.00, 760 / 3, 2),
    (dt.date(2025, 3, 4), 1, 840.00, 840.00, 1),
    (dt.date(2025, 3, 5), 3, 260.00, 260 / 3, 2),
    (dt.date(2025, 3, 7), 2, 176.00, 88.00, 2),
    (dt.date(2025, 3, 8), 1, 760.00, 760.00, 1),
]

CATEGORIES = [
    ("Computing", 3, 2000.00, 4, 600.00),
    ("Peripherals", 2, 438.00, 3, 187.00),
    ("Accessories", 3, 242.00, 8, 115 / 3),
    ("Other", 2, 116.00, 7, 17.25),
]

CUSTOMERS = [
    ("K10", 3, 1210.00, dt.date(2025, 3, 3), dt.date(2025, 3, 8), 1210 / 3),
    ("K12", 2, 906.00, dt.date(2025, 3, 4), dt.date(2025, 3, 7), 453.00),
    ("K11", 2, 400.00, dt.date(2025, 3, 3), dt.date(2025, 3, 5), 200.00),
    ("K13", 2, 170.00, dt.date(2025, 3, 5), dt.date(2025, 3, 5), 85.00),
    ("K14", 1, 110.00, dt.date(2025, 3, 7), dt.date(2025, 3, 7), 110.00),
]


def _rows_close(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, abs=1e-6)
            else:
                assert x == y


@pytest.fixture(scope="module")
def ten_order_run(spark):
    ns = Namespace("spark_catalog", unique_name("golden"))
    ns.ensure(spark)
    orders = spark.createDataFrame(TEN_ORDERS, BATCH_ORDER_SCHEMA)
    report = run_batch(spark, orders, ns)
    return ns, {r.table_name: (r.row_count, r.published) for r in report.collect()}


def test_every_layer_published(ten_order_run):
    _, report = ten_order_run
    assert report == {
        "bronze_orders": (10, True),
        "silver_orders": (10, True),
        "gold_daily_revenue": (5, True),
        "gold_category_summary": (4, True),
        "gold_customer_ltv": (5, True),
    }


def test_daily_revenue(spark, ten_order_run):
    ns, _ = ten_order_run
    rows = spark.table(ns.table("gold_daily_revenue")).orderBy("order_date").collect()
    _rows_close([tuple(r) for r in rows], DAILY)


def test_category_summary(spark, ten_order_run):
    ns, _ = ten_order_run
    df = spark.table(ns.table("gold_category_summary"))
    rows = df.orderBy(df.total_revenue.desc()).collect()
    _rows_close([tuple(r) for r in rows], CATEGORIES)


def test_customer_ltv(spark, ten_order_run):
    ns, _ = ten_order_run
    df = spark.table(ns.table("gold_customer_ltv"))
    rows = df.orderBy(df.lifetime_value.desc()).collect()
    _rows_close([tuple(r) for r in rows], CUSTOMERS)


def test_gold_totals_agree(spark, ten_order_run):
    ns, _ = ten_order_run
    daily = spark.table(ns.table("gold_daily_revenue")).groupBy().sum("total_orders", "daily_revenue").first()
    assert daily[0] == 10
    assert daily[1] == pytest.approx(2796.00, abs=1e-6)


def test_layers_carry_quality_property(spark, ten_order_run):
    ns, _ = ten_order_run
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {ns.table('silver_orders')}").collect()}
    assert props.get("quality") == "silver"


def test_rerun_leaves_same_tables(spark, ten_order_run):
    ns, _ = ten_order_run
    before = sorted(tuple(r) for r in spark.table(ns.table("gold_customer_ltv")).collect())
    run_batch(spark, spark.createDataFrame(TEN_ORDERS, BATCH_ORDER_SCHEMA), ns)
    after = sorted(tuple(r) for r in spark.table(ns.table("gold_customer_ltv")).collect())
    assert before == after
    assert spark.table(ns.table("bronze_orders")).count() == 10
