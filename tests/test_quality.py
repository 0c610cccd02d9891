"""Quality checks and drop rules on edge-case orders."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from orderlake.config import unique_name
from orderlake.functions.columns import exact_amount
from orderlake.operators import gold, quality
from orderlake.operators.enrich import clean_feed_orders, to_silver
from orderlake.plans.batch_etl import build_silver, run_batch
from orderlake.schemas import BATCH_ORDER_SCHEMA
from orderlake.tables import Namespace

T = dt.datetime
NULLABLE_ORDERS = "order_id bigint, customer_id string, product_name string, quantity int, unit_price double, order_timestamp timestamp"

# Twelve edge-case orders: NULL id, zero, negative and NULL quantity,
# negative price, NULL product, a lower-case name, a repeat, NULL customer,
# NULL time and a late order.
EDGE_ORDERS = [
    (101, "C1", "Laptop", 2, 10.00, T(2025, 3, 2, 9, 0)),
    (None, "C1", "Mouse", 1, 5.00, T(2025, 3, 2, 9, 0)),
    (103, "C2", "Monitor", 0, 5.00, T(2025, 3, 2, 9, 0)),
    (104, "C2", "Webcam", 1, -5.00, T(2025, 3, 2, 9, 0)),
    (105, "C3", "Tablet", -2, -5.00, T(2025, 3, 2, 9, 0)),
    (106, "C3", "Headset", None, 5.00, T(2025, 3, 2, 9, 0)),
    (107, "C4", None, 1, 7.00, T(2025, 3, 2, 0, 0)),
    (108, "C4", "laptop", 1, 3.00, T(2025, 3, 2, 23, 59)),
    (101, "C1", "Laptop", 2, 10.00, T(2025, 3, 2, 9, 0)),
    (110, None, "Keyboard", 1, 4.00, T(2025, 3, 2, 9, 0)),
    (111, "C5", "Mouse", 1, 6.00, None),
    (112, "C5", "Mouse", 1, 8.00, T(2025, 3, 1, 12, 0)),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ORDERS, NULLABLE_ORDERS)


def test_batch_checks_count_violations(edge):
    report = {r.check_name: (r.violations, r.passed) for r in quality.batch_quality_checks(to_silver(edge)).collect()}
    assert report == {
        "bronze_not_empty": (0, True),
        "bronze_order_id_not_null": (1, False),
        "silver_amount_not_negative": (1, False),
    }


def test_empty_input_fails_not_empty(spark):
    empty = spark.createDataFrame([], NULLABLE_ORDERS)
    report = {r.check_name: r.violations for r in quality.batch_quality_checks(to_silver(empty)).collect()}
    assert report["bronze_not_empty"] == 1


def test_nan_and_zero_amounts_pass_silver_check(spark):
    rows = [(1, "C", "Mouse", 0, 5.0, T(2025, 1, 1)), (2, "C", "Mouse", 1, float("nan"), T(2025, 1, 1))]
    df = spark.createDataFrame(rows, NULLABLE_ORDERS)
    results = quality.evaluate_checks(to_silver(df), quality.silver_checks())
    assert results == {"silver_amount_not_negative": 0}


def test_drop_rules_keep_seven(spark, edge):
    bronze = edge.withColumn("order_timestamp", edge.order_timestamp.cast("string"))
    kept = quality.apply_drop_rules(bronze)
    assert kept.count() == 7
    counts = {r.rule_name: r.violations for r in quality.rule_violation_counts(bronze).collect()}
    assert counts == {"valid_order_id": 1, "valid_quantity": 3, "valid_price": 2}


def test_failed_rules_listed_in_order(spark, edge):
    dropped = {r.order_id: r.failed_rules for r in quality.dropped_rows(edge).collect()}
    assert dropped[105] == ["valid_quantity", "valid_price"]
    assert dropped[None] == ["valid_order_id"]
    assert dropped[106] == ["valid_quantity"]
    assert len(dropped) == 5


def test_nan_price_passes_rule(spark):
    df = spark.createDataFrame([(1, "C", "Mouse", 1, float("nan"), None)], NULLABLE_ORDERS)
    assert quality.apply_drop_rules(df).count() == 1


def test_stream_gold_over_edge_rows(spark, edge):
    bronze = edge.withColumn("order_timestamp", edge.order_timestamp.cast("string")).withColumn(
        "channel", edge.customer_id.substr(1, 0)
    )
    bronze = bronze.withColumns({"file_name": bronze.customer_id, "line_no": bronze.quantity})
    silver = clean_feed_orders(quality.apply_drop_rules(bronze))
    rows = {r.order_date: (r.total_orders, r.daily_revenue, r.unique_customers) for r in gold.daily_revenue(silver).collect()}
    assert rows[None] == (1, 6.0, 1)
    assert rows[dt.date(2025, 3, 1)] == (1, 8.0, 1)
    assert rows[dt.date(2025, 3, 2)][0] == 5
    assert math.isclose(rows[dt.date(2025, 3, 2)][1], 54.0)
    assert rows[dt.date(2025, 3, 2)][2] == 2


def test_failed_check_keeps_its_rows_and_stops_later_layers(spark):
    ns = Namespace("spark_catalog", unique_name("quality"))
    ns.ensure(spark)
    good = spark.createDataFrame([(1, "C1", "Laptop", 1, 10.0, T(2025, 1, 1))], BATCH_ORDER_SCHEMA)
    run_batch(spark, good, ns)
    bad = spark.createDataFrame([(None, "C1", "Laptop", 1, 10.0, T(2025, 1, 2))], NULLABLE_ORDERS)
    with pytest.raises(quality.QualityCheckError) as err:
        run_batch(spark, bad, ns)
    report = {r.table_name: (r.row_count, r.published) for r in err.value.report.collect()}
    assert report["bronze_orders"] == (1, False)
    assert report["gold_daily_revenue"] == (1, False)
    assert "bronze_order_id_not_null: 1" in str(err.value)
    assert [(r.order_id, r.customer_id) for r in spark.table(ns.table("bronze_orders")).collect()] == [(None, "C1")]
    assert [r.order_id for r in spark.table(ns.table("silver_orders")).collect()] == [1]
    assert spark.table(ns.table("gold_daily_revenue")).first().order_date == dt.date(2025, 1, 1)


def test_violations_reach_callers_that_go_on(spark, caplog):
    ns = Namespace("spark_catalog", unique_name("quality"))
    ns.ensure(spark)
    rows = [(1, "C1", "Laptop", -2, 10.0, T(2025, 1, 1)), (2, "C1", "Laptop", 1, 10.0, T(2025, 1, 1))]
    orders = spark.createDataFrame(rows, NULLABLE_ORDERS)
    result = build_silver(spark, orders, ns, raise_on_failure=False)
    assert (result.passed, result.checks) == (False, {"silver_amount_not_negative": 1})
    assert "silver_amount_not_negative: 1" in caplog.text
    assert spark.table(ns.table("silver_orders")).count() == 2
    with pytest.raises(quality.QualityCheckError, match="silver_amount_not_negative: 1"):
        build_silver(spark, orders, ns)


def test_required_column_nulls(edge):
    rows = {r.column_name: (r.null_rows, r.total_rows, r.conforms) for r in quality.required_column_nulls(edge).collect()}
    assert rows["order_id"] == (1, 12, False)
    assert rows["quantity"] == (1, 12, False)
    assert rows["unit_price"] == (0, 12, True)


def test_wall_clock_timestamps_are_read_as_utc(spark):
    rows = [(1, "C", "Mouse", 1, 2.0, dt.datetime(2025, 3, 2, 23, 30))]
    schema = NULLABLE_ORDERS.replace("order_timestamp timestamp", "order_timestamp timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = to_silver(spark.createDataFrame(rows, schema)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.order_date, row.order_hour) == (dt.date(2025, 3, 2), 23)


def test_exact_amount_is_decimal_and_drops_nan(spark):
    rows = [(3, 0.1), (2, float("nan")), (None, 1.0)]
    df = spark.createDataFrame(rows, "quantity int, unit_price double")
    got = [r.a for r in df.select(exact_amount().alias("a")).collect()]
    assert got == [Decimal("0.30"), None, None]
