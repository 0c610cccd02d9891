"""Tables that are replaced slice by slice: merges, daily loads and what a failed run leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from orderlake.functions.json_values import is_json_object, parse_object_fields
from orderlake.plans.daily_load import load_landing_day
from orderlake.sources.csv_exports import parse_csv_lines
from orderlake.sources.json_feed import bronze_from_lines
from orderlake.tables import current_slices, has_runs

SCHEMA = (
    "order_id bigint, customer_id string, product_name string, quantity int, unit_price double, "
    "order_timestamp timestamp, source_file string"
)


def _landed(spark, rows, day="2025-03-04"):
    """Made-up orders (order_id, quantity, number of the landed file)."""
    at = dt.datetime(2025, 3, 3, 12)
    data = [(i, "K1", "Mouse", n, 2.0, at, f"landing/orders/dt={day}/orders-{f:03d}-00.csv") for i, n, f in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_other_read_errors_are_raised(spark):
    with pytest.raises(Exception) as raised:
        has_runs(spark, "nosuchscheme://bucket/table")
    assert not (isinstance(raised.value, AnalysisException) and raised.value.getCondition() == "PATH_NOT_FOUND")


def test_a_day_that_fails_its_check_replaces_nothing(spark, work_dir):
    path = f"{work_dir}/bronze"
    load_landing_day(_landed(spark, [(1, 1, 1), (2, 1, 1)]), "2025-03-04", path)
    failed = load_landing_day(_landed(spark, [(3, 1, 1), (None, 1, 1)]), "2025-03-04", path, raise_on_failure=False)
    assert failed.count() == 2
    assert sorted(r["order_id"] for r in current_slices(spark, path, ["load_date"]).collect()) == [1, 2]


def test_lines_with_more_than_one_value_are_no_object(spark):
    bodies = ['{"order_id": 1}', '{"order_id": 1}{"order_id": 2}', '{"order_id": 3} junk }', '{"unit_price": NaN}', ' {"a": [1, {}]} ', "{}, {}"]
    lines = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").withColumn("parsed", parse_object_fields("body"))
    found = lines.select("i", is_json_object(F.col("body"), F.col("parsed")).alias("one")).collect()
    assert {r["i"] for r in found if r["one"]} == {0, 3, 4}


def test_infinite_prices_are_corrupt(spark):
    bodies = ['{"unit_price": Infinity}', '{"unit_price": -INF}', '{"unit_price": NaN}', '{"unit_price": 2}']
    rows = [("f", i, dt.datetime(2025, 3, 3), body) for i, body in enumerate(bodies)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp, body string")
    found = {r["line_no"]: r for r in bronze_from_lines(lines).collect()}
    assert [found[i]["unit_price"] for i in (0, 1, 3)] == [None, None, 2.0]
    assert [found[i]["_corrupt_record"] is None for i in range(4)] == [False, False, True, True]


def test_an_empty_first_csv_field_is_null(spark):
    lines = spark.createDataFrame([("f", 2, ",C1,Mouse,2,27.99,2025-03-03 10:00:00")], "file_name string, line_no int, line string")
    row = parse_csv_lines(lines).first()
    assert (row["reason"], row["order_id"], row["customer_id"], row["quantity"]) == (None, None, "C1", 2)
