"""JSON feed lines: bronze parsing, corrupt lines, value kinds and inferred types."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from orderlake.functions.columns import parse_feed_timestamp
from orderlake.operators.audit import json_field_profile, json_schema_inference
from orderlake.plans import jobs
from orderlake.schemas import FEED_FIELDS
from orderlake.sources.json_feed import bronze_from_lines, corrupt_feed_lines, feed_key_kinds, read_feed_line_table

ARRIVED = dt.datetime(2025, 1, 7, 10, 0)

# Made-up feed lines: clean, drifting types, NaN, escapes and broken JSON.
BODIES = [
    '{"order_id": 1, "customer_id": "C1", "product_name": "Laptop", "quantity": 2, "unit_price": 10.5, "order_timestamp": "2025-01-07T09:00:00"}',
    '{"order_id": 2, "quantity": "3", "unit_price": 4}',
    '{"order_id": 3, "quantity": 1, "unit_price": NaN, "product_name": "Caf\\u00e9"}',
    '{"order_id": 4, "quantity": 1.0, "unit_price": "12.5"}',
    '{"order_id": null, "customer_id": 7, "channel": "web"}',
    '{"order_id": 5',
    "[]",
    "null",
    "<html>",
    "   ",
    "",
    '{"heartbeat": true}',
    '{"order_id": 6} trailing',
    '  {"order_id": 7, "unit_price": 1e2}  ',
]


@pytest.fixture()
def lines(spark):
    rows = [("f.json", ARRIVED, i + 1, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no int, body string")


def test_bronze_fields_and_corrupt_marks(lines):
    rows = {r.line_no: r for r in bronze_from_lines(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14]
    assert (rows[1].order_id, rows[1].quantity, rows[1].unit_price, rows[1]._corrupt_record) == (1, 2, 10.5, None)
    assert rows[2].quantity is None and rows[2].unit_price == 4.0 and rows[2]._corrupt_record == BODIES[1]
    assert math.isnan(rows[3].unit_price) and rows[3].product_name == "Café" and rows[3]._corrupt_record is None
    assert rows[4].quantity is None and rows[4].unit_price is None and rows[4]._corrupt_record == BODIES[3]
    assert rows[5].customer_id is None and rows[5].channel == "web" and rows[5]._corrupt_record == BODIES[4]
    for n in (6, 7, 8, 9, 13):
        assert rows[n].order_id is None and rows[n]._corrupt_record == BODIES[n - 1]
    assert rows[12]._corrupt_record is None
    assert rows[14].unit_price == 100.0 and rows[14]._corrupt_record is None


@pytest.mark.parametrize(
    ("body", "one_object"),
    [
        ('{"order_id": 3}] junk }', False),
        ('{"order_id": 1}],[{"order_id": 2}', False),
        ('{"order_id": 1},{"order_id": 2}', False),
        ('{"order_id": 1}{"order_id": 2}', False),
        ('{"order_id": 1, "note": "}"}', True),
        ('{"order_id": 1, "note": {"a": {}, "b": "] }"}} ', True),
        ('{"order_id": 1, "unit_price": NaN, "note": {}}', True),
    ],
)
def test_a_line_holds_exactly_one_object(spark, body, one_object):
    line = spark.createDataFrame([("f.json", ARRIVED, 1, body)], "file_name string, arrived_at timestamp, line_no int, body string")
    row = bronze_from_lines(line).first()
    assert (row.order_id is not None, row._corrupt_record is None) == (one_object, one_object)
    assert feed_key_kinds(line).isEmpty() != one_object


def test_corrupt_lines_are_non_objects(lines):
    assert sorted(r.line_no for r in corrupt_feed_lines(lines).collect()) == [6, 7, 8, 9, 13]


def test_value_kinds(lines):
    kinds = {(r.field_name, r.value_kind): r.line_count for r in json_field_profile(feed_key_kinds(lines)).collect()}
    assert kinds[("quantity", "integer")] == 2
    assert kinds[("quantity", "string")] == 1
    assert kinds[("quantity", "number")] == 1
    assert kinds[("unit_price", "number")] == 3
    assert kinds[("unit_price", "string")] == 1
    assert kinds[("unit_price", "integer")] == 1
    assert kinds[("order_id", "null")] == 1
    assert kinds[("heartbeat", "boolean")] == 1


def test_inferred_types(lines):
    types = {r.field_name: (r.inferred_type, r.lines_with_key) for r in json_schema_inference(feed_key_kinds(lines)).collect()}
    assert types["order_id"] == ("bigint", 6)
    assert types["quantity"] == ("string", 4)
    assert types["unit_price"][0] == "string"
    assert types["heartbeat"] == ("boolean", 1)
    assert types["channel"] == ("string", 1)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-07T09:00:00", dt.datetime(2025, 1, 7, 9, 0)),
        ("2025-01-07 09:00:00", dt.datetime(2025, 1, 7, 9, 0)),
        ("2025-01-07T09:00:00Z", dt.datetime(2025, 1, 7, 9, 0)),
        ("2025-01-07T05:29:51.000-03:00", dt.datetime(2025, 1, 7, 8, 29, 51)),
        ("2025-01-07T11:09:20.5+02:00", dt.datetime(2025, 1, 7, 9, 9, 20, 500000)),
        ("01/07/2025 09:00", None),
        ("2025-02-30T09:00:00", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_feed_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_feed_timestamp("t").alias("ts")).first().ts == expected


def _python_bronze(body: str):
    """Independent reading of one line with Python's json module."""
    if body.strip() == "":
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return ("corrupt", {})
    if not isinstance(obj, dict):
        return ("corrupt", {})
    out, wrong = {}, False
    for name, kind in FEED_FIELDS:
        v = obj.get(name)
        ok = (
            v is None
            or (kind == "bigint" and isinstance(v, int) and not isinstance(v, bool))
            or (kind == "double" and isinstance(v, (int, float)) and not isinstance(v, bool))
            or (kind == "string" and isinstance(v, str))
        )
        wrong |= not ok
        out[name] = v if ok and v is not None else None
    return ("wrong" if wrong else "ok", out)


def test_bronze_matches_python_json_on_odd_feed(spark, data_root):
    lines = read_feed_line_table(spark, f"{data_root}/odd/order_json_lines.parquet")
    bronze = {(r.file_name, r.line_no): r for r in bronze_from_lines(lines).collect()}
    checked = 0
    for row in lines.collect():
        expected = _python_bronze(row.body)
        key = (row.file_name, row.line_no)
        if expected is None:
            assert key not in bronze
            continue
        got = bronze[key]
        status, fields = expected
        assert (got._corrupt_record is not None) == (status != "ok"), row.body
        for name, _ in FEED_FIELDS:
            a, b = getattr(got, name), fields.get(name)
            if isinstance(b, float) and math.isnan(b):
                assert math.isnan(a)
            elif isinstance(b, (int, float)) and not isinstance(b, bool) and name == "unit_price":
                assert a == pytest.approx(float(b))
            else:
                assert a == b, (name, row.body)
        checked += 1
    assert checked > 1000


def test_blank_lines_are_not_bronze_rows(spark, data_root):
    lines = read_feed_line_table(spark, f"{data_root}/sf0.01/order_json_lines.parquet")
    blank = lines.where(F.col("body").rlike(r"^\s*$")).count()
    assert bronze_from_lines(lines).count() == lines.count() - blank


def _python_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_field_profile_matches_python_json_on_odd_feed(spark, data_root):
    lines = read_feed_line_table(spark, f"{data_root}/odd/order_json_lines.parquet")
    expected: dict[tuple[str, str], int] = {}
    for row in lines.collect():
        try:
            obj = json.loads(row.body)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not row.body.strip().endswith("}"):
            continue
        for key, value in obj.items():
            k = (key, _python_kind(value))
            expected[k] = expected.get(k, 0) + 1
    got = {(r.field_name, r.value_kind): r.line_count for r in json_field_profile(feed_key_kinds(lines)).collect()}
    assert got == expected


CATEGORY_OF = {"Laptop": "Computing", "Tablet": "Computing", "Monitor": "Peripherals", "Webcam": "Peripherals",
               "Mouse": "Accessories", "Keyboard": "Accessories", "Headset": "Accessories"}


def _python_timestamp(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text or "")
    if not m:
        return None
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:7].ljust(6, "0"))
    zone = m.group(4)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base.replace(microsecond=micros) - offset


def test_cleaned_rows_match_python_on_odd_feed(spark, data_root):
    lines = read_feed_line_table(spark, f"{data_root}/odd/order_json_lines.parquet")
    bronze = bronze_from_lines(lines)
    cleaned = {(r.file_name, r.line_no): r for r in jobs.backfill_clean_orders(bronze).collect()}
    expected = 0
    for b in bronze.collect():
        keep = (
            b.order_id is not None
            and b.quantity is not None and b.quantity > 0
            and b.unit_price is not None and (math.isnan(b.unit_price) or b.unit_price > 0)
        )
        key = (b.file_name, b.line_no)
        assert (key in cleaned) == keep
        if not keep:
            continue
        expected += 1
        got = cleaned[key]
        ts = _python_timestamp(b.order_timestamp)
        assert got.order_timestamp == ts, b.order_timestamp
        assert got.order_date == (ts.date() if ts else None)
        amount = b.quantity * b.unit_price
        assert (math.isnan(got.total_amount) and math.isnan(amount)) or got.total_amount == pytest.approx(amount)
        assert got.product_category == CATEGORY_OF.get(b.product_name, "Other")
    assert len(cleaned) == expected > 1000


def _python_inferred(kinds: set[str]) -> str:
    non_null = kinds - {"null"}
    if not non_null:
        return "string"
    if non_null == {"integer"}:
        return "bigint"
    if non_null <= {"integer", "number"}:
        return "double"
    if non_null == {"boolean"}:
        return "boolean"
    return "string"


def test_schema_inference_matches_python_on_odd_feed(spark, data_root):
    lines = read_feed_line_table(spark, f"{data_root}/odd/order_json_lines.parquet")
    kinds: dict[str, set[str]] = {}
    counts: dict[str, int] = {}
    for row in lines.collect():
        try:
            obj = json.loads(row.body)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not row.body.strip().endswith("}"):
            continue
        for key, value in obj.items():
            kinds.setdefault(key, set()).add(_python_kind(value))
            counts[key] = counts.get(key, 0) + 1
    got = {r.field_name: (r.inferred_type, r.lines_with_key) for r in json_schema_inference(feed_key_kinds(lines)).collect()}
    assert got == {k: (_python_inferred(v), counts[k]) for k, v in kinds.items()}
