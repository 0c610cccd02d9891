"""CSV export lines: RFC 4180 splitting, typing and the reason a line is set aside."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from orderlake.sources.batch_orders import typed_orders
from orderlake.sources.csv_exports import bad_csv_lines, loaded_csv_orders, parse_csv_lines, read_csv_export_lines
from orderlake.schemas import CSV_HEADER

F1 = "exports/orders_20250101_000.csv"
F2 = "exports/orders_20250102_000.csv"

# Made-up export lines covering the defects the loader must handle.
LINES = [
    (F1, 1, "\ufeff" + CSV_HEADER),
    (F1, 2, "1,C1,Mouse,2,27.99,2025-01-06 09:31:36"),
    (F1, 3, '2,C2,"Printer Ink, Black",1,25.99,2025-01-06 08:32:07'),
    (F1, 4, '3,C3,"Say ""hi"" mug",1,5.00,2025-01-06 08:00:00'),
    (F1, 5, ""),
    (F1, 6, CSV_HEADER),
    (F1, 7, "4,C4,Mouse,N/A,27.99,2025-01-06 09:31:36"),
    (F1, 8, "5,C5,Mouse,1,27.99"),
    (F1, 9, "6,C6,Mouse,1,27.99,2025-01-06 09:31:36,extra"),
    (F1, 10, '7,C7,"Mouse,1,27.99,2025-01-06 09:31:36'),
    (F1, 11, '8,C8,Mouse,1,"27,99",2025-01-06 09:31:36'),
    (F1, 12, "9,C9,Mouse,1,27.99,01/06/2025 09:31"),
    (F1, 13, "x10,C10,Mouse,1,27.99,2025-01-06 09:31:36"),
    (F1, 14, "11,,Mouse,,27.99,"),
    (F1, 15, "12,C12,Mouse,-3,27.99,2025-01-06 09:31:36"),
    (F2, 1, CSV_HEADER + "\r"),
    (F2, 2, "13, C13 ,Keyboard ,1,1e3,2025-01-06 09:31:36\r"),
    (F2, 3, "14,C14,Mouse,99999999999,1.5,2025-01-06 09:31:36\r"),
    (F2, 4, "15,C15,Mouse,1,1.5,2025-02-30 09:31:36\r"),
    (F2, 4, "15,C15,Mouse,1,1.5,2025-02-30 09:31:36\r"),
]


def _parsed(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    return parse_csv_lines(lines)


def test_loaded_rows(spark):
    rows = {(r.file_name, r.line_no): r for r in loaded_csv_orders(_parsed(spark)).collect()}
    assert sorted(k[1] for k in rows if k[0] == F1) == [2, 3, 4, 14, 15]
    assert rows[(F1, 3)].product_name == "Printer Ink, Black"
    assert rows[(F1, 4)].product_name == 'Say "hi" mug'
    assert rows[(F1, 2)].order_timestamp == dt.datetime(2025, 1, 6, 9, 31, 36)
    empty = rows[(F1, 14)]
    assert (empty.customer_id, empty.quantity, empty.order_timestamp) == (None, None, None)
    assert rows[(F1, 15)].quantity == -3


def test_reasons(spark):
    reasons = {(r.file_name, r.line_no): r.reason for r in bad_csv_lines(_parsed(spark)).collect()}
    assert reasons == {
        (F1, 7): "bad_quantity",
        (F1, 8): "field_count",
        (F1, 9): "field_count",
        (F1, 10): "bad_quoting",
        (F1, 11): "bad_price",
        (F1, 12): "bad_timestamp",
        (F1, 13): "bad_order_id",
        (F2, 2): "bad_price",
        (F2, 3): "bad_quantity",
        (F2, 4): "bad_timestamp",
    }


def test_bad_lines_keep_text_unchanged(spark):
    lines = {(r.file_name, r.line_no): r.line for r in bad_csv_lines(_parsed(spark)).collect()}
    assert lines[(F2, 3)].endswith("\r")


def test_loaded_plus_bad_is_every_data_line(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/order_csv_lines.parquet")
    parsed = parse_csv_lines(lines)
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r$", "")
    data_lines = distinct.where((F.col("line_no") != 1) & (text != "") & (text != CSV_HEADER)).count()
    assert loaded_csv_orders(parsed).count() + bad_csv_lines(parsed).count() == data_lines
    assert parsed.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_export_files_read_as_the_same_lines(spark, work_dir):
    folder = f"{work_dir}/exports"
    os.makedirs(folder)
    with open(f"{folder}/orders_20250101_000.csv", "w", encoding="utf-8", newline="") as fh:
        for _, _, line in [row for row in LINES if row[0] == F1]:
            fh.write(line + "\n")
    from_files = read_csv_export_lines(spark, folder, work_dir)
    rows = {(r.file_name, r.line_no): r.line for r in from_files.collect()}
    assert rows == {("exports/orders_20250101_000.csv", n): line for f, n, line in LINES if f == F1}
    loaded = loaded_csv_orders(parse_csv_lines(from_files)).count()
    assert loaded == 5


def test_typed_rows_refuse_null(spark):
    with pytest.raises(Exception):
        typed_orders(spark, [(None, "C1", "Laptop", 1, 1.0, dt.datetime(2025, 1, 1))]).collect()
    assert typed_orders(spark, [(1, "C1", "Laptop", 1, 1.0, dt.datetime(2025, 1, 1))]).count() == 1


def _python_reason(text: str):
    """Independent reading of one export line with Python's csv module and explicit type rules."""
    if text.count('"') % 2 == 1:
        return "bad_quoting", None
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return "bad_quoting", None
    if len(fields) != 6:
        return "field_count", None
    oid, cust, prod, qty, price, ts = fields

    def integer(v, bits):
        if v == "":
            return True, None
        if not re.fullmatch(r"-?\d+", v) or not -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1):
            return False, None
        return True, int(v)

    ok, oid_v = integer(oid, 64)
    if not ok:
        return "bad_order_id", None
    ok, qty_v = integer(qty, 32)
    if not ok:
        return "bad_quantity", None
    if price != "" and not re.fullmatch(r"[+-]?\d+(\.\d+)?", price):
        return "bad_price", None
    ts_v = None
    if ts != "":
        try:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts):
                raise ValueError(ts)
            ts_v = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "bad_timestamp", None
    price_v = float(price) if price != "" else None
    return None, (oid_v, cust or None, prod or None, qty_v, price_v, ts_v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_python_csv(spark, data_root, scale):
    lines = spark.read.parquet(f"{data_root}/{scale}/order_csv_lines.parquet").dropDuplicates(["file_name", "line_no"])
    parsed = {(r.file_name, r.line_no): r for r in parse_csv_lines(lines).collect()}
    checked = 0
    for row in lines.collect():
        text = row.line.removeprefix("\ufeff").removesuffix("\r")
        key = (row.file_name, row.line_no)
        if row.line_no == 1 or text == "" or text == CSV_HEADER:
            assert key not in parsed
            continue
        reason, values = _python_reason(text)
        got = parsed[key]
        assert got.reason == reason, (row.line, got.reason, reason)
        if values is not None:
            assert (got.order_id, got.customer_id, got.product_name, got.quantity, got.unit_price, got.order_timestamp) == values
        checked += 1
    assert checked > 3000
