"""Loader for CSV order exports that arrive as physical lines.

Each export line is split by RFC 4180 rules with Spark regular expressions,
validated against the fixed six-column order schema and either loaded as a
typed order row or set aside with the first reason it fails. The work is
per line, so it scales with the number of lines and needs no shuffle beyond
removing copies of the same (file, line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import CSV_HEADER, ORDER_COLUMNS
from orderlake.sources.landed_lines import read_landed_lines

# One CSV field: quoted (quotes doubled inside) or unquoted without quotes.
# Possessive quantifiers keep the regex engine from backtracking on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_QUOTED_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"
# Matched with a comma put before the line, so that an empty first field is found too.
FIELD_PATTERN = f',({_QUOTED}|[^,]*+)'

# Text forms accepted for the typed fields.
INTEGER_TEXT = r"^-?\d+$"
PRICE_TEXT = r"^[+-]?\d+(\.\d+)?$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Reasons a line is not loaded, in the order they are tested.
BAD_LINE_REASONS = (
    "bad_quoting",
    "field_count",
    "bad_order_id",
    "bad_quantity",
    "bad_price",
    "bad_timestamp",
)


def _typed(text: Column, pattern: str, spark_type: str) -> tuple[Column, Column]:
    empty = text.isNull() | (text == "")
    value = F.when(~empty & text.rlike(pattern), text.try_cast(spark_type))
    bad = ~empty & value.isNull()
    return value, bad


def parse_csv_lines(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Parse export lines into typed order columns and a ``reason`` column.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Line 1 of each file
    and repeated header lines are skipped (a leading byte-order mark is
    ignored), a trailing carriage return is removed, and empty lines are
    skipped. ``reason`` is NULL for a loaded line, else the first of
    :data:`BAD_LINE_REASONS` that applies. Each (file, line) is expected once.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\uFEFF", ""), "\r$", "")
    prepared = (
        lines.withColumn("_text", text)
        .where((F.col("line_no") != 1) & (F.col("_text") != "") & (F.col("_text") != header))
    )
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1)
    fields = F.transform(raw_fields, lambda f: _unquote_field(f))
    parsed = prepared.withColumn("_fields", fields).withColumn(
        "_well_quoted", F.col("_text").rlike(WELL_QUOTED_LINE)
    )
    f = [F.get(F.col("_fields"), i) for i in range(6)]
    order_id, bad_id = _typed(f[0], INTEGER_TEXT, "bigint")
    quantity, bad_qty = _typed(f[3], INTEGER_TEXT, "int")
    unit_price, bad_price = _typed(f[4], PRICE_TEXT, "double")
    ts_text = f[5]
    ts_empty = ts_text.isNull() | (ts_text == "")
    order_ts = F.when(
        ~ts_empty & ts_text.rlike(TIMESTAMP_TEXT), F.concat(ts_text, F.lit("Z")).try_cast("timestamp")
    )
    bad_ts = ~ts_empty & order_ts.isNull()
    six = F.size("_fields") == 6
    reason = (
        F.when(~F.col("_well_quoted"), "bad_quoting")
        .when(~six, "field_count")
        .when(bad_id, "bad_order_id")
        .when(bad_qty, "bad_quantity")
        .when(bad_price, "bad_price")
        .when(bad_ts, "bad_timestamp")
    )

    def text_field(c: Column) -> Column:
        return F.when(c != "", c)

    return parsed.select(
        order_id.alias("order_id"),
        text_field(f[1]).alias("customer_id"),
        text_field(f[2]).alias("product_name"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        order_ts.alias("order_timestamp"),
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
    )


def _unquote_field(f: Column) -> Column:
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
    return F.when(f.startswith('"') & (F.length(f) >= 2), F.regexp_replace(inner, '""', '"')).otherwise(f)


def loaded_csv_orders(parsed: DataFrame) -> DataFrame:
    """Typed order rows of the lines that load, with their file and line."""
    return parsed.where(F.col("reason").isNull()).select(*ORDER_COLUMNS, "file_name", "line_no")


def bad_csv_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not load, unchanged, with the first reason found."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_csv_export_lines(spark: SparkSession, path: str, relative_to: str) -> DataFrame:
    """Physical lines of the CSV export files under ``path``, numbered per file.

    Lines are split on line feeds only, so a carriage return stays on its
    line for :func:`parse_csv_lines` to remove, as it does for lines taken
    from a table.
    """
    return read_landed_lines(spark, path, relative_to, text_column="line").select("file_name", "line_no", "line")
