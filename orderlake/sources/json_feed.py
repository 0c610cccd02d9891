"""The JSON order feed: landed newline-delimited JSON files.

A feed line carries its ``file_name``, the file's ``arrived_at`` time, its
1-based ``line_no`` and its text ``body``. Lines come either from the landed
files themselves (batch or streaming read) or from a table of such lines.
``bronze_from_lines`` turns lines into bronze rows and is shared by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json_values import (
    holds_one_value,
    is_blank,
    is_json_object,
    OBJECT_TEXT,
    object_entries,
    parse_object_fields,
    parse_object_map,
    typed_feed_columns,
)
from orderlake.schemas import FEED_FIELDS
from orderlake.sources.landed_lines import read_landed_lines

LINE_COLUMNS = ("file_name", "arrived_at", "line_no", "body")
LINE_SCHEMA = "file_name string, arrived_at timestamp, line_no int, body string"

# Columns of a bronze feed row, in table order.
BRONZE_FEED_COLUMNS = tuple(name for name, _ in FEED_FIELDS) + (
    "_corrupt_record",
    "file_name",
    "line_no",
)


def read_feed_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines from a Parquet table that holds each (file, line) once."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_landed_feed(
    spark: SparkSession,
    path: str,
    relative_to: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """Feed lines from landed JSON files under ``path`` (a folder or glob).

    Each file is read whole and split into numbered lines, so a line keeps its
    file and position. ``file_name`` is the path below ``relative_to`` and
    ``arrived_at`` the file's modification time, i.e. when it landed. With
    ``stream`` the result is a streaming DataFrame that sees each new file once;
    a file whose modification time is more than ``max_file_age`` older than
    the newest file seen is ignored (Spark's default is seven days).
    """
    options = {}
    if stream and max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if stream and max_file_age:
        options["maxFileAge"] = max_file_age
    return read_landed_lines(spark, path, relative_to, stream=stream, options=options)


def _parsed_lines(lines: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """Non-blank lines with their JSON parsed once into ``_parsed``."""
    return lines.where(~is_blank("body")).withColumn("_parsed", parse_object_fields("body", fields))


def bronze_from_lines(lines: DataFrame, fields=FEED_FIELDS, with_object_flag: bool = False) -> DataFrame:
    """Bronze rows of feed lines: one per non-blank line, repeats kept.

    Fields are filled from the JSON object by exact key with the types of
    :data:`FEED_FIELDS`; a line that is not one object, or holds a value of the
    wrong kind, keeps its text in ``_corrupt_record``. ``arrived_at`` is kept
    for lineage; ``with_object_flag`` adds ``is_object``.
    """
    cols = typed_feed_columns(F.col("body"), F.col("_parsed"), fields)
    if not with_object_flag:
        cols = cols[:-1]
    return _parsed_lines(lines, fields).select(*cols, "file_name", "line_no", "arrived_at")


def corrupt_feed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not hold exactly one JSON object, unchanged."""
    parsed = _parsed_lines(lines)
    corrupt = parsed.where(~is_json_object(F.col("body"), F.col("_parsed")))
    return corrupt.select("file_name", "line_no", "arrived_at", "body")


def feed_key_kinds(lines: DataFrame) -> DataFrame:
    """One row per (object line, top-level key, value kind).

    Lines that are not exactly one JSON object have no keys.
    """
    mapped = lines.where(~is_blank("body")).withColumn("_map", parse_object_map("body"))
    one_object = F.col("body").rlike(OBJECT_TEXT) & holds_one_value(F.col("body"))
    objects = mapped.where(F.col("_map").isNotNull() & one_object)
    return objects.select(
        "file_name",
        "line_no",
        "arrived_at",
        F.explode(object_entries("body", F.col("_map"))).alias("entry"),
    ).select(
        "file_name",
        "line_no",
        "arrived_at",
        F.col("entry.key").alias("field_name"),
        F.col("entry.kind").alias("value_kind"),
    )
