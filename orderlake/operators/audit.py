"""Audits of landed files and of the JSON feed.

Every audit is one aggregation over per-row flags, so each input row is read
once and only small per-file or per-day results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import date_in_path, parse_feed_timestamp, utc_date
from orderlake.functions.json_values import is_blank
from orderlake.operators.quality import passes_all, rule_passes
from orderlake.schemas import STREAM_DROP_RULES


def batch_file_audit(landed_silver: DataFrame) -> DataFrame:
    """Per landed batch file: rows, NULL ids, negative amounts and the order-date span.

    ``late_rows`` counts rows whose order date is more than one day before
    the file's landing day.
    """
    with_day = landed_silver.withColumn("file_date", date_in_path("source_file", "dt"))
    return with_day.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).cast("bigint").alias("null_order_ids"),
        F.count_if(F.col("total_amount") < 0).cast("bigint").alias("negative_amounts"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.count_if(F.col("order_date") < F.date_sub(F.col("file_date"), 1)).cast("bigint").alias("late_rows"),
    )


def landing_file_audit(flagged: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed JSON file: lines, corrupt lines, rows kept and dropped, order-date span.

    ``flagged`` is bronze with ``is_object``, ``kept`` and the silver
    ``order_date`` (see :func:`flag_feed_rows`). The blank lines among
    ``lines``, all lines of the feed, don't count, but a file that holds no
    others has its row too.
    """
    kept_date = F.when(F.col("kept"), F.col("order_date"))
    blank = lines.where(is_blank("body")).select("file_name", "arrived_at")
    return flagged.unionByName(blank, allowMissingColumns=True).groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("is_object").alias("lines"),
        F.count_if(~F.col("is_object")).cast("bigint").alias("corrupt_lines"),
        F.count_if(F.col("kept")).cast("bigint").alias("kept_rows"),
        F.count_if(~F.col("kept")).cast("bigint").alias("dropped_rows"),
        F.min(kept_date).alias("min_order_date"),
        F.max(kept_date).alias("max_order_date"),
    )


def flag_feed_rows(bronze_with_flag: DataFrame, rules=STREAM_DROP_RULES) -> DataFrame:
    """Bronze rows plus ``kept`` (passes every rule), per-rule pass flags and ``order_date``."""
    flags = {f"ok_{name}": rule_passes(pred) for name, pred in rules}
    return bronze_with_flag.withColumns(
        {
            **flags,
            "kept": passes_all(rules),
            "order_date": utc_date(parse_feed_timestamp("order_timestamp")),
        }
    )


def stream_daily_quality_metrics(flagged: DataFrame, rules=STREAM_DROP_RULES) -> DataFrame:
    """Per UTC arrival day: lines, corrupt lines, each rule's violations and kept rows."""
    names = {"valid_order_id": "bad_order_id", "valid_quantity": "bad_quantity", "valid_price": "bad_price"}
    return flagged.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_object")).cast("bigint").alias("corrupt_lines"),
        *[
            F.count_if(~F.col(f"ok_{name}")).cast("bigint").alias(names.get(name, f"bad_{name}"))
            for name, _ in rules
        ],
        F.count_if(F.col("kept")).cast("bigint").alias("kept_rows"),
    )


def late_row_report(silver_with_arrival: DataFrame) -> DataFrame:
    """Kept rows and revenue by UTC arrival day and days between order and arrival."""
    arrival = utc_date("arrived_at")
    return (
        silver_with_arrival.where(F.col("order_date").isNotNull())
        .groupBy(
            arrival.alias("arrival_date"),
            F.datediff(arrival, F.col("order_date")).cast("int").alias("lateness_days"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"))
    )


def json_field_profile(key_kinds: DataFrame) -> DataFrame:
    """Per (top-level key, value kind): object lines and first and last arrival."""
    return key_kinds.groupBy("field_name", "value_kind").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def inferred_type(kinds) -> F.Column:
    """Narrowest of bigint, double, boolean, string holding every non-null kind."""
    non_null = F.array_remove(kinds, "null")

    def only(allowed: list[str]) -> F.Column:
        return F.size(F.array_except(non_null, F.array(*[F.lit(a) for a in allowed]))) == 0

    return (
        F.when(F.size(non_null) == 0, "string")
        .when(only(["integer"]), "bigint")
        .when(only(["integer", "number"]), "double")
        .when(only(["boolean"]), "boolean")
        .otherwise("string")
    )


def json_schema_inference(key_kinds: DataFrame) -> DataFrame:
    """Per top-level key: the Spark type inferred for the feed and the lines holding it."""
    per_key = key_kinds.groupBy("field_name").agg(
        F.collect_set("value_kind").alias("kinds"),
        F.count(F.lit(1)).alias("lines_with_key"),
    )
    return per_key.select("field_name", inferred_type(F.col("kinds")).alias("inferred_type"), "lines_with_key")


BATCH_FILE_AUDIT_SQL = """
WITH s AS (
  SELECT *, quantity * unit_price AS total_amount,
         CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
         TRY_CAST(regexp_extract(source_file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date
  FROM order_batch
)
SELECT source_file, any_value(file_date) AS file_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amounts,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       CAST(count(*) FILTER (WHERE order_date < file_date - INTERVAL 1 DAY) AS BIGINT) AS late_rows
FROM s GROUP BY source_file
"""
