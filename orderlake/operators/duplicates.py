"""Repeated orders: duplicate ids, exact copies, name variants and current versions.

Row equality follows Spark grouping: NULL equals NULL, NaN equals NaN and
text compares byte for byte. The current version of an order is picked with
``max_by`` over an ordering key, which combines rows before the shuffle,
instead of a window over every row of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import normalized_name
from orderlake.schemas import ORDER_COLUMNS


def duplicate_order_ids(landed: DataFrame) -> DataFrame:
    """Order ids in two or more rows, with their row, version and file counts."""
    return (
        landed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*ORDER_COLUMNS)).alias("distinct_versions"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_source_file"),
            F.max("source_file").alias("last_source_file"),
        )
        .where(F.col("row_count") >= 2)
    )


def exact_duplicate_rows(landed: DataFrame) -> DataFrame:
    """Combinations of the six order columns found in two or more rows."""
    return (
        landed.groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("file_count"))
        .where(F.col("copies") >= 2)
    )


def product_name_variants(orders: DataFrame) -> DataFrame:
    """Names equal after NFC, edge-space removal and lower-casing, with their raw variants.

    Rows are first reduced to one per distinct raw name, so the Python
    normalisation runs once per name, not once per order.
    """
    per_name = (
        orders.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = per_name.withColumn("normalized_name", normalized_name("product_name"))
    return (
        keyed.groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_list("product_name")).alias("variants"),
            F.count(F.lit(1)).alias("variant_count"),
            F.sum("rows").alias("order_rows"),
        )
        .where(F.col("variant_count") >= 2)
    )


def latest_by_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order``.

    Ordering follows Spark: NULL lowest, NaN highest, text by bytes.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


# Ordering of batch order versions: the latest file wins, then the row
# greatest by these columns.
BATCH_VERSION_ORDER = ["source_file", "order_timestamp", "quantity", "unit_price", "customer_id", "product_name"]

# Ordering of feed rows: the order in which the stream delivered them.
STREAM_ORDER = ["arrived_at", "file_name", "line_no"]


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (order_id, customer_id, product_name, quantity, unit_price, order_timestamp)) AS BIGINT)
         AS distinct_versions,
       CAST(count(DISTINCT source_file) AS BIGINT) AS file_count,
       min(source_file) AS first_source_file, max(source_file) AS last_source_file
FROM order_batch WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT order_id, customer_id, product_name, quantity, unit_price, order_timestamp,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count
FROM order_batch
GROUP BY order_id, customer_id, product_name, quantity, unit_price, order_timestamp
HAVING count(*) >= 2
"""
