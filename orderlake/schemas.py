"""Schemas, category mapping and rule sets shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six columns of an order row, in table order.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_name",
    "quantity",
    "unit_price",
    "order_timestamp",
)

# Fixed schema of the daily batch files. Every column is declared required;
# file readers cannot enforce that, so ``operators.quality`` checks it.
BATCH_ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), False),
        StructField("customer_id", StringType(), False),
        StructField("product_name", StringType(), False),
        StructField("quantity", IntegerType(), False),
        StructField("unit_price", DoubleType(), False),
        StructField("order_timestamp", TimestampType(), False),
    ]
)

# The batch files as landed: the order columns plus the file each row came from.
LANDED_BATCH_SCHEMA = StructType(
    [StructField(f.name, f.dataType, True) for f in BATCH_ORDER_SCHEMA.fields]
    + [StructField("source_file", StringType(), True)]
)

# Product category by exact, case- and space-sensitive product name.
PRODUCT_CATEGORIES = (
    ("Computing", ("Laptop", "Tablet")),
    ("Peripherals", ("Monitor", "Webcam")),
    ("Accessories", ("Mouse", "Keyboard", "Headset")),
)
# Category of every other name, NULL included.
DEFAULT_CATEGORY = "Other"

# Named drop rules of the streaming silver layer, in report order. A row is
# kept only when every predicate is TRUE; NULL counts as a violation.
STREAM_DROP_RULES = (
    ("valid_order_id", "order_id IS NOT NULL"),
    ("valid_quantity", "quantity > 0"),
    ("valid_price", "unit_price > 0"),
)

# Fields read from each JSON feed object, with the Spark type each is given.
# Integers come only from JSON integers, the price from any JSON number and
# text only from JSON strings; anything else marks the line as corrupt.
FEED_FIELDS = (
    ("order_id", "bigint"),
    ("customer_id", "string"),
    ("product_name", "string"),
    ("quantity", "bigint"),
    ("unit_price", "double"),
    ("order_timestamp", "string"),
    ("channel", "string"),
    ("coupon_code", "string"),
)

# Header line of the CSV order exports.
CSV_HEADER = "order_id,customer_id,product_name,quantity,unit_price,order_timestamp"

# Table names of the batch layers and the streaming layers.
BRONZE_TABLE = "bronze_orders"
SILVER_TABLE = "silver_orders"
QUARANTINE_TABLE = "orders_quarantine"
GOLD_DAILY_TABLE = "gold_daily_revenue"
GOLD_CATEGORY_TABLE = "gold_category_summary"
GOLD_CUSTOMER_TABLE = "gold_customer_ltv"
STREAM_BRONZE_TABLE = "bronze_orders_stream"
STREAM_SILVER_TABLE = "silver_orders_cleaned"
STREAM_QUARANTINE_TABLE = "silver_orders_quarantine"
STREAM_GOLD_TABLE = "gold_daily_revenue_stream"
