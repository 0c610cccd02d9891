"""Bronze and silver transforms of order rows.

Each function maps a DataFrame to a DataFrame with built-in column
expressions only, so Catalyst collapses them into one projection next to the
scan and they run unchanged on streaming DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderlake.functions.columns import (
    order_amount,
    parse_feed_timestamp,
    product_category,
    utc_date,
    utc_hour,
)
from orderlake.schemas import ORDER_COLUMNS

# Columns of the batch silver table, in table order.
SILVER_COLUMNS = ORDER_COLUMNS + (
    "total_amount",
    "order_date",
    "order_hour",
    "product_category",
    "processing_timestamp",
)

# Columns of the streaming silver table, in table order.
STREAM_SILVER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_name",
    "quantity",
    "unit_price",
    "order_timestamp",
    "channel",
    "total_amount",
    "order_date",
    "product_category",
    "file_name",
    "line_no",
)


def _stamp(as_of: dt.datetime | None) -> Column:
    """The run time: one value for every row of a query, or a fixed ``as_of``."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def to_bronze(orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The six order columns unchanged plus ``ingestion_timestamp``, the load time."""
    return orders.select(*ORDER_COLUMNS, _stamp(as_of).alias("ingestion_timestamp"))


def _date_and_hour(orders: DataFrame, column: str) -> tuple[Column, Column]:
    """UTC date and hour of a timestamp column of either kind.

    An instant (``timestamp``) is converted to UTC; a wall-clock value
    without zone (``timestamp_ntz``) is taken as UTC already.
    """
    if isinstance(orders.schema[column].dataType, TimestampNTZType):
        return F.to_date(column), F.hour(column)
    return utc_date(column), utc_hour(column)


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Add amount, UTC order date and hour, and product category; keep every row."""
    order_date, order_hour = _date_and_hour(orders, "order_timestamp")
    return orders.withColumns(
        {
            "total_amount": order_amount("quantity", "unit_price"),
            "order_date": order_date,
            "order_hour": order_hour,
            "product_category": product_category("product_name"),
        }
    )


def to_silver(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Batch silver rows: enriched bronze plus ``processing_timestamp``.

    Nothing is dropped and the six order columns are unchanged; the load
    stamp is not carried.
    """
    enriched = enrich_orders(bronze.select(*ORDER_COLUMNS))
    return enriched.withColumn("processing_timestamp", _stamp(as_of)).select(*SILVER_COLUMNS)


def clean_feed_orders(kept_bronze: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Streaming silver rows from bronze rows that passed the drop rules.

    The feed's timestamp text is parsed (no zone means UTC; other text gives
    NULL and the row stays), then amount, UTC date and category are added.
    """
    parsed = kept_bronze.withColumn("order_timestamp", parse_feed_timestamp("order_timestamp"))
    enriched = parsed.withColumns(
        {
            "total_amount": order_amount("quantity", "unit_price"),
            "order_date": utc_date("order_timestamp"),
            "product_category": product_category("product_name"),
        }
    )
    cols = list(STREAM_SILVER_COLUMNS) + (["arrived_at"] if keep_arrival else [])
    return enriched.select(*cols)
