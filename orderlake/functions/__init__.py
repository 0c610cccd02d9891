"""Column expressions shared by batch and streaming code."""

from orderlake.functions.columns import (
    date_in_path,
    month_start,
    order_amount,
    parse_feed_timestamp,
    product_category,
    strip_edge_space,
    utc_date,
    utc_hour,
)

__all__ = [
    "date_in_path",
    "month_start",
    "order_amount",
    "parse_feed_timestamp",
    "product_category",
    "strip_edge_space",
    "utc_date",
    "utc_hour",
]
