"""Gold aggregates over silver order rows.

Each is one ``groupBy`` with partial (map-side) aggregation, so a hot key such
as a reseller holding a tenth of all rows is combined inside each map task
before the shuffle. Exact distinct counts use Spark's two-level distinct
aggregation, which also combines per (key, customer) before shuffling.
The SQL constants state the same results for DuckDB over the raw
``order_batch`` table and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_amount


def _money(exact: bool) -> tuple[Column, Column]:
    """Sum and mean of the order amounts, as doubles or summed exactly as DECIMAL.

    The exact form sums quantity x price in DECIMAL and converts once at
    the end, so the result is the same however the rows are partitioned;
    NaN prices then count as NULL instead of turning the sum into NaN.
    """
    if not exact:
        return F.sum("total_amount"), F.avg("total_amount")
    amount = exact_amount("quantity", "unit_price")
    total = F.sum(amount)
    return total.cast("double"), F.try_divide(total, F.count(amount)).cast("double")


def daily_revenue(silver: DataFrame, sort: bool = True, exact_money: bool = False) -> DataFrame:
    """Per order_date: order rows with an id, revenue, mean amount, distinct customers.

    NULL dates form one row; with ``sort`` rows come back by date, NULL first.
    Stored tables keep no row order, so writers pass ``sort=False`` and save
    the range shuffle. ``exact_money`` sums amounts exactly (see :func:`_money`).
    """
    revenue, mean = _money(exact_money)
    out = silver.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        revenue.alias("daily_revenue"),
        mean.alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return out.orderBy(F.col("order_date").asc_nulls_first()) if sort else out


def category_summary(silver: DataFrame, sort: bool = True, exact_money: bool = False) -> DataFrame:
    """Per product category: orders, revenue, units (64-bit) and unweighted mean price.

    With ``sort`` rows come back by revenue, highest first, NULL last.
    """
    revenue, _ = _money(exact_money)
    out = silver.groupBy("product_category").agg(
        F.count("order_id").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_units_sold"),
        F.avg("unit_price").alias("avg_unit_price"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category")) if sort else out


def customer_ltv(silver: DataFrame, sort: bool = True, exact_money: bool = False) -> DataFrame:
    """Per customer: orders, historical spend, first and last order date, spend per order.

    A historical sum, not a forecast. Spend per order is NULL when the
    customer has no order with an id. With ``sort`` rows come back by spend,
    highest first.
    """
    revenue, _ = _money(exact_money)
    out = (
        silver.groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            revenue.alias("lifetime_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("avg_order_value", F.try_divide(F.col("lifetime_value"), F.col("total_orders")))
    )
    return out.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id")) if sort else out


def totals(
    df: DataFrame, source: str, orders_col: str | None, revenue_col: str, rows_are_orders: bool = False
) -> DataFrame:
    """One row (source, total_orders, total_revenue) summing a table's measures."""
    orders = F.count("order_id") if rows_are_orders else F.sum(orders_col)
    return df.agg(
        F.lit(source).alias("source"),
        orders.cast("bigint").alias("total_orders"),
        F.sum(revenue_col).cast("double").alias("total_revenue"),
    )


def totals_consistency(silver: DataFrame) -> DataFrame:
    """Total orders and revenue of silver and of each gold table built from it.

    All four rows agree when the gold tables are complete; revenue may differ
    by rounding only, since each sums in another order.
    """
    parts = [
        totals(silver, "silver_orders", None, "total_amount", rows_are_orders=True),
        totals(daily_revenue(silver, sort=False), "gold_daily_revenue", "total_orders", "daily_revenue"),
        totals(category_summary(silver, sort=False), "gold_category_summary", "total_orders", "total_revenue"),
        totals(customer_ltv(silver, sort=False), "gold_customer_ltv", "total_orders", "lifetime_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Silver rows of order_batch, as the oracle queries below use them.
SILVER_ROWS_SQL = """
SELECT *,
       quantity * unit_price AS total_amount,
       CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
       CAST(hour(timezone('UTC', order_timestamp)) AS INTEGER) AS order_hour,
       CASE WHEN product_name IN ('Laptop', 'Tablet') THEN 'Computing'
            WHEN product_name IN ('Monitor', 'Webcam') THEN 'Peripherals'
            WHEN product_name IN ('Mouse', 'Keyboard', 'Headset') THEN 'Accessories'
            ELSE 'Other' END AS product_category
FROM order_batch
"""

DAILY_REVENUE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT order_date,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS daily_revenue,
       CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM s GROUP BY order_date ORDER BY order_date NULLS FIRST
"""

CATEGORY_SUMMARY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT product_category,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(avg(unit_price) AS DOUBLE) AS avg_unit_price
FROM s GROUP BY product_category ORDER BY total_revenue DESC NULLS LAST
"""

CUSTOMER_LTV_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT customer_id,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS lifetime_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(sum(total_amount) / nullif(count(order_id), 0) AS DOUBLE) AS avg_order_value
FROM s GROUP BY customer_id ORDER BY lifetime_value DESC NULLS LAST
"""

TOTALS_CONSISTENCY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
t AS (SELECT CAST(count(order_id) AS BIGINT) AS o, CAST(sum(total_amount) AS DOUBLE) AS r FROM s)
SELECT 'silver_orders' AS source, o AS total_orders, r AS total_revenue FROM t
UNION ALL SELECT 'gold_daily_revenue', o, r FROM t
UNION ALL SELECT 'gold_category_summary', o, r FROM t
UNION ALL SELECT 'gold_customer_ltv', o, r FROM t
"""


def unified_daily_revenue(batch_silver: DataFrame, stream_silver: DataFrame) -> DataFrame:
    """Daily revenue over batch silver and cleaned feed orders taken together.

    An order present in both paths counts in both; ``batch_orders`` and
    ``stream_orders`` split ``total_orders`` by path.
    """
    cols = ["order_date", "order_id", "total_amount", "customer_id"]
    both = batch_silver.select(*cols, F.lit("batch").alias("_path")).unionByName(
        stream_silver.select(*cols, F.lit("stream").alias("_path"))
    )
    has_id = F.col("order_id").isNotNull()
    return both.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("daily_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(has_id & (F.col("_path") == "batch")).cast("bigint").alias("batch_orders"),
        F.count_if(has_id & (F.col("_path") == "stream")).cast("bigint").alias("stream_orders"),
    )
