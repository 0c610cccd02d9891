"""Reports on what wrong prices and re-sent orders do to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.duplicates import BATCH_VERSION_ORDER, latest_by_key
from orderlake.operators.enrich import enrich_orders
from orderlake.schemas import ORDER_COLUMNS

# A price is an outlier when it is over ten times its product's median, or under a
# tenth of it. The small excess keeps exact tenfold prices out despite rounding.
OUTLIER_FACTOR = 10 * (1 + 1e-12)


def median_prices(priced: DataFrame) -> DataFrame:
    """The exact median price per product; of two middle prices the lower.

    Rows are first reduced to one per product and price, so a product that
    holds a large share of all rows costs no more than its distinct prices.
    """
    counted = priced.groupBy("product_name", "unit_price").agg(F.count(F.lit(1)).alias("rows"))
    product = Window.partitionBy("product_name")
    up_to = product.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.select(
        "product_name", "unit_price", F.sum("rows").over(up_to).alias("up_to"), F.sum("rows").over(product).alias("all")
    )
    return placed.where(F.col("up_to") * 2 >= F.col("all")).groupBy("product_name").agg(
        F.min("unit_price").alias("median_price")
    )


def price_outlier_rows(landed: DataFrame) -> DataFrame:
    """Order rows priced over ten times, or under a tenth of, their product's median price.

    Only prices above zero count; repeated rows are listed each time.
    """
    priced = landed.where(
        F.col("product_name").isNotNull() & (F.col("unit_price") > 0) & ~F.isnan("unit_price")
    )
    price, median = F.col("unit_price"), F.col("median_price")
    return (
        priced.join(median_prices(priced), "product_name")
        .where((price > median * OUTLIER_FACTOR) | (median > price * OUTLIER_FACTOR))
        .select(*ORDER_COLUMNS, "source_file", "median_price")
    )


def revenue_restatement(landed: DataFrame) -> DataFrame:
    """Orders and revenue per day as loaded, and with each order counted once in its latest version.

    Rows without an order id cannot be matched to a later version and count in both.
    """
    no_id = landed.where(F.col("order_id").isNull())
    current = latest_by_key(landed, "order_id", BATCH_VERSION_ORDER).unionByName(no_id)

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return enrich_orders(rows).groupBy("order_date").agg(
            F.count("order_id").alias(f"{name}_orders"), F.sum("total_amount").alias(f"{name}_revenue")
        )

    days = per_day(landed, "loaded").unionByName(per_day(current, "current"), allowMissingColumns=True)
    measures = ("loaded_orders", "current_orders", "loaded_revenue", "current_revenue")
    return days.groupBy("order_date").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


PRICE_OUTLIER_ROWS_SQL = """
WITH p AS (
  SELECT * FROM order_batch WHERE product_name IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)
), m AS (SELECT product_name, quantile_disc(unit_price, 0.5) AS median_price FROM p GROUP BY product_name)
SELECT order_id, customer_id, product_name, quantity, unit_price, order_timestamp, source_file, median_price
FROM p JOIN m USING (product_name)
WHERE unit_price > median_price * 10.00000000001 OR median_price > unit_price * 10.00000000001
"""

REVENUE_RESTATEMENT_SQL = """
WITH o AS (
  SELECT order_id, quantity * unit_price AS amount, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
         order_id IS NULL OR row_number() OVER (
           PARTITION BY order_id
           ORDER BY source_file DESC NULLS LAST, order_timestamp DESC NULLS LAST, quantity DESC NULLS LAST,
                    unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product_name DESC NULLS LAST) = 1
         AS latest
  FROM order_batch
)
SELECT order_date, count(order_id) AS loaded_orders, count(order_id) FILTER (WHERE latest) AS current_orders,
       coalesce(sum(amount), 0) AS loaded_revenue, coalesce(sum(amount) FILTER (WHERE latest), 0) AS current_revenue
FROM o GROUP BY order_date
"""
