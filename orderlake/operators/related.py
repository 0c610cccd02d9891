"""Orders matched with earlier orders of the same customer and product.

A reseller may hold a large share of all orders, so no window ever spans all
orders of a customer and product: orders meet by day or by hour, and one row
a day carries over what later days need to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import utc_date

SAME_PRODUCT = ("customer_id", "product_name")
RETURN_COLUMNS = ("order_id", "customer_id", "product_name", "quantity", "order_timestamp")
# Orders this close together are probably one order placed twice.
REPEAT_MINUTES = 60


def returns_matched_to_purchases(orders: DataFrame) -> DataFrame:
    """Each return with the latest purchase of the same customer and product placed before it, if any.

    ``orders`` holds each order once. Of purchases at the same time the one
    with the greatest order id counts; a purchase at the time of the return
    doesn't. Returns without a customer, product or time match nothing.
    """
    known = F.col("customer_id").isNotNull() & F.col("product_name").isNotNull() & F.col("order_timestamp").isNotNull()
    is_purchase = F.col("quantity") > 0
    purchase = F.struct(
        F.col("order_timestamp").alias("purchased_at"), F.col("order_id").alias("purchase_order_id"), F.col("unit_price").alias("purchase_price")
    )
    placed = orders.where(known & (F.col("quantity") != 0)).withColumns(
        {"day": utc_date("order_timestamp"), "purchase": F.when(is_purchase, purchase)}
    )

    # Sorting returns before purchases of the same time keeps those from matching.
    day = [*SAME_PRODUCT, "day"]
    so_far = Window.partitionBy(*day).orderBy("order_timestamp", is_purchase, "order_id").rowsBetween(Window.unboundedPreceding, 0)
    returned = placed.withColumn("same_day", F.last("purchase", ignorenulls=True).over(so_far)).where(~is_purchase)

    days = placed.groupBy(*day).agg(F.max("purchase").alias("latest"))
    before = Window.partitionBy(*SAME_PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    matched = returned.join(days, day).withColumn("found", F.coalesce("same_day", "earlier"))
    matched = matched.select(*RETURN_COLUMNS, "found.purchase_order_id", "found.purchased_at", "found.purchase_price")
    unmatched = orders.where(~known & (F.col("quantity") < 0)).select(*RETURN_COLUMNS)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def double_order_suspects(orders: DataFrame, minutes: int = REPEAT_MINUTES) -> DataFrame:
    """Purchases that follow others of the same customer and product within so many minutes.

    ``orders`` holds each order once. Orders are dealt out by slots of that
    length, each also to the next slot, so an order meets all earlier ones in
    its own slot. They are counted by their places in the order of time, never
    paired. Of orders at the same time those with smaller ids are earlier.
    """
    length = minutes * 60_000_000
    at = F.unix_micros("order_timestamp")
    placed = orders.where(F.col("quantity") > 0).dropna(subset=[*SAME_PRODUCT, "order_timestamp"])
    placed = placed.select(*RETURN_COLUMNS, at.alias("at"), F.floor(at / F.lit(length)).alias("own_slot"))
    dealt = placed.withColumn("slot", F.explode(F.array("own_slot", F.col("own_slot") + 1)))

    slot = Window.partitionBy(*SAME_PRODUCT, "slot")
    in_order = slot.orderBy("at", "order_id")
    too_old = slot.orderBy("at").rangeBetween(Window.unboundedPreceding, -length - 1)
    counted = dealt.withColumns(
        {
            "earlier_orders": (F.row_number().over(in_order) - 1 - F.count("at").over(too_old)).cast("long"),
            "previous_order_id": F.lag("order_id").over(in_order),
        }
    )
    found = counted.where((F.col("slot") == F.col("own_slot")) & (F.col("earlier_orders") > 0))
    return found.select(*RETURN_COLUMNS, "earlier_orders", "previous_order_id")


_CURRENT_ORDERS = """
WITH current_orders AS (
  SELECT * FROM order_batch WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY source_file DESC NULLS LAST, order_timestamp DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product_name DESC NULLS LAST) = 1
)
"""

RETURNS_MATCHED_TO_PURCHASES_SQL = _CURRENT_ORDERS + """
SELECT r.order_id, r.customer_id, r.product_name, r.quantity, r.order_timestamp, p.order_id AS purchase_order_id,
       p.order_timestamp AS purchased_at, p.unit_price AS purchase_price
FROM current_orders r LEFT JOIN current_orders p
  ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.product_name = r.product_name
     AND p.order_timestamp < r.order_timestamp
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY p.order_timestamp DESC NULLS LAST, p.order_id DESC) = 1
"""

DOUBLE_ORDER_SUSPECTS_SQL = _CURRENT_ORDERS + """
SELECT o.order_id, o.customer_id, o.product_name, o.quantity, o.order_timestamp, count(*) AS earlier_orders,
       arg_max(e.order_id, (e.order_timestamp, e.order_id)) AS previous_order_id
FROM current_orders o JOIN current_orders e
  ON o.quantity > 0 AND e.quantity > 0 AND e.customer_id = o.customer_id AND e.product_name = o.product_name
     AND e.order_timestamp >= o.order_timestamp - INTERVAL 60 MINUTE
     AND (e.order_timestamp < o.order_timestamp OR (e.order_timestamp = o.order_timestamp AND e.order_id < o.order_id))
GROUP BY ALL
"""
