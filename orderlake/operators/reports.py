"""Revenue and customer reports over silver order rows.

All measures follow the gold tables: orders are rows with an order id
(repeats count), revenue sums non-NULL amounts and turns NaN if any amount
is NaN. Per-customer work is first reduced to one row per customer and
period with partial aggregation, so a customer holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import month_start, strip_edge_space, utc_date
from orderlake.operators.gold import SILVER_ROWS_SQL
from orderlake.schemas import PRODUCT_CATEGORIES


def _is_number(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c)


def daily_category_revenue(silver: DataFrame) -> DataFrame:
    """Orders, revenue and units per (order_date, product_category)."""
    return silver.groupBy("order_date", "product_category").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )


def hourly_order_profile(silver: DataFrame) -> DataFrame:
    """Orders, revenue, mean amount and distinct customers per UTC hour of day."""
    return silver.groupBy("order_hour").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Orders, revenue, mean amount and distinct customers per calendar month."""
    return silver.groupBy(month_start("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def product_summary(silver: DataFrame) -> DataFrame:
    """Per raw product name: its category, orders, revenue, units and mean unit price."""
    return silver.groupBy("product_name", "product_category").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def customer_category_revenue(silver: DataFrame) -> DataFrame:
    """Orders and revenue per (customer_id, product_category)."""
    return silver.groupBy("customer_id", "product_category").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
    )


def top_customers_by_ltv(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest historical spend, ranked from 1.

    Ties go to the smaller customer_id. Customers whose spend is NULL or NaN
    are left out. Spark keeps only the best ``n`` per task before merging.
    """
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("lifetime_value"),
            F.count("order_id").alias("total_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .where(_is_number(F.col("lifetime_value")))
    )
    top = per_customer.orderBy(F.col("lifetime_value").desc(), F.col("customer_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_id",
        "lifetime_value",
        "total_orders",
        "first_order_date",
        "last_order_date",
    )


def new_customers_per_day(orders: DataFrame) -> DataFrame:
    """Customers whose first UTC order date is each day, and the running total."""
    firsts = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(utc_date("order_timestamp")).alias("first_order_date"))
    )
    per_day = firsts.groupBy("first_order_date").agg(F.count(F.lit(1)).alias("new_customers"))
    running = Window.orderBy("first_order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_customers", F.sum("new_customers").over(running).cast("bigint"))


def monthly_cohort_revenue(silver: DataFrame) -> DataFrame:
    """Active customers and revenue per (first-order month, activity month)."""
    per_month = (
        silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("activity_month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    with_cohort = per_month.withColumn("cohort_month", cohort)
    return with_cohort.groupBy("cohort_month", "activity_month").agg(
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").alias("revenue"),
    ).select("cohort_month", "activity_month", "months_since", "active_customers", "revenue")


def daily_revenue_trend(silver: DataFrame) -> DataFrame:
    """Daily revenue with its trailing seven-calendar-day mean and running total.

    Days without rows count as zero in the seven-day mean; the window frame is
    a range of calendar days, so gaps need no filler rows.
    """
    daily = (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("total_amount").alias("daily_revenue"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    by_day = Window.orderBy("_day")
    last7 = by_day.rangeBetween(-6, 0)
    upto = by_day.rangeBetween(Window.unboundedPreceding, 0)
    zeroed = F.coalesce(F.col("daily_revenue"), F.lit(0.0))
    return daily.select(
        "order_date",
        "daily_revenue",
        (F.sum(zeroed).over(last7) / F.lit(7.0)).alias("revenue_7d_avg"),
        F.sum("daily_revenue").over(upto).alias("cumulative_revenue"),
    )


def negative_amount_rows(landed_silver: DataFrame) -> DataFrame:
    """Rows whose amount is below zero, with the file each came from."""
    return landed_silver.where(F.col("total_amount") < 0).select(
        "order_id",
        "customer_id",
        "product_name",
        "quantity",
        "unit_price",
        "order_timestamp",
        "total_amount",
        "source_file",
    )


def listed_product_names(categories=PRODUCT_CATEGORIES) -> list[str]:
    return [name for _, names in categories for name in names]


def category_mapping_coverage(silver_with_names: DataFrame, categories=PRODUCT_CATEGORIES) -> DataFrame:
    """Product names the exact rule sends to Other, with volume and the listed name they nearly match.

    A near match equals a listed name after edge white space (no-break and
    zero-width spaces included) is removed and case is ignored.
    """
    listed = listed_product_names(categories)
    lookup = F.create_map(*[x for name in listed for x in (F.lit(name.lower()), F.lit(name))])
    unlisted = silver_with_names.where(F.col("product_name").isNull() | ~F.col("product_name").isin(*listed))
    per_name = unlisted.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("total_amount").alias("revenue"),
    )
    key = F.lower(strip_edge_space("product_name"))
    return per_name.withColumn("near_listed_name", F.element_at(lookup, key)).select(
        "product_name", "order_rows", "revenue", "near_listed_name"
    )


def monthly_category_report(silver: DataFrame) -> DataFrame:
    """Revenue by month and category, with totals per month, per category and over all.

    ``level`` tells total rows from rows without a date. Customers are counted
    once at each level. Orders are first reduced to one row per month, category
    and customer, from which all levels are formed in one pass.
    """
    amount = F.col("total_amount")
    month, category = "order_month", "product_category"
    customers = silver.groupBy(month_start("order_date").alias(month), category, "customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum(F.when(_is_number(amount), amount)).alias("revenue"),
        F.count_if(~_is_number(amount)).alias("unpriced_rows"),
    )
    level = F.element_at(F.array(*map(F.lit, ("month_category", "month", "category", "all"))), F.grouping_id().cast("int") + 1)
    return customers.groupingSets([[month, category], [month], [category], []], month, category).agg(
        level.alias("level"),
        F.sum("total_orders").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.sum("unpriced_rows").alias("unpriced_rows"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).select("level", month, category, "total_orders", "revenue", "unpriced_rows", "unique_customers")


DAILY_CATEGORY_REVENUE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT order_date, product_category,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM s GROUP BY order_date, product_category
"""

HOURLY_ORDER_PROFILE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT order_hour,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM s GROUP BY order_hour
"""

MONTHLY_REVENUE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM s GROUP BY 1
"""

PRODUCT_SUMMARY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT product_name, product_category,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(avg(unit_price) AS DOUBLE) AS avg_unit_price
FROM s GROUP BY product_name, product_category
"""

CUSTOMER_CATEGORY_REVENUE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT customer_id, product_category,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM s GROUP BY customer_id, product_category
"""

TOP_CUSTOMERS_BY_LTV_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
c AS (
  SELECT customer_id, CAST(sum(total_amount) AS DOUBLE) AS lifetime_value,
         CAST(count(order_id) AS BIGINT) AS total_orders,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, lifetime_value, total_orders, first_order_date, last_order_date
FROM c WHERE lifetime_value IS NOT NULL AND NOT isnan(lifetime_value)
ORDER BY lifetime_value DESC, customer_id LIMIT 100
"""

NEW_CUSTOMERS_PER_DAY_SQL = """
WITH f AS (
  SELECT customer_id, min(CAST(timezone('UTC', order_timestamp) AS DATE)) AS first_order_date
  FROM order_batch WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
  GROUP BY customer_id
), d AS (SELECT first_order_date, count(*) AS n FROM f GROUP BY 1)
SELECT first_order_date, CAST(n AS BIGINT) AS new_customers,
       CAST(sum(n) OVER (ORDER BY first_order_date) AS BIGINT) AS cumulative_customers
FROM d
"""

MONTHLY_COHORT_REVENUE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
m AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month,
         sum(total_amount) AS revenue
  FROM s WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), c AS (SELECT *, min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, activity_month,
       CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(sum(revenue) AS DOUBLE) AS revenue
FROM c GROUP BY cohort_month, activity_month
"""

DAILY_REVENUE_TREND_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
d AS (SELECT order_date, CAST(sum(total_amount) AS DOUBLE) AS daily_revenue
      FROM s WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, daily_revenue,
       sum(coalesce(daily_revenue, 0))
         OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0
         AS revenue_7d_avg,
       sum(daily_revenue) OVER (ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM d
"""

NEGATIVE_AMOUNT_ROWS_SQL = """
SELECT order_id, customer_id, product_name, quantity, unit_price, order_timestamp,
       quantity * unit_price AS total_amount, source_file
FROM order_batch WHERE quantity * unit_price < 0
"""

CATEGORY_MAPPING_COVERAGE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
n AS (
  SELECT product_name, CAST(count(*) AS BIGINT) AS order_rows, CAST(sum(total_amount) AS DOUBLE) AS revenue
  FROM s
  WHERE product_name IS NULL
     OR product_name NOT IN ('Laptop', 'Tablet', 'Monitor', 'Webcam', 'Mouse', 'Keyboard', 'Headset')
  GROUP BY product_name
), k AS (
  SELECT *,
         lower(regexp_replace(product_name,
               '^[\\s\\x{{00A0}}\\x{{200B}}]+|[\\s\\x{{00A0}}\\x{{200B}}]+$', '', 'g')) AS key
  FROM n
)
SELECT product_name, order_rows, revenue,
       CASE key WHEN 'laptop' THEN 'Laptop' WHEN 'tablet' THEN 'Tablet' WHEN 'monitor' THEN 'Monitor'
                WHEN 'webcam' THEN 'Webcam' WHEN 'mouse' THEN 'Mouse' WHEN 'keyboard' THEN 'Keyboard'
                WHEN 'headset' THEN 'Headset' END AS near_listed_name
FROM k
"""


def channel_daily_revenue(feed_silver: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per (order_date, sales channel) of the feed.

    The feed names a channel only on later files; earlier rows form the NULL
    channel. NULL dates form their own rows.
    """
    return feed_silver.groupBy("order_date", "channel").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


MONTHLY_CATEGORY_REPORT_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}), m AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         total_amount IS NOT NULL AND NOT isnan(total_amount) AS priced FROM s
)
SELECT CASE grouping(order_month, product_category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       order_month, product_category, count(order_id) AS total_orders,
       coalesce(sum(total_amount) FILTER (WHERE priced), 0) AS revenue,
       count(*) FILTER (WHERE NOT priced) AS unpriced_rows, count(DISTINCT customer_id) AS unique_customers
FROM m GROUP BY GROUPING SETS ((order_month, product_category), (order_month), (product_category), ())
"""
