"""Approximate distinct counts and quantiles.

These use Spark's mergeable sketches: HyperLogLog for distinct customers and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
Both aggregate partially in each task and merge small sketches in the
shuffle, so their cost does not depend on how skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog estimate (about 1%), which
# keeps every daily estimate well within a few percent of the exact count.
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: rank error at most n / accuracy, i.e.
# within 0.01% of the number of values.
QUANTILE_ACCURACY = 10_000

# Quantiles reported for the customer lifetime value distribution.
LTV_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)


def approx_daily_unique_customers(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers per non-NULL order date."""
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_unique_customers"))
    )


def order_value_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amount per product category.

    NULL and NaN amounts are left out; ``n_amounts`` counts the rest exactly.
    """
    amount = F.col("total_amount")
    valid = F.when(amount.isNotNull() & ~F.isnan(amount), amount)
    q = F.percentile_approx(valid, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("product_category")
        .agg(F.count(valid).alias("n_amounts"), q.alias("_q"))
        .select(
            "product_category",
            "n_amounts",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def ltv_distribution_quantiles(
    silver: DataFrame, quantiles=LTV_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of customer lifetime value over customers with a numeric value."""
    ltv = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("lifetime_value"))
        .where(F.col("lifetime_value").isNotNull() & ~F.isnan("lifetime_value"))
    )
    summary = ltv.agg(
        F.percentile_approx("lifetime_value", list(quantiles), accuracy).alias("values"),
        F.count(F.lit(1)).alias("customers"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.posexplode(qs).alias("i", "q"), "values", "customers").select(
        "q", F.col("values")[F.col("i")].alias("value"), "customers"
    )


def daily_customer_sketches(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per order date: a HyperLogLog sketch of customers and the exact row count.

    Sketches of the same date merge with :func:`merge_daily_sketches`, so
    each batch of a stream can add its own rows without keeping state.
    """
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge per-date sketches into estimated distinct customers and exact orders."""
    return sketches.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).cast("double").alias("est_unique_customers"),
        F.sum("orders").cast("bigint").alias("exact_orders"),
    )
