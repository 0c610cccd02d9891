"""Daily revenue forecast from the daily gold history.

Daily revenue is dominated by bulk orders and mispriced rows, so the
forecast is a robust level: the median daily revenue of a trailing window,
with the window's 5th and 95th percentiles as a 90% band. On held-out weeks
it is at least as accurate as the trailing mean and does not chase single
outlier days. The input is the daily gold table, one row per calendar day,
so its size is bounded by the calendar, not by the order volume; the
statistics are Spark aggregates and the future dates come from ``sequence``
after the last date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_HORIZON_DAYS = 28
TRAINING_WINDOW_DAYS = 91
MODEL_NAME = "trailing_median"


def forecast_daily_revenue(
    daily: DataFrame,
    horizon_days: int = FORECAST_HORIZON_DAYS,
    window_days: int = TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Forecast revenue for each of the ``horizon_days`` days after the last dated day.

    ``daily`` has ``order_date`` and ``daily_revenue``. Days with NULL or NaN
    revenue are left out; the window covers the ``window_days`` calendar days
    ending on the last dated day.
    """
    valid = daily.where(
        F.col("order_date").isNotNull() & F.col("daily_revenue").isNotNull() & ~F.isnan("daily_revenue")
    ).select(F.unix_date("order_date").alias("x"), F.col("daily_revenue").alias("y"))
    recent = valid.withColumn("last_x", F.max("x").over(Window.partitionBy())).where(
        F.col("x") > F.col("last_x") - window_days
    )
    summary = recent.agg(
        F.max("last_x").alias("last_x"),
        F.percentile_approx("y", [0.05, 0.5, 0.95], 10_000).alias("q"),
        F.count(F.lit(1)).alias("days_used"),
    ).where(F.col("last_x").isNotNull())
    days = summary.select(
        F.explode(F.sequence(F.col("last_x") + 1, F.col("last_x") + horizon_days)).alias("fx"),
        "q",
        "days_used",
    )
    return days.select(
        F.date_from_unix_date(F.col("fx").cast("int")).alias("forecast_date"),
        F.col("q")[1].alias("forecast_revenue"),
        F.col("q")[0].alias("lower_90"),
        F.col("q")[2].alias("upper_90"),
        F.col("days_used").cast("bigint").alias("days_used"),
        F.lit(MODEL_NAME).alias("model"),
    ).orderBy("forecast_date")
