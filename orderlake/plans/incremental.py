"""The triggered incremental refresh of the JSON order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import STREAM_GOLD_TABLE
from orderlake.streaming.feed import FeedPipeline
from orderlake.tables import Namespace, table_exists

# Columns of the daily gold table.
GOLD_DAILY_SCHEMA = (
    "order_date date, total_orders bigint, daily_revenue double, avg_order_value double, unique_customers bigint"
)


def run_incremental(
    spark: SparkSession,
    landing_path: str,
    landing_root: str,
    catalog: str,
    schema: str,
    outputs: tuple[str, ...] = (),
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Process the feed files landed since the last run into ``catalog.schema``, then stop.

    Bronze and silver are appended, gold is brought up to date, and the
    daily gold table is returned (empty while nothing has landed). A run with
    no new file changes nothing.
    """
    ns = Namespace(catalog, schema)
    pipeline = FeedPipeline(spark, landing_path, landing_root, ns, checkpoint_root=checkpoint_root)
    pipeline.save_inferred_schema()
    pipeline.refresh(outputs)
    if not table_exists(spark, ns, STREAM_GOLD_TABLE):
        return spark.createDataFrame([], GOLD_DAILY_SCHEMA)
    return pipeline.table(STREAM_GOLD_TABLE)
