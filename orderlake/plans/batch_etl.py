"""The batch ETL run: bronze, silver, then the three gold tables.

Each layer is written as a new table version, and its checks are observed while
the rows are written (no extra pass). A failed check takes no row back: the
layer's table holds the rows as written, for inspection. But it stops the run:
later layers are not built and keep their previous content, and
:class:`QualityCheckError` reports the violations.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import gold
from orderlake.operators.enrich import to_bronze, to_silver
from orderlake.operators.quality import (
    BATCH_ROW_RULES,
    Check,
    QualityCheckError,
    apply_drop_rules,
    bronze_checks,
    dropped_rows,
    silver_checks,
)
from orderlake.schemas import (
    BRONZE_TABLE,
    GOLD_CATEGORY_TABLE,
    GOLD_CUSTOMER_TABLE,
    GOLD_DAILY_TABLE,
    QUARANTINE_TABLE,
    SILVER_TABLE,
)
from orderlake.tables import Namespace, StagedTable, commit_table, publish_table, stage_table

LOG = logging.getLogger(__name__)

GOLD_TABLES = (
    (GOLD_DAILY_TABLE, gold.daily_revenue, "Revenue and orders of each day"),
    (GOLD_CATEGORY_TABLE, gold.category_summary, "Revenue per product category"),
    (GOLD_CUSTOMER_TABLE, gold.customer_ltv, "Historical revenue per customer"),
)


@dataclass
class LayerResult:
    """Outcome of one layer: its rows, whether its checks passed, and the violations of each."""

    name: str
    table: DataFrame
    row_count: int
    passed: bool
    checks: dict[str, int] = field(default_factory=dict)


def build_layer(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    checks: list[Check],
    comment: str,
    quality: str,
    keep_schema: bool = False,
    partition_by: list[str] | None = None,
) -> LayerResult:
    """Write ``df`` as the new version of ``name`` and check it.

    The row count and every check are observed while the version is written,
    so checking costs no extra pass over the data.
    """
    observation = Observation(f"{name}_checks")
    observed = df.observe(observation, F.count(F.lit(1)).alias("_rows"), *[c.violations.alias(c.name) for c in checks])
    staged: StagedTable = stage_table(spark, observed, ns, name, partition_by=partition_by, keep_schema=keep_schema)
    metrics = observation.get
    rows = int(metrics["_rows"])
    results = {c.name: int(metrics[c.name]) for c in checks}
    passed = all(n == 0 for n in results.values())
    written = commit_table(spark, staged, comment, {"quality": quality})
    return LayerResult(name, written, rows, passed, results)


def _failures(result: LayerResult) -> list[tuple[str, int]]:
    return [(k, v) for k, v in result.checks.items() if v != 0]


def _report_failure(result: LayerResult, raise_on_failure: bool) -> LayerResult:
    """Raise the layer's violations, or log them if the caller goes on regardless."""
    if not result.passed:
        error = QualityCheckError(result.name, _failures(result))
        if raise_on_failure:
            raise error
        LOG.warning("%s", error)
    return result


def load_bronze(
    spark: SparkSession,
    orders: DataFrame,
    ns: Namespace,
    as_of: dt.datetime | None = None,
    raise_on_failure: bool = True,
) -> LayerResult:
    """Bronze layer: order rows plus load stamp; fails when empty or any order_id is NULL."""
    result = build_layer(spark, to_bronze(orders, as_of), ns, BRONZE_TABLE, bronze_checks(), "Raw orders", "bronze")
    return _report_failure(result, raise_on_failure)


def build_silver(
    spark: SparkSession,
    bronze: DataFrame,
    ns: Namespace,
    as_of: dt.datetime | None = None,
    raise_on_failure: bool = True,
) -> LayerResult:
    """Silver layer: every bronze row enriched; fails when any amount is below zero."""
    result = build_layer(
        spark, to_silver(bronze, as_of), ns, SILVER_TABLE, silver_checks(), "Enriched orders", "silver"
    )
    return _report_failure(result, raise_on_failure)


def publish_gold(spark: SparkSession, silver: DataFrame, ns: Namespace, only: str | None = None) -> list[LayerResult]:
    """Replace the gold tables, keeping their stored schemas; no checks."""
    out = []
    for name, build, comment in GOLD_TABLES:
        if only and name != only:
            continue
        out.append(build_layer(spark, build(silver, sort=False), ns, name, [], comment, "gold", keep_schema=True))
    return out


def run_batch(
    spark: SparkSession,
    orders: DataFrame,
    ns: Namespace,
    as_of: dt.datetime | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Run bronze, silver and gold into ``ns`` and report each table's size.

    The report has one row per table: ``row_count`` (the rows that table holds
    for this input as its layer defines it, whether or not it was built) and
    ``published``. With ``raise_on_failure`` a failed check raises after the
    report is made, carrying it as ``error.report``.
    """
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    rows: list[tuple[str, int, bool]] = []
    failure: QualityCheckError | None = None

    bronze = load_bronze(spark, orders, ns, stamp, raise_on_failure=False)
    rows.append((BRONZE_TABLE, bronze.row_count, bronze.passed))
    if not bronze.passed:
        failure = QualityCheckError(BRONZE_TABLE, _failures(bronze))
        silver_df = to_silver(bronze.table, stamp)
        rows.append((SILVER_TABLE, bronze.row_count, False))
        for name, build, _ in GOLD_TABLES:
            rows.append((name, build(silver_df, sort=False).count(), False))
    else:
        silver = build_silver(spark, bronze.table, ns, stamp, raise_on_failure=False)
        rows.append((SILVER_TABLE, silver.row_count, silver.passed))
        if not silver.passed:
            failure = QualityCheckError(SILVER_TABLE, _failures(silver))
            for name, build, _ in GOLD_TABLES:
                rows.append((name, build(silver.table, sort=False).count(), False))
        else:
            for result in publish_gold(spark, silver.table, ns):
                rows.append((result.name, result.row_count, result.passed))

    report = spark.createDataFrame(rows, "table_name string, row_count bigint, published boolean")
    if failure is not None and raise_on_failure:
        failure.report = report
        raise failure
    return report


def run_with_quarantine(
    spark: SparkSession, orders: DataFrame, ns: Namespace, as_of: dt.datetime | None = None
) -> DataFrame:
    """Publish silver and gold although some rows are bad, and report each table's size.

    Rows without an order id or with an amount below zero go to
    ``orders_quarantine`` with the checks each one fails; all others become
    silver and gold. The report has ``table_name``, ``row_count`` and
    ``total_orders``, the order rows with an id that the table stands for.
    """
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    bad = dropped_rows(to_bronze(orders, stamp), BATCH_ROW_RULES).withColumnRenamed("failed_rules", "failed_checks")
    publish_table(
        spark, bad, ns, QUARANTINE_TABLE, comment="Orders that fail a check", properties={"quality": "quarantine"}
    )
    silver = build_silver(spark, apply_drop_rules(orders, BATCH_ROW_RULES), ns, stamp)
    publish_gold(spark, silver.table, ns)
    counts = {SILVER_TABLE: F.count("order_id"), QUARANTINE_TABLE: F.count("order_id")}
    counts |= {name: F.coalesce(F.sum("total_orders"), F.lit(0)) for name, _, _ in GOLD_TABLES}
    sizes = [
        spark.table(ns.table(name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), orders_held.alias("total_orders")
        )
        for name, orders_held in counts.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


# The sizes that ``run_with_quarantine`` reports.
QUARANTINE_RUN_SQL = """
WITH o AS (
  SELECT *, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
         CASE WHEN product_name IN ('Laptop', 'Tablet') THEN 'Computing'
              WHEN product_name IN ('Monitor', 'Webcam') THEN 'Peripherals'
              WHEN product_name IN ('Mouse', 'Keyboard', 'Headset') THEN 'Accessories' ELSE 'Other' END AS category,
         order_id IS NULL OR coalesce(quantity * unit_price < 0, false) AS bad
  FROM order_batch
), g AS (SELECT * FROM o WHERE NOT bad)
SELECT 'silver_orders' AS table_name, count(*) AS row_count, count(order_id) AS total_orders FROM g
UNION ALL SELECT 'orders_quarantine', count(*), count(order_id) FROM o WHERE bad
UNION ALL SELECT 'gold_daily_revenue', (SELECT count(*) FROM (SELECT DISTINCT order_date FROM g)), count(*) FROM g
UNION ALL SELECT 'gold_category_summary', (SELECT count(*) FROM (SELECT DISTINCT category FROM g)), count(*) FROM g
UNION ALL SELECT 'gold_customer_ltv', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM g)), count(*) FROM g
"""
