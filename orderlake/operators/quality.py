"""Data-quality checks and drop rules.

A *check* counts violating rows and fails the run when the count is not
zero. A *drop rule* is a named SQL predicate; a row is kept only when every
rule is TRUE, so NULL counts as a violation. All checks of a table are
evaluated in one aggregation pass, and only that one-row result reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_COLUMNS, STREAM_DROP_RULES


class QualityCheckError(RuntimeError):
    """A data-quality check found violations; later layers must not run."""

    def __init__(self, table: str, failures: list[tuple[str, int]]):
        self.table = table
        self.failures = failures
        detail = ", ".join(f"{name}: {count} violating rows" for name, count in failures)
        super().__init__(f"quality checks failed on {table}: {detail}")


@dataclass(frozen=True)
class Check:
    """A named check: ``violations`` aggregates a DataFrame to a violation count."""

    name: str
    violations: Column


def bronze_checks() -> list[Check]:
    """Bronze must not be empty and must have no NULL order_id."""
    return [
        Check("bronze_not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint")),
        Check("bronze_order_id_not_null", F.count_if(F.col("order_id").isNull()).cast("bigint")),
    ]


def silver_checks() -> list[Check]:
    """No silver amount may be below zero; NULL, NaN and zero pass."""
    return [Check("silver_amount_not_negative", F.count_if(F.col("total_amount") < 0).cast("bigint"))]


def evaluate_checks(df: DataFrame, checks: list[Check]) -> dict[str, int]:
    """Violation counts of all ``checks`` over ``df``, in one pass."""
    row = df.agg(*[c.violations.alias(c.name) for c in checks]).first()
    return {c.name: int(row[c.name]) for c in checks}


def require(table: str, results: dict[str, int]) -> None:
    """Raise :class:`QualityCheckError` if any check has violations."""
    failures = [(name, n) for name, n in results.items() if n != 0]
    if failures:
        raise QualityCheckError(table, failures)


def batch_quality_checks(silver: DataFrame) -> DataFrame:
    """Bronze and silver checks of the batch path over silver rows, in one pass.

    Silver holds exactly the bronze rows, so one aggregation answers all three
    checks; the result is a three-row DataFrame that never leaves the cluster.
    """
    checks = bronze_checks() + silver_checks()
    counts = silver.agg(*[c.violations.alias(c.name) for c in checks])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("violations")) for c in checks])
    )
    return counts.select(stacked.alias("c")).select(
        "c.check_name", "c.violations", (F.col("c.violations") == 0).alias("passed")
    )


def required_column_nulls(orders: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """Per required column, the rows where it is NULL, in one pass."""
    counts = orders.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in columns])
    )
    return counts.select(stacked.alias("c"), F.col("_total").cast("bigint").alias("total_rows")).select(
        "c.column_name", "c.null_rows", "total_rows", (F.col("c.null_rows") == 0).alias("conforms")
    )


# The batch checks that single rows can break, as predicates that good rows meet.
BATCH_ROW_RULES = (
    ("bronze_order_id_not_null", "order_id IS NOT NULL"),
    ("silver_amount_not_negative", "coalesce(quantity * unit_price >= 0, true)"),
)


def rule_passes(predicate: str) -> Column:
    """TRUE only when the predicate is TRUE; NULL and FALSE both fail."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def failed_rules(rules=STREAM_DROP_RULES) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    flags = [F.when(~rule_passes(pred), F.lit(name)) for name, pred in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def passes_all(rules=STREAM_DROP_RULES) -> Column:
    cond = F.lit(True)
    for _, pred in rules:
        cond = cond & rule_passes(pred)
    return cond


def apply_drop_rules(df: DataFrame, rules=STREAM_DROP_RULES) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.where(passes_all(rules))


def rule_count_columns(rules=STREAM_DROP_RULES) -> list[Column]:
    """Aggregates counting input rows, kept rows and each rule's violations."""
    cols = [F.count(F.lit(1)).alias("input_rows"), F.count_if(passes_all(rules)).alias("kept_rows")]
    cols += [F.count_if(~rule_passes(pred)).alias(name) for name, pred in rules]
    return cols


def rule_violation_counts(bronze: DataFrame, rules=STREAM_DROP_RULES) -> DataFrame:
    """One row per rule: its predicate, violations, and the input and kept totals."""
    counts = bronze.agg(*rule_count_columns(rules))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule_name"),
                    F.lit(pred).alias("predicate"),
                    F.col(name).cast("bigint").alias("violations"),
                )
                for name, pred in rules
            ]
        )
    )
    return counts.select(stacked.alias("r"), "input_rows", "kept_rows").select(
        "r.rule_name",
        "r.predicate",
        "r.violations",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
    )


def dropped_rows(bronze: DataFrame, rules=STREAM_DROP_RULES) -> DataFrame:
    """Bronze rows that break at least one rule, with the list of rules broken."""
    flagged = bronze.withColumn("failed_rules", failed_rules(rules))
    return flagged.where(F.size("failed_rules") > 0)


QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE quantity * unit_price < 0) AS negative
  FROM order_batch
)
SELECT 'bronze_not_empty' AS check_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       n > 0 AS passed FROM c
UNION ALL SELECT 'bronze_order_id_not_null', CAST(null_ids AS BIGINT), null_ids = 0 FROM c
UNION ALL SELECT 'silver_amount_not_negative', CAST(negative AS BIGINT), negative = 0 FROM c
"""

REQUIRED_COLUMN_NULLS_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE product_name IS NULL) AS product_name,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity,
         count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
         count(*) FILTER (WHERE order_timestamp IS NULL) AS order_timestamp
  FROM order_batch
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, CAST(total AS BIGINT) AS total_rows,
       null_rows = 0 AS conforms
FROM c, (VALUES ('order_id'), ('customer_id'), ('product_name'), ('quantity'), ('unit_price'),
                ('order_timestamp')) AS k(column_name),
     LATERAL (SELECT CASE column_name WHEN 'order_id' THEN c.order_id WHEN 'customer_id' THEN c.customer_id
                  WHEN 'product_name' THEN c.product_name WHEN 'quantity' THEN c.quantity
                  WHEN 'unit_price' THEN c.unit_price ELSE c.order_timestamp END AS null_rows)
"""
