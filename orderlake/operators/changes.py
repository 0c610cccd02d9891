"""What changed between two stored versions of a table, and how a copy catches up.

Tables may repeat rows, so changes are counted: each distinct row whose number
of copies differs is listed with both numbers. Rows are equal as in Spark's
grouping: NULL equals NULL, NaN equals NaN, 0 equals -0, text byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _copies(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows whose copies differ, with ``change``, ``copies_before`` and ``copies_after``.

    A row is inserted if the earlier version lacks its key, deleted if the
    later one does, and changed otherwise. Rows without a key are inserted or
    deleted, as their copies grew or fell. Both tables have the same columns.
    """
    columns = before.columns
    sides = _copies(before, columns, "copies_before").unionByName(_copies(after, columns, "copies_after"), allowMissingColumns=True)
    rows = sides.groupBy(*columns).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("copies_before", "copies_after")]
    )
    keys = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        (F.max("copies_before") > 0).alias("was_there"), (F.max("copies_after") > 0).alias("is_there")
    )
    grew = F.col("copies_after") > F.col("copies_before")
    change = (
        F.when(F.col(key).isNull(), F.when(grew, "inserted").otherwise("deleted"))
        .when(~F.col("was_there"), "inserted")
        .when(~F.col("is_there"), "deleted")
        .otherwise("changed")
    )
    differing = rows.where(F.col("copies_before") != F.col("copies_after")).join(keys, key, "left")
    return differing.select(*columns, change.alias("change"), "copies_before", "copies_after")


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the earlier version, brought to the later one."""
    columns = copy.columns
    moved = changes.select(*columns, (F.col("copies_after") - F.col("copies_before")).alias("copies"))
    rows = _copies(copy, columns, "copies").unionByName(moved).groupBy(*columns).agg(F.sum("copies").alias("copies"))
    repeated = rows.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*columns)
