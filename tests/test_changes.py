"""Changes between table versions. The rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators.changes import apply_changes, table_changes

COLUMNS = "order_id long, name string, price double"


def versions(spark, seed):
    draw = random.Random(seed)
    rows = [(i, name, price) for i in (None, 1, 2, 3) for name in (None, "a", "A ") for price in (None, 0.0, float("nan"), 2.5)]
    return [spark.createDataFrame(draw.choices(rows, k=40), COLUMNS) for _ in range(2)]


def counted(rows):
    return sorted(map(str, rows.groupBy(*rows.columns).count().collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_turn_one_version_into_the_other(spark, seed):
    before, after = versions(spark, seed)
    changes = table_changes(before, after, "order_id")
    assert counted(apply_changes(before, changes)) == counted(after)
    back = table_changes(after, before, "order_id")
    swapped = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert sorted(swapped[r["change"]] for r in changes.collect()) == sorted(r["change"] for r in back.collect())


def test_equal_versions_and_empty_tables(spark):
    before, _ = versions(spark, 3)
    assert table_changes(before, before.repartition(3), "order_id").isEmpty()
    none = before.limit(0)
    assert table_changes(none, none, "order_id").isEmpty()
    assert {r["change"] for r in table_changes(none, before, "order_id").collect()} == {"inserted"}


def test_a_row_is_named_after_its_key(spark):
    before = spark.createDataFrame([(1, "a", 0.0), (2, "b", 1.0), (None, "c", 1.0), (4, "d", 1.0)], COLUMNS)
    after = spark.createDataFrame([(1, "a", -0.0), (2, "B", 1.0), (3, "b", 1.0), (None, "c", 1.0), (None, "c", 1.0)], COLUMNS)
    found = table_changes(before, after, "order_id").select("order_id", "name", "change", F.expr("copies_after - copies_before"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(2, "b", "changed", -1), (2, "B", "changed", 1), (3, "b", "inserted", 1), (4, "d", "deleted", -1), (None, "c", "inserted", 1)],
        key=str,
    )
