"""The bronze table whose schema grows with the feed. The lines are made up."""

from __future__ import annotations

import os

from orderlake.config import temporary_setting
from orderlake.streaming.all_fields import AllFieldsTable


def test_new_keys_and_wider_types_lose_no_value(spark, work_dir):
    landing = f"{work_dir}/landing"
    os.makedirs(landing)
    table = AllFieldsTable(spark, landing, landing, f"{work_dir}/table")
    refreshes = [
        ['{"id": 1, "price": 2, "big": 1}', '{"id": 2, "price": null}', "no object", '{"id": 8}{"id": 9}'],
        ['{"id": 3, "price": 2.5, "Id": true, "big": 99999999999999999999}', "", '{"id": 3, "a b": null}'],
        ['{"id": 4, "price": NaN, "tags": [1]}'],
    ]
    for number, lines in enumerate(refreshes):
        with open(f"{landing}/{number}.json", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
        table.refresh()
    assert {tuple(r) for r in table.fields().collect()} == {
        ("id", "bigint", 5),
        ("price", "double", 3),
        ("big", "string", 2),
        ("Id", "boolean", 1),
        ("a b", "string", 0),
        ("tags", "string", 1),
    }
    assert table.rows().count() == 7


def test_rows_are_read_where_they_lie(spark, work_dir):
    landing = f"{work_dir}/landing_once"
    os.makedirs(landing)
    with open(f"{landing}/a.json", "w", encoding="utf-8") as file:
        file.write('{"id": 1}\n')
    table = AllFieldsTable(spark, landing, landing, f"{work_dir}/table_once")
    table.refresh()
    # As for a table too large to be broadcast.
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = table.rows()._jdf.queryExecution().executedPlan().toString()
    assert next(line for line in plan.splitlines() if "Join " in line).strip(" +-:").startswith("BroadcastHashJoin")
