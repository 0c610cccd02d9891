"""A bronze table of the JSON feed with a column for every key the feed has ever had.

The schema is inferred from the lines themselves and grows between refreshes.
Values are stored as text beside the saved schema, and get their type when
they are read, so a column whose type widens later loses no value.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import few_listing_tasks
from orderlake.functions.json_values import JSON_OPTIONS, OBJECT_TEXT, holds_one_value, is_blank
from orderlake.operators.audit import inferred_type
from orderlake.sources.json_feed import feed_key_kinds, read_landed_feed
from orderlake.streaming.feed import ANY_AGE
from orderlake.tables import RUN_LOG, SLICE_RUN, append_slices

LINE_KEYS = "file_name string, line_no int, arrived_at timestamp"


def column_name(field: str) -> str:
    """The stored column of a JSON key; keys that differ only in case get different ones."""
    if re.fullmatch("[a-z][a-z0-9_]*", field):
        return f"field_{field}"
    return f"other_{hashlib.sha256(field.encode()).hexdigest()[:16]}"


class AllFieldsTable:
    """The table in ``folder``, filled from the files landed under ``landing_path``.

    The feed's distinct keys are held on the driver, one column each.
    """

    def __init__(self, spark: SparkSession, landing_path: str, landing_root: str, folder: str):
        self.spark, self.landing_path, self.landing_root, self.folder = spark, landing_path, landing_root, folder

    def saved_schema(self) -> dict[str, str]:
        """Type of each key seen so far, from the kinds of value it had."""
        try:
            kinds = self.spark.read.schema("field_name string, value_kind string").parquet(f"{self.folder}/schema")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        types = kinds.groupBy("field_name").agg(inferred_type(F.collect_set("value_kind")).alias("type"))
        return {r["field_name"]: r["type"] for r in types.collect()}

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        """Add the batch's new keys to the saved schema, then store its rows with that schema."""
        # Logging a kind twice changes nothing, so a batch may be run again after a failure.
        kinds = feed_key_kinds(lines).select("field_name", "value_kind").distinct()
        kinds.write.mode("append").parquet(f"{self.folder}/schema")
        body = F.col("body")
        is_object = body.rlike(OBJECT_TEXT) & holds_one_value(body)
        values = F.when(is_object, F.from_json(body, "MAP<STRING, STRING>", JSON_OPTIONS))
        parsed = lines.where(~is_blank("body")).withColumn("values", values)
        columns = [F.col("values").getItem(field).alias(column_name(field)) for field in self.saved_schema()]
        rows = parsed.select("file_name", "line_no", "arrived_at", *columns, F.lit(batch_id).alias("batch_id"))
        append_slices(rows, f"{self.folder}/rows", ["batch_id"])

    def refresh(self) -> None:
        """Store the files landed since the last refresh, then stop."""
        lines = read_landed_feed(
            self.spark, self.landing_path, self.landing_root, stream=True, max_file_age=ANY_AGE
        )
        query = (
            lines.writeStream.foreachBatch(self._store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
        )
        with few_listing_tasks(self.spark):
            query.start().awaitTermination()

    def rows(self) -> DataFrame:
        """All stored rows, values as text; a column is NULL in rows older than its key."""
        columns = "".join(f", {column_name(field)} string" for field in self.saved_schema())
        path = f"{self.folder}/rows"
        stored = self.spark.read.schema(f"{LINE_KEYS}{columns}, batch_id bigint, {SLICE_RUN} bigint").parquet(path)
        complete = self.spark.read.schema(f"{SLICE_RUN} bigint").parquet(f"{path}/{RUN_LOG}")
        runs = stored.select("batch_id", SLICE_RUN).distinct().join(complete, SLICE_RUN, "left_semi")
        latest = runs.groupBy("batch_id").agg(F.max(SLICE_RUN).alias(SLICE_RUN))
        # Joined by shuffle, all rows of a micro-batch would meet in one task.
        return stored.join(F.broadcast(latest), ["batch_id", SLICE_RUN], "left_semi").drop("batch_id", SLICE_RUN)

    def fields(self) -> DataFrame:
        """Each key with its type and the rows that hold a value for it.

        A key whose integers do not all fit 64 bits has the type string.
        """
        schema = self.saved_schema()
        if not schema:
            return self.spark.createDataFrame([], "field_name string, field_type string, filled_rows bigint")
        measures = []
        for field, kind in schema.items():
            column = F.col(column_name(field))
            too_large = F.count_if(column.isNotNull() & column.try_cast("bigint").isNull()) > 0
            field_type = F.when(too_large, "string").otherwise(kind) if kind == "bigint" else F.lit(kind)
            measures.append(
                F.struct(
                    F.lit(field).alias("field_name"),
                    field_type.alias("field_type"),
                    F.count(column).alias("filled_rows"),
                )
            )
        return self.rows().agg(F.array(*measures).alias("fields")).select(F.inline("fields"))
