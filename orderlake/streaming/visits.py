"""Visits of users: runs of events with less than half an hour between them.

Two events in the same half hour always belong to one visit. So each
micro-batch of the event stream is reduced to one row per user and half hour,
which is all that is ever stored. Visits are put together from these rows when
the table is read: a late event finds its half hour, and may join two visits
into one, however late it comes. A user with a large share of all events has
no more rows than others with as many busy half hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderlake.tables import append_slices, current_slices

GAP_MINUTES = 30
_GAP_MICROS = GAP_MINUTES * 60_000_000
# Events older than the newest files by any time are read.
ANY_AGE = "36500d"


def _totals(events: Column, purchases: Column, value: Column, first: Column, last: Column) -> list[Column]:
    return [
        F.min(first).alias("first_at"),
        F.max(last).alias("last_at"),
        F.sum(events).alias("events"),
        F.sum(purchases).alias("purchases"),
        F.sum(value).alias("value"),
    ]


def busy_half_hours(events: DataFrame) -> DataFrame:
    """Events (user_id, ts, event_type, value) reduced to one row per user and half hour.

    Events without a user or time are left out. Times without a zone are UTC.
    """
    at = F.col("ts")
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        at = F.convert_timezone(F.lit("UTC"), F.current_timezone(), at).cast("timestamp")
    timed = events.dropna(subset=["user_id", "ts"]).withColumn("at", at)
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    slot = F.floor(F.unix_micros("at") / F.lit(_GAP_MICROS)).alias("slot")
    value = F.when(bought, F.col("value"))
    return timed.groupBy("user_id", slot).agg(*_totals(F.lit(1), bought.cast("long"), value, F.col("at"), F.col("at")))


def visits(half_hours: DataFrame) -> DataFrame:
    """One row per visit, from the half hours of any number of micro-batches."""
    stored = [F.col(name) for name in ("events", "purchases", "value", "first_at", "last_at")]
    merged = half_hours.groupBy("user_id", "slot").agg(*_totals(*stored))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    begins = merged.withColumn("begins", (pause >= _GAP_MICROS).cast("int"))
    numbered = begins.withColumn("visit", F.coalesce(F.sum("begins").over(in_order), F.lit(0)))
    return numbered.groupBy("user_id", "visit").agg(*_totals(*stored)).select(
        "user_id",
        F.col("first_at").alias("session_start"),
        F.col("last_at").alias("session_end"),
        F.col("events").alias("event_count"),
        "purchases",
        F.coalesce("value", F.lit(0.0)).alias("purchase_value"),
    )


class VisitTable:
    """The visits of a stream of event files, stored below ``folder``; ``events_path`` is a folder or pattern."""

    def __init__(self, spark: SparkSession, events_path: str, folder: str) -> None:
        self.spark, self.events_path, self.folder = spark, events_path, folder

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own rows.
        append_slices(busy_half_hours(batch).withColumn("batch_id", F.lit(batch_id)), f"{self.folder}/half_hours", ["batch_id"])

    def refresh(self, max_files_per_trigger: int | None = None) -> None:
        """Take in the event files that landed since the last refresh, then stop."""
        events = self.spark.readStream.schema(self.spark.read.parquet(self.events_path).schema).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            events = events.option("maxFilesPerTrigger", str(max_files_per_trigger))
        query = events.parquet(self.events_path).writeStream.foreachBatch(self._store)
        query.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    def sessions(self) -> DataFrame:
        """All visits so far."""
        return visits(current_slices(self.spark, f"{self.folder}/half_hours", ["batch_id"]))


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS begins FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM v GROUP BY user_id, visit
"""
