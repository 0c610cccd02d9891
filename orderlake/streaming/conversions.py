"""Clicks that led to a purchase: a join of two event streams within a span of time.

Both streams carry a watermark, and the slower one decides which events are too
old to match and are forgotten. So neither stream loses matches when the other
runs ahead of it. Events may arrive out of order by up to the lateness allowed;
later ones match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderlake.streaming.visits import ANY_AGE

WITHIN_HOURS = 24
LATENESS = "1 day"
_SPAN_MICROS = WITHIN_HOURS * 3_600_000_000


class ConversionTable:
    """Pairs of a click and a purchase of the same user at most a day later, kept below ``folder``.

    The paths are folders or patterns of event files (event_id, ts, user_id,
    event_type, value); both streams may read the same files. Times without a
    zone are UTC. Every pair is kept, so repeated events pair each time.
    """

    def __init__(self, spark: SparkSession, clicks_path: str, purchases_path: str, folder: str, lateness: str = LATENESS) -> None:
        self.spark, self.folder, self.lateness = spark, folder, lateness
        self.clicks_path, self.purchases_path = clicks_path, purchases_path

    def _events(self, path: str, kind: str, at: str) -> DataFrame:
        """One kind of event with its time as ``at``, and the number of its day-long slot."""
        schema = self.spark.read.parquet(path).schema
        events = self.spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(path)
        time = F.col("ts")
        if isinstance(schema["ts"].dataType, TimestampNTZType):
            time = F.convert_timezone(F.lit("UTC"), F.current_timezone(), time).cast("timestamp")
        timed = events.where(F.col("event_type") == kind).dropna(subset=["user_id", "ts"]).withColumn(at, time)
        return timed.withWatermark(at, self.lateness).withColumn("slot", F.floor(F.unix_micros(at) / F.lit(_SPAN_MICROS)))

    def _pairs(self) -> DataFrame:
        clicks = self._events(self.clicks_path, "click", "clicked_at")
        # A purchase lies in the click's slot or the next, so a busy user's events are spread over slots.
        clicks = clicks.select(
            F.col("event_id").alias("click_id"),
            F.col("user_id").alias("clicker"),
            "clicked_at",
            F.explode(F.array("slot", F.col("slot") + 1)).alias("click_slot"),
        )
        purchases = self._events(self.purchases_path, "purchase", "purchased_at").select(
            F.col("event_id").alias("purchase_id"), "user_id", "purchased_at", F.col("value").alias("purchase_value"), "slot"
        )
        in_time = F.expr(f"purchased_at >= clicked_at AND purchased_at <= clicked_at + INTERVAL {WITHIN_HOURS} HOURS")
        joined = clicks.join(purchases, (F.col("clicker") == F.col("user_id")) & (F.col("click_slot") == F.col("slot")) & in_time)
        return joined.select("click_id", "purchase_id", "user_id", "clicked_at", "purchased_at", "purchase_value")

    def refresh(self) -> None:
        """Take in the events that landed since the last refresh, then stop."""
        query = self._pairs().writeStream.format("parquet").option("path", f"{self.folder}/pairs")
        query.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    def conversions(self) -> DataFrame:
        """All pairs so far."""
        return self.spark.read.parquet(f"{self.folder}/pairs")


CLICK_CONVERSIONS_SQL = """
SELECT c.event_id AS click_id, p.event_id AS purchase_id, c.user_id, c.ts AS clicked_at, p.ts AS purchased_at, p.value AS purchase_value
FROM events c JOIN events p ON p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOURS
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""
