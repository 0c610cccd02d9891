"""Incremental refresh of the JSON order feed with Structured Streaming.

One refresh processes the files landed since the last one and stops
(``trigger(availableNow=True)``):

1. ``bronze_orders_stream``: new lines of new files, parsed, appended.
2. ``silver_orders_cleaned``: bronze rows passing the three drop rules,
   enriched and appended. ``silver_orders_quarantine`` gets the dropped rows
   with the rules broken, ``silver_rule_metrics`` the counts of each rule.
3. ``gold_daily_revenue_stream``: rewritten, either in full or only for the
   order dates the new silver rows touch.
4. Optional outputs fed by silver: a current-orders table keyed by order id,
   hourly windows, a watermarked daily table and per-day customer sketches.

Every streaming table is a Parquet file sink with its own durable checkpoint
and commit log, so a stopped or failed refresh resumes where it stopped
without losing or repeating a line. Side tables written per micro-batch are
versioned or appended as runs keyed by the micro-batch, so re-running a
batch after a failure leaves the same current rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.config import few_listing_tasks, temporary_setting
from orderlake.operators import approx, gold, quality
from orderlake.operators.audit import json_schema_inference
from orderlake.operators.duplicates import STREAM_ORDER
from orderlake.operators.enrich import STREAM_SILVER_COLUMNS, clean_feed_orders
from orderlake.functions.columns import utc_date
from orderlake.operators.merge import merge_into_current
from orderlake.schemas import (
    STREAM_BRONZE_TABLE,
    STREAM_GOLD_TABLE,
    STREAM_QUARANTINE_TABLE,
    STREAM_SILVER_TABLE,
)
from orderlake.sources.json_feed import (
    BRONZE_FEED_COLUMNS,
    LINE_SCHEMA,
    bronze_from_lines,
    feed_key_kinds,
    read_landed_feed,
)
from orderlake.tables import (
    Namespace,
    append_slices,
    current_slices,
    define_view,
    folder_query,
    point_slice_view,
    point_view,
    publish_table,
    restore_tables,
    stage_table,
    table_exists,
)

# Outputs a refresh can maintain besides bronze, silver, quarantine and gold.
OPTIONAL_OUTPUTS = ("category_ltv", "current_orders", "hourly", "watermarked_daily", "customer_sketches")

CURRENT_STREAM_TABLE = "orders_current_stream"
HOURLY_TABLE = "stream_hourly_revenue"
WATERMARKED_TABLE = "stream_watermarked_daily_revenue"
SKETCH_TABLE = "stream_daily_customer_sketches"
CATEGORY_TABLE = "gold_category_summary_stream"
RULE_METRICS_TABLE = "silver_rule_metrics"
RULE_METRICS_COLUMNS = ("batch_id", "input_rows", "kept_rows", "valid_order_id", "valid_quantity", "valid_price")
CUSTOMER_TABLE = "gold_customer_ltv_stream"
# Log, in the cleaned table's folder, of the times the table was rebuilt.
REBUILD_LOG = "rebuilds"

QUARANTINE_COLUMNS = (
    "file_name",
    "line_no",
    "order_id",
    "customer_id",
    "quantity",
    "unit_price",
    "order_timestamp",
    "_corrupt_record",
    "failed_rules",
)


# A century: files count whatever their modification time, so copies that keep
# an old one are read too. Spark remembers the name of every file it has seen
# for as long, about 200 bytes a file on the driver.
ANY_AGE = "36500d"


@dataclass
class FeedPipeline:
    """The streaming tables of one feed in one namespace.

    ``landing_path`` is the folder or glob of landed JSON files;
    ``landing_root`` is the folder file names are relative to. Checkpoints
    live under ``checkpoint_root`` (by default inside the namespace's folder),
    one per streaming table. ``location`` is the namespace's storage folder,
    needed when the session catalog does not remember it; the tables logged
    there are restored first. ``state_partitions`` sets how many state-store
    partitions a stateful stream gets when its checkpoint is first created;
    by default it is the session's shuffle partition count.
    ``max_bronze_files_per_trigger`` bounds the micro-batches of the streams
    that read the bronze table.
    """

    spark: SparkSession
    landing_path: str
    landing_root: str
    ns: Namespace
    checkpoint_root: str | None = None
    max_files_per_trigger: int | None = None
    gold_mode: str = "affected_dates"
    lateness: str = "3 days"
    max_file_age: str = ANY_AGE
    state_partitions: int | None = None
    location: str | None = None
    max_bronze_files_per_trigger: int | None = None

    def __post_init__(self):
        restore_tables(self.spark, self.ns, self.location)
        self.location = self.ns.location(self.spark)
        if self.checkpoint_root is None:
            self.checkpoint_root = f"{self.location}/_checkpoints"

    # ----------------------------------------------------------------- paths

    def data_path(self, table: str) -> str:
        return f"{self.location}/{table}/data"

    def checkpoint(self, table: str) -> str:
        return f"{self.checkpoint_root}/{table}"

    def _has_data(self, table: str) -> bool:
        try:
            return not self.spark.read.schema("order_id bigint").parquet(self.data_path(table)).isEmpty()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    # ----------------------------------------------------------- the streams

    def bronze_stream(self) -> DataFrame:
        lines = read_landed_feed(
            self.spark,
            self.landing_path,
            self.landing_root,
            stream=True,
            max_files_per_trigger=self.max_files_per_trigger,
            max_file_age=self.max_file_age,
        )
        return bronze_from_lines(lines)

    def _sink(
        self, df: DataFrame, table: str, partition_by: list[str] | None = None, stateful: bool = False
    ) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.data_path(table))
            .option("checkpointLocation", self.checkpoint(table))
            .trigger(availableNow=True)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.queryName(f"{self.ns.schema}_{table}")
        return self._start_stateful(writer) if stateful else writer.start()

    def start_bronze(self) -> StreamingQuery:
        return self._sink(self.bronze_stream(), STREAM_BRONZE_TABLE)

    @cached_property
    def _bronze_schema(self) -> StructType:
        """Taken from a frame without rows: a frame over the landed files would list them all."""
        return bronze_from_lines(self.spark.createDataFrame([], LINE_SCHEMA)).schema

    def _bronze_source(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._bronze_schema)
        if self.max_bronze_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_bronze_files_per_trigger))
        return reader.parquet(self.data_path(STREAM_BRONZE_TABLE))

    def silver_stream(self) -> DataFrame:
        return clean_feed_orders(quality.apply_drop_rules(self._bronze_source()), keep_arrival=True)

    def start_silver(self) -> StreamingQuery:
        """Append cleaned rows to silver, partitioned by order month.

        Month partitions keep files few per micro-batch while letting gold
        refreshes read only the months they recompute. Above them,
        ``generation`` counts the rebuilds before the rows were written.
        """
        generation, _ = self._last_rebuild()
        silver = self.silver_stream().withColumns(
            {"generation": F.lit(generation), "order_month": F.trunc("order_date", "month")}
        )
        return self._sink(silver, STREAM_SILVER_TABLE, ["generation", "order_month"])

    def start_quarantine(self) -> StreamingQuery:
        dropped = quality.dropped_rows(self._bronze_source()).select(*QUARANTINE_COLUMNS)
        return self._sink(dropped, STREAM_QUARANTINE_TABLE)

    @cached_property
    def _silver_schema(self) -> StructType:
        bronze = self.spark.createDataFrame([], self._bronze_schema)
        schema = clean_feed_orders(quality.apply_drop_rules(bronze), keep_arrival=True).schema
        return schema.add("generation", "integer").add("order_month", "date")

    def _silver_source(self) -> DataFrame:
        return self.spark.readStream.schema(self._silver_schema).parquet(self.data_path(STREAM_SILVER_TABLE))

    def silver_batch(self) -> DataFrame:
        """All committed silver rows, read in batch; ``order_month`` is a partition column.

        After a rebuild these are the rebuilt rows and those streamed since.
        """
        generation, rebuilt = self._last_rebuild()
        reader = self.spark.read.schema(self._silver_schema)
        streamed = reader.parquet(self.data_path(STREAM_SILVER_TABLE)).where(F.col("generation") == generation)
        return streamed.unionByName(reader.parquet(rebuilt)) if rebuilt else streamed

    # --------------------------------------------------------------- rebuilds

    def _last_rebuild(self) -> tuple[int, str | None]:
        """How often silver was rebuilt, and the folder of the latest rebuilt rows."""
        log = self.spark.read.schema("generation int, path string")
        try:
            last = log.parquet(f"{self.location}/{STREAM_SILVER_TABLE}/{REBUILD_LOG}").agg(
                F.max(F.struct("generation", "path")).alias("last")
            )
            found = last.first()["last"]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return 0, None
            raise
        return (found["generation"], found["path"]) if found else (0, None)

    def rebuild_silver(self) -> None:
        """Replace the rows of the cleaned table by those of every line landed so far.

        A refresh first brings all landed files into bronze, from which the
        rows are built anew. The streams' checkpoints stay as they are, so
        later refreshes add only lines landed since. Rows streamed before the
        rebuild stay on storage but are read no more. Daily gold is recomputed,
        and so are the category and customer tables if the feed has them; the
        other optional outputs keep what they took from the earlier rows. No
        other refresh may run meanwhile. If a rebuild dies, run it again.
        """
        self.refresh()
        if not self._ready(STREAM_SILVER_TABLE):
            return
        bronze = self.spark.read.schema(self._bronze_schema).parquet(self.data_path(STREAM_BRONZE_TABLE))
        rows = clean_feed_orders(quality.apply_drop_rules(bronze), keep_arrival=True)
        rows = rows.withColumn("order_month", F.trunc("order_date", "month"))
        staged = stage_table(self.spark, rows, self.ns, STREAM_SILVER_TABLE, partition_by=["order_month"])
        generation = self._last_rebuild()[0] + 1
        entry = self.spark.createDataFrame([(generation, staged.path)], "generation int, path string")
        entry.write.mode("append").parquet(f"{self.location}/{STREAM_SILVER_TABLE}/{REBUILD_LOG}")
        self.publish_views()
        self.refresh_gold_full()
        if table_exists(self.spark, self.ns, CATEGORY_TABLE):
            self.refresh_category_and_customers()

    def _foreach(self, df: DataFrame, table: str, fn, mode: str = "append") -> StreamingQuery:
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(fn)
            .option("checkpointLocation", self.checkpoint(table))
            .trigger(availableNow=True)
            .queryName(f"{self.ns.schema}_{table}")
        )
        return self._start_stateful(writer) if mode == "update" else writer.start()

    def _start_stateful(self, writer) -> StreamingQuery:
        """Start a stateful query with ``state_partitions`` state-store partitions.

        The count is fixed in the checkpoint when the query first runs; the
        session setting is changed only while the query starts.
        """
        if not self.state_partitions:
            return writer.start()
        with temporary_setting(self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)):
            return writer.start()

    # ----------------------------------------------------------------- gold

    def _recompute_dates(self, batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select("order_date").distinct().collect()]
        if not dates:
            return
        known = [d for d in dates if d is not None]
        affected = F.coalesce(F.col("order_date").isin(known), F.lit(False)) if known else F.lit(False)
        if len(known) < len(dates):
            affected = affected | F.col("order_date").isNull()
        months = sorted({d.replace(day=1) for d in known})
        silver = self.silver_batch()
        in_months = F.col("order_month").isin(months) if months else F.lit(False)
        if len(known) < len(dates):
            in_months = in_months | F.col("order_month").isNull()
        recomputed = gold.daily_revenue(silver.where(in_months).where(affected), sort=False)
        if table_exists(self.spark, self.ns, STREAM_GOLD_TABLE):
            kept = self.table(STREAM_GOLD_TABLE).where(~affected)
            recomputed = kept.unionByName(recomputed)
        publish_table(
            self.spark,
            recomputed,
            self.ns,
            STREAM_GOLD_TABLE,
            keep_schema=True,
            comment="Revenue and orders of each day of the feed",
            properties={"quality": "gold"},
        )

    def start_gold_incremental(self) -> StreamingQuery:
        """Recompute only the gold dates that each batch of new silver rows touches.

        The dates of one micro-batch are bounded by the calendar, so they are
        gathered on the driver; silver is read only for their months
        (partition pruning) and only those gold rows are replaced. Gold holds
        one row per date, so the new version copies the untouched rows.
        """
        return self._foreach(self._silver_source(), STREAM_GOLD_TABLE, self._recompute_dates)

    def refresh_gold_full(self) -> DataFrame:
        """Recompute daily gold over all silver rows and replace the table."""
        rows = gold.daily_revenue(self.silver_batch(), sort=False)
        return publish_table(
            self.spark,
            rows,
            self.ns,
            STREAM_GOLD_TABLE,
            keep_schema=True,
            comment="Revenue and orders of each day of the feed",
            properties={"quality": "gold"},
        )

    def refresh_category_and_customers(self) -> None:
        silver = self.silver_batch()
        publish_table(
            self.spark, gold.category_summary(silver, sort=False), self.ns, CATEGORY_TABLE, keep_schema=True,
            properties={"quality": "gold"},
        )
        publish_table(
            self.spark, gold.customer_ltv(silver, sort=False), self.ns, CUSTOMER_TABLE, keep_schema=True,
            properties={"quality": "gold"},
        )

    # ------------------------------------------------------- optional outputs

    def _merge_current(self, batch: DataFrame, batch_id: int) -> None:
        path = self.data_path(CURRENT_STREAM_TABLE)
        merge_into_current(self.spark, batch.drop("generation", "order_month"), path, STREAM_ORDER)
        if not table_exists(self.spark, self.ns, CURRENT_STREAM_TABLE):
            point_slice_view(
                self.spark, self.ns, CURRENT_STREAM_TABLE, path, ["id_block"],
                list(STREAM_SILVER_COLUMNS) + ["arrived_at"], "Current version of each order", {"quality": "silver"},
            )

    def start_current_orders(self) -> StreamingQuery:
        return self._foreach(self._silver_source(), CURRENT_STREAM_TABLE, self._merge_current)

    def _merge_hours(self, batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_orders",
            "revenue",
            "units",
        )
        if table_exists(self.spark, self.ns, HOURLY_TABLE):
            stored = self.table(HOURLY_TABLE)
            updated = stored.join(updated.select("window_start"), "window_start", "left_anti").unionByName(updated)
        publish_table(
            self.spark, updated, self.ns, HOURLY_TABLE, comment="Hourly revenue windows", properties={"quality": "gold"}
        )

    def start_hourly(self) -> StreamingQuery:
        """One-hour event-time windows, updated as each refresh adds rows.

        No watermark: late rows are never dropped. The state holds one row
        per clock hour, so it grows with the calendar, not with the orders.
        """
        silver = self._silver_source().where(F.col("order_timestamp").isNotNull())
        hours = silver.groupBy(F.window("order_timestamp", "1 hour")).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        return self._foreach(hours, HOURLY_TABLE, self._merge_hours, mode="update")

    def start_watermarked_daily(self) -> StreamingQuery:
        """Daily revenue finalised once per day after ``lateness``; later rows are dropped."""
        silver = self._silver_source().where(F.col("order_timestamp").isNotNull())
        days = (
            silver.withWatermark("order_timestamp", self.lateness)
            .groupBy(F.window("order_timestamp", "1 day"))
            .agg(
                F.count(F.lit(1)).alias("total_orders"),
                F.sum("total_amount").alias("daily_revenue"),
                F.avg("total_amount").alias("avg_order_value"),
                F.approx_count_distinct("customer_id", approx.DISTINCT_RSD).alias("est_unique_customers"),
            )
            .select(
                utc_date(F.col("window.start")).alias("order_date"),
                "total_orders",
                "daily_revenue",
                "avg_order_value",
                "est_unique_customers",
            )
        )
        return self._sink(days, WATERMARKED_TABLE, stateful=True)

    def _append_sketches(self, batch: DataFrame, batch_id: int) -> None:
        sketches = approx.daily_customer_sketches(batch).withColumn("batch_id", F.lit(batch_id))
        append_slices(sketches, self.data_path(SKETCH_TABLE), ["batch_id"])

    def start_customer_sketches(self) -> StreamingQuery:
        return self._foreach(self._silver_source(), SKETCH_TABLE, self._append_sketches)

    # ------------------------------------------------------------ the refresh

    def _await(self, queries: list[StreamingQuery]) -> None:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def _count_rules(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(*quality.rule_count_columns()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_slices(counts, self.data_path(RULE_METRICS_TABLE), ["batch_id"])

    def start_rule_metrics(self) -> StreamingQuery:
        """Count the rows that each drop rule removes, one stored row for each micro-batch of bronze rows.

        The counts are a table of their own checkpoint: a batch that died is
        counted again and replaces its own row, so none is missed or doubled.
        Only the columns that the rules name are read.
        """
        return self._foreach(self._bronze_source(), RULE_METRICS_TABLE, self._count_rules)

    def rule_metrics(self) -> DataFrame:
        """Input and kept rows of each micro-batch of bronze rows, and the rows that break each drop rule."""
        return current_slices(self.spark, self.data_path(RULE_METRICS_TABLE), ["batch_id"]).select(*RULE_METRICS_COLUMNS)

    def refresh(self, outputs: tuple[str, ...] = ()) -> None:
        """Process the files landed since the last refresh, then stop.

        Streams that read the same upstream table run at the same time; each
        waits only for the table it reads. Tables recomputed in full are
        rewritten only when silver took in new rows, so a refresh with no new
        file changes no table.
        """
        with few_listing_tasks(self.spark):
            self._refresh(outputs)

    def _refresh(self, outputs: tuple[str, ...]) -> None:
        self._await([self.start_bronze()])
        if not self._ready(STREAM_BRONZE_TABLE):
            return
        self._await([self.start_silver(), self.start_quarantine(), self.start_rule_metrics()])
        if not self._ready(STREAM_SILVER_TABLE):
            return
        starts = {
            "current_orders": self.start_current_orders,
            "hourly": self.start_hourly,
            "watermarked_daily": self.start_watermarked_daily,
            "customer_sketches": self.start_customer_sketches,
        }
        queries = [starts[o]() for o in outputs if o in starts]
        if self.gold_mode == "affected_dates":
            queries.append(self.start_gold_incremental())
        else:
            queries.append(self._after_silver(f"{STREAM_GOLD_TABLE}_full", self.refresh_gold_full))
        if "category_ltv" in outputs:
            queries.append(self._after_silver(CATEGORY_TABLE, self.refresh_category_and_customers))
        self._await(queries)
        self.publish_views()

    def _after_silver(self, name: str, recompute) -> StreamingQuery:
        """Run ``recompute`` if silver has rows it has not seen.

        Its own checkpoint remembers which, so a refresh that died between
        silver and this step is made up for by the next one.
        """
        return self._foreach(self._silver_source(), name, lambda batch, batch_id: recompute())

    def _ready(self, table: str) -> bool:
        """Whether a streaming table has committed rows; cheap once its view exists."""
        if table_exists(self.spark, self.ns, table):
            return True
        if not self._has_data(table):
            return False
        self.publish_views()
        return True

    # ----------------------------------------------------------------- views

    def _view(self, table: str, columns: list[str] | None, comment: str, layer: str) -> None:
        """Create the view once; it reads the committed files at query time."""
        if table_exists(self.spark, self.ns, table) or not self._has_data(table):
            return
        schema: StructType = self.spark.read.parquet(self.data_path(table)).schema
        if columns:
            schema = StructType([schema[c] for c in columns])
        point_view(self.spark, self.ns, table, self.data_path(table), schema, comment, {"quality": layer})

    def _silver_view(self) -> None:
        """The cleaned table's view: rows streamed since the latest rebuild, and the rebuilt ones."""
        name = STREAM_SILVER_TABLE
        generation, rebuilt = self._last_rebuild()
        if table_exists(self.spark, self.ns, name):
            stored = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.ns.table(name)}").collect()}
            if stored.get("generation") == str(generation):
                return
        elif not self._has_data(name):
            return
        columns = self._silver_schema
        columns = StructType([columns[c] for c in (*STREAM_SILVER_COLUMNS, "arrived_at")])
        query = f"{folder_query(self.data_path(name), columns)} WHERE `generation` = {generation}"
        if rebuilt:
            query += f" UNION ALL {folder_query(rebuilt, columns)}"
        define_view(
            self.spark, self.ns, name, query, "Feed orders that pass every drop rule, enriched",
            {"quality": "silver", "generation": str(generation)},
        )

    def publish_views(self) -> None:
        """Catalog views over the committed rows of each streaming table."""
        bronze_cols = list(BRONZE_FEED_COLUMNS) + ["arrived_at"]
        self._view(STREAM_BRONZE_TABLE, bronze_cols, "One row per line of the landed feed files", "bronze")
        self._silver_view()
        self._view(STREAM_QUARANTINE_TABLE, None, "Orders removed by the drop rules", "quarantine")
        self._view(WATERMARKED_TABLE, None, "Daily revenue finalised after the lateness bound", "gold")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.ns.table(name))

    def customer_estimates(self) -> DataFrame:
        """Estimated distinct customers and exact orders per date, from the merged sketches."""
        return approx.merge_daily_sketches(current_slices(self.spark, self.data_path(SKETCH_TABLE), ["batch_id"]))

    def save_inferred_schema(self) -> DataFrame | None:
        """Infer the feed's field types from the files landed so far and keep them by the checkpoints.

        A saved inference is reused on later refreshes, so the types are
        decided once. Returns None while no file has landed yet.
        """
        path = f"{self.checkpoint_root}/feed_schema"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            pass
        try:
            with few_listing_tasks(self.spark):
                lines = read_landed_feed(self.spark, self.landing_path, self.landing_root)
            inferred = json_schema_inference(feed_key_kinds(lines))
        except AnalysisException:
            return None
        inferred.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
