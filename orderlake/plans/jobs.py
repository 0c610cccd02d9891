"""Runnable jobs, one per published table or report.

Each job takes a session and ``data_dir``, the folder holding the landed
tables (``order_batch``, ``order_json_lines``, ``order_csv_lines`` as
Parquet), and returns the job's result as a DataFrame. Jobs that publish
tables write them into a fresh namespace below the session's shared
checkpoint folder, so reruns never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from orderlake.config import parts_for_rows, shared_work_dir, unique_name
from orderlake.operators import approx, audit, corrections, customers, duplicates, forecast, gold, quality, related, reports
from orderlake.operators.enrich import clean_feed_orders, enrich_orders, to_silver
from orderlake.operators.merge import merge_current_orders
from orderlake.plans.batch_etl import build_silver, load_bronze, publish_gold, run_batch, run_with_quarantine
from orderlake.plans.daily_load import load_landing_day
from orderlake.schemas import STREAM_QUARANTINE_TABLE, STREAM_SILVER_TABLE
from orderlake.sources.batch_orders import file_date, read_batch_orders, read_landed_batch
from orderlake.sources.csv_exports import bad_csv_lines, loaded_csv_orders, parse_csv_lines
from orderlake.sources.json_feed import (
    bronze_from_lines,
    corrupt_feed_lines,
    feed_key_kinds,
    read_feed_line_table,
)
from orderlake.streaming.conversions import ConversionTable
from orderlake.streaming.visits import VisitTable
from orderlake.tables import Namespace, point_view, publish_table, stage_table, table_exists


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scratch_namespace(spark: SparkSession, prefix: str = "orderlake") -> Namespace:
    """A new one-shot schema stored below the session's shared checkpoint folder.

    Nothing reopens it in a later session, so its view definitions are not logged.
    """
    name = unique_name(prefix)
    ns = Namespace("spark_catalog", name, log_views=False)
    ns.ensure(spark, f"{shared_work_dir(spark)}/{name}")
    return ns


def batch_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the landed batch orders, with ``source_file`` kept."""
    return enrich_orders(read_landed_batch(spark, table_path(data_dir, "order_batch")))


# ---------------------------------------------------------------- batch layers


def batch_bronze_ingest(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Bronze rows as loaded: order columns plus one load stamp.

    The rows are written, then checked. Violations are raised with
    ``raise_on_failure`` and logged otherwise; the table keeps the rows.
    """
    ns = scratch_namespace(spark)
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    return load_bronze(spark, orders, ns, raise_on_failure=raise_on_failure).table


def batch_silver_transform(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Silver rows built from bronze: amount, UTC date and hour, category, run stamp.

    Negative amounts are raised with ``raise_on_failure`` and logged otherwise.
    """
    ns = scratch_namespace(spark)
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    bronze = load_bronze(spark, orders, ns, raise_on_failure=False)
    return build_silver(spark, bronze.table, ns, raise_on_failure=raise_on_failure).table


def _gold_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ns = scratch_namespace(spark)
    silver = to_silver(read_batch_orders(spark, table_path(data_dir, "order_batch")))
    return publish_gold(spark, silver, ns, only=table)[0].table


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily revenue table and return it by date, NULL first."""
    return _gold_job(spark, data_dir, "gold_daily_revenue").orderBy(F.col("order_date").asc_nulls_first())


def gold_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category summary and return it by revenue, highest first."""
    return _gold_job(spark, data_dir, "gold_category_summary").orderBy(
        F.col("total_revenue").desc_nulls_last(), "product_category"
    )


def gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer lifetime value and return it by spend, highest first."""
    return _gold_job(spark, data_dir, "gold_customer_ltv").orderBy(
        F.col("lifetime_value").desc_nulls_last(), "customer_id"
    )


def batch_etl_run(
    spark: SparkSession, data_dir: str, catalog: str = "spark_catalog", schema: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold into ``catalog.schema`` and report table sizes."""
    ns = Namespace(catalog, schema) if schema else scratch_namespace(spark)
    if schema:
        ns.ensure(spark)
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    return run_batch(spark, orders, ns, raise_on_failure=False)


def batch_quarantine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold from the good rows, set the others aside, and report each table's size."""
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    return run_with_quarantine(spark, orders, scratch_namespace(spark))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and pass or fail of the bronze and silver checks, in one pass."""
    return quality.batch_quality_checks(to_silver(read_batch_orders(spark, table_path(data_dir, "order_batch"))))


def required_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows per required order column."""
    return quality.required_column_nulls(read_batch_orders(spark, table_path(data_dir, "order_batch")))


def write_silver_by_date(silver: DataFrame, ns: Namespace, name: str = "silver_orders_by_date") -> DataFrame:
    """Publish silver as a table stored with one folder per order date.

    Rows with a NULL date get their own folder and read back with a NULL
    date. Each write is a new version of the table, so writing the same input
    again leaves the same rows. Returns the rows read back from the table.
    """
    spark = silver.sparkSession
    published = publish_table(spark, silver, ns, name, partition_by=["order_date"], properties={"quality": "silver"})
    return published.select(*silver.columns)


def silver_date_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows written partitioned by order date and read back."""
    run_time = dt.datetime.now(dt.timezone.utc)
    silver = to_silver(read_batch_orders(spark, table_path(data_dir, "order_batch")), run_time)
    return write_silver_by_date(silver, scratch_namespace(spark))


def gold_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders and revenue of silver and of each batch gold table."""
    return gold.totals_consistency(to_silver(read_batch_orders(spark, table_path(data_dir, "order_batch"))))


def batch_daily_partition_load(
    spark: SparkSession, data_dir: str, day: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Load one landing day into a bronze table partitioned by load date.

    ``day`` defaults to the latest landing day in the data. Only that day's
    slice is replaced; loading it again leaves the same rows.
    """
    landed = read_landed_batch(spark, table_path(data_dir, "order_batch"))
    if day is None:
        day = str(landed.agg(F.max(file_date())).first()[0])
    folder = f"{shared_work_dir(spark)}/{unique_name('bronze_by_day')}"
    return load_landing_day(landed, day, folder, raise_on_failure=raise_on_failure)


# ------------------------------------------------------------- batch reports


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and units per day and product category, for category trends."""
    return reports.daily_category_revenue(batch_silver_rows(spark, data_dir))


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, mean order value and distinct customers per UTC hour of day."""
    return reports.hourly_order_profile(batch_silver_rows(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, mean order value and exact distinct customers per calendar month."""
    return reports.monthly_revenue(batch_silver_rows(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, units and mean unit price per raw product name, with its category."""
    return reports.product_summary(batch_silver_rows(spark, data_dir))


def customer_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per customer and product category, for segment reporting."""
    return reports.customer_category_revenue(batch_silver_rows(spark, data_dir))


def top_customers_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest historical spend, ranked."""
    return reports.top_customers_by_ltv(batch_silver_rows(spark, data_dir))


def new_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers placing their first order each day, with the running total acquired."""
    return reports.new_customers_per_day(read_batch_orders(spark, table_path(data_dir, "order_batch")))


def monthly_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue of each first-order-month cohort in each later month."""
    return reports.monthly_cohort_revenue(batch_silver_rows(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its trailing seven-day mean and running total."""
    return reports.daily_revenue_trend(batch_silver_rows(spark, data_dir))


def negative_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose amount is below zero (the silver check's violations), with their file."""
    return reports.negative_amount_rows(batch_silver_rows(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found in more than one row, with row, version and file counts."""
    return duplicates.duplicate_order_ids(read_landed_batch(spark, table_path(data_dir, "order_batch")))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated exactly in all six order columns, with copies and file counts."""
    return duplicates.exact_duplicate_rows(read_landed_batch(spark, table_path(data_dir, "order_batch")))


def category_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names the exact category rule sends to Other, with volume and near matches."""
    return reports.category_mapping_coverage(batch_silver_rows(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names equal up to case, edge white space or Unicode form, grouped."""
    return duplicates.product_name_variants(read_batch_orders(spark, table_path(data_dir, "order_batch")))


def batch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch file: rows, NULL ids, negative amounts and order-date span against its day."""
    return audit.batch_file_audit(batch_silver_rows(spark, data_dir))


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per day from a HyperLogLog sketch."""
    return approx.approx_daily_unique_customers(batch_silver_rows(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order amount per category."""
    return approx.order_value_quantiles(batch_silver_rows(spark, data_dir))


def ltv_distribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles and 99th percentile of customer lifetime value."""
    return approx.ltv_distribution_quantiles(batch_silver_rows(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the four weeks after the last order date."""
    daily = gold.daily_revenue(batch_silver_rows(spark, data_dir))
    return forecast.forecast_daily_revenue(daily)


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows priced over ten times, or under a tenth of, their product's median price."""
    return corrections.price_outlier_rows(read_landed_batch(spark, table_path(data_dir, "order_batch")))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue as loaded, and with each order counted once in its latest version."""
    return corrections.revenue_restatement(read_landed_batch(spark, table_path(data_dir, "order_batch")))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, order count and spend of each customer, scored from 1 to 5."""
    landed = read_landed_batch(spark, table_path(data_dir, "order_batch"))
    measures = stage_table(spark, customers.customer_measures(landed), scratch_namespace(spark), "customer_measures")
    return customers.rfm_scores(measures.read(spark))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customers buy, with how much more often than chance."""
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    baskets = stage_table(spark, customers.customer_baskets(orders), scratch_namespace(spark), "customer_baskets")
    return customers.products_bought_together(baskets.read(spark))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products for each customer that buyers of the same products buy."""
    ns = scratch_namespace(spark)
    orders = read_batch_orders(spark, table_path(data_dir, "order_batch"))
    bought = stage_table(spark, customers.customer_products(orders), ns, "customer_products").read(spark)
    baskets = bought.groupBy("basket").agg(F.first("products").alias("products"), F.count(F.lit(1)).alias("customers"))
    baskets = stage_table(spark, baskets, ns, "customer_baskets").read(spark)
    together = stage_table(spark, customers.products_bought_together(baskets), ns, "products_bought_together")
    numbers = stage_table(spark, customers.product_numbers(baskets), ns, "product_numbers").read(spark)
    links = stage_table(spark, customers.product_links(together.read(spark), numbers), ns, "product_links").read(spark)
    return customers.product_recommendations(bought, baskets, links, numbers)


def silver_upsert_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed batch files into the current-orders table keyed by order id."""
    ns = scratch_namespace(spark)
    landed = read_landed_batch(spark, table_path(data_dir, "order_batch"))
    return merge_current_orders(spark, landed, ns)


def _current_batch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_landed_batch(spark, table_path(data_dir, "order_batch"))
    return duplicates.latest_by_key(landed, "order_id", duplicates.BATCH_VERSION_ORDER)


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned order with the purchase it most likely returns, so that refunds follow the price paid."""
    return related.returns_matched_to_purchases(_current_batch_orders(spark, data_dir))


def double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that repeat the same customer's order for a product within an hour, to check before they ship."""
    return related.double_order_suspects(_current_batch_orders(spark, data_dir))


def monthly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by month and product category with subtotals and a grand total."""
    silver = batch_silver_rows(spark, data_dir)
    report = reports.monthly_category_report(silver)
    comment = "Revenue by month and category with totals"
    with parts_for_rows(spark, silver.count()):
        return publish_table(
            spark, report, scratch_namespace(spark), "gold_monthly_category_report", comment=comment, properties={"quality": "gold"}
        )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events as a stream and return each user's visits with the purchases made in them."""
    # Streams read folders and patterns; the pattern also finds a table that is a single file.
    visits = VisitTable(spark, table_path(data_dir, "events") + "*", f"{shared_work_dir(spark)}/{unique_name('visits')}")
    visits.refresh()
    return visits.sessions()


def stream_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events as a stream of clicks and one of purchases, and return the clicks with the purchases of the next day."""
    events = table_path(data_dir, "events") + "*"
    table = ConversionTable(spark, events, events, f"{shared_work_dir(spark)}/{unique_name('conversions')}")
    table.refresh()
    return table.conversions()


# ------------------------------------------------------------- CSV exports


def _csv_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(spark.read.parquet(table_path(data_dir, "order_csv_lines")))


def csv_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export lines that fit the order schema; quarantine the rest.

    The lines are parsed once and written once, partitioned by whether they
    loaded; the bronze table and the quarantine table are views over the
    two partitions.
    """
    ns = scratch_namespace(spark)
    parsed = _csv_parsed(spark, data_dir).withColumn("loaded", F.col("reason").isNull())
    staged = stage_table(spark, parsed, ns, "csv_export_lines", partition_by=["loaded"])
    loaded_cols = loaded_csv_orders(parsed).schema
    bad_cols = bad_csv_lines(parsed).schema
    for flag, name, schema, layer in (
        ("true", "bronze_orders_csv", loaded_cols, "bronze"),
        ("false", "csv_quarantine", bad_cols, "quarantine"),
    ):
        try:
            point_view(spark, ns, name, f"{staged.path}/loaded={flag}", schema, properties={"quality": layer})
        except AnalysisException:
            continue
    if not table_exists(spark, ns, "bronze_orders_csv"):
        return spark.createDataFrame([], loaded_cols)
    return spark.table(ns.table("bronze_orders_csv"))


def csv_gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over the loaded CSV export rows, to reconcile exports with the batch files."""
    orders = enrich_orders(loaded_csv_orders(_csv_parsed(spark, data_dir)))
    return publish_table(
        spark, gold.daily_revenue(orders, sort=False), scratch_namespace(spark), "gold_daily_revenue_csv",
        comment="Revenue and orders of each day of the CSV exports", properties={"quality": "gold"},
    ).orderBy(F.col("order_date").asc_nulls_first())


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export lines that do not load, with the first reason found."""
    return bad_csv_lines(_csv_parsed(spark, data_dir))


# ---------------------------------------------------------- JSON feed, batch


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines of the landed line table, one row per (file, line)."""
    return read_feed_line_table(spark, table_path(data_dir, "order_json_lines"))


def feed_bronze(spark: SparkSession, data_dir: str, with_object_flag: bool = False) -> DataFrame:
    """Bronze rows of the feed line table; ``with_object_flag`` adds ``is_object``."""
    return bronze_from_lines(feed_lines(spark, data_dir), with_object_flag=with_object_flag)


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's field types and save them beside a new stream checkpoint folder."""
    inferred = audit.json_schema_inference(feed_key_kinds(feed_lines(spark, data_dir)))
    path = f"{shared_work_dir(spark)}/{unique_name('feed_checkpoints')}/feed_schema"
    inferred.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def json_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not one JSON object, written to a quarantine table."""
    ns = scratch_namespace(spark)
    return publish_table(
        spark,
        corrupt_feed_lines(feed_lines(spark, data_dir)),
        ns,
        "feed_corrupt_lines",
        properties={"quality": "quarantine"},
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per top-level JSON key and value kind, to spot type drift and new fields."""
    return audit.json_field_profile(feed_key_kinds(feed_lines(spark, data_dir)))


def backfill_clean_orders(bronze: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The streaming silver rows, computed in one batch over bronze."""
    return clean_feed_orders(quality.apply_drop_rules(bronze), keep_arrival=keep_arrival)


def json_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver_orders_cleaned from all feed lines in one batch write."""
    ns = scratch_namespace(spark)
    cleaned = backfill_clean_orders(feed_bronze(spark, data_dir))
    return publish_table(
        spark,
        cleaned,
        ns,
        STREAM_SILVER_TABLE,
        comment="Feed orders that pass every drop rule, rebuilt from all landed lines",
        properties={"quality": "silver"},
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop rule: bronze rows breaking it, with input and kept totals, in one pass."""
    return quality.rule_violation_counts(feed_bronze(spark, data_dir))


def dropped_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze feed rows the drop rules remove, with the rules each broke."""
    ns = scratch_namespace(spark)
    dropped = quality.dropped_rows(feed_bronze(spark, data_dir)).select(*QUARANTINE_COLUMNS, "failed_rules")
    return publish_table(spark, dropped, ns, STREAM_QUARANTINE_TABLE, properties={"quality": "quarantine"})


# Columns kept for a dropped feed row, besides the rules it broke.
QUARANTINE_COLUMNS = (
    "file_name",
    "line_no",
    "order_id",
    "customer_id",
    "quantity",
    "unit_price",
    "order_timestamp",
    "_corrupt_record",
)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed JSON file: lines, corrupt lines, kept and dropped rows, order-date span."""
    flagged = audit.flag_feed_rows(feed_bronze(spark, data_dir, with_object_flag=True))
    return audit.landing_file_audit(flagged, feed_lines(spark, data_dir))


def stream_daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day of the feed: lines, corrupt lines, each rule's violations, kept rows."""
    return audit.stream_daily_quality_metrics(audit.flag_feed_rows(feed_bronze(spark, data_dir, with_object_flag=True)))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept feed rows and revenue by arrival day and days between order and arrival."""
    return audit.late_row_report(backfill_clean_orders(feed_bronze(spark, data_dir), keep_arrival=True))


def channel_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue per sales channel of the cleaned feed orders."""
    return reports.channel_daily_revenue(backfill_clean_orders(feed_bronze(spark, data_dir)))


def unified_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily revenue table over batch silver and the cleaned feed orders."""
    ns = scratch_namespace(spark)
    batch = to_silver(read_batch_orders(spark, table_path(data_dir, "order_batch")))
    stream = backfill_clean_orders(feed_bronze(spark, data_dir))
    unified = gold.unified_daily_revenue(batch, stream)
    return publish_table(spark, unified, ns, "gold_daily_revenue", properties={"quality": "gold"})

