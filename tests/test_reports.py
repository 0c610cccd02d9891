"""Reports and table operations checked by brute force, error bounds and laws."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, temporary_setting, unique_name
from orderlake.functions.text import normalize_name_text
from orderlake.operators import approx, duplicates, forecast, gold, quality
from orderlake.plans import jobs
from orderlake.plans.daily_load import load_landing_day
from orderlake.schemas import LANDED_BATCH_SCHEMA
from orderlake.sources.batch_orders import read_landed_batch
from orderlake.tables import (
    SLICE_RUN,
    Namespace,
    SchemaMismatchError,
    append_slices,
    current_slices,
    publish_table,
    restore_tables,
)


def _ns(spark, prefix):
    ns = Namespace("spark_catalog", unique_name(prefix))
    ns.ensure(spark, f"{shared_work_dir(spark)}/{ns.schema}")
    return ns


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_customers_within_five_percent(spark, data_root, scale):
    silver = jobs.batch_silver_rows(spark, f"{data_root}/{scale}")
    exact = {r[0]: r[1] for r in silver.where("order_date IS NOT NULL").groupBy("order_date").agg(F.count_distinct("customer_id")).collect()}
    est = {r.order_date: r.est_unique_customers for r in approx.approx_daily_unique_customers(silver).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = q * n
    return (lo - 0.01 * n) <= target <= (hi + 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_bound(spark, data_root, scale):
    silver = jobs.batch_silver_rows(spark, f"{data_root}/{scale}")
    amounts = {}
    for r in silver.select("product_category", "total_amount").collect():
        if r.total_amount is not None and not math.isnan(r.total_amount):
            amounts.setdefault(r.product_category, []).append(r.total_amount)
    for row in approx.order_value_quantiles(silver).collect():
        values = sorted(amounts.get(row.product_category, []))
        assert row.n_amounts == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, q, got), (row.product_category, q, got)


def test_ltv_quantiles_rank_bound(spark, data_root):
    silver = jobs.batch_silver_rows(spark, f"{data_root}/odd")
    ltv = [
        r[1]
        for r in silver.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.sum("total_amount")).collect()
        if r[1] is not None and not math.isnan(r[1])
    ]
    values = sorted(ltv)
    rows = approx.ltv_distribution_quantiles(silver).collect()
    assert [r.q for r in rows] == list(approx.LTV_QUANTILES)
    for r in rows:
        assert r.customers == len(values)
        assert _rank_ok(values, r.q, r.value)


def test_product_name_variants_match_python(spark, data_root):
    orders = jobs.read_batch_orders(spark, jobs.table_path(f"{data_root}/odd", "order_batch"))
    groups: dict[str, dict[str, int]] = {}
    for r in orders.where("product_name IS NOT NULL").groupBy("product_name").count().collect():
        groups.setdefault(normalize_name_text(r.product_name), {})[r.product_name] = r["count"]
    expected = {
        k: (sorted(v, key=lambda s: s.encode("utf-8")), sum(v.values()))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {r.normalized_name: (r.variants, r.order_rows) for r in duplicates.product_name_variants(orders).collect()}
    assert got == expected
    assert all(unicodedata.normalize("NFC", k) == k for k in got)


def test_partitioned_silver_round_trip(spark, data_root):
    silver = jobs.to_silver(jobs.read_batch_orders(spark, jobs.table_path(f"{data_root}/odd", "order_batch")), dt.datetime(2026, 1, 1))
    ns = _ns(spark, "by_date")
    jobs.write_silver_by_date(silver, ns)
    back = jobs.write_silver_by_date(silver, ns)
    assert back.count() == silver.count()
    assert back.where("order_date IS NULL").count() == silver.where("order_date IS NULL").count() > 0
    assert back.exceptAll(silver).count() == 0


def test_daily_load_replaces_only_its_day(spark, data_root, work_dir):
    landed = read_landed_batch(spark, jobs.table_path(f"{data_root}/sf0.001", "order_batch"))
    days = sorted(r[0] for r in landed.select(F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)).distinct().collect())
    path = f"{work_dir}/bronze_by_day"
    first = load_landing_day(landed, days[0], path, raise_on_failure=False)
    n_first = first.count()
    second = load_landing_day(landed, days[1], path, raise_on_failure=False)
    n_second = second.count()
    load_landing_day(landed, days[1], path, raise_on_failure=False)
    stored = current_slices(spark, path, ["load_date"])
    assert stored.count() == n_first + n_second
    assert n_first == landed.where(F.col("source_file").contains(f"dt={days[0]}/")).count()


def test_daily_load_checks_before_writing(spark, work_dir):
    rows = [(None, "C", "Mouse", 1, 1.0, dt.datetime(2025, 1, 1), "landing/orders/dt=2025-01-02/a.csv")]
    landed = spark.createDataFrame(rows, LANDED_BATCH_SCHEMA)
    with pytest.raises(quality.QualityCheckError):
        load_landing_day(landed, "2025-01-02", f"{work_dir}/day_bronze")
    with pytest.raises(quality.QualityCheckError):
        load_landing_day(landed, "2025-01-03", f"{work_dir}/day_bronze")


def test_keep_schema_rejects_changed_columns(spark):
    ns = _ns(spark, "schema")
    publish_table(spark, spark.createDataFrame([(1, "a")], "n bigint, s string"), ns, "t", keep_schema=True)
    with pytest.raises(SchemaMismatchError):
        publish_table(spark, spark.createDataFrame([(1.0, "a")], "n double, s string"), ns, "t", keep_schema=True)
    assert spark.table(ns.table("t")).first().n == 1
    publish_table(spark, spark.createDataFrame([(2.0,)], "n double"), ns, "t")
    assert spark.table(ns.table("t")).columns == ["n"]


def test_forecast_covers_the_next_four_weeks(spark, data_root):
    daily = gold.daily_revenue(jobs.batch_silver_rows(spark, f"{data_root}/sf0.01"))
    last = daily.agg(F.max("order_date")).first()[0]
    rows = forecast.forecast_daily_revenue(daily).collect()
    assert [r.forecast_date for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r.lower_90 <= r.forecast_revenue <= r.upper_90 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_trailing_mean_on_held_out_weeks(spark, data_root, scale):
    daily = gold.daily_revenue(jobs.batch_silver_rows(spark, f"{data_root}/{scale}")).where(
        "order_date IS NOT NULL AND NOT isnan(daily_revenue)"
    )
    series = {r.order_date: r.daily_revenue for r in daily.collect()}
    last = max(series)
    model_error = naive_error = 0.0
    for k in range(3):
        cut = last - dt.timedelta(days=28 * (k + 1))
        end = cut + dt.timedelta(days=28)
        train = daily.where(F.col("order_date") <= F.lit(cut))
        held_out = {d: v for d, v in series.items() if cut < d <= end}
        predicted = {r.forecast_date: r.forecast_revenue for r in forecast.forecast_daily_revenue(train).collect()}
        recent = [v for d, v in series.items() if cut - dt.timedelta(days=28) < d <= cut]
        naive = sum(recent) / len(recent)
        scored = [d for d in held_out if d in predicted]
        assert len(scored) >= 20
        model_error += sum(abs(predicted[d] - held_out[d]) for d in scored) / len(scored)
        naive_error += sum(abs(naive - held_out[d]) for d in scored) / len(scored)
    assert model_error <= naive_error


def test_backfill_and_quarantine_split_bronze(spark, data_root):
    bronze = jobs.feed_bronze(spark, f"{data_root}/odd")
    kept = jobs.backfill_clean_orders(bronze).count()
    dropped = quality.dropped_rows(bronze).count()
    assert kept + dropped == bronze.count()
    counts = quality.rule_violation_counts(bronze).first()
    assert counts.kept_rows == kept and counts.input_rows == bronze.count()


def test_file_audit_totals_match_silver(spark, data_root):
    audit = jobs.landing_file_audit(spark, f"{data_root}/odd").agg(F.sum("kept_rows"), F.sum("lines")).first()
    assert audit[0] == jobs.backfill_clean_orders(jobs.feed_bronze(spark, f"{data_root}/odd")).count()
    assert audit[1] == jobs.feed_bronze(spark, f"{data_root}/odd").count()


def test_gold_plans_stay_in_the_jvm(spark, data_root):
    silver = jobs.batch_silver_rows(spark, f"{data_root}/sf0.001")
    for df in (gold.daily_revenue(silver), gold.category_summary(silver), gold.customer_ltv(silver)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = gold.daily_revenue(silver)._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_day_filter_reaches_the_scan(spark, data_root):
    landed = read_landed_batch(spark, jobs.table_path(f"{data_root}/sf0.001", "order_batch"))
    plan = landed.where(F.col("source_file").contains("dt=2025-01-02/"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), StringContains(source_file,dt=2025-01-02/)]" in plan


def test_unlogged_slice_run_stays_invisible(spark, work_dir):
    path = f"{work_dir}/slices"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string")
    append_slices(first, path, ["day"])
    # A later run of day 1 whose write died before it was logged.
    half_written = spark.createDataFrame([(1, "partial")], "day int, v string").withColumn(SLICE_RUN, F.lit(2**62))
    half_written.write.mode("append").partitionBy("day", SLICE_RUN).parquet(path)
    assert sorted(tuple(r) for r in current_slices(spark, path, ["day"]).select("day", "v").collect()) == [(1, "a"), (2, "b")]
    append_slices(spark.createDataFrame([(1, "new")], "day int, v string"), path, ["day"])
    assert sorted(tuple(r) for r in current_slices(spark, path, ["day"]).select("day", "v").collect()) == [(1, "new"), (2, "b")]


def test_rows_of_a_slice_are_read_where_they_lie(spark, work_dir):
    path = f"{work_dir}/large_slice"
    append_slices(spark.createDataFrame([(1, "a"), (1, "b")], "day int, v string"), path, ["day"])
    # As for a table too large to be broadcast.
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        current = current_slices(spark, path, ["day"])
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["v"] for r in current.collect()) == ["a", "b"]
    assert next(line for line in plan.splitlines() if "Join " in line).strip(" +-:").startswith("BroadcastHashJoin")


def test_tables_restore_in_a_fresh_catalog(spark):
    ns = _ns(spark, "restore")
    publish_table(spark, spark.createDataFrame([(1, "a")], "n bigint, s string"), ns, "t", comment="kept")
    publish_table(spark, spark.createDataFrame([(2, "b")], "n bigint, s string"), ns, "t", comment="kept")
    location = ns.location(spark)
    spark.sql(f"DROP VIEW {ns.table('t')}")
    assert restore_tables(spark, ns, location) == ["t"]
    assert [tuple(r) for r in spark.table(ns.table("t")).collect()] == [(2, "b")]


def test_exact_money_is_independent_of_partitioning(spark, data_root):
    silver = jobs.batch_silver_rows(spark, f"{data_root}/sf0.01")

    def daily(df):
        return {r.order_date: (r.total_orders, r.daily_revenue, r.avg_order_value) for r in gold.daily_revenue(df, exact_money=True).collect()}

    one, many = daily(silver.repartition(1)), daily(silver.repartition(13, "customer_id"))
    assert one == many
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    exact = duck.execute(
        f"""SELECT CAST(timezone('UTC', order_timestamp) AS DATE) AS d,
                   CAST(sum(CAST(quantity AS DECIMAL(12,0)) * TRY_CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE)
            FROM read_parquet('{data_root}/sf0.01/order_batch.parquet')
            WHERE NOT isnan(unit_price) OR unit_price IS NULL GROUP BY 1"""
    ).fetchall()
    assert {d: v for d, v in exact} == {d: v[1] for d, v in one.items()}


def test_monthly_report_shuffles_more_parts_for_more_rows(spark, work_dir, monkeypatch):
    """2,000 made-up orders, at most 100 in a part: 20 tasks instead of the session's four."""
    monkeypatch.setattr("orderlake.config.ROWS_IN_A_PART", 100, raising=False)
    orders = spark.range(2000).selectExpr(
        "id AS order_id", "concat('K', id) AS customer_id", "'Mouse' AS product_name", "1 AS quantity",
        "2.0D AS unit_price", "timestamp'2025-03-03 10:00:00' AS order_timestamp", "'a' AS source_file",
    )
    orders.write.parquet(f"{work_dir}/order_batch.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.sparkContext.setJobGroup("monthly", "monthly report")
    try:
        with temporary_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            report = jobs.monthly_category_report(spark, work_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r["unique_customers"] for r in report.collect()} == {2000}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("monthly") for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) == 20
