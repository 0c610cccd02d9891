"""Refreshes of the feed after late files and after a crash. The order lines are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake.config import LISTING_TASKS, few_listing_tasks, unique_name
from orderlake.operators.enrich import clean_feed_orders
from orderlake.streaming.feed import FeedPipeline
from orderlake.tables import Namespace

YEAR_SECONDS = 365 * 86_400


def _land(folder, name, ids, age=0):
    path = f"{folder}/{name}.json"
    with open(path, "w", encoding="utf-8") as file:
        for i in ids:
            order = {"order_id": i, "customer_id": "K1", "product_name": "Mouse", "quantity": 1, "unit_price": 2.0}
            file.write(json.dumps(order | {"order_timestamp": "2025-03-03T10:00:00"}) + "\n")
    at = os.stat(path).st_mtime - age
    os.utime(path, (at, at))


def _orders(feed):
    return feed.table("gold_daily_revenue_stream").first()["total_orders"]


def _ids(feed):
    return sorted(r["order_id"] for r in feed.table("silver_orders_cleaned").collect())


def test_a_rebuilt_table_holds_every_line_once_and_the_feed_carries_on(spark, work_dir, monkeypatch):
    folder = f"{work_dir}/landing"
    os.makedirs(folder)
    ns = Namespace("spark_catalog", unique_name("feed"))
    ns.ensure(spark)
    feed = FeedPipeline(spark, folder, folder, ns)
    _land(folder, "a", range(4))
    with monkeypatch.context() as patch:
        # A first refresh that loses a row and repeats the others.
        def faulty(rows, **kwargs):
            good = clean_feed_orders(rows, **kwargs).where("order_id > 0")
            return good.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("copy")

        patch.setattr("orderlake.streaming.feed.clean_feed_orders", faulty)
        feed.refresh()
    assert _ids(feed) == [1, 1, 2, 2, 3, 3]
    _land(folder, "b", range(10, 12))
    for _ in range(2):
        feed.rebuild_silver()
        assert _ids(feed) == [0, 1, 2, 3, 10, 11]
        assert _orders(feed) == 6
    _land(folder, "c", range(20, 23))
    feed.refresh()
    assert _ids(feed) == [0, 1, 2, 3, 10, 11, 20, 21, 22]
    assert _orders(feed) == 9


def test_old_files_count_and_gold_catches_up_after_a_crash(spark, work_dir, monkeypatch):
    folder = f"{work_dir}/landing"
    os.makedirs(folder)
    ns = Namespace("spark_catalog", unique_name("feed"))
    ns.ensure(spark)
    feed = FeedPipeline(spark, folder, folder, ns, gold_mode="full")
    _land(folder, "a", range(3))
    feed.refresh()
    assert _orders(feed) == 3
    # A copied file may keep a modification time from long ago.
    _land(folder, "b", range(10, 14), age=YEAR_SECONDS)

    def die(self):
        raise RuntimeError("stopped between silver and gold")

    with monkeypatch.context() as patch:
        patch.setattr(FeedPipeline, "refresh_gold_full", die)
        with pytest.raises(StreamingQueryException):
            feed.refresh()
    feed.refresh()
    assert _orders(feed) == 7


def test_rule_counts_survive_a_crash_among_many_batches(spark, work_dir, monkeypatch):
    """A refresh of more micro-batches than Spark remembers dies half-way; every batch has its counts once."""
    folder, batches = f"{work_dir}/landing", 104
    os.makedirs(folder)
    ns = Namespace("spark_catalog", unique_name("feed"))
    ns.ensure(spark)
    feed = FeedPipeline(spark, folder, folder, ns, max_bronze_files_per_trigger=1)
    _land(folder, "a", range(batches))
    lines = spark.read.schema(feed.bronze_stream().schema)
    feed._await([feed.start_bronze()])
    # One bronze file for each batch.
    rows = lines.parquet(feed.data_path("bronze_orders_stream")).repartitionByRange(batches, "order_id")
    rows.write.parquet(f"{work_dir}/bronze")
    monkeypatch.setattr(feed, "data_path", lambda table, own=feed.data_path: f"{work_dir}/bronze" if table.startswith("bronze") else own(table))
    count, seen = feed._count_rules, []

    def dies_once(batch, batch_id):
        count(batch, batch_id)
        seen.append(batch_id)
        if len(seen) == batches // 2:
            raise RuntimeError("the batch is stored, but its end was never recorded")

    monkeypatch.setattr(feed, "_count_rules", dies_once)
    with pytest.raises(StreamingQueryException):
        feed._await([feed.start_rule_metrics()])
    feed._await([feed.start_rule_metrics()])
    counted = feed.rule_metrics().collect()
    assert len(seen) == len(counted) + 1
    assert sorted(r["batch_id"] for r in counted) == list(range(len(counted)))
    assert len(counted) > 100
    assert sum(r["input_rows"] for r in counted) == batches


def test_stored_rows_are_read_without_listing_the_landed_files(spark, work_dir):
    folder = f"{work_dir}/landing-once"
    os.makedirs(folder)
    ns = Namespace("spark_catalog", unique_name("feed"))
    ns.ensure(spark)
    _land(folder, "a", range(1, 4))
    FeedPipeline(spark, folder, folder, ns).refresh()
    archived = FeedPipeline(spark, f"{work_dir}/archived-since", folder, ns)
    assert sorted(r["order_id"] for r in archived.silver_batch().collect()) == [1, 2, 3]


def test_a_refresh_lists_files_in_few_tasks(spark, work_dir, monkeypatch):
    folder = f"{work_dir}/many_files"
    os.makedirs(folder)
    ns = Namespace("spark_catalog", unique_name("feed"))
    ns.ensure(spark)
    feed = FeedPipeline(spark, folder, folder, ns)
    few = 4 * spark.sparkContext.defaultParallelism
    for i in range(few + 40):
        _land(folder, f"f{i}", [i])
    started = []
    start = feed.start_bronze
    monkeypatch.setattr(feed, "start_bronze", lambda: started.append(start()) or started[-1])
    before = spark.conf.get(LISTING_TASKS)
    feed.refresh()
    assert spark.conf.get(LISTING_TASKS) == before
    assert _orders(feed) == few + 40
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(started[0].runId))]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= few


def test_files_are_listed_without_tasks(spark, work_dir):
    folder = f"{work_dir}/listed"
    os.makedirs(folder)
    for i in range(40):
        _land(folder, f"f{i}", [i])
    spark.sparkContext.setJobGroup("listing", "list 40 files")
    try:
        with few_listing_tasks(spark):
            spark.read.text([f"{folder}/{name}" for name in os.listdir(folder)])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
