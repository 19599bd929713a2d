"""The table store: buckets that are replaced alone, merging of small writes, and writes known by a label."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.store import TableStore, bucket_of
from ledgerlake.streaming import jobs as S


def test_a_change_of_one_row_rewrites_one_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(500).select(F.col("id"), F.lit("old").alias("v"))
    store.replace("t", rows)
    store.spread("t", "id", 16)
    before = store._buckets("t")
    [bucket] = [r[0] for r in spark.range(7, 8).select(bucket_of("id", 16)).collect()]
    changed = store.read_buckets("t", [bucket]).withColumn("v", F.when(F.col("id") == 7, "new").otherwise(F.col("v")))
    store.replace_buckets("t", changed, "id", 16)
    assert {b for b, path in store._buckets("t").items() if path != before[b]} == {bucket}
    assert {(r.id, r.v) for r in store.read("t").collect()} == {(i, "new" if i == 7 else "old") for i in range(500)}
    with pytest.raises(ValueError):
        store.append("t", rows)


def test_many_small_writes_merge_and_readers_are_not_disturbed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(12):
        store.append("t", spark.range(i * 10, i * 10 + 10, numPartitions=2), label=f"job.{i}")
    earlier, files = store.read("t"), store.data_files("t")
    assert store.compact("t") and not store.compact("t")
    assert store.data_files("t") == 1 < files
    assert earlier.count() == store.count("t") == 120
    assert store.holds("t", "job.11") and store.last_key("t", "id") == 119
    assert store.expire("t") == 12 and len(os.listdir(tmp_path / "t")) == 1
    assert store.holds("t", "job.11") and not store.holds("t", "job.12")
    store.append("t", spark.range(120, 125))
    assert store.count("t") == 125 and store.last_key("t", "id") == 124


def test_only_own_writes_are_deleted(spark, tmp_path):
    TableStore(spark, str(tmp_path)).append("t", spark.range(5))
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(5, 9))
    assert store.compact("t") and store.expire("t") == 1
    assert len(os.listdir(tmp_path / "t")) == 2 and store.count("t") == 9


def test_streams_find_repeats_without_the_stored_facts(spark):
    feed = spark.readStream.format("rate").load().select(
        *[F.col("value").alias(c) for c in ("feed_seq", "product_id", "customer_id")], F.col("timestamp").alias("order_date"),
        F.lit(1).cast("decimal(18,2)").alias("amount"))
    keys = spark.range(3)
    found = S.first_purchases(feed, keys.select(F.col("id").alias("customer_id")), keys.select(F.col("id").alias("product_id")))
    assert found.isStreaming and found.columns == ["feed_seq", "product_id", "customer_id", "order_date", "amount", "unknown"]
