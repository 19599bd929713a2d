"""Physical plans: built-in expressions only, no pair-producing joins, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import queries as Q
from ledgerlake import session
from ledgerlake.plans import steps
from ledgerlake.plans.warehouse import customer_at_order, plan_fact_load

REPORTS = ["sales_by_city_at_order", "sales_by_city_closed_bounds", "discount_per_product", "orders_summary",
           "spend_per_customer", "undelivered_after_edits", "doc_cities_ordered_from", "late_customer_changes",
           "fact_repeats_skipped", "cities_lived_in"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_pairing_join(spark, sf_small, name):
    plan = _plan(getattr(Q, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(Q.sales_by_city_at_order(spark, sf_small))
    fact_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "fact_order_feed" in line]
    assert fact_scans
    for line in fact_scans:
        assert "received_at" not in line


def test_join_of_a_busy_customer_is_split(spark, sf_small):
    """A customer with most of the orders is checked and matched by several tasks."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
              "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"}
    old = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        orders = spark.range(0, 60_000, numPartitions=8).select(
            F.col("id").alias("feed_seq"), (F.col("id") % 50).alias("product_id"),
            F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 997).cast("long").alias("customer_id"),
            F.lit(None).cast("timestamp").alias("order_date"), F.col("id").cast("decimal(18,2)").alias("amount"))
        customers = spark.range(997).repartition(3).select(
            F.col("id").alias("customer_id"), F.lit("n").alias("name"), F.lit("c").alias("city"),
            F.lit("2020-01-01").cast("timestamp").alias("valid_start_date"), F.lit(None).cast("timestamp").alias("valid_end_date"))
        kept = plan_fact_load(orders, customers, spark.range(50).toDF("product_id")).kept
        matched = customer_at_order(kept, customers.checkpoint())
        assert len(matched.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in matched._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _most_tasks(spark, job, folder) -> int:
    """Tasks of the widest stage that ``job`` runs."""
    sc = spark.sparkContext
    sc.setJobGroup(f"widest-{job.__name__}", "count the tasks of each stage")
    try:
        job(spark, folder).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(f"widest-{job.__name__}") for s in tracker.getJobInfo(j).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


# Jobs over all orders: with a fixed number of tasks, the memory of each would follow the size of the order feed.
OVER_ALL_ORDERS = [
    Q.doc_cities_ordered_from,
    Q.approx_discount_quantiles,
    Q.approx_customers_per_city,
    Q.doc_discount_per_product,
    Q.doc_sales_by_city,
    steps.assign_keys,
    steps.current_time_stamp,
    Q.fact_orders_compaction,
    Q.warehouse_listing,
    Q.discount_detail,
    Q.product_price_at_order,
    Q.customer_city_at_order,
    Q.customer_order_history,
]


@pytest.mark.parametrize("job", OVER_ALL_ORDERS, ids=lambda job: job.__name__)
def test_number_of_tasks_follows_the_orders(spark, sf_small, monkeypatch, job):
    """Orders of many times the wanted size of a task are cut into more tasks than a shuffle has by default."""
    monkeypatch.setitem(session.RUNTIME_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        assert _most_tasks(spark, job, sf_small) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
        monkeypatch.undo()
        session.configure(spark)
