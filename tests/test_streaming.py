"""Streaming jobs over feeds landing as several files: restarts and replays change nothing."""

from __future__ import annotations

import glob
import os
import time
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import documents, retail, warehouse
from ledgerlake.sources.inputs import read_input
from ledgerlake.sources.store import TableStore
from ledgerlake.specs import INPUTS
from ledgerlake.streaming import jobs as S

from .conftest import assert_same_rows, duck_rows, spark_rows


def land(source_folder: str, name: str, order_col: str, landing: str, pieces: int) -> list[str]:
    """Split table ``name`` into ``pieces`` files by ranges of ``order_col``, oldest first."""
    table = pq.read_table(os.path.join(source_folder, f"{name}.parquet"))
    values = sorted(set(table.column(order_col).to_pylist()))
    cuts = [values[len(values) * i // pieces] for i in range(pieces)] + [values[-1] + 1]
    os.makedirs(landing, exist_ok=True)
    paths = []
    base = time.time() - 10_000
    for i in range(pieces):
        part = table.filter(pc.and_(pc.greater_equal(table.column(order_col), cuts[i]),
                                    pc.less(table.column(order_col), cuts[i + 1])))
        path = os.path.join(landing, f"{name}-{i:03d}.staged")
        pq.write_table(part, path)
        paths.append(path)
        os.utime(path, (base + i, base + i))
    return paths


def release(paths: list[str]) -> None:
    """Make staged files visible to the stream (rename within the landing folder)."""
    for p in paths:
        final = p.replace(".staged", ".parquet")
        os.rename(p, final)
        stamp = os.path.getmtime(final)
        os.utime(final, (stamp, stamp))


def forget_last_commit(checkpoint: str) -> None:
    """Drop the last commit record so that a restart replays the last micro-batch."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _stream(spark, landing, name):
    return S.table_stream(spark, landing, name, pattern="*.parquet", files_per_batch=1)


@pytest.fixture()
def feed_landing(sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    return landing, land(sf_small, "fact_order_feed", "feed_seq", landing, 4)


def test_fact_stream_restart_and_replay(spark, sf_small, tmp_path, feed_landing):
    landing, staged = feed_landing
    store = TableStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "cp")
    cc, pcg = (read_input(spark, sf_small, n) for n in ("customer_changes", "product_changes"))
    release(staged[:2])
    S.load_fact_stream(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    release(staged[2:])
    S.load_fact_stream(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    forget_last_commit(f"{checkpoint}/fact_orders")
    result = S.load_fact_stream(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    assert_same_rows(result.select("order_id", "product_id", "customer_id", "order_date", "amount"), sf_small,
                     warehouse.FACT_ORDERS_LOAD_SQL)


def test_sales_and_daily_streams_restart(spark, sf_small, tmp_path, feed_landing):
    landing, staged = feed_landing
    cc, pcg = (read_input(spark, sf_small, n) for n in ("customer_changes", "product_changes"))
    store = TableStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "cp")
    release(staged[:1])
    S.sales_by_city_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    S.daily_sales_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    release(staged[1:])
    S.sales_by_city_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    S.daily_sales_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    forget_last_commit(f"{checkpoint}/sales_by_city")
    forget_last_commit(f"{checkpoint}/daily_sales")
    sales = S.sales_by_city_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    daily = S.daily_sales_stream_job(store, _stream(spark, landing, "fact_order_feed"), cc, pcg, checkpoint)
    assert_same_rows(sales, sf_small, warehouse.SALES_BY_CITY_AT_ORDER_SQL)
    assert_same_rows(daily, sf_small, S.DAILY_SALES_WATERMARKED_SQL)


@pytest.mark.parametrize("feed,table,sql", [
    ("customer_changes", "dim_customers", warehouse.SCD2_CUSTOMER_BUILD_SQL),
    ("product_changes", "dim_products", warehouse.SCD2_PRODUCT_BUILD_SQL)])
def test_dimension_stream_equals_build(spark, odd, tmp_path, feed, table, sql):
    landing = str(tmp_path / "landing")
    staged = land(odd, feed, "change_id", landing, 3)
    store = TableStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "cp")
    release(staged[:1])
    S.dimension_stream_job(store, _stream(spark, landing, feed), table, checkpoint)
    release(staged[1:])
    S.dimension_stream_job(store, _stream(spark, landing, feed), table, checkpoint)
    forget_last_commit(f"{checkpoint}/{table}")
    result = S.dimension_stream_job(store, _stream(spark, landing, feed), table, checkpoint)
    assert_same_rows(result, odd, sql)


def test_retail_streams_with_children_first(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    folders = {}
    for name, table in (("customers", "customer_file"), ("orders", "order_file"), ("deliveries", "delivery_file")):
        landing = str(tmp_path / "landing" / table)
        release(land(odd, table, "line_no", landing, 3))
        folders[name] = _stream(spark, landing, table)
    counts = {r.table_name: r.rows for r in S.retail_stream_job(store, folders, str(tmp_path / "cp")).collect()}
    assert_same_rows(store.read("customers"), odd, retail.CUSTOMERS_LOADED_SQL)
    assert_same_rows(store.read("orders"), odd, retail.ORDERS_LOADED_SQL)
    assert_same_rows(store.read("deliveries"), odd, retail.DELIVERIES_LOADED_SQL)
    _, expected = duck_rows(odd, retail.RETAIL_TABLE_ROWS_SQL)
    assert counts == dict(expected)


def test_order_waits_for_a_customer_of_a_later_run(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    landings = {n: str(tmp_path / t) for n, t in (("customers", "customer_file"), ("orders", "order_file"),
                                                  ("deliveries", "delivery_file"))}
    for folder in landings.values():
        os.makedirs(folder)

    def run(**options):
        streams = {n: _stream(spark, folder, os.path.basename(folder)) for n, folder in landings.items()}
        return {r.table_name: r.rows
                for r in S.retail_stream_job(store, streams, str(tmp_path / "cp"), **options).collect()}

    def land_rows(name, rows):
        schema = INPUTS[os.path.basename(landings[name])].schema
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landings[name])

    land_rows("orders", [(1, 1, None, None, 5, "Books", "Novel", None), (2, 8, None, None, 5, "Books", "Novel", None)])
    assert run()["orders"] == 0 and store.count("quarantine") == 0
    land_rows("customers", [(1, "Ada Test", None, None, None)])
    assert run()["orders"] == 1 and store.count("quarantine") == 0
    run(finished=True)
    assert [r.row_id for r in store.read("quarantine").collect()] == [2]


def test_delivery_edit_stream_equals_batch(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    retail.load_retail(store, *(read_input(spark, odd, n) for n in ("customer_file", "order_file", "delivery_file")))
    landing = str(tmp_path / "landing")
    staged = land(odd, "delivery_edits", "edit_id", landing, 3)
    checkpoint = str(tmp_path / "cp")
    release(staged[:2])
    S.delivery_edits_stream_job(store, _stream(spark, landing, "delivery_edits"), checkpoint)
    release(staged[2:])
    result = S.delivery_edits_stream_job(store, _stream(spark, landing, "delivery_edits"), checkpoint)
    assert_same_rows(result, odd, retail.DELIVERY_STATUS_UPDATE_SQL)


def test_stream_export_counts(spark, sf_small, tmp_path):
    written = documents.export_documents(
        documents.orders_summary(*_warehouse_frames(spark, sf_small)), str(tmp_path / "docs"))
    _, expected = duck_rows(sf_small, documents.ORDERS_SUMMARY_EXPORT_SQL)
    assert written == expected[0][0]
    assert Counter(spark_rows(documents.read_documents(spark, str(tmp_path / "docs")))) == Counter(
        spark_rows(documents.orders_summary(*_warehouse_frames(spark, sf_small))))


def _warehouse_frames(spark, folder):
    feed, cc, pcg = (read_input(spark, folder, n) for n in ("fact_order_feed", "customer_changes", "product_changes"))
    return (warehouse.fact_orders(feed, cc, pcg), warehouse.customer_dimension(cc), warehouse.product_dimension(pcg))
