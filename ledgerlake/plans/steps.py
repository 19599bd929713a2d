"""Single steps of the loading and reporting jobs, each runnable on its own.

Every function takes (spark, input_dir) and applies one step of the jobs in
:mod:`ledgerlake.queries` to the incoming tables: scanning a table with its
declared schema, appending to a store and reading back, numbering kept
facts, stamping missing times, renaming before a natural join, unwinding a
set of cities and so on. They exist so each step can be run, timed and
checked in isolation on full-size inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_instant
from ..operators.asof import END, START
from ..operators.dedupe import insert_if_absent
from ..session import configure, fresh_run_folder
from ..sources.inputs import read_input
from ..sources.store import TableStore
from ..specs import CUSTOMERS, ORDERS, TABLES
from . import documents, payments, warehouse
from .retail import load_retail, plan_retail_load

# --------------------------------------------------------------- sources


def _store(spark: SparkSession, purpose: str) -> TableStore:
    configure(spark)
    return TableStore(spark, fresh_run_folder(spark, purpose))


def table_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every row and column of the customer file, read with its declared schema."""
    configure(spark)
    return read_input(spark, input_dir, "customer_file")


def table_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the loaded customers to a new store in one committed write and read them back."""
    store = _store(spark, "table-sink")
    store.append("customers", plan_retail_load(*_retail_files(spark, input_dir)).customers)
    return store.read("customers")


def _documents_folder(spark: SparkSession, input_dir: str) -> str:
    configure(spark)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    summary = documents.orders_summary(warehouse.fact_orders(feed, cc, pc), warehouse.customer_dimension(cc),
                                       warehouse.product_dimension(pc))
    folder = fresh_run_folder(spark, "documents")
    documents.export_documents(summary, folder)
    return folder


def document_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the order documents, then read them back with their declared schema."""
    return documents.read_documents(spark, _documents_folder(spark, input_dir))


def document_clear(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the order documents, then empty the export; reports how many it held."""
    folder = _documents_folder(spark, input_dir)
    held = documents.clear_documents(spark, folder)
    return spark.createDataFrame([(held, documents.read_documents(spark, folder).count())],
                                 "documents_removed long, documents_left long")


# ----------------------------------------------------------- loading rows

def _retail_files(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    configure(spark)
    return [read_input(spark, input_dir, n) for n in ("customer_file", "order_file", "delivery_file")]


def insert_if_absent_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer lines that a load into an empty customers table appends (first occurrences)."""
    customer_file = _retail_files(spark, input_dir)[0]
    batch = customer_file.withColumnRenamed("line_no", "customer_id")
    empty = spark.createDataFrame([], CUSTOMERS.schema)
    return insert_if_absent(empty, batch, "customer_id", CUSTOMERS.compare)


def insert_returning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Insert the customer lines into a new store and return the keys the write added."""
    store = _store(spark, "insert-returning")
    store.create("customers")
    before = store.read("customers").select("customer_id")
    batch = _retail_files(spark, input_dir)[0].withColumnRenamed("line_no", "customer_id")
    fresh = insert_if_absent(store.read("customers"), batch, "customer_id", CUSTOMERS.compare).checkpoint()
    store.append("customers", fresh)
    return store.read("customers").join(before, "customer_id", "left_anti").select("customer_id")


def dimension_insert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Open-ended members for customers new to the dimension.

    The dimension is built from the earlier half of the change feed; each
    customer first seen in the later half is added with its first recorded
    state, unless a member with the same key and attributes already exists.
    A known key is never inserted again (its changes go through history).
    """
    configure(spark)
    changes = read_input(spark, input_dir, "customer_changes")
    earlier, later = warehouse.split_at_lower_median(changes)
    dim = warehouse.customer_dimension(earlier)
    new_keys = later.join(dim.select("customer_id"), "customer_id", "left_anti").dropDuplicates(["change_id"])
    first = (new_keys.groupBy("customer_id")
             .agg(F.min(F.struct("changed_at", "change_id", "name", "email", "city")).alias("_f"))
             .select(F.col("_f.change_id").alias("id"), "customer_id", "_f.name", "_f.email", "_f.city",
                     F.col("_f.changed_at").alias(START), F.lit(None).cast("timestamp").alias(END)))
    return first.join(dim, ["customer_id", "name", "email", "city"], "left_anti").select(*TABLES["dim_customers"].columns)


def assign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """feed_seq and the gap-free order_id each kept fact receives, in feed order."""
    configure(spark)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    return warehouse.fact_orders(feed, cc, pc).select("feed_seq", "order_id")


# ------------------------------------------------------------ schemas

def create_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the eight store tables if missing, fill them from the incoming files, and report the rows each holds.

    A second pass finds every table and creates none.
    """
    store = _store(spark, "create-table")
    names = ("customers", "orders", "deliveries", "payment_information", "membership_subscribers",
             "dim_customers", "dim_products", "fact_orders")
    first = [(n, store.create(n)) for n in names]
    load_retail(store, *_retail_files(spark, input_dir))
    feed, cc, pc, payment_file, membership_file = (read_input(spark, input_dir, n) for n in (
        "fact_order_feed", "customer_changes", "product_changes", "payment_file", "membership_file"))
    payments.load_payments_and_memberships(store, payment_file, membership_file)
    store.replace("dim_customers", warehouse.customer_dimension(cc))
    store.replace("dim_products", warehouse.product_dimension(pc))
    warehouse.load_fact_orders(store, feed, cc, pc)
    return spark.createDataFrame([(n, created, store.create(n), len(store.schema(n).fields), store.count(n)) for n, created in first],
                                 "table_name string, created boolean, created_again boolean, columns int, rows long")


def add_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a nullable column to a filled orders table; existing rows read it as NULL."""
    store = _store(spark, "add-column")
    orders = plan_retail_load(*_retail_files(spark, input_dir)).orders
    store.append("orders", orders)
    store.add_column("orders", "coupon_id", ORDERS.schema["payment_id"].dataType)
    return store.read("orders")


def column_default(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact feed rows without an order date, with the date the loader stamps on them."""
    configure(spark)
    feed = read_input(spark, input_dir, "fact_order_feed")
    return (feed.filter(F.col("order_date").isNull()).dropDuplicates(["feed_seq"])
            .select("feed_seq", F.coalesce("order_date", utc_instant(warehouse.LOAD_TIME)).alias("order_date")))


def current_time_stamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kept facts loaded with the job's own start time as the stamp for missing dates.

    The time is read once and passed as a literal, so every row of one run
    carries the same instant, as one transaction's clock would.
    """
    configure(spark)
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    stamp = utc_instant(started.strftime("%Y-%m-%d %H:%M:%S"))
    return warehouse.plan_fact_load(feed, cc, pc, load_time=stamp).kept


def temp_result(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register one customer's orders at order time as a session view, replacing any earlier one."""
    configure(spark)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    facts = warehouse.fact_orders(feed, cc, pc)
    view = "customer_orders"
    spark.catalog.dropTempView(view)
    (warehouse.customer_city_at_order(facts, warehouse.customer_dimension(cc))
     .filter(F.col("customer_id") == F.lit(1000000001)).createOrReplaceTempView(view))
    return spark.table(view)


# ------------------------------------------------------- reshaping rows

def _at_order(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    facts = warehouse.fact_orders(feed, cc, pc).drop("feed_seq")
    customer_orders = warehouse.customer_at_order(facts, warehouse.customer_dimension(cc))
    product_orders = warehouse.product_at_order(facts, warehouse.product_dimension(pc))
    return customer_orders, product_orders


def rename_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders with their customer at order time, the name column renamed so it cannot join by accident."""
    customer_orders, _ = _at_order(spark, input_dir)
    return customer_orders.withColumnRenamed("customer_name", "customer_full_name")


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on every column name the two frames share; shared columns appear once."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared, "inner")


def join_natural(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer and product attributes of each order joined on all shared columns.

    The shared columns are order_id, order_date, customer_id, product_id and
    amount; a NULL amount never joins, so such orders drop out, as in the
    order documents.
    """
    customer_orders, product_orders = _at_order(spark, input_dir)
    return natural_join(customer_orders, product_orders)


def group_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (name, city) pairs over all customer versions."""
    configure(spark)
    dim = warehouse.customer_dimension(read_input(spark, input_dir, "customer_changes"))
    return dim.select("name", "city").distinct()


def coalesce_open_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer versions with an open end replaced by the report instant."""
    configure(spark)
    dim = warehouse.customer_dimension(read_input(spark, input_dir, "customer_changes"))
    return dim.withColumn(END, F.coalesce(F.col(END), utc_instant(warehouse.AS_OF)))


def array_unwind(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per customer and city its orders came from (the city sets unwound)."""
    configure(spark)
    feed, cc, pc = (read_input(spark, input_dir, n) for n in ("fact_order_feed", "customer_changes",
                                                              "product_changes"))
    docs = documents.orders_summary(warehouse.plan_fact_load(feed, cc, pc).kept, warehouse.customer_dimension(cc),
                                    warehouse.product_dimension(pc))
    sets = documents.doc_cities_ordered_from(docs).select("_id", "cities").dropDuplicates(["_id"])
    return sets.select(F.col("_id").alias("customer_id"), F.explode("cities").alias("city"))
