"""Retail order store: load the customer, order and delivery files, then report.

Loading rules (one file = one table, the line position is the row's key):

* a line repeating all compared values of an earlier line is skipped as a
  duplicate; a NULL in any compared value means it is never a duplicate;
* an order naming a customer that did not load is rejected, as is a
  delivery naming an order that did not load; NULL references are allowed;
* rejected rows go to quarantine with the reason.

The plan functions here are lazy: they return DataFrames that Catalyst
optimises together with whatever report reads them, so a report over loaded
orders never materialises the intermediate tables. The ``load_*`` jobs write
the same DataFrames to a :class:`~ledgerlake.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.constraints import having_parent, missing_parent
from ..operators.dedupe import FirstOccurrence, first_occurrence, insert_if_absent
from ..sources.inputs import read_csv_lines
from ..sources.store import TableStore
from ..specs import CUSTOMERS, DELIVERIES, INPUTS, ORDERS, TABLES, TableSpec, referring_first

DELIVERED = "Delivered"

# Lines of file number n get the keys n * KEYS_PER_FILE + line_no, and so do
# their references to lines of the other files with that number: files keep
# apart without a look at what is stored.
KEYS_PER_FILE = 1 << 40
LINE_KEYS = ("customer_id", "order_id", "delivery_id", "payment_id", "member_id")

LOAD_REPORT = "table_name string, rows_read long, rows_duplicate long, rows_rejected long, rows_loaded long"


@dataclass
class RetailLoad:
    """Lazy result of loading the three retail files."""

    customers: DataFrame
    orders: DataFrame
    deliveries: DataFrame
    quarantine: DataFrame
    report: DataFrame


def keyed(file_df: DataFrame, key: str, file_no: int = 0) -> DataFrame:
    """The lines of a file with ``key`` made from line_no; see :data:`KEYS_PER_FILE`."""
    keyed = file_df.withColumnRenamed("line_no", key)
    return keyed.withColumns({c: F.col(c) + F.lit(file_no * KEYS_PER_FILE)
                              for c in LINE_KEYS if file_no and c in keyed.columns})


def _report_row(table: str, read: DataFrame, dedupe: FirstOccurrence, rejected: DataFrame) -> DataFrame:
    """rows_read, rows_duplicate, rows_rejected and rows_loaded = read - duplicate - rejected."""
    return tally(table, read=read, duplicate=dedupe.groups.select((F.col("rows") - 1).alias("_n")),
                 rejected=rejected)


def tally(table: str, read: DataFrame, duplicate: DataFrame, rejected: DataFrame) -> DataFrame:
    """One report row from three frames: rows of ``read``, sum of ``duplicate._n``, rows of ``rejected``.

    The three are stacked and summed in one aggregation rather than joined.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    stacked = (read.select(one.alias("r"), zero.alias("d"), zero.alias("j"))
               .unionByName(duplicate.select(zero.alias("r"), F.col("_n").cast("long").alias("d"), zero.alias("j")))
               .unionByName(rejected.select(zero.alias("r"), zero.alias("d"), one.alias("j"))))
    sums = stacked.agg(F.coalesce(F.sum("r"), zero).alias("rows_read"),
                       F.coalesce(F.sum("d"), zero).alias("rows_duplicate"),
                       F.coalesce(F.sum("j"), zero).alias("rows_rejected"))
    return sums.select(F.lit(table).alias("table_name"), "rows_read", "rows_duplicate", "rows_rejected",
                       (F.col("rows_read") - F.col("rows_duplicate") - F.col("rows_rejected")).alias("rows_loaded"))


def _quarantine(rows: DataFrame, table: str, key: str, reason: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(reason).alias("reason"))


def loaded_deliveries(delivery_file: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries as a fresh load of the file beside loaded ``orders`` stores them."""
    lines = first_occurrence(keyed(delivery_file, "delivery_id"), DELIVERIES.compare, "delivery_id").kept
    return having_parent(lines, "order_id", orders, "order_id").select(*DELIVERIES.columns)


def plan_retail_load(customer_file: DataFrame, order_file: DataFrame, delivery_file: DataFrame) -> RetailLoad:
    """Customers, orders and deliveries as a fresh load of the three files would store them."""
    cust = first_occurrence(keyed(customer_file, "customer_id"), CUSTOMERS.compare, "customer_id")
    customers = cust.kept

    ords = first_occurrence(keyed(order_file, "order_id"), ORDERS.compare, "order_id")
    orders = having_parent(ords.kept, "customer_id", customers, "customer_id")
    orphan_orders = missing_parent(ords.kept, "customer_id", customers, "customer_id")

    dels = first_occurrence(keyed(delivery_file, "delivery_id"), DELIVERIES.compare, "delivery_id")
    deliveries = having_parent(dels.kept, "order_id", orders, "order_id")
    orphan_deliveries = missing_parent(dels.kept, "order_id", orders, "order_id")

    no_rejects = customers.limit(0)
    report = (_report_row("customers", customer_file, cust, no_rejects)
              .unionByName(_report_row("orders", order_file, ords, orphan_orders))
              .unionByName(_report_row("deliveries", delivery_file, dels, orphan_deliveries)))
    quarantine = (_quarantine(orphan_orders, "orders", "order_id", "customer_id names no loaded customer")
                  .unionByName(_quarantine(orphan_deliveries, "deliveries", "delivery_id",
                                           "order_id names no loaded order")))
    return RetailLoad(customers.select(*CUSTOMERS.columns), orders.select(*ORDERS.columns),
                      deliveries.select(*DELIVERIES.columns), quarantine, report)


# ------------------------------------------------------------------ jobs

RETAIL_STEPS = ("customers", "orders", "deliveries")


def load_retail(store: TableStore, customer_file: DataFrame, order_file: DataFrame, delivery_file: DataFrame,
                steps: tuple[str, ...] = RETAIL_STEPS, file_no: int = 0, absent: Sequence[str] = ()) -> DataFrame:
    """Load the three files into ``store``: customers, then orders, then deliveries.

    Each table is one committed write; a row whose key is already stored is
    never written again, so a job stopped after any step can simply run
    again, and a finished job run again appends nothing. Parent checks read
    the stored parent table, as a database's foreign key would. ``steps``
    limits the run to some of the tables, in order. Each further set of files
    needs a ``file_no`` of its own, which keeps its keys apart. Columns that
    the files do not have are ``absent`` and tell no two lines apart.

    Returns the report: per table rows_read, rows_duplicate (repeats, and
    rows already stored), rows_rejected and rows_loaded (appended now).
    """
    spark = store.spark
    for name in ("customers", "orders", "deliveries", "quarantine"):
        store.create(name)
    sources = {"customers": (customer_file, CUSTOMERS, None),
               "orders": (order_file, ORDERS, ("customer_id", "customers", "customer_id")),
               "deliveries": (delivery_file, DELIVERIES, ("order_id", "orders", "order_id"))}
    rows = []
    for name in RETAIL_STEPS:
        if name not in steps:
            continue
        file_df, spec, parent = sources[name]
        batch = keyed(file_df, spec.key, file_no).select(*spec.columns)
        fresh = insert_if_absent(store.read(name), batch, spec.key, [c for c in spec.compare if c not in absent])
        if parent is not None:
            column, parent_table, parent_key = parent
            known = store.read(parent_table).select(F.col(parent_key).alias("_parent"), F.lit(True).alias("_found"))
            fresh = (fresh.join(known, F.col(column) == F.col("_parent"), "left")
                     .withColumn("_ok", F.col(column).isNull() | F.col("_found").isNotNull())
                     .drop("_parent", "_found"))
        else:
            fresh = fresh.withColumn("_ok", F.lit(True))
        # One materialisation serves the write, the quarantine and the counts.
        staged = fresh.checkpoint()
        store.append(name, staged.filter(F.col("_ok")).drop("_ok"))
        reason = f"{parent[0]} names no loaded {parent[1]}" if parent else ""
        stored_q = store.read("quarantine").filter(F.col("table_name") == name)
        store.append("quarantine", _quarantine(staged.filter(~F.col("_ok")), name, spec.key, reason)
                     .join(stored_q, ["table_name", "row_id"], "left_anti"))
        rows.append(count_loaded(name, file_df, staged, F.col("_ok")))
    return spark.createDataFrame(rows, LOAD_REPORT)


def load_csv_files(store: TableStore, folder: str, file_no: int, null_value: str = "") -> DataFrame:
    """Load a set of headed CSV files whose rows have no keys and name their parents by row position; the load's report.

    ``folder`` holds customers.csv, orders.csv and deliveries.csv. Positions
    count from 1 within a set, so every set needs a ``file_no`` of its own.
    Loading a set again adds nothing. ``null_value`` is what stands for NULL.
    """
    without = ("payment_id",)
    files = [read_csv_lines(store.spark, f"{folder}/{name}.csv", table, [c for c in INPUTS[table].columns if c not in ("line_no", *without)],
                            null_value)
             for name, table in zip(RETAIL_STEPS, ("customer_file", "order_file", "delivery_file"))]
    return load_retail(store, *files, file_no=file_no, absent=without)


def orders_by_position(store: TableStore) -> DataFrame:
    """Stored orders with the file set and row they came from, their customer's name and their number of deliveries."""
    delivered = store.read("deliveries").groupBy("order_id").agg(F.count(F.lit(1)).alias("deliveries"))
    names = store.read("customers").select("customer_id", F.col("name").alias("customer_name"))
    return (store.read("orders").join(names, "customer_id", "left").join(delivered, "order_id", "left")
            .select(F.floor(F.col("order_id") / F.lit(KEYS_PER_FILE)).cast("int").alias("file_set"),
                    (F.col("order_id") % F.lit(KEYS_PER_FILE)).alias("position"), "order_id", "customer_id", "customer_name", "order_date",
                    "total_amount", "product_id", "product_category", "product_name",
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries")))


def count_loaded(table: str, read: DataFrame, staged: DataFrame, accepted: Column) -> tuple:
    """A :data:`LOAD_REPORT` row: ``staged`` holds the lines of ``read`` that repeat nothing."""
    new, loaded = staged.agg(F.count(F.lit(1)), F.count(F.when(accepted, 1))).first()
    lines = read.count()
    return table, lines, lines - new, new - loaded, loaded


def reset_tables(store: TableStore, roots: Sequence[str], tables: Mapping[str, TableSpec] = TABLES) -> DataFrame:
    """Empty ``roots`` and every table that refers to them; rows_removed per table.

    The order follows from the declared foreign keys: a table goes before those
    it refers to, so a stop in between leaves no row without its parent.
    """
    rows = [(name, store.empty(name) if store.exists(name) else 0) for name in referring_first(roots, tables)]
    return store.spark.createDataFrame(rows, "table_name string, rows_removed long")


def reset_retail(store: TableStore) -> DataFrame:
    """Empty customers and every table referring to it, children first; rows_removed per table."""
    return reset_tables(store, ["customers"])


# --------------------------------------------------------------- reports

def customer_contacts(customers: DataFrame) -> DataFrame:
    """Name, phone and email of every customer, as stored."""
    return customers.select("name", "phone", "email")


def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_customer_name(customers: DataFrame, orders: DataFrame, names: DataFrame) -> DataFrame:
    """Orders of customers whose name is in ``names`` (a one-column frame of exact names)."""
    wanted = customers.join(names.select("name").distinct(), "name", "left_semi")
    return (orders.join(wanted.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", "order_id", "order_date", "total_amount", "product_name"))


def undelivered_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each delivery whose status is not exactly 'Delivered' (NULL left out), with its order."""
    pending = deliveries.filter(F.col("status") != F.lit(DELIVERED))
    return orders.join(pending, "order_id").select(*ORDERS.columns, "delivery_id", "delivery_date", "status")


def spend_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Total spend per customer with orders, highest first (NULL totals first), ties by id.

    Orders are summed per customer before the join, so a customer with a
    tenth of all orders reaches the join as one partial row per task.
    """
    totals = (orders.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("total_amount").alias("total_spent")))
    return (totals.join(customers.select("customer_id", "name"), "customer_id")
            .select("name", "customer_id", F.col("total_spent").cast("decimal(28,2)").alias("total_spent"))
            .orderBy(F.desc_nulls_first("total_spent"), F.asc("customer_id")))


def orders_per_category(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_category").agg(F.count(F.lit(1)).alias("num_orders"))


def frequent_customers(customers: DataFrame, orders: DataFrame, more_than: int = 2) -> DataFrame:
    """Customer names (namesakes merged) with more than ``more_than`` orders."""
    per_customer = (orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_customer.join(customers.select("customer_id", "name"), "customer_id")
            .groupBy("name").agg(F.sum("_n").cast("long").alias("count"))
            .filter(F.col("count") > more_than))


def top_category(orders: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` categories with the highest sales; a NULL total ranks first, ties by category."""
    totals = orders.groupBy("product_category").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_spent"))
    return totals.orderBy(F.desc_nulls_first("total_spent"), F.asc_nulls_first("product_category")).limit(k)


# --------------------------------------------------------- delivery edits

def latest_edits(edits: DataFrame) -> DataFrame:
    """Per delivery the edit with the latest edited_at, ties to the larger edit_id.

    Copies (same edit_id) collapse, and the winner is a max over a struct,
    an aggregation that combines map-side.
    """
    return (edits.dropDuplicates(["edit_id"])
            .groupBy("delivery_id")
            .agg(F.max(F.struct("edited_at", "edit_id", "status")).alias("_last"))
            .select("delivery_id", F.col("_last.status").alias("_new_status"), F.lit(True).alias("_edited")))


def apply_delivery_edits(deliveries: DataFrame, edits: DataFrame) -> DataFrame:
    """Deliveries with each edited delivery's status set by its latest edit."""
    last = latest_edits(edits)
    return (deliveries.join(last, "delivery_id", "left")
            .select("delivery_id", "order_id", "delivery_date",
                    F.when(F.col("_edited"), F.col("_new_status")).otherwise(F.col("status")).alias("status")))


def unmatched_edits(deliveries: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits naming no stored delivery (copies counted once)."""
    return edits.dropDuplicates(["edit_id"]).join(deliveries.select("delivery_id"), "delivery_id", "left_anti")


def quarantine_unmatched_edits(store: TableStore, edits: DataFrame, deliveries: DataFrame | None = None) -> None:
    """Quarantine, once each, the edits naming no stored delivery (or none of ``deliveries``)."""
    store.create("quarantine")
    seen = store.read("quarantine").filter(F.col("table_name") == "delivery_edits").select("row_id")
    store.append("quarantine", unmatched_edits(store.read("deliveries") if deliveries is None else deliveries, edits)
                 .select(F.lit("delivery_edits").alias("table_name"), F.col("edit_id").alias("row_id"),
                         F.lit("delivery_id names no loaded delivery").alias("reason"))
                 .join(seen, "row_id", "left_anti"))


def quarantined_edits(store: TableStore, edits: DataFrame) -> DataFrame:
    """The edits, copies counted once, that lie in quarantine."""
    held = store.read("quarantine").filter(F.col("table_name") == "delivery_edits")
    return edits.dropDuplicates(["edit_id"]).join(held, F.col("edit_id") == F.col("row_id"), "left_semi")


def update_delivery_status(store: TableStore, edits: DataFrame) -> DataFrame:
    """Apply status edits to the stored deliveries and write the new table.

    Edits naming no delivery are quarantined. Returns the updated deliveries.
    """
    quarantine_unmatched_edits(store, edits)
    store.replace("deliveries", apply_delivery_edits(store.read("deliveries"), edits))
    return store.read("deliveries")


# ------------------------------------------------------- reference SQL
# Plain SQL statements of what the loads and reports return, over the
# incoming files registered as views under their table names. Tests run them
# in an independent engine and compare.

LOADED_RETAIL_TABLES_SQL = """
WITH customer_first AS (
  SELECT *, min(line_no) OVER (PARTITION BY name, email, phone, address) AS first_line FROM customer_file),
customers_loaded AS (
  SELECT line_no AS customer_id, name, email, phone, address FROM customer_first
  WHERE name IS NULL OR email IS NULL OR phone IS NULL OR address IS NULL OR line_no = first_line),
order_first AS (
  SELECT *, min(line_no) OVER (PARTITION BY customer_id, order_date, total_amount, product_id, product_category,
                                            product_name, payment_id) AS first_line FROM order_file),
order_candidates AS (
  SELECT * FROM order_first
  WHERE customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL OR product_id IS NULL
     OR product_category IS NULL OR product_name IS NULL OR payment_id IS NULL OR line_no = first_line),
orders_loaded AS (
  SELECT line_no AS order_id, customer_id, order_date, total_amount, product_id, product_category, product_name,
         payment_id
  FROM order_candidates
  WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_loaded)),
delivery_first AS (
  SELECT *, min(line_no) OVER (PARTITION BY order_id, delivery_date, status) AS first_line FROM delivery_file),
delivery_candidates AS (
  SELECT * FROM delivery_first
  WHERE order_id IS NULL OR delivery_date IS NULL OR status IS NULL OR line_no = first_line),
deliveries_loaded AS (
  SELECT line_no AS delivery_id, order_id, delivery_date, status FROM delivery_candidates
  WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM orders_loaded)),
last_edit AS (
  SELECT delivery_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM (SELECT DISTINCT edit_id, delivery_id, status, edited_at FROM delivery_edits) e) ranked
  WHERE rn = 1),
deliveries_edited AS (
  SELECT d.delivery_id, d.order_id, d.delivery_date,
         CASE WHEN l.delivery_id IS NOT NULL THEN l.status ELSE d.status END AS status
  FROM deliveries_loaded d LEFT JOIN last_edit l ON l.delivery_id = d.delivery_id)
"""

CUSTOMERS_LOADED_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT * FROM customers_loaded"
ORDERS_LOADED_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT * FROM orders_loaded"
DELIVERIES_LOADED_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT * FROM deliveries_loaded"

RETAIL_LOAD_REPORT_SQL = LOADED_RETAIL_TABLES_SQL + """,
counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_file) AS rows_read,
         (SELECT count(*) FROM customer_file) - (SELECT count(*) FROM customer_first
            WHERE name IS NULL OR email IS NULL OR phone IS NULL OR address IS NULL OR line_no = first_line)
           AS rows_duplicate,
         0 AS rows_rejected, (SELECT count(*) FROM customers_loaded) AS rows_loaded
  UNION ALL
  SELECT 'orders', (SELECT count(*) FROM order_file),
         (SELECT count(*) FROM order_file) - (SELECT count(*) FROM order_candidates),
         (SELECT count(*) FROM order_candidates) - (SELECT count(*) FROM orders_loaded),
         (SELECT count(*) FROM orders_loaded)
  UNION ALL
  SELECT 'deliveries', (SELECT count(*) FROM delivery_file),
         (SELECT count(*) FROM delivery_file) - (SELECT count(*) FROM delivery_candidates),
         (SELECT count(*) FROM delivery_candidates) - (SELECT count(*) FROM deliveries_loaded),
         (SELECT count(*) FROM deliveries_loaded))
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_duplicate AS BIGINT) AS rows_duplicate,
       CAST(rows_rejected AS BIGINT) AS rows_rejected, CAST(rows_loaded AS BIGINT) AS rows_loaded FROM counts
"""

CUSTOMER_CONTACTS_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT name, phone, email FROM customers_loaded"

TOTAL_ORDERS_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT count(*) AS total_orders FROM orders_loaded"

ORDERS_BY_CUSTOMER_NAME_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT c.customer_id, c.name, o.order_id, o.order_date, o.total_amount, o.product_name
FROM customers_loaded c JOIN orders_loaded o ON o.customer_id = c.customer_id
WHERE c.name = (SELECT name FROM customer_file WHERE line_no = 7)
"""

UNDELIVERED_ORDERS_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.product_id, o.product_category, o.product_name,
       o.payment_id, d.delivery_id, d.delivery_date, d.status
FROM orders_loaded o JOIN deliveries_loaded d ON d.order_id = o.order_id
WHERE d.status <> 'Delivered'
"""

UNDELIVERED_AFTER_EDITS_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.product_id, o.product_category, o.product_name,
       o.payment_id, d.delivery_id, d.delivery_date, d.status
FROM orders_loaded o JOIN deliveries_edited d ON d.order_id = o.order_id
WHERE d.status <> 'Delivered'
"""

DELIVERY_STATUS_UPDATE_SQL = LOADED_RETAIL_TABLES_SQL + "SELECT * FROM deliveries_edited"

UNMATCHED_DELIVERY_EDITS_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT DISTINCT edit_id, delivery_id, status, edited_at FROM delivery_edits
WHERE delivery_id NOT IN (SELECT delivery_id FROM deliveries_loaded)
"""

SPEND_PER_CUSTOMER_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT c.name, c.customer_id, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_spent
FROM customers_loaded c JOIN orders_loaded o ON o.customer_id = c.customer_id
GROUP BY c.name, c.customer_id
ORDER BY total_spent DESC NULLS FIRST, c.customer_id
"""

ORDERS_PER_CATEGORY_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT product_category, count(*) AS num_orders FROM orders_loaded GROUP BY product_category
"""

FREQUENT_CUSTOMERS_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT c.name, count(*) AS count
FROM customers_loaded c JOIN orders_loaded o ON o.customer_id = c.customer_id
GROUP BY c.name HAVING count(*) > 2
"""

TOP_CATEGORY_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT product_category, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spent
FROM orders_loaded GROUP BY product_category
ORDER BY total_spent DESC NULLS FIRST, product_category ASC NULLS FIRST
LIMIT 1
"""

RETAIL_TABLE_ROWS_SQL = LOADED_RETAIL_TABLES_SQL + """
SELECT 'customers' AS table_name, count(*) AS rows FROM customers_loaded
UNION ALL SELECT 'orders', count(*) FROM orders_loaded
UNION ALL SELECT 'deliveries', count(*) FROM deliveries_loaded
"""
