"""Order documents: one flat document per order, and reports over them.

``orders_summary`` joins every fact to the customer and product versions in
force when it was placed; facts lacking either version, or lacking an
amount, are left out. The export writes it as JSON Lines, one document per
order, written by the executors in parallel. Reports over the documents
follow document-store semantics: a group key comes back as a nested ``_id``,
a sum over no values is 0, and a set of values may contain NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.columns import sum_or_zero
from ..sources.store import TableStore
from ..specs import ORDERS_SUMMARY
from .warehouse import WAREHOUSE_TABLES_SQL, customer_at_order, product_at_order

SUMMARY_COLUMNS = ORDERS_SUMMARY.columns

# JSON timestamps keep microseconds and state their UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
EXPORT = "orders_summary"


def orders_summary(facts: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                   as_of: Column | None = None) -> DataFrame:
    """Flatten each fact with its customer and product as they stood at order time.

    Facts are scanned once and joined to both dimensions in a chain. Facts
    without ``order_id`` (not yet numbered) give documents without it, which
    is all the per-group reports need.
    """
    wanted = [c for c in ("order_id", "order_date", "customer_id", "product_id", "amount") if c in facts.columns]
    facts = facts.filter(F.col("amount").isNotNull()).select(*wanted)
    with_customer = customer_at_order(facts, dim_customers, as_of)
    columns = [c for c in SUMMARY_COLUMNS if c != "order_id" or "order_id" in facts.columns]
    return product_at_order(with_customer, dim_products, as_of).select(*columns)


def customer_order_history(summary: DataFrame, customer_id: int) -> DataFrame:
    return summary.filter(F.col("customer_id") == F.lit(customer_id)).select(*SUMMARY_COLUMNS)


def missing_from_documents(facts: DataFrame, dim_customers: DataFrame, documents: DataFrame,
                           as_of: Column | None = None) -> DataFrame:
    """Sales per customer, name and city on both sides, for groups with facts that no document holds.

    A fact has no document if its amount is NULL or no product version covers it.
    """
    held = documents.select("order_id", F.col("amount").alias("_document_amount"), F.lit(True).alias("_held"))
    both = customer_at_order(facts, dim_customers, as_of).join(held, "order_id", "left")
    return (both.groupBy("customer_id", F.col("customer_name").alias("name"), F.col("customer_city").alias("city"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("warehouse_total"),
                 F.sum("_document_amount").cast("decimal(28,2)").alias("document_total"),
                 F.count_if(F.col("_held").isNull()).alias("missing_orders"))
            .filter(F.col("missing_orders") > 0))


# ------------------------------------------------------------- export

def _write_documents(documents: DataFrame, folder: str) -> int:
    """Write JSON Lines; the number written is observed during the write, without a second pass."""
    seen = Observation("documents_written")
    counted = documents.observe(seen, F.count(F.lit(1)).alias("n"))
    (counted.write
     .option("ignoreNullFields", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(folder))
    return int(seen.get.get("n", 0))


def export_documents(documents: DataFrame, path: str) -> int:
    """Write one JSON document per row as the new export in folder ``path``; returns how many.

    Every export is a numbered folder of its own, and the newest complete one,
    with the changes written after it, is what :func:`read_documents` reads. A
    stopped export so leaves the earlier one in force, and no file is ever
    deleted. NULL fields are written as ``null``; timestamps keep microseconds
    and the UTC offset; decimals keep their exact digits. An empty input writes
    an empty export.
    """
    return _write_documents(documents, TableStore(documents.sparkSession, path).new_generation(EXPORT))


def _read(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(folders)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The order documents in ``path`` with their declared schema: the newest export as changed since."""
    newest = TableStore(spark, path).live(EXPORT)
    exported = _read(spark, ORDERS_SUMMARY.schema, newest[:1])
    if len(newest) < 2:
        return exported
    changed = StructType([*ORDERS_SUMMARY.schema.fields, StructField("change_no", LongType()), StructField("action", StringType())])
    last = (_read(spark, changed, newest[1:]).groupBy("order_id")
            .agg(F.max_by(F.struct("action", *[c for c in SUMMARY_COLUMNS if c != "order_id"]), "change_no").alias("_last")))
    return (exported.join(last.select("order_id"), "order_id", "left_anti").select(*SUMMARY_COLUMNS)
            .unionByName(last.filter(F.col("_last.action") != "removed").select("order_id", "_last.*").select(*SUMMARY_COLUMNS)))


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Documents that differ, by order_id: (order_id, action, fields of the new document, or of the removed one)."""
    fields = [c for c in SUMMARY_COLUMNS if c != "order_id"]
    sides = (old.select("order_id", F.struct(*fields).alias("_old"))
             .join(new.select("order_id", F.struct(*fields).alias("_new")), "order_id", "full_outer"))
    action = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "replaced"))
    return (sides.select("order_id", action.alias("action"), F.coalesce("_new", "_old").alias("_document"))
            .filter(F.col("action").isNotNull()).select("order_id", "action", "_document.*"))


def sync_documents(documents: DataFrame, path: str) -> DataFrame:
    """Bring the export in ``path`` up to ``documents``, writing only those that differ; returns the changes.

    The changes are one further folder beside the export; unchanged documents
    are neither written nor moved. A second run finds and writes nothing.
    """
    spark, store = documents.sparkSession, TableStore(documents.sparkSession, path)
    changes = document_changes(read_documents(spark, path), documents).checkpoint()
    if not changes.isEmpty():
        folder = store.new_generation(EXPORT, "append" if store.exists(EXPORT) else "base")
        number = int(folder.rsplit("/g", 1)[1].split("-")[0])
        _write_documents(changes.withColumn("change_no", F.lit(number).cast("long")), folder)
    return changes


def clear_documents(spark: SparkSession, path: str) -> int:
    """Make an empty export the newest one in ``path``; returns how many documents the last one held."""
    held = read_documents(spark, path).count()
    export_documents(spark.createDataFrame([], ORDERS_SUMMARY.schema), path)
    return held


# ------------------------------------------------------------- reports

def doc_cities_ordered_from(documents: DataFrame) -> DataFrame:
    """Per customer and each of its names, the sorted set of cities its orders came from.

    NULL counts as a city: sets are built over one-field structs, which a set
    keeps even when the field is NULL, and sorted with NULL first. Documents are
    first reduced, once, to the distinct names and cities of each customer, which
    both the sets and the names come from.
    """
    documents = documents.select("customer_id", "customer_name", "customer_city").distinct().checkpoint()
    cities = (documents.groupBy("customer_id")
              .agg(F.array_sort(F.collect_set(F.struct(F.col("customer_city").alias("c")))).alias("_cities"))
              .select("customer_id", F.transform("_cities", lambda s: s["c"]).alias("cities")))
    names = documents.select("customer_id", "customer_name").distinct()
    return (names.join(cities, "customer_id")
            .select(F.col("customer_id").alias("_id"), "customer_name", "cities",
                    F.size("cities").alias("number_of_cities")))


def doc_sales_by_city(documents: DataFrame) -> DataFrame:
    grouped = documents.groupBy("customer_id", "customer_name", "customer_city").agg(
        sum_or_zero("amount").cast("decimal(28,2)").alias("total_amount"))
    return grouped.select(F.struct("customer_id", "customer_name", "customer_city").alias("_id"), "total_amount")


def doc_discount_per_product(documents: DataFrame) -> DataFrame:
    grouped = documents.groupBy("product_id", "product_name").agg(
        sum_or_zero(F.col("product_price") - F.col("amount")).cast("decimal(28,2)").alias("sum_of_discounts"))
    return grouped.select(F.struct("product_id", "product_name").alias("_id"), "sum_of_discounts")


def doc_customer_orders(documents: DataFrame, customer_id: int) -> DataFrame:
    return (documents.filter(F.col("customer_id") == F.lit(customer_id))
            .select("order_id", "order_date", "customer_name", "customer_city", "product_name", "product_price",
                    "amount"))


# ------------------------------------------------------- reference SQL
# Plain SQL statements of the document reports, built on the warehouse
# statements; tests run them in an independent engine and compare.

ORDERS_SUMMARY_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM orders_summary"

CUSTOMER_ORDER_HISTORY_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM orders_summary WHERE customer_id = 1000000001"

DOC_CUSTOMER_ORDERS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT order_id, order_date, customer_name, customer_city, product_name, product_price, amount
FROM orders_summary WHERE customer_id = 1000000001
"""

DOC_SALES_BY_CITY_SQL = WAREHOUSE_TABLES_SQL + """
SELECT {'customer_id': customer_id, 'customer_name': customer_name, 'customer_city': customer_city} AS _id,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM orders_summary GROUP BY customer_id, customer_name, customer_city
"""

DOC_DISCOUNT_PER_PRODUCT_SQL = WAREHOUSE_TABLES_SQL + """
SELECT {'product_id': product_id, 'product_name': product_name} AS _id,
       CAST(coalesce(sum(product_price - amount), 0) AS DECIMAL(28,2)) AS sum_of_discounts
FROM orders_summary GROUP BY product_id, product_name
"""

DOC_CITIES_ORDERED_FROM_SQL = WAREHOUSE_TABLES_SQL + """,
city_sets AS (
  SELECT customer_id, list_sort(list(DISTINCT customer_city) FILTER (WHERE customer_city IS NOT NULL)) AS cities_no_null,
         bool_or(customer_city IS NULL) AS has_null
  FROM orders_summary GROUP BY customer_id)
SELECT n.customer_id AS _id, n.customer_name,
       CASE WHEN s.has_null THEN list_prepend(NULL, coalesce(s.cities_no_null, [])) ELSE s.cities_no_null END AS cities,
       CAST(coalesce(len(s.cities_no_null), 0) + CASE WHEN s.has_null THEN 1 ELSE 0 END AS INTEGER) AS number_of_cities
FROM (SELECT DISTINCT customer_id, customer_name FROM orders_summary) n JOIN city_sets s USING (customer_id)
"""

ORDERS_SUMMARY_EXPORT_SQL = WAREHOUSE_TABLES_SQL + "SELECT count(*) AS documents_written FROM orders_summary"

ORDERS_NATURAL_JOIN_SQL = WAREHOUSE_TABLES_SQL + """
SELECT c.order_id, c.product_id, c.customer_id, c.order_date, c.amount, c.customer_name, c.customer_city,
       p.product_name, p.product_price
FROM facts_with_customer c JOIN facts_with_product p
  ON p.order_id = c.order_id AND p.order_date = c.order_date AND p.customer_id = c.customer_id
 AND p.product_id = c.product_id AND p.amount = c.amount
"""

MISSING_FROM_DOCUMENTS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT f.customer_id, f.customer_name AS name, f.customer_city AS city,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS warehouse_total, CAST(sum(s.amount) AS DECIMAL(28,2)) AS document_total,
       count(*) - count(s.order_id) AS missing_orders
FROM facts_with_customer f LEFT JOIN orders_summary s ON s.order_id = f.order_id
GROUP BY f.customer_id, f.customer_name, f.customer_city
HAVING count(*) > count(s.order_id)
"""
