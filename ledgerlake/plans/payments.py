"""Payment methods and memberships of loaded customers.

``payment_information`` and ``membership_subscribers`` extend the retail
store. A payment line needs a method and a loaded customer, and a card token
may be used by one payment only (the earliest line keeps it); a membership
line needs a loaded customer and a level. Orders gain a nullable
``payment_id`` referring to a loaded payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.constraints import missing_parent
from ..operators.dedupe import first_occurrence, not_stored
from ..sources.store import TableStore
from ..specs import MEMBERSHIP_SUBSCRIBERS, PAYMENT_INFORMATION, TableSpec
from .retail import LOAD_REPORT, LOADED_RETAIL_TABLES_SQL, count_loaded, keyed


def _reasons(rows: DataFrame, required: tuple[str, ...], customers: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, NULL when the row passes."""
    known = customers.select(F.col("customer_id").alias("_known")).withColumn("_hit", F.lit(True))
    flagged = rows.join(known, F.col("customer_id") == F.col("_known"), "left")
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is required")) for c in required]
    orphan = F.when(F.col("customer_id").isNotNull() & F.col("_hit").isNull(),
                    F.lit("customer_id names no loaded customer"))
    return flagged.withColumn("reason", F.coalesce(*missing, orphan)).drop("_known", "_hit")


def _new_lines(file_df: DataFrame, spec: TableSpec, stored: DataFrame | None, file_no: int) -> DataFrame:
    """Lines that repeat neither an earlier line nor a stored row."""
    kept = first_occurrence(keyed(file_df, spec.key, file_no), spec.compare, spec.key).kept
    return kept if stored is None else not_stored(kept, stored, spec.key, spec.compare)


def checked_payments(payment_file: DataFrame, customers: DataFrame, stored: DataFrame | None = None,
                     file_no: int = 0) -> DataFrame:
    """New payment lines with ``reason``: why a line may not load, NULL if it may.

    A card token belongs to the stored payment that has it, else to its
    earliest valid line; every other line naming it is rejected.
    """
    checked = _reasons(_new_lines(payment_file, PAYMENT_INFORMATION, stored, file_no),
                       PAYMENT_INFORMATION.required, customers)
    valid = checked.filter(F.col("reason").isNull())
    claims = valid.select("card_token", "payment_id", F.lit(False).alias("_taken"))
    if stored is not None:
        claims = claims.unionByName(stored.select("card_token", "payment_id", F.lit(True).alias("_taken")))
    owners = (claims.filter(F.col("card_token").isNotNull())
              .groupBy("card_token").agg(F.min("payment_id").alias("_owner"), F.max("_taken").alias("_taken")))
    valid = (valid.join(owners, "card_token", "left")
             .withColumn("reason", F.when(F.col("_taken") | (F.col("_owner") != F.col("payment_id")),
                                          F.lit("card_token already used")))
             .drop("_owner", "_taken"))
    return checked.filter(F.col("reason").isNotNull()).unionByName(valid)


def checked_memberships(membership_file: DataFrame, customers: DataFrame, stored: DataFrame | None = None,
                        file_no: int = 0) -> DataFrame:
    """New membership lines with ``reason``: why a line may not load, NULL if it may."""
    return _reasons(_new_lines(membership_file, MEMBERSHIP_SUBSCRIBERS, stored, file_no),
                    MEMBERSHIP_SUBSCRIBERS.required, customers)


def loaded_payments(payment_file: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments as a first load of the file over ``customers`` stores them."""
    return (checked_payments(payment_file, customers).filter(F.col("reason").isNull())
            .select(*PAYMENT_INFORMATION.columns))


def orders_with_unknown_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Loaded orders whose non-NULL payment_id names no loaded payment."""
    return missing_parent(orders, "payment_id", payments, "payment_id")


def spend_per_membership_level(memberships: DataFrame, orders: DataFrame) -> DataFrame:
    """Members, orders and spend per level; a member of two levels counts in both, once in each.

    Orders are summed per customer before the join, so no customer's orders travel as single rows.
    """
    spend = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spent")))
    return (memberships.select("customer_id", "membership_level").distinct().join(spend, "customer_id", "left")
            .groupBy("membership_level")
            .agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
                 F.sum("_spent").cast("decimal(28,2)").alias("total_spent")))


def load_payments_and_memberships(store: TableStore, payment_file: DataFrame, membership_file: DataFrame,
                                  file_no: int = 0) -> DataFrame:
    """Create and fill payment_information and membership_subscribers in ``store``.

    Runs after the retail load of the files with the same ``file_no``:
    customers come from the store. Creates both tables if missing, adds the
    nullable ``payment_id`` column to orders if missing, quarantines rejected
    lines with their reason and the orders whose payment names no loaded
    payment. Returns the per-table report; lines already stored count as
    duplicates.
    """
    for name in ("payment_information", "membership_subscribers", "quarantine"):
        store.create(name)
    store.add_column("orders", "payment_id", T.LongType())
    customers, loads, rejected = store.read("customers"), [], []
    for name, spec, file_df, check in (
            ("payment_information", PAYMENT_INFORMATION, payment_file, checked_payments),
            ("membership_subscribers", MEMBERSHIP_SUBSCRIBERS, membership_file, checked_memberships)):
        # One materialisation serves the write, the quarantine and the counts.
        staged = check(file_df, customers, store.read(name), file_no).checkpoint()
        accepted = F.col("reason").isNull()
        store.append(name, staged.filter(accepted))
        rejected.append(staged.filter(~accepted)
                        .select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"), "reason"))
        loads.append(count_loaded(name, file_df, staged, accepted))
    bad_orders = orders_with_unknown_payment(store.read("orders"), store.read("payment_information"))
    new_q = rejected[0].unionByName(rejected[1]).unionByName(bad_orders.select(
        F.lit("orders").alias("table_name"), F.col("order_id").alias("row_id"),
        F.lit("payment_id names no loaded payment").alias("reason")))
    stored_q = store.read("quarantine").select("table_name", "row_id", "reason")
    store.append("quarantine", new_q.join(stored_q, ["table_name", "row_id", "reason"], "left_anti"))
    return store.spark.createDataFrame(loads, LOAD_REPORT)


# ------------------------------------------------------- reference SQL
# Plain SQL statements of the payment and membership load over the incoming
# files registered as views; tests run them in an independent engine.

LOADED_EXTENSION_TABLES_SQL = LOADED_RETAIL_TABLES_SQL + """,
payment_first AS (
  SELECT *, min(line_no) OVER (PARTITION BY payment_method, card_token, expiration_date, customer_id) AS first_line
  FROM payment_file),
payment_candidates AS (
  SELECT * FROM payment_first
  WHERE payment_method IS NULL OR card_token IS NULL OR expiration_date IS NULL OR customer_id IS NULL
     OR line_no = first_line),
payment_valid AS (
  SELECT * FROM payment_candidates
  WHERE payment_method IS NOT NULL AND customer_id IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM customers_loaded)),
payments_loaded AS (
  SELECT line_no AS payment_id, payment_method, card_token, expiration_date, customer_id FROM payment_valid v
  WHERE card_token IS NULL OR line_no = (SELECT min(w.line_no) FROM payment_valid w WHERE w.card_token = v.card_token)),
membership_first AS (
  SELECT *, min(line_no) OVER (PARTITION BY customer_id, membership_level) AS first_line FROM membership_file),
membership_candidates AS (
  SELECT * FROM membership_first WHERE customer_id IS NULL OR membership_level IS NULL OR line_no = first_line),
memberships_loaded AS (
  SELECT line_no AS member_id, customer_id, membership_level FROM membership_candidates
  WHERE membership_level IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers_loaded))
"""

PAYMENT_MEMBERSHIP_LOAD_SQL = LOADED_EXTENSION_TABLES_SQL + """
SELECT 'payment_information' AS table_name, CAST((SELECT count(*) FROM payment_file) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM payment_file) - (SELECT count(*) FROM payment_candidates) AS BIGINT) AS rows_duplicate,
       CAST((SELECT count(*) FROM payment_candidates) - (SELECT count(*) FROM payments_loaded) AS BIGINT)
         AS rows_rejected,
       CAST((SELECT count(*) FROM payments_loaded) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'membership_subscribers', (SELECT count(*) FROM membership_file),
       (SELECT count(*) FROM membership_file) - (SELECT count(*) FROM membership_candidates),
       (SELECT count(*) FROM membership_candidates) - (SELECT count(*) FROM memberships_loaded),
       (SELECT count(*) FROM memberships_loaded)
"""

SPEND_PER_MEMBERSHIP_LEVEL_SQL = LOADED_EXTENSION_TABLES_SQL + """
SELECT m.membership_level, count(DISTINCT m.customer_id) AS members, count(o.order_id) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_spent
FROM (SELECT DISTINCT customer_id, membership_level FROM memberships_loaded) m
LEFT JOIN orders_loaded o ON o.customer_id = m.customer_id
GROUP BY m.membership_level
"""

RETAIL_RESET_SQL = LOADED_EXTENSION_TABLES_SQL + """
SELECT 'deliveries' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed FROM deliveries_loaded
UNION ALL SELECT 'orders', count(*) FROM orders_loaded
UNION ALL SELECT 'membership_subscribers', count(*) FROM memberships_loaded
UNION ALL SELECT 'payment_information', count(*) FROM payments_loaded
UNION ALL SELECT 'customers', count(*) FROM customers_loaded
"""

ORDERS_WITH_UNKNOWN_PAYMENT_SQL = LOADED_EXTENSION_TABLES_SQL + """
SELECT * FROM orders_loaded
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payments_loaded)
"""
