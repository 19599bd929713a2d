"""All rows that the loads refuse, each with every reason, for people who check and repair them.

A reason is one of:

* ``missing_value`` – a payment or membership line lacks a required value;
* ``unknown_customer``, ``unknown_product``, ``unknown_order``,
  ``unknown_delivery`` – a reference names nothing that loads;
* ``card_token_taken`` – another payment has the card token, and nothing else is wrong;
* ``before_first_version``, ``contradicts_history`` – a late change the
  stored history does not agree with.

Lines skipped because they repeat earlier ones are not refused.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import any_null
from ..operators.constraints import broken_rules, flag_parent
from ..operators.dedupe import first_occurrence
from ..operators.scd2 import rejected_changes
from ..sources.store import TableStore
from ..specs import DELIVERIES, MEMBERSHIP_SUBSCRIBERS, ORDERS
from . import payments, retail, warehouse


def _refused_retail(files: Mapping[str, DataFrame], loaded: retail.RetailLoad) -> list[DataFrame]:
    found = []
    for name, spec, column, parents, reason in (
            ("order_file", ORDERS, "customer_id", loaded.customers, "unknown_customer"),
            ("delivery_file", DELIVERIES, "order_id", loaded.orders, "unknown_order")):
        lines = first_occurrence(retail.keyed(files[name], spec.key), spec.compare, spec.key).kept
        found.append(broken_rules(flag_parent(lines, column, parents, column, "_unknown"), {reason: F.col("_unknown")}, spec.key, name))
    edits = flag_parent(files["delivery_edits"].dropDuplicates(["edit_id"]), "delivery_id", loaded.deliveries, "delivery_id", "_unknown")
    return [*found, broken_rules(edits, {"unknown_delivery": F.col("_unknown")}, "edit_id", "delivery_edits")]


def _refused_payments(files: Mapping[str, DataFrame], customers: DataFrame) -> list[DataFrame]:
    found = []
    for name, spec, lines in (
            ("payment_file", payments.PAYMENT_INFORMATION, payments.checked_payments(files["payment_file"], customers)),
            ("membership_file", MEMBERSHIP_SUBSCRIBERS, payments.checked_memberships(files["membership_file"], customers))):
        flagged = flag_parent(lines.filter(F.col("reason").isNotNull()), "customer_id", customers, "customer_id", "_unknown")
        missing = any_null(spec.required)
        found.append(broken_rules(flagged, {"missing_value": missing, "unknown_customer": F.col("_unknown"),
                                            "card_token_taken": ~missing & ~F.col("_unknown")}, spec.key, name))
    return found


def _refused_changes(files: Mapping[str, DataFrame]) -> list[DataFrame]:
    found = []
    for feeds, dimension in ((("customer_changes", "customer_backfill"), "dim_customers"), (("product_changes",), "dim_products")):
        key, attributes = warehouse.HISTORY[dimension]
        build = warehouse.customer_dimension if dimension == "dim_customers" else warehouse.product_dimension
        earlier, later = warehouse.split_at_lower_median(files[feeds[0]])
        history = build(earlier).checkpoint()
        for name in feeds:
            batch = (later if name == feeds[0] else files[name]).dropDuplicates(["change_id"])
            found.append(rejected_changes(history, batch, key, attributes)
                         .select(F.lit(name).alias("table_name"), F.col("change_id").alias("row_id"), "reason"))
    return found


def refused_rows(files: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, reason) of every refused row of the incoming tables in ``files``, by name.

    Changes count as refused if the later half of their feed, or a backfill,
    reaches the history built from the earlier half.
    """
    loaded = retail.plan_retail_load(files["customer_file"], files["order_file"], files["delivery_file"])
    facts = files["fact_order_feed"].dropDuplicates(["feed_seq"])
    for column, feed in (("customer_id", "customer_changes"), ("product_id", "product_changes")):
        facts = flag_parent(facts, column, files[feed], column, f"_no_{column}")
    orders = broken_rules(facts, {"unknown_customer": F.col("_no_customer_id"), "unknown_product": F.col("_no_product_id")},
                          "feed_seq", "fact_order_feed")
    return reduce(DataFrame.unionByName, [*_refused_retail(files, loaded), *_refused_payments(files, loaded.customers), orders,
                                          *_refused_changes(files)])


def quarantine_refused(store: TableStore, files: Mapping[str, DataFrame]) -> DataFrame:
    """Add the refused rows of ``files`` to the quarantine in ``store``, each row and reason once; returns the quarantine."""
    store.create("quarantine")
    keys = ["table_name", "row_id", "reason"]
    store.append("quarantine", refused_rows(files).join(store.read("quarantine").select(*keys), keys, "left_anti"))
    return store.read("quarantine").select(*keys)


# Plain SQL statement of the refused rows but those of product_changes, over the incoming tables registered as views
# under their names.
REFUSED_ROWS_SQL = f"""
WITH loaded_customers AS ({retail.CUSTOMERS_LOADED_SQL}), loaded_orders AS ({retail.ORDERS_LOADED_SQL}),
loaded_deliveries AS ({retail.DELIVERIES_LOADED_SQL}),
order_lines AS ({retail.LOADED_RETAIL_TABLES_SQL} SELECT line_no, customer_id FROM order_candidates),
delivery_lines AS ({retail.LOADED_RETAIL_TABLES_SQL} SELECT line_no, order_id FROM delivery_candidates),
payment_lines AS (
  SELECT *, payment_method IS NULL OR customer_id IS NULL AS missing,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loaded_customers) AS unknown
  FROM (SELECT *, min(line_no) OVER (PARTITION BY payment_method, card_token, expiration_date, customer_id) AS first_line
        FROM payment_file) p
  WHERE payment_method IS NULL OR card_token IS NULL OR expiration_date IS NULL OR customer_id IS NULL OR line_no = first_line),
membership_lines AS (
  SELECT *, customer_id IS NULL OR membership_level IS NULL AS missing,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loaded_customers) AS unknown
  FROM (SELECT *, min(line_no) OVER (PARTITION BY customer_id, membership_level) AS first_line FROM membership_file) m
  WHERE customer_id IS NULL OR membership_level IS NULL OR line_no = first_line),
rejected_changes AS ({warehouse.REJECTED_CUSTOMER_CHANGES_SQL})
SELECT 'order_file' AS table_name, line_no AS row_id, 'unknown_customer' AS reason FROM order_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loaded_customers)
UNION ALL SELECT 'delivery_file', line_no, 'unknown_order' FROM delivery_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM loaded_orders)
UNION ALL SELECT DISTINCT 'delivery_edits', edit_id, 'unknown_delivery' FROM delivery_edits
WHERE delivery_id NOT IN (SELECT delivery_id FROM loaded_deliveries)
UNION ALL SELECT 'payment_file', line_no, 'missing_value' FROM payment_lines WHERE missing
UNION ALL SELECT 'payment_file', line_no, 'unknown_customer' FROM payment_lines WHERE unknown
UNION ALL SELECT 'payment_file', line_no, 'card_token_taken' FROM (
  SELECT line_no, card_token, min(line_no) OVER (PARTITION BY card_token) AS owner FROM payment_lines
  WHERE NOT missing AND NOT unknown) t WHERE card_token IS NOT NULL AND line_no <> owner
UNION ALL SELECT 'membership_file', line_no, 'missing_value' FROM membership_lines WHERE missing
UNION ALL SELECT 'membership_file', line_no, 'unknown_customer' FROM membership_lines WHERE unknown
UNION ALL SELECT DISTINCT 'fact_order_feed', feed_seq, 'unknown_customer' FROM fact_order_feed
WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes)
UNION ALL SELECT DISTINCT 'fact_order_feed', feed_seq, 'unknown_product' FROM fact_order_feed
WHERE product_id NOT IN (SELECT product_id FROM product_changes)
UNION ALL SELECT table_name, change_id, reason FROM rejected_changes
"""
