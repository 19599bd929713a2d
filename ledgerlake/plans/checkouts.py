"""Web checkouts: each creates a customer (unless known), an order and a delivery.

A checkout's contact values (name, email, phone, address) identify a stored
customer when all four are present and equal exactly. Unknown contacts with
all four values present share one new customer; a checkout with a missing
contact value always gets its own. New keys continue after the largest
stored key of each table, numbered in checkout order, so they never collide
with existing keys or each other. Parents are written before children, and
every child is written with its parent's key, so no order or delivery is
ever stored without its parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_not_null
from ..functions.keys import number_in_order
from ..sources.store import TableStore
from ..specs import CUSTOMERS, DELIVERIES, ORDERS

CONTACT = ("name", "email", "phone", "address")


def plan_checkouts(checkouts: DataFrame, customers: DataFrame, next_customer: int, next_order: int,
                   next_delivery: int) -> DataFrame:
    """One row per checkout with its customer, order and delivery keys and ``new_customer``.

    The result also carries the checkout's columns, so the new rows of each
    table can be projected from it.
    """
    complete = all_not_null(CONTACT)
    known = customers.filter(all_not_null(CONTACT)).select(*CONTACT, F.col("customer_id").alias("_known_id"))
    matched = checkouts.join(known, list(CONTACT), "left")
    # Unknown contacts: one new customer per distinct complete contact, one per incomplete checkout.
    unknown = matched.filter(F.col("_known_id").isNull())
    leaders = (unknown.filter(complete).groupBy(*CONTACT).agg(F.min("checkout_id").alias("_leader"))
               .unionByName(unknown.filter(~complete).select(*CONTACT, F.col("checkout_id").alias("_leader"))))
    numbered = number_in_order(leaders, "_leader", "_new_id", start=next_customer)
    by_leader = numbered.select("_leader", "_new_id")
    # Attach the leader: complete contacts by value, incomplete ones by their own checkout.
    complete_new = (unknown.filter(complete)
                    .join(numbered.filter(complete).select(*CONTACT, "_new_id"), list(CONTACT)))
    incomplete_new = (unknown.filter(~complete)
                      .join(by_leader, F.col("checkout_id") == F.col("_leader")).drop("_leader"))
    resolved = (matched.filter(F.col("_known_id").isNotNull())
                .withColumn("customer_id", F.col("_known_id")).withColumn("new_customer", F.lit(False))
                .unionByName(complete_new.withColumn("customer_id", F.col("_new_id"))
                             .withColumn("new_customer", F.lit(True)), allowMissingColumns=True)
                .unionByName(incomplete_new.withColumn("customer_id", F.col("_new_id"))
                             .withColumn("new_customer", F.lit(True)), allowMissingColumns=True)
                .drop("_known_id", "_new_id"))
    with_order = number_in_order(resolved, "checkout_id", "order_id", start=next_order)
    return with_order.withColumn("delivery_id", F.col("order_id") - F.lit(next_order) + F.lit(next_delivery))


def linked_insert(store: TableStore, checkouts: DataFrame) -> DataFrame:
    """Write the customers, orders and deliveries of ``checkouts``; parents first.

    Returns checkout_id, customer_id, order_id, delivery_id, new_customer.
    """
    for name in ("customers", "orders", "deliveries"):
        store.create(name)
    plan = plan_checkouts(checkouts, store.read("customers"),
                          next_customer=store.max_key("customers", "customer_id") + 1,
                          next_order=store.max_key("orders", "order_id") + 1,
                          next_delivery=store.max_key("deliveries", "delivery_id") + 1).checkpoint()
    new_customers = (plan.filter(F.col("new_customer"))
                     .dropDuplicates(["customer_id"]).select(*CUSTOMERS.columns))
    store.append("customers", new_customers)
    store.append("orders", plan.select(*[c for c in ORDERS.columns if c != "payment_id"]))
    store.append("deliveries", plan.select(*DELIVERIES.columns))
    return plan.select("checkout_id", "customer_id", "order_id", "delivery_id", "new_customer")
