"""Order-history warehouse: dimensions with history, facts, point-in-time reports.

* ``dim_customers`` / ``dim_products`` are type 2 dimensions built from the
  change feeds (:mod:`ledgerlake.operators.scd2`).
* ``fact_orders`` holds one row per purchase. Loading the order feed drops
  copies, stamps a missing order date with the load time, quarantines rows
  whose customer or product the change feeds never mention, skips a
  purchase repeating the product, customer and amount of an earlier one
  (NULL amounts never repeat) and numbers kept rows 1, 2, 3, ... in feed
  order.
* Reports join each fact to the version in force at its order date
  (:mod:`ledgerlake.operators.asof`).

The fact table is the large, skewed one (one customer holds a tenth of the
rows). Its operations are chosen for that: copy removal and repeat skipping
are aggregations that combine map-side; key checks and as-of joins are
equi-joins that adaptive execution broadcasts when the other side is
measured small and otherwise splits on the hot key; sums are aggregated
before anything else joins to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_day, utc_instant
from ..functions.keys import number_in_order
from ..operators.asof import END, START, point_in_time_join, validity
from ..operators.constraints import having_parent, missing_parent
from ..operators.dedupe import first_occurrence, not_stored, repeats_of_first
from ..operators.sequence import with_neighbours
from ..operators.scd2 import apply_changes, build_history, open_versions, rejected_changes, versions_as_of
from ..sources.store import TableStore
from ..specs import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDER_FEED, FACT_ORDERS
from .retail import reset_tables

CUSTOMER_ATTRIBUTES = ("name", "email", "city")
PRODUCT_ATTRIBUTES = ("name", "category", "price")
HISTORY = {"dim_customers": ("customer_id", CUSTOMER_ATTRIBUTES), "dim_products": ("product_id", PRODUCT_ATTRIBUTES)}
REPEAT_KEY = ("product_id", "customer_id", "amount")
# With the date in the key, buying the same again at another time is a purchase of its own.
DATED_REPEAT_KEY = (*REPEAT_KEY, "order_date")

# The instant reports treat as "now", and the stamp for orders without a date.
AS_OF = "2026-01-01 00:00:00"
LOAD_TIME = "2026-01-01 00:00:00"


# ------------------------------------------------------------ dimensions

def customer_dimension(customer_changes: DataFrame) -> DataFrame:
    return build_history(customer_changes, "customer_id", CUSTOMER_ATTRIBUTES).select(*DIM_CUSTOMERS.columns)


def product_dimension(product_changes: DataFrame) -> DataFrame:
    return build_history(product_changes, "product_id", PRODUCT_ATTRIBUTES).select(*DIM_PRODUCTS.columns)


def latest_customer_version(dim_customers: DataFrame) -> DataFrame:
    return open_versions(dim_customers).select("customer_id", "name", "email", "city", START)


def latest_product_version(dim_products: DataFrame) -> DataFrame:
    return open_versions(dim_products).select("product_id", "name", "category", "price", START)


def customers_as_of(dim_customers: DataFrame, at: Column) -> DataFrame:
    return versions_as_of(dim_customers, at).select("customer_id", "name", "email", "city", START)


def products_as_of(dim_products: DataFrame, at: Column) -> DataFrame:
    return versions_as_of(dim_products, at).select("product_id", "name", "category", "price", START)


def cities_lived_in(dim_customers: DataFrame) -> DataFrame:
    """Each (name, city) pair of any version, with the number of non-NULL cities of that name.

    The distinct pairs are computed first, so the per-name count runs over
    one row per pair, never over a name's full history.
    """
    pairs = dim_customers.select("name", "city").distinct()
    counts = pairs.groupBy("name").agg(F.count("city").alias("count"))
    return pairs.join(counts, "name").select("name", "city", "count")


# ----------------------------------------------------------------- facts

@dataclass
class FactLoad:
    """Lazy result of loading the order feed."""

    kept: DataFrame          # rows to store, without order_id yet
    unknown: DataFrame       # rows quarantined for an unknown customer or product
    repeats: DataFrame       # rows skipped as repeat purchases, with kept_feed_seq


def plan_fact_load(feed: DataFrame, customer_changes: DataFrame, product_changes: DataFrame,
                   load_time: Column | None = None, repeat_key: Sequence[str] = REPEAT_KEY) -> FactLoad:
    """Facts the loader keeps, quarantines and skips, before numbering.

    A purchase repeats an earlier one if they are equal in ``repeat_key``, which
    has the customer and the product among its columns. Repeats are so known or
    unknown together, and are skipped before the check of the keys: their groups
    spread evenly over the tasks, where a check by customer first would leave a
    busy customer's purchases to one task.

    Copies (same feed_seq) need no shuffle of their own: they carry equal
    values, so they fall into the same group of the repeat-skipping
    aggregation (a row with a NULL amount is grouped by its feed_seq) and
    leave one row. Only the reports of skipped and unknown rows drop copies
    explicitly.
    """
    load_time = load_time if load_time is not None else utc_instant(LOAD_TIME)
    facts = (feed.withColumn("order_date", F.coalesce(F.col("order_date"), load_time))
             .select("feed_seq", "product_id", "customer_id", "order_date", "amount"))
    # Not made distinct: adaptive execution splits a busy customer's join only if both sides come straight from a shuffle.
    known_customers = customer_changes.select("customer_id")
    known_products = product_changes.select("product_id")

    def known(rows: DataFrame) -> DataFrame:
        return having_parent(having_parent(rows, "customer_id", known_customers, "customer_id", allow_null=False),
                             "product_id", known_products, "product_id", allow_null=False)

    unknown = (missing_parent(facts, "customer_id", known_customers, "customer_id")
               .unionByName(missing_parent(facts, "product_id", known_products, "product_id"))
               .dropDuplicates(["feed_seq"]))
    kept = known(first_occurrence(facts, repeat_key, "feed_seq").kept)
    repeats = (repeats_of_first(known(facts).dropDuplicates(["feed_seq"]), repeat_key, "feed_seq")
               .select("feed_seq", *repeat_key, F.col("first").alias("kept_feed_seq")))
    return FactLoad(kept=kept, unknown=unknown, repeats=repeats)


def number_facts(kept: DataFrame, start: int = 1) -> DataFrame:
    """Give kept facts order_id = start, start+1, ... in feed order."""
    return number_in_order(kept, "feed_seq", "order_id", start=start).select(*FACT_ORDERS.columns)


def fact_orders(feed: DataFrame, customer_changes: DataFrame, product_changes: DataFrame) -> DataFrame:
    """The fact table a fresh load of ``feed`` writes (with feed_seq kept for reloads)."""
    kept = plan_fact_load(feed, customer_changes, product_changes).kept.checkpoint()
    return number_facts(kept)


def fresh_facts(stored: DataFrame, feed: DataFrame, customer_changes: DataFrame,
                product_changes: DataFrame, repeat_key: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Kept rows of ``feed`` not yet in the stored fact table, before numbering.

    Rows already stored (same feed_seq) are left out, and stored rows count as
    earlier purchases for repeat skipping even if their feed_seq is larger, so
    the same feed loaded twice yields nothing the second time. The stored table
    needs feed_seq and the columns of ``repeat_key``.
    """
    plan = plan_fact_load(feed, customer_changes, product_changes, repeat_key=repeat_key)
    return not_stored(plan.kept, stored, "feed_seq", repeat_key)


REFUSED_FACTS = "fact_orders_refused"
SKIPPED_FACTS = "fact_orders_skipped"


def load_fact_orders(store: TableStore, feed: DataFrame, customer_changes: DataFrame,
                     product_changes: DataFrame, repeat_key: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Append the feed's kept rows to ``fact_orders`` in ``store``; returns the stored table.

    Rows of unknown customers or products are quarantined and kept in
    ``fact_orders_refused``. Every later load tries them again, and those whose
    customer and product are known by then leave the quarantine. Purchases
    skipped as repeats are listed in ``fact_orders_skipped``. Loading the same
    feed twice adds nothing: stored rows count as earlier purchases. New rows
    are numbered after the largest stored order_id, in feed order.
    """
    columns = ["feed_seq", "product_id", "customer_id", "order_date", "amount"]
    schema = T.StructType([FACT_ORDER_FEED.schema[c] for c in columns])
    for name in ("fact_orders", "quarantine"):
        store.create(name)
    store.create(REFUSED_FACTS, schema)
    store.create(SKIPPED_FACTS, T.StructType([schema["feed_seq"]]))
    rows = (feed.select(*columns).unionByName(store.read(REFUSED_FACTS))
            .withColumn("order_date", F.coalesce("order_date", utc_instant(LOAD_TIME))))
    for column, changes in (("customer_id", customer_changes), ("product_id", product_changes)):
        known = changes.select(F.col(column).alias(f"_{column}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
    # Read once, flagged once: the load, the quarantine and the list of skipped rows all start from here.
    unknown = F.col("_customer_id").isNull() | F.col("_product_id").isNull()
    checked = rows.select(*columns, unknown.alias("_unknown")).checkpoint()
    valid = checked.filter("NOT _unknown").select(*columns)

    kept = first_occurrence(valid, repeat_key, "feed_seq").kept
    fresh = not_stored(kept, store.read("fact_orders"), "feed_seq", repeat_key).checkpoint()
    store.append("fact_orders", number_facts(fresh, start=store.max_key("fact_orders", "order_id") + 1))
    listed = store.read("fact_orders").select("feed_seq").unionByName(store.read(SKIPPED_FACTS))
    store.append(SKIPPED_FACTS, valid.select("feed_seq").distinct().join(listed, "feed_seq", "left_anti"))

    refused = checked.filter("_unknown").select(*columns).dropDuplicates(["feed_seq"]).checkpoint()
    held = F.col("table_name") == "fact_order_feed"
    store.replace("quarantine", store.read("quarantine").filter(~held).unionByName(refused.select(
        F.lit("fact_order_feed").alias("table_name"), F.col("feed_seq").alias("row_id"),
        F.lit("customer_id or product_id unknown").alias("reason"))))
    store.replace(REFUSED_FACTS, refused)
    return store.read("fact_orders")


BATCH_REPORT = "table_name string, rows_before long, rows_added long, new_members long, rows_rejected long"


def load_warehouse_batch(store: TableStore, customer_changes: DataFrame, product_changes: DataFrame,
                         feed: DataFrame) -> DataFrame:
    """Load a further batch into a filled warehouse: both dimensions, then the facts.

    Changes continue the stored history, new customers and products included
    (:func:`apply_history_batch`). The order rows load with those refused
    before, whose customer or product may be in this batch. Running a batch
    again adds nothing. Returns per table the rows held before, the versions or
    facts added, the business keys that are new, and the rows refused.
    """
    report = []
    for table, key, changes in (("dim_customers", "customer_id", customer_changes), ("dim_products", "product_id", product_changes)):
        before = store.read(table)
        held, keys = before.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
        after = apply_history_batch(store, table, changes)
        rows, keys_after = after.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
        _, attributes = HISTORY[table]
        refused = rejected_changes(before, changes.dropDuplicates(["change_id"]), key, attributes).count()
        report.append((table, held, rows - held, keys_after - keys, refused))
    held = store.count("fact_orders")
    # Every known customer and product has a version, so the dimensions tell what is known.
    load_fact_orders(store, feed, store.read("dim_customers"), store.read("dim_products"))
    report.append(("fact_orders", held, store.count("fact_orders") - held, 0, store.count(REFUSED_FACTS)))
    return store.spark.createDataFrame(report, BATCH_REPORT)


def reset_warehouse(store: TableStore) -> DataFrame:
    """Empty both dimensions and the facts that refer to them; rows_removed per table.

    Order keys restart at 1 because new keys continue from the largest stored
    one. Facts refused earlier are forgotten as well.
    """
    for name in (REFUSED_FACTS, SKIPPED_FACTS):
        if store.exists(name):
            store.empty(name)
    return reset_tables(store, ["dim_customers", "dim_products"])


# ------------------------------------------------------ as-of attachments

def customer_at_order(facts: DataFrame, dim_customers: DataFrame, as_of: Column | None = None,
                      bounds: str = "half_open") -> DataFrame:
    """Facts with customer_name and customer_city of the version in force at order_date."""
    as_of = as_of if as_of is not None else utc_instant(AS_OF)
    return point_in_time_join(facts, dim_customers, "customer_id", "order_date", as_of,
                              {"name": "customer_name", "city": "customer_city"}, bounds=bounds)


def product_at_order(facts: DataFrame, dim_products: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Facts with product_name and product_price of the version in force at order_date."""
    as_of = as_of if as_of is not None else utc_instant(AS_OF)
    return point_in_time_join(facts, dim_products, "product_id", "order_date", as_of,
                              {"name": "product_name", "price": "product_price"})


def customer_city_at_order(facts: DataFrame, dim_customers: DataFrame, as_of: Column | None = None) -> DataFrame:
    return customer_at_order(facts, dim_customers, as_of).select(
        "order_id", "customer_id", "order_date", "amount", "customer_name", "customer_city")


def product_price_at_order(facts: DataFrame, dim_products: DataFrame, as_of: Column | None = None) -> DataFrame:
    return product_at_order(facts, dim_products, as_of).select(
        "order_id", "product_id", "order_date", "amount", "product_name", "product_price")


def sales_by_city(facts: DataFrame, dim_customers: DataFrame, as_of: Column | None = None,
                  bounds: str = "half_open") -> DataFrame:
    """Total amount per customer and the name and city in force at order time.

    With ``bounds="closed"`` a fact exactly at a version boundary counts in
    both versions.
    """
    matched = customer_at_order(facts.select("customer_id", "order_date", "amount"), dim_customers, as_of, bounds)
    return (matched.groupBy("customer_id", "customer_name", "customer_city")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .select("customer_id", F.col("customer_name").alias("name"), F.col("customer_city").alias("city"),
                    "total_amount"))


def discount_per_product(facts: DataFrame, dim_products: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Sum of (list price at order time - amount paid) per product and version name."""
    matched = product_at_order(facts.select("product_id", "order_date", "amount"), dim_products, as_of)
    return (matched.groupBy("product_id", "product_name")
            .agg(F.sum(F.col("product_price") - F.col("amount")).cast("decimal(28,2)").alias("sum_of_discounts"))
            .select("product_id", F.col("product_name").alias("name"), "sum_of_discounts"))


def discount_detail(facts: DataFrame, dim_products: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Distinct (product, name, price, amount) combinations with the product-and-name discount over them.

    Repeated purchases at one price and amount count once. The per-product
    total is aggregated over the distinct combinations and joined back,
    rather than computed with a window over each product's rows.
    """
    matched = product_at_order(facts.select("product_id", "order_date", "amount"), dim_products, as_of)
    combos = matched.select("product_id", F.col("product_name").alias("name"), F.col("product_price").alias("price"),
                            "amount").distinct()
    totals = combos.groupBy("product_id", "name").agg(
        F.sum(F.col("price") - F.col("amount")).cast("decimal(28,2)").alias("sum"))
    return combos.join(totals, ["product_id", "name"]).select("product_id", "name", "price", "amount", "sum")


def monthly_category_sales(facts: DataFrame, dim_products: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Orders, buyers, sales and discounts per UTC month and the category a product had when ordered.

    Facts are first summed per buyer, so that counting distinct buyers needs no
    list of them and a busy month is spread over many tasks.
    """
    as_of = as_of if as_of is not None else utc_instant(AS_OF)
    matched = point_in_time_join(facts.select("product_id", "customer_id", "order_date", "amount"), dim_products,
                                 "product_id", "order_date", as_of, {"category": "category", "price": "_price"})
    buyers = (matched.groupBy(F.trunc(utc_day("order_date"), "month").alias("month"), "category", "customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount"),
                   F.sum(F.col("_price") - F.col("amount")).alias("_discount")))
    return buyers.groupBy("month", "category").agg(
        F.sum("_orders").alias("orders"), F.count("customer_id").alias("customers"),
        F.sum("_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("_discount").cast("decimal(28,2)").alias("total_discount"))


def facts_without_version(facts: DataFrame, dim_customers: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Facts no customer version covers, with why: after as_of, or before the first version."""
    as_of = as_of if as_of is not None else utc_instant(AS_OF)
    matched = point_in_time_join(facts, dim_customers, "customer_id", "order_date", as_of, {START: "_since"}, how="left")
    return (matched.filter(F.col("_since").isNull())
            .select("order_id", "customer_id", "order_date",
                    F.when(F.col("order_date") > as_of, F.lit("after_as_of"))
                    .otherwise(F.lit("before_first_version")).alias("reason")))


PRICE_CHANGE_DAYS = 30


def price_change_effect(facts: DataFrame, dim_products: DataFrame, days: int = PRICE_CHANGE_DAYS) -> DataFrame:
    """Orders and sales of a product in the ``days`` before and after each change of its list price.

    Time is cut into spans of ``days``; a change reaches into three of them at
    most, so orders meet only the changes near them and not all of their
    product's. Sums are made per span first, and changes without orders stay.
    """
    span = days * 86_400_000_000
    states = with_neighbours(dim_products.select("product_id", "price", START), "product_id", START, ["price"], following=False)
    changes = (states.filter(F.col("price") != F.col("_prev_price"))
               .select("product_id", F.col(START).alias("changed_at"), F.col("_prev_price").alias("old_price"), F.col("price").alias("new_price"),
                       F.unix_micros(START).alias("_at")).checkpoint())
    number = lambda micros: F.floor(micros / F.lit(span))
    near = changes.select("product_id", "changed_at", "_at", F.explode(F.sequence(
        number(F.col("_at") - span), number(F.col("_at") + span))).alias("_span"))
    orders = facts.select("product_id", "amount", F.unix_micros("order_date").alias("_time")).withColumn("_span", number(F.col("_time")))
    met = orders.join(near, ["product_id", "_span"])
    before = (F.col("_time") >= F.col("_at") - span) & (F.col("_time") < F.col("_at"))
    after = (F.col("_time") >= F.col("_at")) & (F.col("_time") < F.col("_at") + span)
    sums = met.groupBy("product_id", "changed_at").agg(
        F.count_if(before).alias("orders_before"), F.count_if(after).alias("orders_after"),
        F.sum(F.when(before, F.col("amount"))).alias("amount_before"), F.sum(F.when(after, F.col("amount"))).alias("amount_after"))
    return (changes.join(sums, ["product_id", "changed_at"], "left")
            .select("product_id", "changed_at", "old_price", "new_price",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders_before", "orders_after")],
                    *[F.col(c).cast("decimal(28,2)").alias(c) for c in ("amount_before", "amount_after")]))


# ------------------------------------------------------ incremental history

def split_at_lower_median(changes: DataFrame, seq: str = "change_id") -> tuple[DataFrame, DataFrame]:
    """Split a feed at C, the lower median of its distinct ``seq`` values: (<= C, > C).

    The median is found by numbering the distinct ids in order (range by
    range, never in one task) and picking position ceil(n / 2).
    """
    ids = changes.select(seq).distinct()
    n = ids.count()
    if n == 0:
        return changes, changes.limit(0)
    ranked = number_in_order(ids, seq, "_pos")
    cut = ranked.filter(F.col("_pos") == (n + 1) // 2).first()[seq]
    return changes.filter(F.col(seq) <= cut), changes.filter(F.col(seq) > cut)


def apply_history_batch(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to stored dimension ``table`` and write the new dimension.

    Late changes contradicting history are quarantined. Returns the stored
    dimension.
    """
    key, attributes = HISTORY[table]
    for name in (table, "quarantine"):
        store.create(name)
    update = apply_changes(store.read(table), batch, key, attributes)
    new_dim = update.dimension.checkpoint()
    store.replace(table, new_dim)
    seen = store.read("quarantine").filter(F.col("table_name") == table).select("row_id")
    store.append("quarantine", update.rejected.select(
        F.lit(table).alias("table_name"), F.col("change_id").alias("row_id"), "reason")
        .join(seen, "row_id", "left_anti"))
    return store.read(table)


def reject_late_customer_changes(store: TableStore, changes: DataFrame, backfill: DataFrame) -> DataFrame:
    """Quarantine, once each, late customer changes contradicting the stored dimension; returns them.

    ``changes`` and ``backfill`` number their rows apart, so a row is known by
    ``table_name`` (the feed it came in) and change_id.
    """
    store.create("quarantine")
    batch = (changes.withColumn("table_name", F.lit("customer_changes"))
             .unionByName(backfill.withColumn("table_name", F.lit("customer_backfill")))
             .dropDuplicates(["table_name", "change_id"]))
    rejected = rejected_changes(store.read("dim_customers"), batch, "customer_id", CUSTOMER_ATTRIBUTES).checkpoint()
    seen = store.read("quarantine").select("table_name", "row_id")
    store.append("quarantine", rejected.select("table_name", F.col("change_id").alias("row_id"), "reason")
                 .join(seen, ["table_name", "row_id"], "left_anti"))
    return rejected.select("table_name", "change_id", "customer_id", *CUSTOMER_ATTRIBUTES, "changed_at", "reason")


def merge_customer_backfill(store: TableStore, changes: DataFrame, backfill: DataFrame) -> DataFrame:
    """Write ``dim_customers`` anew from all ``changes`` and a batch of states handed in late; returns it.

    A late state rewrites the versions it falls into, and of two states for one
    instant the late one counts. The two feeds number their rows apart, so late
    rows get ids after the largest change_id. Versions that come out as they
    were stored keep their id, and a rerun changes nothing.
    """
    store.create("dim_customers")
    last = changes.agg(F.max("change_id")).first()[0] or 0
    late = backfill.withColumn("change_id", F.col("change_id") + F.lit(last))
    new = customer_dimension(changes.unionByName(late))
    same = [c for c in DIM_CUSTOMERS.columns if c != "id"]
    old = store.read("dim_customers").select(F.col("id").alias("_id"), F.struct(*same).alias("_row"))
    kept = new.join(old, F.struct(*same).eqNullSafe(F.col("_row")), "left")
    store.replace("dim_customers", kept.withColumn("id", F.coalesce("_id", "id")).select(*DIM_CUSTOMERS.columns).checkpoint())
    return store.read("dim_customers")


def facts_seen_otherwise(facts: DataFrame, old: DataFrame, new: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Facts whose customer has another name or city at order time in ``new`` than in ``old``, or is found in one only."""
    as_of = as_of if as_of is not None else utc_instant(AS_OF)
    both = facts.select("order_id", "customer_id", "order_date", "amount")
    for prefix, history in (("old", old), ("new", new)):
        both = point_in_time_join(both, history, "customer_id", "order_date", as_of,
                                  {"name": f"{prefix}_name", "city": f"{prefix}_city"}, how="left")
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_city").eqNullSafe(F.col("new_city"))
    return both.filter(~same)


# ------------------------------------------------------- reference SQL
# Plain SQL statements of the fact load, the dimensions and the reports over
# the incoming feeds registered as views under their table names; tests run
# them in an independent engine and compare.

WAREHOUSE_TABLES_SQL = """
WITH feed AS (
  SELECT DISTINCT feed_seq, product_id, customer_id, order_date, amount, received_at FROM fact_order_feed),
valid_facts AS (
  SELECT feed_seq, product_id, customer_id,
         coalesce(order_date, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS order_date, amount
  FROM feed
  WHERE customer_id IN (SELECT customer_id FROM customer_changes)
    AND product_id IN (SELECT product_id FROM product_changes)),
fact_first AS (
  SELECT *, min(feed_seq) OVER (PARTITION BY product_id, customer_id, amount) AS kept_feed_seq FROM valid_facts),
kept_facts AS (SELECT * FROM fact_first WHERE amount IS NULL OR feed_seq = kept_feed_seq),
fact_orders AS (
  SELECT row_number() OVER (ORDER BY feed_seq) AS order_id, product_id, customer_id, order_date, amount
  FROM kept_facts),
customer_states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) AS rn
    FROM (SELECT DISTINCT change_id, customer_id, name, email, city, changed_at FROM customer_changes) c) s
  WHERE rn = 1),
customer_steps AS (
  SELECT *, lag(changed_at) OVER w AS prev_at, lag(name) OVER w AS prev_name, lag(email) OVER w AS prev_email,
         lag(city) OVER w AS prev_city
  FROM customer_states WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)),
dim_customers AS (
  SELECT change_id AS id, customer_id, name, email, city, changed_at AS valid_start_date,
         lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_end_date
  FROM customer_steps
  WHERE prev_at IS NULL OR name IS DISTINCT FROM prev_name OR email IS DISTINCT FROM prev_email
     OR city IS DISTINCT FROM prev_city),
product_states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) AS rn
    FROM (SELECT DISTINCT change_id, product_id, name, category, price, changed_at FROM product_changes) p) s
  WHERE rn = 1),
product_steps AS (
  SELECT *, lag(changed_at) OVER w AS prev_at, lag(name) OVER w AS prev_name,
         lag(category) OVER w AS prev_category, lag(price) OVER w AS prev_price
  FROM product_states WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)),
dim_products AS (
  SELECT change_id AS id, product_id, name, category, price, changed_at AS valid_start_date,
         lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_end_date
  FROM product_steps
  WHERE prev_at IS NULL OR name IS DISTINCT FROM prev_name OR category IS DISTINCT FROM prev_category
     OR price IS DISTINCT FROM prev_price),
facts_with_customer AS (
  SELECT f.*, d.name AS customer_name, d.city AS customer_city
  FROM fact_orders f JOIN dim_customers d
    ON f.customer_id = d.customer_id AND f.order_date >= d.valid_start_date
   AND (f.order_date < d.valid_end_date
        OR (d.valid_end_date IS NULL AND f.order_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'))),
facts_with_product AS (
  SELECT f.*, d.name AS product_name, d.price AS product_price
  FROM fact_orders f JOIN dim_products d
    ON f.product_id = d.product_id AND f.order_date >= d.valid_start_date
   AND (f.order_date < d.valid_end_date
        OR (d.valid_end_date IS NULL AND f.order_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'))),
orders_summary AS (
  SELECT c.order_id, c.order_date, c.customer_id, c.customer_name, c.customer_city, p.product_id, p.product_name,
         p.product_price, c.amount
  FROM facts_with_customer c JOIN facts_with_product p ON p.order_id = c.order_id
  WHERE c.amount IS NOT NULL)
"""

FACT_ORDERS_LOAD_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_orders"
WAREHOUSE_LISTING_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_orders ORDER BY order_id"
SCD2_CUSTOMER_BUILD_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_customers"
SCD2_PRODUCT_BUILD_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_products"

FACT_REPEATS_SKIPPED_SQL = WAREHOUSE_TABLES_SQL + """
SELECT feed_seq, product_id, customer_id, amount, kept_feed_seq FROM fact_first
WHERE amount IS NOT NULL AND feed_seq <> kept_feed_seq
"""

LATEST_CUSTOMER_VERSION_SQL = WAREHOUSE_TABLES_SQL + """
SELECT customer_id, name, email, city, valid_start_date FROM dim_customers WHERE valid_end_date IS NULL
"""

LATEST_PRODUCT_VERSION_SQL = WAREHOUSE_TABLES_SQL + """
SELECT product_id, name, category, price, valid_start_date FROM dim_products WHERE valid_end_date IS NULL
"""

CUSTOMERS_AS_OF_SQL = WAREHOUSE_TABLES_SQL + """
SELECT customer_id, name, email, city, valid_start_date FROM dim_customers
WHERE valid_start_date <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_end_date IS NULL OR valid_end_date > TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

PRODUCTS_AS_OF_SQL = WAREHOUSE_TABLES_SQL + """
SELECT product_id, name, category, price, valid_start_date FROM dim_products
WHERE valid_start_date <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_end_date IS NULL OR valid_end_date > TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

CITIES_LIVED_IN_SQL = WAREHOUSE_TABLES_SQL + """,
pairs AS (SELECT DISTINCT name, city FROM dim_customers)
SELECT p.name, p.city, (SELECT count(DISTINCT q.city) FROM pairs q WHERE q.name = p.name) AS count FROM pairs p
"""

CUSTOMER_CITY_AT_ORDER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT order_id, customer_id, order_date, amount, customer_name, customer_city FROM facts_with_customer
"""

PRODUCT_PRICE_AT_ORDER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT order_id, product_id, order_date, amount, product_name, product_price FROM facts_with_product
"""

SALES_BY_CITY_AT_ORDER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT customer_id, customer_name AS name, customer_city AS city,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM facts_with_customer GROUP BY customer_id, customer_name, customer_city
"""

SALES_BY_CITY_CLOSED_BOUNDS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT f.customer_id, d.name, d.city, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_orders f JOIN dim_customers d
  ON f.customer_id = d.customer_id AND f.order_date >= d.valid_start_date
 AND f.order_date <= coalesce(d.valid_end_date, TIMESTAMPTZ '2026-01-01 00:00:00+00')
GROUP BY f.customer_id, d.name, d.city
"""

DISCOUNT_PER_PRODUCT_SQL = WAREHOUSE_TABLES_SQL + """
SELECT product_id, product_name AS name, CAST(sum(product_price - amount) AS DECIMAL(28,2)) AS sum_of_discounts
FROM facts_with_product GROUP BY product_id, product_name
"""

DISCOUNT_DETAIL_SQL = WAREHOUSE_TABLES_SQL + """,
combos AS (SELECT DISTINCT product_id, product_name AS name, product_price AS price, amount FROM facts_with_product)
SELECT product_id, name, price, amount,
       CAST(sum(price - amount) OVER (PARTITION BY product_id, name) AS DECIMAL(28,2)) AS sum
FROM combos
"""

FACTS_WITHOUT_VERSION_SQL = WAREHOUSE_TABLES_SQL + """
SELECT order_id, customer_id, order_date,
       CASE WHEN order_date > TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'after_as_of'
            ELSE 'before_first_version' END AS reason
FROM fact_orders WHERE order_id NOT IN (SELECT order_id FROM facts_with_customer)
"""

UNKNOWN_FACT_KEYS_SQL = """
WITH feed AS (SELECT DISTINCT feed_seq, customer_id, product_id FROM fact_order_feed)
SELECT feed_seq, 'customer_id' AS column_name, customer_id AS missing_id FROM feed
WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)
UNION ALL
SELECT feed_seq, 'product_id', product_id FROM feed
WHERE product_id NOT IN (SELECT product_id FROM product_changes WHERE product_id IS NOT NULL)
"""

LATE_CUSTOMER_CHANGES_SQL = """
SELECT change_id, customer_id, changed_at, latest_seen_at FROM (
  SELECT change_id, customer_id, changed_at,
         max(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen_at
  FROM (SELECT DISTINCT change_id, customer_id, changed_at FROM customer_changes) c) s
WHERE changed_at < latest_seen_at
"""

LATE_PRODUCT_CHANGES_SQL = """
SELECT change_id, product_id, changed_at, latest_seen_at FROM (
  SELECT change_id, product_id, changed_at,
         max(changed_at) OVER (PARTITION BY product_id ORDER BY change_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen_at
  FROM (SELECT DISTINCT change_id, product_id, changed_at FROM product_changes) p) s
WHERE changed_at < latest_seen_at
"""

WAREHOUSE_RESET_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'fact_orders' AS table_name, count(*) AS rows_removed FROM fact_orders
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
"""

ASSIGNED_ORDER_KEYS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT feed_seq, row_number() OVER (ORDER BY feed_seq) AS order_id FROM kept_facts
"""

STAMPED_ORDER_DATES_SQL = """
SELECT DISTINCT feed_seq, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS order_date FROM fact_order_feed
WHERE order_date IS NULL
"""

DISTINCT_NAME_CITY_SQL = WAREHOUSE_TABLES_SQL + "SELECT DISTINCT name, city FROM dim_customers"

CUSTOMER_VERSIONS_CLOSED_AT_AS_OF_SQL = WAREHOUSE_TABLES_SQL + """
SELECT id, customer_id, name, email, city, valid_start_date,
       coalesce(valid_end_date, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS valid_end_date
FROM dim_customers
"""

DATED_FACT_ORDERS_SQL = WAREHOUSE_TABLES_SQL + """,
dated AS (
  SELECT *, min(feed_seq) OVER (PARTITION BY product_id, customer_id, amount, order_date) AS dated_first
  FROM valid_facts)
SELECT row_number() OVER (ORDER BY feed_seq) AS order_id, product_id, customer_id, order_date, amount
FROM dated WHERE amount IS NULL OR feed_seq = dated_first
"""

MONTHLY_CATEGORY_SALES_SQL = WAREHOUSE_TABLES_SQL + """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, d.category, count(*) AS orders,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(d.price - f.amount) AS DECIMAL(28,2)) AS total_discount
FROM fact_orders f JOIN dim_products d
  ON f.product_id = d.product_id AND f.order_date >= d.valid_start_date
 AND (f.order_date < d.valid_end_date
      OR (d.valid_end_date IS NULL AND f.order_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'))
GROUP BY 1, 2
"""

REJECTED_CUSTOMER_CHANGES_SQL = """
WITH changes AS (SELECT DISTINCT change_id, customer_id, name, email, city, changed_at FROM customer_changes),
cut AS (
  SELECT max(change_id) AS last_id FROM (
    SELECT change_id, row_number() OVER (ORDER BY change_id) AS pos, count(*) OVER () AS n
    FROM (SELECT DISTINCT change_id FROM changes) i) p
  WHERE pos <= (n + 1) // 2),
states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) AS rn
    FROM changes WHERE change_id <= (SELECT last_id FROM cut)) s
  WHERE rn = 1),
steps AS (
  SELECT *, lag(changed_at) OVER w AS prev_at, lag(name) OVER w AS prev_name, lag(email) OVER w AS prev_email,
         lag(city) OVER w AS prev_city
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)),
versions AS (
  SELECT customer_id, name, email, city, changed_at AS started,
         lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS ended
  FROM steps
  WHERE prev_at IS NULL OR name IS DISTINCT FROM prev_name OR email IS DISTINCT FROM prev_email
     OR city IS DISTINCT FROM prev_city),
batch AS (
  SELECT 'customer_changes' AS table_name, * FROM changes WHERE change_id > (SELECT last_id FROM cut)
  UNION ALL
  SELECT DISTINCT 'customer_backfill', change_id, customer_id, name, email, city, changed_at FROM customer_backfill),
late AS (
  SELECT b.* FROM batch b JOIN versions o
    ON o.customer_id = b.customer_id AND o.ended IS NULL AND b.changed_at <= o.started)
SELECT l.*, CASE WHEN v.started IS NULL THEN 'before_first_version' ELSE 'contradicts_history' END AS reason
FROM late l LEFT JOIN versions v
  ON v.customer_id = l.customer_id AND v.started <= l.changed_at AND (v.ended IS NULL OR v.ended > l.changed_at)
WHERE v.started IS NULL OR l.name IS DISTINCT FROM v.name OR l.email IS DISTINCT FROM v.email
   OR l.city IS DISTINCT FROM v.city
"""

PRICE_CHANGE_EFFECT_SQL = WAREHOUSE_TABLES_SQL + """,
price_changes AS (
  SELECT * FROM (SELECT product_id, valid_start_date AS changed_at, price AS new_price,
                        lag(price) OVER (PARTITION BY product_id ORDER BY valid_start_date) AS old_price
                 FROM dim_products) v
  WHERE new_price <> old_price)
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       count(f.order_id) FILTER (WHERE f.order_date < c.changed_at) AS orders_before,
       count(f.order_id) FILTER (WHERE f.order_date >= c.changed_at) AS orders_after,
       CAST(sum(f.amount) FILTER (WHERE f.order_date < c.changed_at) AS DECIMAL(28,2)) AS amount_before,
       CAST(sum(f.amount) FILTER (WHERE f.order_date >= c.changed_at) AS DECIMAL(28,2)) AS amount_after
FROM price_changes c LEFT JOIN fact_orders f
  ON f.product_id = c.product_id AND f.order_date >= c.changed_at - INTERVAL 720 HOUR
 AND f.order_date < c.changed_at + INTERVAL 720 HOUR
GROUP BY c.product_id, c.changed_at, c.old_price, c.new_price
"""

BACKFILLED_FACTS_SQL = WAREHOUSE_TABLES_SQL + """,
recorded AS (
  SELECT DISTINCT 0 AS late, change_id, customer_id, name, email, city, changed_at FROM customer_changes
  UNION ALL
  SELECT DISTINCT 1, change_id, customer_id, name, email, city, changed_at FROM customer_backfill),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY late DESC, change_id DESC) AS rn FROM recorded) r
  WHERE rn = 1),
merged AS (
  SELECT customer_id, name, city, changed_at AS started,
         lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS ended FROM winners),
found AS (
  SELECT f.order_id, m.name, m.city FROM fact_orders f JOIN merged m
    ON m.customer_id = f.customer_id AND f.order_date >= m.started
   AND (f.order_date < m.ended OR (m.ended IS NULL AND f.order_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00')))
SELECT f.order_id, f.customer_id, f.order_date, f.amount, o.customer_name AS old_name, o.customer_city AS old_city,
       n.name AS new_name, n.city AS new_city
FROM fact_orders f LEFT JOIN facts_with_customer o ON o.order_id = f.order_id LEFT JOIN found n ON n.order_id = f.order_id
WHERE o.customer_name IS DISTINCT FROM n.name OR o.customer_city IS DISTINCT FROM n.city
"""
