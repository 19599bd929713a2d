"""Named jobs and reports, each a function of (spark, input_dir).

``input_dir`` holds the incoming tables as Parquet files named after them
(``customer_file.parquet``, ``fact_order_feed.parquet``, ...). Reports
return lazy DataFrames; jobs that write tables create a fresh table store
under the session's warehouse folder (``ledgerlake.output.dir`` overrides
it), run, and return their report or the written table.

Parameters the reports need (the report instant, a customer to list) are
module constants here and keyword arguments of the functions in
:mod:`ledgerlake.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import utc_instant
from .plans import approx, checkouts, documents, identity, payments, quality, refusals, retail, warehouse
from .session import configure, fresh_run_folder, output_folder
from .sources.inputs import read_input
from .sources.store import TableStore

AS_OF = warehouse.AS_OF
SNAPSHOT_AT = "2024-07-01 00:00:00"
LISTED_CUSTOMER = 1000000001
NAME_LINE = 7
MORE_THAN = 2


def _in(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return read_input(spark, input_dir, name)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    configure(spark)
    return TableStore(spark, fresh_run_folder(spark, purpose))


# ------------------------------------------------------------ retail

def retail_plan(spark: SparkSession, input_dir: str) -> retail.RetailLoad:
    configure(spark)
    return retail.plan_retail_load(_in(spark, input_dir, "customer_file"), _in(spark, input_dir, "order_file"),
                                   _in(spark, input_dir, "delivery_file"))


def customers_loaded(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail_plan(spark, input_dir).customers


def orders_loaded(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail_plan(spark, input_dir).orders


def deliveries_loaded(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail_plan(spark, input_dir).deliveries


def _load_retail(spark: SparkSession, input_dir: str, store: TableStore, steps=retail.RETAIL_STEPS) -> DataFrame:
    return retail.load_retail(store, _in(spark, input_dir, "customer_file"), _in(spark, input_dir, "order_file"),
                              _in(spark, input_dir, "delivery_file"), steps=steps)


def retail_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the three retail files into a new store; per-table counts."""
    return _load_retail(spark, input_dir, _store(spark, "retail"))


def retail_load_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the retail load as a job stopped after each step and resumed, then rerun once finished.

    Each attempt runs one more step than the last, as a job stopped after a
    committed write would on restart; the final rerun must add nothing.
    Returns the row count of each written table.
    """
    store = _store(spark, "retail-restart")
    for upto in range(1, len(retail.RETAIL_STEPS) + 1):
        _load_retail(spark, input_dir, store, steps=retail.RETAIL_STEPS[:upto])
    _load_retail(spark, input_dir, store)
    rows = [(name, store.count(name)) for name in retail.RETAIL_STEPS]
    return spark.createDataFrame(rows, "table_name string, rows long")


def retail_linked_insert(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "checkouts")
    _load_retail(spark, input_dir, store)
    return checkouts.linked_insert(store, _in(spark, input_dir, "checkouts"))


def delivery_status_update(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "delivery-edits")
    _load_retail(spark, input_dir, store)
    return retail.update_delivery_status(store, _in(spark, input_dir, "delivery_edits"))


def delivery_edits_unmatched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status edits naming no loaded delivery, as the quarantine holds them."""
    store = _store(spark, "unmatched-edits")
    _load_retail(spark, input_dir, store)
    edits = _in(spark, input_dir, "delivery_edits")
    retail.quarantine_unmatched_edits(store, edits)
    return retail.quarantined_edits(store, edits)


def payment_membership_load(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "payments")
    _load_retail(spark, input_dir, store)
    return payments.load_payments_and_memberships(store, _in(spark, input_dir, "payment_file"),
                                                  _in(spark, input_dir, "membership_file"))


def orders_with_unknown_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Loaded orders whose payment_id names no payment that loads."""
    plan = retail_plan(spark, input_dir)
    loaded = payments.loaded_payments(_in(spark, input_dir, "payment_file"), plan.customers)
    return payments.orders_with_unknown_payment(plan.orders, loaded)


def spend_per_membership_level(spark: SparkSession, input_dir: str) -> DataFrame:
    plan = retail_plan(spark, input_dir)
    checked = payments.checked_memberships(_in(spark, input_dir, "membership_file"), plan.customers)
    return payments.spend_per_membership_level(checked.filter(F.col("reason").isNull()), plan.orders)


def retail_reset(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "retail-reset")
    _load_retail(spark, input_dir, store)
    payments.load_payments_and_memberships(store, _in(spark, input_dir, "payment_file"),
                                           _in(spark, input_dir, "membership_file"))
    return retail.reset_retail(store)


def customer_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail.customer_contacts(customers_loaded(spark, input_dir))


def total_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail.total_orders(orders_loaded(spark, input_dir))


def orders_by_customer_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders of customers named like customer file line 7."""
    plan = retail_plan(spark, input_dir)
    names = _in(spark, input_dir, "customer_file").filter(F.col("line_no") == NAME_LINE).select("name")
    return retail.orders_by_customer_name(plan.customers, plan.orders, names)


def _orders_and_deliveries(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Loaded orders, computed once for the report and for the check of the deliveries' parents, and deliveries."""
    orders = orders_loaded(spark, input_dir).checkpoint()
    return orders, retail.loaded_deliveries(_in(spark, input_dir, "delivery_file"), orders)


def undelivered_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail.undelivered_orders(*_orders_and_deliveries(spark, input_dir))


def undelivered_after_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    orders, deliveries = _orders_and_deliveries(spark, input_dir)
    return retail.undelivered_orders(orders, retail.apply_delivery_edits(deliveries, _in(spark, input_dir, "delivery_edits")))


def spend_per_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    plan = retail_plan(spark, input_dir)
    return retail.spend_per_customer(plan.customers, plan.orders)


def orders_per_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail.orders_per_category(orders_loaded(spark, input_dir))


def frequent_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    plan = retail_plan(spark, input_dir)
    return retail.frequent_customers(plan.customers, plan.orders, MORE_THAN)


def top_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return retail.top_category(orders_loaded(spark, input_dir))


def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    return identity.identity_clusters(customers_loaded(spark, input_dir))


# ------------------------------------------------------------ quality

def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    names = ("customer_file", "order_file", "delivery_file", "payment_file", "membership_file", "delivery_edits")
    return quality.orphan_references(*[_in(spark, input_dir, n) for n in names])


def missing_required_values(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return quality.missing_required_values(_in(spark, input_dir, "payment_file"),
                                           _in(spark, input_dir, "membership_file"))


def duplicate_card_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return quality.duplicate_card_tokens(_in(spark, input_dir, "payment_file"))


def unknown_fact_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return quality.unknown_fact_keys(*_warehouse_inputs(spark, input_dir))


def late_customer_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return quality.late_changes(_in(spark, input_dir, "customer_changes"), "customer_id")


def late_product_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return quality.late_changes(_in(spark, input_dir, "product_changes"), "product_id")


def quarantine_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every row that a load refuses, with all its reasons, as the quarantine holds them."""
    names = ("customer_file", "order_file", "delivery_file", "payment_file", "membership_file", "delivery_edits", "fact_order_feed",
             "customer_changes", "product_changes", "customer_backfill")
    return refusals.quarantine_refused(_store(spark, "refused"), {n: _in(spark, input_dir, n) for n in names})


# ------------------------------------------------------------ warehouse

def _warehouse_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (_in(spark, input_dir, "fact_order_feed"), _in(spark, input_dir, "customer_changes"),
            _in(spark, input_dir, "product_changes"))


def _dims(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both dimensions, each built once and checkpointed (later measurements and joins read the copy)."""
    return _dim_customers(spark, input_dir), _dim_products(spark, input_dir)


def _dim_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return warehouse.customer_dimension(_in(spark, input_dir, "customer_changes")).checkpoint()


def _dim_products(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return warehouse.product_dimension(_in(spark, input_dir, "product_changes")).checkpoint()


def _kept_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kept facts without order_id, for reports that do not need it."""
    configure(spark)
    return warehouse.plan_fact_load(*_warehouse_inputs(spark, input_dir)).kept


def _fact_table(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return warehouse.fact_orders(*_warehouse_inputs(spark, input_dir))


def fact_orders_load(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "facts")
    stored = warehouse.load_fact_orders(store, *_warehouse_inputs(spark, input_dir))
    return stored.select("order_id", "product_id", "customer_id", "order_date", "amount")


def fact_orders_dated_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the feed with the order date in the duplicate key, so buying the same again later counts."""
    stored = warehouse.load_fact_orders(_store(spark, "dated-facts"), *_warehouse_inputs(spark, input_dir),
                                        repeat_key=warehouse.DATED_REPEAT_KEY)
    return stored.select("order_id", "product_id", "customer_id", "order_date", "amount")


def monthly_category_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.monthly_category_sales(_kept_facts(spark, input_dir), _dim_products(spark, input_dir))


def fact_repeats_skipped(spark: SparkSession, input_dir: str) -> DataFrame:
    configure(spark)
    return warehouse.plan_fact_load(*_warehouse_inputs(spark, input_dir)).repeats


def warehouse_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    return (_fact_table(spark, input_dir).select("order_id", "product_id", "customer_id", "order_date", "amount")
            .orderBy("order_id"))


def scd2_customer_build(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "dim-customers")
    store.replace("dim_customers", warehouse.customer_dimension(_in(spark, input_dir, "customer_changes")))
    return store.read("dim_customers")


def scd2_product_build(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "dim-products")
    store.replace("dim_products", warehouse.product_dimension(_in(spark, input_dir, "product_changes")))
    return store.read("dim_products")


def _incremental(spark: SparkSession, input_dir: str, feed: str, table: str) -> DataFrame:
    store = _store(spark, table)
    changes = _in(spark, input_dir, feed)
    earlier, later = warehouse.split_at_lower_median(changes)
    build = warehouse.customer_dimension if table == "dim_customers" else warehouse.product_dimension
    store.replace(table, build(earlier))
    return warehouse.apply_history_batch(store, table, later)


def scd2_customer_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    return _incremental(spark, input_dir, "customer_changes", "dim_customers")


def scd2_product_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    return _incremental(spark, input_dir, "product_changes", "dim_products")


def scd2_customer_incremental_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Late changes refused when the later half of the feed and a backfill reach the customer dimension."""
    store = _store(spark, "customer-rejects")
    earlier, later = warehouse.split_at_lower_median(_in(spark, input_dir, "customer_changes"))
    store.replace("dim_customers", warehouse.customer_dimension(earlier))
    return warehouse.reject_late_customer_changes(store, later, _in(spark, input_dir, "customer_backfill"))


def warehouse_batch_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill a warehouse from the earlier half of every feed, then load the later half as one batch."""
    store = _store(spark, "warehouse-batch")
    (feed, new_feed), (customers, new_customers), (products, new_products) = [
        warehouse.split_at_lower_median(df, seq)
        for df, seq in zip(_warehouse_inputs(spark, input_dir), ("feed_seq", "change_id", "change_id"))]
    store.replace("dim_customers", warehouse.customer_dimension(customers))
    store.replace("dim_products", warehouse.product_dimension(products))
    warehouse.load_fact_orders(store, feed, customers, products)
    return warehouse.load_warehouse_batch(store, new_customers, new_products, new_feed)


def customer_backfill_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge states handed in late into the customer history; the facts whose name or city at order time changes."""
    store = _store(spark, "customer-backfill")
    changes = _in(spark, input_dir, "customer_changes")
    old = warehouse.customer_dimension(changes).checkpoint()
    store.replace("dim_customers", old)
    new = warehouse.merge_customer_backfill(store, changes, _in(spark, input_dir, "customer_backfill"))
    return warehouse.facts_seen_otherwise(_fact_table(spark, input_dir), old, new)


def price_change_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.price_change_effect(_kept_facts(spark, input_dir), _dim_products(spark, input_dir))


def fact_orders_compaction(spark: SparkSession, input_dir: str, writes: int = 32) -> DataFrame:
    """Store the facts in many small writes, merge these, and describe the table as read back."""
    store = _store(spark, "fact-compaction")
    facts = _fact_table(spark, input_dir).checkpoint()
    for turn in range(writes):
        store.append("fact_orders", facts.filter(F.col("order_id") % writes == turn))
    before = store.data_files("fact_orders")
    store.compact("fact_orders")
    store.expire("fact_orders")
    return store.read("fact_orders").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.lit(before).cast("long").alias("files_before"), F.lit(store.data_files("fact_orders")).cast("long").alias("files_after"))


def latest_customer_version(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.latest_customer_version(_dim_customers(spark, input_dir))


def latest_product_version(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.latest_product_version(_dim_products(spark, input_dir))


def customers_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.customers_as_of(_dim_customers(spark, input_dir), utc_instant(SNAPSHOT_AT))


def products_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.products_as_of(_dim_products(spark, input_dir), utc_instant(SNAPSHOT_AT))


def cities_lived_in(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.cities_lived_in(_dim_customers(spark, input_dir))


def customer_city_at_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.customer_city_at_order(_fact_table(spark, input_dir), _dim_customers(spark, input_dir))


def product_price_at_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.product_price_at_order(_fact_table(spark, input_dir), _dim_products(spark, input_dir))


def sales_by_city_at_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.sales_by_city(_kept_facts(spark, input_dir), _dim_customers(spark, input_dir))


def sales_by_city_closed_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.sales_by_city(_kept_facts(spark, input_dir), _dim_customers(spark, input_dir), bounds="closed")


def discount_per_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.discount_per_product(_kept_facts(spark, input_dir), _dim_products(spark, input_dir))


def discount_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.discount_detail(_kept_facts(spark, input_dir), _dim_products(spark, input_dir))


def facts_without_version(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.facts_without_version(_fact_table(spark, input_dir), _dim_customers(spark, input_dir))


def warehouse_reset(spark: SparkSession, input_dir: str) -> DataFrame:
    store = _store(spark, "warehouse-reset")
    inputs = _warehouse_inputs(spark, input_dir)
    warehouse.load_fact_orders(store, *inputs)
    store.replace("dim_customers", warehouse.customer_dimension(inputs[1]))
    store.replace("dim_products", warehouse.product_dimension(inputs[2]))
    return warehouse.reset_warehouse(store)


# ------------------------------------------------------------ documents

def orders_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    dim_customers, dim_products = _dims(spark, input_dir)
    return documents.orders_summary(_fact_table(spark, input_dir), dim_customers, dim_products)


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order documents without order_id, for reports that group them."""
    dim_customers, dim_products = _dims(spark, input_dir)
    return documents.orders_summary(_kept_facts(spark, input_dir), dim_customers, dim_products)


def customer_order_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.customer_order_history(orders_summary(spark, input_dir), LISTED_CUSTOMER)


def orders_summary_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the order documents in place of the last export; returns documents_written."""
    configure(spark)
    written = documents.export_documents(orders_summary(spark, input_dir),
                                         output_folder(spark, "orders-summary-export"))
    return spark.createDataFrame([(written,)], "documents_written long")


def orders_summary_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the order documents as the earlier half of both change feeds gives them, then bring the export up to date."""
    facts = _fact_table(spark, input_dir).checkpoint()
    _, customers, products = _warehouse_inputs(spark, input_dir)
    folder = fresh_run_folder(spark, "synced-export")
    earlier = [warehouse.split_at_lower_median(changes)[0] for changes in (customers, products)]
    documents.export_documents(documents.orders_summary(
        facts, warehouse.customer_dimension(earlier[0]).checkpoint(), warehouse.product_dimension(earlier[1]).checkpoint()), folder)
    return documents.sync_documents(documents.orders_summary(facts, *_dims(spark, input_dir)), folder)


def export_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the order documents, read them back and show where they lack facts of the warehouse."""
    dim_customers, dim_products = _dims(spark, input_dir)
    facts = _fact_table(spark, input_dir).checkpoint()
    folder = fresh_run_folder(spark, "reconciled-export")
    documents.export_documents(documents.orders_summary(facts, dim_customers, dim_products), folder)
    return documents.missing_from_documents(facts, dim_customers, documents.read_documents(spark, folder))


def doc_cities_ordered_from(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.doc_cities_ordered_from(_documents(spark, input_dir))


def doc_sales_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.doc_sales_by_city(_documents(spark, input_dir))


def doc_discount_per_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.doc_discount_per_product(_documents(spark, input_dir))


def doc_customer_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.doc_customer_orders(orders_summary(spark, input_dir), LISTED_CUSTOMER)


# ------------------------------------------------------------ approximate

def approx_customers_per_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return approx.approx_customers_per_city(_documents(spark, input_dir))


def approx_discount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return approx.approx_discount_quantiles(_documents(spark, input_dir))


def approx_top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return approx.approx_top_products(_kept_facts(spark, input_dir))
