"""Every report whose result plain SQL can state is checked against that SQL run in DuckDB.

Runs on the smallest scale tables and on the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlake import queries as Q
from ledgerlake.plans import documents, payments, quality, retail, warehouse

from .conftest import assert_same_rows

CASES = {
    "customers_loaded": (Q.customers_loaded, retail.CUSTOMERS_LOADED_SQL, False),
    "orders_loaded": (Q.orders_loaded, retail.ORDERS_LOADED_SQL, False),
    "deliveries_loaded": (Q.deliveries_loaded, retail.DELIVERIES_LOADED_SQL, False),
    "customer_contacts": (Q.customer_contacts, retail.CUSTOMER_CONTACTS_SQL, False),
    "total_orders": (Q.total_orders, retail.TOTAL_ORDERS_SQL, False),
    "orders_by_customer_name": (Q.orders_by_customer_name, retail.ORDERS_BY_CUSTOMER_NAME_SQL, False),
    "undelivered_orders": (Q.undelivered_orders, retail.UNDELIVERED_ORDERS_SQL, False),
    "undelivered_after_edits": (Q.undelivered_after_edits, retail.UNDELIVERED_AFTER_EDITS_SQL, False),
    "spend_per_customer": (Q.spend_per_customer, retail.SPEND_PER_CUSTOMER_SQL, True),
    "orders_per_category": (Q.orders_per_category, retail.ORDERS_PER_CATEGORY_SQL, False),
    "frequent_customers": (Q.frequent_customers, retail.FREQUENT_CUSTOMERS_SQL, False),
    "top_category": (Q.top_category, retail.TOP_CATEGORY_SQL, True),
    "orphan_references": (Q.orphan_references, quality.ORPHAN_REFERENCES_SQL, False),
    "missing_required_values": (Q.missing_required_values, quality.MISSING_REQUIRED_VALUES_SQL, False),
    "duplicate_card_tokens": (Q.duplicate_card_tokens, quality.DUPLICATE_CARD_TOKENS_SQL, False),
    "unknown_fact_keys": (Q.unknown_fact_keys, warehouse.UNKNOWN_FACT_KEYS_SQL, False),
    "late_customer_changes": (Q.late_customer_changes, warehouse.LATE_CUSTOMER_CHANGES_SQL, False),
    "late_product_changes": (Q.late_product_changes, warehouse.LATE_PRODUCT_CHANGES_SQL, False),
    "fact_repeats_skipped": (Q.fact_repeats_skipped, warehouse.FACT_REPEATS_SKIPPED_SQL, False),
    "warehouse_listing": (Q.warehouse_listing, warehouse.WAREHOUSE_LISTING_SQL, True),
    "scd2_customer_build": (Q.scd2_customer_build, warehouse.SCD2_CUSTOMER_BUILD_SQL, False),
    "scd2_product_build": (Q.scd2_product_build, warehouse.SCD2_PRODUCT_BUILD_SQL, False),
    "latest_customer_version": (Q.latest_customer_version, warehouse.LATEST_CUSTOMER_VERSION_SQL, False),
    "latest_product_version": (Q.latest_product_version, warehouse.LATEST_PRODUCT_VERSION_SQL, False),
    "customers_as_of": (Q.customers_as_of, warehouse.CUSTOMERS_AS_OF_SQL, False),
    "products_as_of": (Q.products_as_of, warehouse.PRODUCTS_AS_OF_SQL, False),
    "cities_lived_in": (Q.cities_lived_in, warehouse.CITIES_LIVED_IN_SQL, False),
    "customer_city_at_order": (Q.customer_city_at_order, warehouse.CUSTOMER_CITY_AT_ORDER_SQL, False),
    "product_price_at_order": (Q.product_price_at_order, warehouse.PRODUCT_PRICE_AT_ORDER_SQL, False),
    "sales_by_city_at_order": (Q.sales_by_city_at_order, warehouse.SALES_BY_CITY_AT_ORDER_SQL, False),
    "sales_by_city_closed_bounds": (Q.sales_by_city_closed_bounds, warehouse.SALES_BY_CITY_CLOSED_BOUNDS_SQL, False),
    "discount_per_product": (Q.discount_per_product, warehouse.DISCOUNT_PER_PRODUCT_SQL, False),
    "discount_detail": (Q.discount_detail, warehouse.DISCOUNT_DETAIL_SQL, False),
    "facts_without_version": (Q.facts_without_version, warehouse.FACTS_WITHOUT_VERSION_SQL, False),
    "orders_summary": (Q.orders_summary, documents.ORDERS_SUMMARY_SQL, False),
    "customer_order_history": (Q.customer_order_history, documents.CUSTOMER_ORDER_HISTORY_SQL, False),
    "doc_customer_orders": (Q.doc_customer_orders, documents.DOC_CUSTOMER_ORDERS_SQL, False),
    "doc_sales_by_city": (Q.doc_sales_by_city, documents.DOC_SALES_BY_CITY_SQL, False),
    "doc_discount_per_product": (Q.doc_discount_per_product, documents.DOC_DISCOUNT_PER_PRODUCT_SQL, False),
    "doc_cities_ordered_from": (Q.doc_cities_ordered_from, documents.DOC_CITIES_ORDERED_FROM_SQL, False),
    "fact_orders_load": (Q.fact_orders_load, warehouse.FACT_ORDERS_LOAD_SQL, False),
    "delivery_status_update": (Q.delivery_status_update, retail.DELIVERY_STATUS_UPDATE_SQL, False),
    "retail_load": (Q.retail_load, retail.RETAIL_LOAD_REPORT_SQL, False),
    "payment_membership_load": (Q.payment_membership_load, payments.PAYMENT_MEMBERSHIP_LOAD_SQL, False),
    "retail_reset": (Q.retail_reset, payments.RETAIL_RESET_SQL, False),
    "orders_with_unknown_payment": (Q.orders_with_unknown_payment, payments.ORDERS_WITH_UNKNOWN_PAYMENT_SQL, False),
    "retail_load_restart": (Q.retail_load_restart, retail.RETAIL_TABLE_ROWS_SQL, False),
    "warehouse_reset": (Q.warehouse_reset, warehouse.WAREHOUSE_RESET_SQL, False),
    "delivery_edits_unmatched": (Q.delivery_edits_unmatched, retail.UNMATCHED_DELIVERY_EDITS_SQL, False),
    "spend_per_membership_level": (Q.spend_per_membership_level, payments.SPEND_PER_MEMBERSHIP_LEVEL_SQL, False),
    "fact_orders_dated_load": (Q.fact_orders_dated_load, warehouse.DATED_FACT_ORDERS_SQL, False),
    "monthly_category_sales": (Q.monthly_category_sales, warehouse.MONTHLY_CATEGORY_SALES_SQL, False),
    "scd2_customer_incremental_rejects": (Q.scd2_customer_incremental_rejects,
                                          warehouse.REJECTED_CUSTOMER_CHANGES_SQL, False),
    "export_reconciliation": (Q.export_reconciliation, documents.MISSING_FROM_DOCUMENTS_SQL, False),
    "price_change_effect": (Q.price_change_effect, warehouse.PRICE_CHANGE_EFFECT_SQL, False),
    "customer_backfill_load": (Q.customer_backfill_load, warehouse.BACKFILLED_FACTS_SQL, False),
    "orders_summary_export": (Q.orders_summary_export, documents.ORDERS_SUMMARY_EXPORT_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    query, sql, ordered = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql, ordered=ordered)
