"""Declared schemas and constraints of every table the jobs read or write.

A :class:`TableSpec` is a ``StructType`` plus the table's generated key,
duplicate-comparison columns, required columns and foreign keys. Readers use
it to read with a declared schema (no inference), loaders use it to decide
what a duplicate is, and the constraint checks use it to find offending rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    compare: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# ---------------------------------------------------------------- raw inputs

CUSTOMER_FILE = TableSpec(
    "customer_file",
    _struct(("line_no", LONG), ("name", STR), ("email", STR), ("phone", STR), ("address", STR)),
    key="line_no",
)
ORDER_FILE = TableSpec(
    "order_file",
    _struct(("line_no", LONG), ("customer_id", LONG), ("order_date", DATE), ("total_amount", MONEY),
            ("product_id", LONG), ("product_category", STR), ("product_name", STR), ("payment_id", LONG)),
    key="line_no",
)
DELIVERY_FILE = TableSpec(
    "delivery_file",
    _struct(("line_no", LONG), ("order_id", LONG), ("delivery_date", DATE), ("status", STR)),
    key="line_no",
)
DELIVERY_EDITS = TableSpec(
    "delivery_edits",
    _struct(("edit_id", LONG), ("delivery_id", LONG), ("status", STR), ("edited_at", TS)),
    key="edit_id",
)
CHECKOUTS = TableSpec(
    "checkouts",
    _struct(("checkout_id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("address", STR),
            ("order_date", DATE), ("total_amount", MONEY), ("product_id", LONG), ("product_category", STR),
            ("product_name", STR), ("delivery_date", DATE), ("status", STR)),
    key="checkout_id",
)
PAYMENT_FILE = TableSpec(
    "payment_file",
    _struct(("line_no", LONG), ("payment_method", STR), ("card_token", STR), ("expiration_date", DATE),
            ("customer_id", LONG)),
    key="line_no",
)
MEMBERSHIP_FILE = TableSpec(
    "membership_file",
    _struct(("line_no", LONG), ("customer_id", LONG), ("membership_level", STR)),
    key="line_no",
)
CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    _struct(("change_id", LONG), ("customer_id", LONG), ("name", STR), ("email", STR), ("city", STR),
            ("changed_at", TS)),
    key="change_id",
)
CUSTOMER_BACKFILL = TableSpec("customer_backfill", CUSTOMER_CHANGES.schema, key="change_id")
PRODUCT_CHANGES = TableSpec(
    "product_changes",
    _struct(("change_id", LONG), ("product_id", LONG), ("name", STR), ("category", STR), ("price", MONEY),
            ("changed_at", TS)),
    key="change_id",
)
FACT_ORDER_FEED = TableSpec(
    "fact_order_feed",
    _struct(("feed_seq", LONG), ("product_id", LONG), ("customer_id", LONG), ("order_date", TS),
            ("amount", MONEY), ("received_at", TS)),
    key="feed_seq",
)

INPUTS = {s.name: s for s in (CUSTOMER_FILE, ORDER_FILE, DELIVERY_FILE, DELIVERY_EDITS, CHECKOUTS, PAYMENT_FILE,
                              MEMBERSHIP_FILE, CUSTOMER_CHANGES, CUSTOMER_BACKFILL, PRODUCT_CHANGES, FACT_ORDER_FEED)}

# ------------------------------------------------------------ retail tables

CUSTOMERS = TableSpec(
    "customers",
    _struct(("customer_id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("address", STR)),
    key="customer_id",
    compare=("name", "email", "phone", "address"),
)
ORDERS = TableSpec(
    "orders",
    _struct(("order_id", LONG), ("customer_id", LONG), ("order_date", DATE), ("total_amount", MONEY),
            ("product_id", LONG), ("product_category", STR), ("product_name", STR), ("payment_id", LONG)),
    key="order_id",
    compare=("customer_id", "order_date", "total_amount", "product_id", "product_category", "product_name",
             "payment_id"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                  ForeignKey("payment_id", "payment_information", "payment_id")),
)
DELIVERIES = TableSpec(
    "deliveries",
    _struct(("delivery_id", LONG), ("order_id", LONG), ("delivery_date", DATE), ("status", STR)),
    key="delivery_id",
    compare=("order_id", "delivery_date", "status"),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
)
PAYMENT_INFORMATION = TableSpec(
    "payment_information",
    _struct(("payment_id", LONG), ("payment_method", STR), ("card_token", STR), ("expiration_date", DATE),
            ("customer_id", LONG)),
    key="payment_id",
    compare=("payment_method", "card_token", "expiration_date", "customer_id"),
    required=("payment_method", "customer_id"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    unique=(("card_token",),),
)
MEMBERSHIP_SUBSCRIBERS = TableSpec(
    "membership_subscribers",
    _struct(("member_id", LONG), ("customer_id", LONG), ("membership_level", STR)),
    key="member_id",
    compare=("customer_id", "membership_level"),
    required=("customer_id", "membership_level"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

# --------------------------------------------------------- warehouse tables

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    _struct(("id", LONG), ("customer_id", LONG), ("name", STR), ("email", STR), ("city", STR),
            ("valid_start_date", TS), ("valid_end_date", TS)),
    key="id",
    compare=("name", "email", "city"),
    required=("customer_id", "name", "valid_start_date"),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    _struct(("id", LONG), ("product_id", LONG), ("name", STR), ("category", STR), ("price", MONEY),
            ("valid_start_date", TS), ("valid_end_date", TS)),
    key="id",
    compare=("name", "category", "price"),
    required=("product_id", "name", "valid_start_date"),
)
# feed_seq is kept so that a reload or a replayed stream batch can recognise
# rows it already appended; reports project it away.
FACT_ORDERS = TableSpec(
    "fact_orders",
    _struct(("order_id", LONG), ("product_id", LONG), ("customer_id", LONG), ("order_date", TS),
            ("amount", MONEY), ("feed_seq", LONG)),
    key="order_id",
    compare=("product_id", "customer_id", "amount"),
    required=("product_id", "customer_id", "order_date"),
    foreign_keys=(ForeignKey("customer_id", "dim_customers", "customer_id"),
                  ForeignKey("product_id", "dim_products", "product_id")),
)
ORDERS_SUMMARY = TableSpec(
    "orders_summary",
    _struct(("order_id", LONG), ("order_date", TS), ("customer_id", LONG), ("customer_name", STR),
            ("customer_city", STR), ("product_id", LONG), ("product_name", STR), ("product_price", MONEY),
            ("amount", MONEY)),
)
QUARANTINE = TableSpec(
    "quarantine",
    _struct(("table_name", STR), ("row_id", LONG), ("reason", STR)),
)

TABLES = {s.name: s for s in (CUSTOMERS, ORDERS, DELIVERIES, PAYMENT_INFORMATION, MEMBERSHIP_SUBSCRIBERS,
                              DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, ORDERS_SUMMARY, QUARANTINE)}


def referring_first(roots: Sequence[str], tables: Mapping[str, TableSpec] = TABLES) -> list[str]:
    """``roots`` and all tables that refer to them, directly or not, every table before those it refers to."""
    order: list[str] = []

    def visit(name: str, path: tuple[str, ...]) -> None:
        if name in path:
            raise ValueError(f"tables refer to each other: {' -> '.join((*path, name))}")
        if name not in order:
            for child, spec in tables.items():
                if any(key.parent == name for key in spec.foreign_keys):
                    visit(child, (*path, name))
            order.append(name)

    for root in roots:
        visit(root, ())
    return order
