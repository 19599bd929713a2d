"""Data-quality checks over the incoming files, run before or beside the loads.

Each check returns the offending rows with enough context to fix them at the
source: which table, which row, which column and the offending value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.constraints import missing_parent, missing_required, shared_values
from ..operators.sequence import prior_max


def _orphans(child: DataFrame, table: str, row_id: str, column: str, parent: DataFrame,
             parent_key: str) -> DataFrame:
    return (missing_parent(child, column, parent, parent_key)
            .select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"),
                    F.lit(column).alias("column_name"), F.col(column).alias("missing_id")))


def orphan_references(customer_file: DataFrame, order_file: DataFrame, delivery_file: DataFrame,
                      payment_file: DataFrame, membership_file: DataFrame, delivery_edits: DataFrame) -> DataFrame:
    """References naming no line of their parent file: table_name, row_id, column_name, missing_id."""
    edits = delivery_edits.dropDuplicates(["edit_id"])
    return (_orphans(order_file, "order_file", "line_no", "customer_id", customer_file, "line_no")
            .unionByName(_orphans(payment_file, "payment_file", "line_no", "customer_id", customer_file, "line_no"))
            .unionByName(_orphans(membership_file, "membership_file", "line_no", "customer_id", customer_file,
                                  "line_no"))
            .unionByName(_orphans(order_file, "order_file", "line_no", "payment_id", payment_file, "line_no"))
            .unionByName(_orphans(delivery_file, "delivery_file", "line_no", "order_id", order_file, "line_no"))
            .unionByName(_orphans(edits, "delivery_edits", "edit_id", "delivery_id", delivery_file, "line_no")))


def missing_required_values(payment_file: DataFrame, membership_file: DataFrame) -> DataFrame:
    """Lines lacking a value their target table requires: table_name, line_no, column_name."""
    return (missing_required(payment_file, ("payment_method", "customer_id"), "line_no", "payment_file")
            .unionByName(missing_required(membership_file, ("customer_id", "membership_level"), "line_no",
                                          "membership_file")))


def duplicate_card_tokens(payment_file: DataFrame) -> DataFrame:
    """Card tokens on more than one payment line: card_token, lines, first_line."""
    return shared_values(payment_file, "card_token", "line_no")


def unknown_fact_keys(feed: DataFrame, customer_changes: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Fact feed rows naming a customer or product the history feeds never mention.

    One row per (feed_seq, column_name) with the unknown value as missing_id.
    The known keys are a distinct projection of each feed, and each test is a
    left anti join, which adaptive execution broadcasts when the key set is
    measured small and otherwise splits on hot keys.
    """
    facts = feed.dropDuplicates(["feed_seq"])

    def unknown(column: str, changes: DataFrame) -> DataFrame:
        known = changes.select(column).distinct()
        return (missing_parent(facts, column, known, column)
                .select("feed_seq", F.lit(column).alias("column_name"), F.col(column).alias("missing_id")))

    return unknown("customer_id", customer_changes).unionByName(unknown("product_id", product_changes))


def late_changes(changes: DataFrame, key: str) -> DataFrame:
    """Changes that arrived after a later change of the same key.

    Arrival order is ``change_id``; a row is late when its ``changed_at`` is
    earlier than the latest ``changed_at`` among earlier arrivals of its key
    (``latest_seen_at``). A running maximum over each key's arrivals, split
    across tasks when one key is too large for one (see
    :func:`~ledgerlake.operators.sequence.prior_max`).
    """
    arrivals = changes.select("change_id", key, "changed_at").dropDuplicates(["change_id"])
    return (prior_max(arrivals, key, "change_id", "changed_at", "latest_seen_at")
            .select("change_id", key, "changed_at", "latest_seen_at")
            .filter(F.col("changed_at") < F.col("latest_seen_at")))


# ------------------------------------------------------- reference SQL
# Plain SQL statements of the checks over the incoming files registered as
# views under their table names; tests run them in an independent engine.

ORPHAN_REFERENCES_SQL = """
SELECT 'order_file' AS table_name, line_no AS row_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM order_file WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT line_no FROM customer_file)
UNION ALL
SELECT 'payment_file', line_no, 'customer_id', customer_id FROM payment_file
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT line_no FROM customer_file)
UNION ALL
SELECT 'membership_file', line_no, 'customer_id', customer_id FROM membership_file
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT line_no FROM customer_file)
UNION ALL
SELECT 'order_file', line_no, 'payment_id', payment_id FROM order_file
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT line_no FROM payment_file)
UNION ALL
SELECT 'delivery_file', line_no, 'order_id', order_id FROM delivery_file
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT line_no FROM order_file)
UNION ALL
SELECT DISTINCT 'delivery_edits', edit_id, 'delivery_id', delivery_id FROM delivery_edits
WHERE delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT line_no FROM delivery_file)
"""

MISSING_REQUIRED_VALUES_SQL = """
SELECT 'payment_file' AS table_name, line_no, 'payment_method' AS column_name FROM payment_file
WHERE payment_method IS NULL
UNION ALL SELECT 'payment_file', line_no, 'customer_id' FROM payment_file WHERE customer_id IS NULL
UNION ALL SELECT 'membership_file', line_no, 'customer_id' FROM membership_file WHERE customer_id IS NULL
UNION ALL SELECT 'membership_file', line_no, 'membership_level' FROM membership_file WHERE membership_level IS NULL
"""

DUPLICATE_CARD_TOKENS_SQL = """
SELECT card_token, count(*) AS lines, min(line_no) AS first_line FROM payment_file
WHERE card_token IS NOT NULL GROUP BY card_token HAVING count(*) > 1
"""
