"""Order lines whose dates and numbers arrive as text.

Missing markers become NULL. A text that is not exactly a value of its column's
type is reported with its line and column, and the line is quarantined, instead
of failing the load or being rounded into something it did not say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.convert import from_text
from ..sources.store import TableStore
from ..specs import LONG, ORDER_FILE, STR, TableSpec

UNREADABLE = "unreadable_values"
UNREADABLE_SCHEMA = T.StructType([T.StructField("table_name", STR), T.StructField("row_id", LONG),
                                  T.StructField("column_name", STR), T.StructField("text", STR)])
TYPED = ("customer_id", "order_date", "total_amount", "product_id", "payment_id")


def read_text_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headed CSV file with every value as the text it holds, blanks included."""
    schema = T.StructType([T.StructField(c, STR) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("escape", '"').csv(path))


def convert_lines(lines: DataFrame, spec: TableSpec, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of text converted to their types in ``spec``, with ``faults``: (column_name, text) of every unreadable value."""
    converted = {c: from_text(F.col(c), spec.schema[c].dataType) for c in sorted(columns)}
    faults = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
                                       for c, (_, bad) in converted.items()]))
    key = F.trim(spec.key).cast(spec.schema[spec.key].dataType)
    return lines.select(key.alias(spec.key), *[converted[c][0].alias(c) for c in columns], faults.alias("faults"))


def import_order_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Convert order lines of text; (line_no, converted columns, unreadable: names of the columns that could not be read).

    Every unreadable value goes to the table ``unreadable_values``, and its line
    to the quarantine, both once however often the lines are imported.
    """
    converted = convert_lines(lines, ORDER_FILE, TYPED).checkpoint()
    store.create("quarantine")
    store.create(UNREADABLE, UNREADABLE_SCHEMA)
    faults = converted.select(F.lit("order_file").alias("table_name"), F.col("line_no").alias("row_id"), F.inline("faults"))
    keys = ["table_name", "row_id", "column_name"]
    store.append(UNREADABLE, faults.join(store.read(UNREADABLE).select(*keys), keys, "left_anti"))
    held = store.read("quarantine").filter(F.col("table_name") == "order_file").select("row_id")
    store.append("quarantine", converted.filter(F.size("faults") > 0).select(
        F.lit("order_file").alias("table_name"), F.col("line_no").alias("row_id"), F.lit("unreadable value").alias("reason"))
        .join(held, "row_id", "left_anti"))
    return converted.select("line_no", *TYPED, F.col("faults.column_name").alias("unreadable"))
