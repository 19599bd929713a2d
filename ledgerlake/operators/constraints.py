"""Integrity checks that return the offending rows instead of raising.

A database enforces NOT NULL, UNIQUE and FOREIGN KEY on every insert. Parquet
tables enforce nothing, so loads run these checks as distributed queries
before writing and route the offending rows to quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(df: DataFrame, rules: Mapping[str, Column], row_id: str, table_name: str) -> DataFrame:
    """One row (table_name, row_id, reason) for every rule a row breaks; ``rules`` tells per reason when it does.

    All rules are tested in one pass, so a row with two faults is reported with both.
    """
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rules.items()]))
    return df.select(F.lit(table_name).alias("table_name"), F.col(row_id).cast("long").alias("row_id"), F.explode(reasons).alias("reason"))


def flag_parent(df: DataFrame, column: str, parents: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add ``flag``: whether a non-NULL ``column`` names no ``parent_column`` value."""
    known = parents.select(F.col(parent_column).alias("_parent_key")).distinct()
    return (df.join(known, F.col(column) == F.col("_parent_key"), "left")
            .withColumn(flag, F.col(column).isNotNull() & F.col("_parent_key").isNull()).drop("_parent_key"))


def missing_required(df: DataFrame, required: Sequence[str], row_id: str, table_name: str) -> DataFrame:
    """One row per (table_name, row_id, column_name) whose required column is NULL.

    One pass over ``df``: each row yields an array of its NULL column names,
    which is exploded.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.select(F.col(row_id).cast("long").alias("line_no"), F.explode(names).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "line_no", "column_name"))


def missing_parent(child: DataFrame, column: str, parent_keys: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no ``parent_column`` value.

    ``parent_keys`` may hold repeated keys; a left anti join only asks whether
    a match exists, so repeats cost nothing beyond their shuffle.
    """
    parents = parent_keys.select(F.col(parent_column).alias("_parent_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(parents, F.col(column) == F.col("_parent_key"), "left_anti"))


def having_parent(child: DataFrame, column: str, parent_keys: DataFrame, parent_column: str,
                  allow_null: bool = True) -> DataFrame:
    """Child rows whose ``column`` names a parent (or is NULL, when allowed); reads the child once."""
    parents = parent_keys.select(F.col(parent_column).alias("_parent_key"))
    if not allow_null:
        return child.join(parents, F.col(column) == F.col("_parent_key"), "left_semi")
    return (child.join(parents.distinct(), F.col(column) == F.col("_parent_key"), "left")
            .filter(F.col("_parent_key").isNotNull() | F.col(column).isNull())
            .drop("_parent_key"))


def shared_values(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row: value, lines, first_line."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("lines"), F.min(row_id).alias("first_line"))
            .filter(F.col("lines") > 1))
