"""Duplicate handling for loads.

Two kinds of repetition occur in the feeds:

* **copies** – the same row sent twice, recognisable by its sequence number;
  one is kept;
* **repeats** – a later row whose compared values all equal an earlier row's;
  the earliest is kept and later ones are skipped (:func:`first_occurrence`).
  A NULL in a compared value never equals anything, the rule of a database
  unique index, so such rows are always kept.

Both are hash aggregations, which combine map-side before the shuffle: a
group holding a third of all rows is reduced to one partial row per task
before it moves, instead of landing whole in one task as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_not_null, any_null


@dataclass
class FirstOccurrence:
    """Result of :func:`first_occurrence`.

    ``kept`` holds the first row of every group plus every row with a NULL
    compared value; ``groups`` has one row per complete group with its first
    position (``first``) and row count (``rows``), for reports and joins.
    """

    kept: DataFrame
    groups: DataFrame

    def repeat_count(self) -> DataFrame:
        """One row, ``repeats``: rows skipped as repeats of an earlier row."""
        return self.groups.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("repeats"))


def first_occurrence(df: DataFrame, compare: Sequence[str], order_col: str) -> FirstOccurrence:
    """Keep the first row (smallest ``order_col``) of every group equal in ``compare``.

    Rows with a NULL in any compared column are never repeats and are all
    kept: they are grouped under their own ``order_col`` value, so one
    aggregation handles both kinds of row and the input is read once. The
    first row's other columns come from ``min_by``, which keeps fixed-width
    buffers and so runs as a hash aggregation with map-side combining.
    """
    compare = list(compare)
    others = [c for c in df.columns if c not in compare and c != order_col]
    solo = F.when(any_null(compare), F.col(order_col)).alias("_solo")
    grouped = (df.groupBy(*compare, solo)
               .agg(F.min(order_col).alias(order_col),
                    *[F.min_by(c, order_col).alias(c) for c in others],
                    F.count(F.lit(1)).alias("rows")))
    kept = grouped.select(*df.columns)
    groups = grouped.filter(F.col("_solo").isNull()).select(*compare, F.col(order_col).alias("first"), "rows")
    return FirstOccurrence(kept=kept, groups=groups)


def repeats_of_first(df: DataFrame, compare: Sequence[str], order_col: str) -> DataFrame:
    """Rows that repeat an earlier row, each with ``first`` = the earliest position of its group.

    The group table has one row per distinct compared tuple; joining it back
    is an equi-join on the compared columns, whose hot groups adaptive
    execution splits across tasks.
    """
    compare = list(compare)
    groups = (df.filter(all_not_null(compare))
              .groupBy(*compare)
              .agg(F.min(order_col).alias("first"), F.count(F.lit(1)).alias("_rows"))
              .filter(F.col("_rows") > 1)
              .drop("_rows"))
    return (df.filter(all_not_null(compare))
            .join(groups, compare)
            .filter(F.col(order_col) != F.col("first")))


def not_stored(rows: DataFrame, target: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """``rows`` whose ``key`` is not in ``target`` and whose compared values no row of ``target`` has.

    Stored rows win whatever their keys, so a repeat that arrives late, with a
    smaller key, is left out as well. A NULL in a compared value matches nothing.
    """
    return (rows.join(target.select(key), key, "left_anti")
            .join(target.select(*compare).filter(all_not_null(compare)), list(compare), "left_anti")
            .select(*rows.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append to ``target``: first occurrences that are not stored yet.

    Loading the same batch twice appends nothing.
    """
    return not_stored(first_occurrence(batch, compare, key).kept, target, key, compare)
