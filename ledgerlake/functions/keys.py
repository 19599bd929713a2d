"""Gap-free keys in a given order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. Instead rows are range-partitioned on the order column and checkpointed,
each range is numbered on its own, and each range's starting offset comes from
a table with one row per range. The checkpoint fixes which range a row is in,
so a task recomputed after an executor loss produces the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_RANGE = "_key_range"


def in_ranges(df: DataFrame, order: Sequence[Column | str], range_col: str, ranges: int | None = None) -> DataFrame:
    """``df`` cut into contiguous ranges of ``order``, numbered in ``range_col`` and checkpointed.

    Without a number of ``ranges``, adaptive execution makes as many as the rows
    need, so a range of a larger table holds no more than one of a small table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cut = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return cut.withColumn(range_col, F.spark_partition_id()).checkpoint()


def number_in_order(df: DataFrame, order: Column | str, key_col: str, start: Column | int = 1,
                    ranges: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... following ``order``, a column or a sort expression.

    Values of ``order`` must be unique (a feed sequence number, a line
    position). ``start`` may be a column, for instance one more than the
    largest key already stored, provided it is constant over ``df``.
    """
    staged = in_ranges(df, [order], _RANGE, ranges)
    # One row per range: safe to order in one task and to broadcast.
    offsets = staged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_range_rows")).select(
        _RANGE,
        F.coalesce(F.sum("_range_rows").over(
            Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_range_offset"),
    )
    within = F.row_number().over(Window.partitionBy(_RANGE).orderBy(order))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (staged.withColumn("_rank_in_range", within)
            .join(F.broadcast(offsets), _RANGE)
            .withColumn(key_col, (start_col + F.col("_range_offset") + F.col("_rank_in_range") - 1).cast("long"))
            .drop(_RANGE, "_range_offset", "_rank_in_range"))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = the largest ``value_col`` over rows with a smaller ``order_col``.

    A prefix maximum over a global order, computed range by range like
    :func:`number_in_order`: each range's maximum goes into a table with one
    row per range, whose exclusive running maximum is broadcast back and
    combined with the running maximum inside the row's own range. ``order_col``
    must be unique.
    """
    staged = in_ranges(df, [order_col], _RANGE, ranges)
    per_range = staged.groupBy(_RANGE).agg(F.max(value_col).alias("_range_max"))
    carried = per_range.select(
        _RANGE, F.max("_range_max").over(
            Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    inside = F.max(value_col).over(
        Window.partitionBy(_RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return (staged.withColumn("_inside", inside)
            .join(F.broadcast(carried), _RANGE)
            .withColumn(out_col, F.greatest(F.col("_carried"), F.col("_inside")))
            .drop(_RANGE, "_carried", "_inside"))
