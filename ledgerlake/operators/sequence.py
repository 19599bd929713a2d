"""Per-key ordered neighbours and running maxima that survive a hot key.

A window partitioned by key puts all rows of one key in one task. When the
largest key is measured to be small that is the cheapest plan and is used.
Otherwise rows are range-partitioned on (key, order) into *segments*, so a
key holding a third of all rows spans many tasks; each segment is windowed
on its own, and the rows at segment edges are patched from a table with one
row per segment (bounded by the number of segments, so safe to broadcast).
The segmented rows are checkpointed first, because range partitioning
samples its boundaries and a recomputed task must see the same segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import in_ranges

# Largest group a single task may window whole; larger groups are split.
MAX_GROUP_ROWS = 2_000_000
SEG = "_segment"


def largest_group(df: DataFrame, key: str) -> int:
    """Rows in the largest group of ``key`` (one aggregation, combined map-side)."""
    found = df.groupBy(key).count().agg(F.max("count")).first()[0]
    return int(found or 0)


def needs_split(df: DataFrame, key: str, max_group_rows: int | None = None) -> bool:
    """True when the largest group of ``key`` exceeds what one task may window whole."""
    limit = MAX_GROUP_ROWS if max_group_rows is None else max_group_rows
    return largest_group(df, key) > limit


def _split(df: DataFrame, key: str, max_group_rows: int | None, split: bool | None) -> bool:
    return needs_split(df, key, max_group_rows) if split is None else split


def with_neighbours(df: DataFrame, key: str, order_col: str, columns: Sequence[str], previous: bool = True,
                    following: bool = True, max_group_rows: int | None = None,
                    segments: int | None = None, split: bool | None = None) -> DataFrame:
    """Add ``_prev_<c>`` / ``_next_<c>``: column ``c`` of the previous / next row of the same key.

    Order is ``order_col`` ascending; (key, order_col) must be unique. NULL
    at a key's first / last row. ``columns`` should include ``order_col``
    when its neighbour value is wanted. ``split`` skips the measurement when
    the caller already knows whether the largest key is too big.
    """
    columns = list(columns)
    if not _split(df, key, max_group_rows, split):
        w = Window.partitionBy(key).orderBy(order_col)
        out = df
        for c in columns:
            if previous:
                out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
            if following:
                out = out.withColumn(f"_next_{c}", F.lead(c).over(w))
        return out

    seg = in_ranges(df, [key, order_col], SEG, segments)
    w = Window.partitionBy(SEG, key).orderBy(order_col)
    inner = seg.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).withColumn(
        "_last", F.lead(F.lit(1)).over(w).isNull())
    for c in columns:
        if previous:
            inner = inner.withColumn(f"_prev_{c}", F.lag(c).over(w))
        if following:
            inner = inner.withColumn(f"_next_{c}", F.lead(c).over(w))
    edge = F.struct(key, order_col, *[c for c in columns if c not in (key, order_col)])
    ends = seg.groupBy(SEG).agg(F.min(edge).alias("_head"), F.max(edge).alias("_tail"))
    by_seg = Window.orderBy(SEG)
    # One row per non-empty segment: the neighbouring segments' edge rows.
    ends = ends.select(SEG, F.lag("_tail").over(by_seg).alias("_before"), F.lead("_head").over(by_seg).alias("_after"))
    out = inner.join(F.broadcast(ends), SEG)
    patch_prev = F.col("_first") & (F.col(f"_before.{key}") == F.col(key))
    patch_next = F.col("_last") & (F.col(f"_after.{key}") == F.col(key))
    for c in columns:
        if previous:
            out = out.withColumn(f"_prev_{c}", F.when(patch_prev, F.col(f"_before.{c}"))
                                 .otherwise(F.col(f"_prev_{c}")))
        if following:
            out = out.withColumn(f"_next_{c}", F.when(patch_next, F.col(f"_after.{c}"))
                                 .otherwise(F.col(f"_next_{c}")))
    return out.drop(SEG, "_first", "_last", "_before", "_after")


def prior_max(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
              max_group_rows: int | None = None, segments: int | None = None,
              split: bool | None = None) -> DataFrame:
    """Add ``out_col`` = the largest ``value_col`` over earlier rows of the same key (NULL if none).

    Segmented form: inside a segment a running window; a key that starts in
    an earlier segment carries the maximum of its rows there, computed over
    the per-segment table of last keys (a key's segments are contiguous).
    """
    before = Window.partitionBy(key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    if not _split(df, key, max_group_rows, split):
        return df.withColumn(out_col, F.max(value_col).over(before))

    seg = in_ranges(df, [key, order_col], SEG, segments)
    w = Window.partitionBy(SEG, key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = seg.withColumn("_inside", F.max(value_col).over(w))
    tails = (seg.groupBy(SEG).agg(F.max(F.struct(key, order_col)).alias("_t"))
             .select(SEG, F.col(f"_t.{key}").alias("_tail_key")))
    tail_max = (seg.join(F.broadcast(tails), SEG).filter(F.col(key) == F.col("_tail_key"))
                .groupBy(SEG, "_tail_key").agg(F.max(value_col).alias("_seg_max")))
    # Carry into segment s: maximum over earlier segments ending with the same key.
    carried = tail_max.select(
        F.col("_tail_key"), SEG,
        F.max("_seg_max").over(Window.partitionBy("_tail_key").orderBy(SEG)).alias("_carry_incl"))
    heads = (seg.groupBy(SEG).agg(F.min(F.struct(key, order_col)).alias("_h"))
             .select(SEG, F.col(f"_h.{key}").alias("_head_key")))
    by_seg = Window.orderBy(SEG)
    # For each segment: the carry from the previous non-empty segment if it ended with this segment's first key.
    prev_tail = (tails.join(carried.select(SEG, "_carry_incl"), SEG, "left")
                 .select(SEG, F.lag("_tail_key").over(by_seg).alias("_pk"),
                         F.lag("_carry_incl").over(by_seg).alias("_pc")))
    edge = (heads.join(prev_tail, SEG).select(
        SEG, "_head_key", F.when(F.col("_pk") == F.col("_head_key"), F.col("_pc")).alias("_carry")))
    out = inner.join(F.broadcast(edge), SEG)
    carry = F.when(F.col(key) == F.col("_head_key"), F.col("_carry"))
    return (out.withColumn(out_col, F.greatest(F.col("_inside"), carry))
            .drop(SEG, "_inside", "_head_key", "_carry"))


def fill_forward(df: DataFrame, key: str, order_cols: Sequence[str], value_col: str, out_col: str,
                 max_group_rows: int | None = None, segments: int | None = None,
                 split: bool | None = None) -> DataFrame:
    """Add ``out_col`` = the last non-NULL ``value_col`` at or before each row of its key.

    Order is ``order_cols`` ascending. Segmented form: a key that starts in
    an earlier segment carries the last non-NULL value of its rows there.
    """
    order_cols = list(order_cols)
    upto = Window.partitionBy(key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    if not _split(df, key, max_group_rows, split):
        return df.withColumn(out_col, F.last(value_col, ignorenulls=True).over(upto))

    seg = in_ranges(df, [key, *order_cols], SEG, segments)
    w = Window.partitionBy(SEG, key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = seg.withColumn("_inside", F.last(value_col, ignorenulls=True).over(w))
    position = F.struct(key, *order_cols)
    tails = (seg.groupBy(SEG).agg(F.max(position).alias("_t"))
             .select(SEG, F.col(f"_t.{key}").alias("_tail_key")))
    tail_last = (seg.join(F.broadcast(tails), SEG)
                 .filter((F.col(key) == F.col("_tail_key")) & F.col(value_col).isNotNull())
                 .groupBy(SEG).agg(F.max_by(value_col, F.struct(*order_cols)).alias("_seg_last")))
    by_seg = Window.orderBy(SEG)
    chain = (tails.join(tail_last, SEG, "left")
             .withColumn("_run", F.last("_seg_last", ignorenulls=True).over(
                 Window.partitionBy("_tail_key").orderBy(SEG).rowsBetween(Window.unboundedPreceding, 0))))
    heads = (seg.groupBy(SEG).agg(F.min(position).alias("_h"))
             .select(SEG, F.col(f"_h.{key}").alias("_head_key")))
    prev = chain.select(SEG, F.lag("_tail_key").over(by_seg).alias("_pk"), F.lag("_run").over(by_seg).alias("_pr"))
    edge = heads.join(prev, SEG).select(SEG, "_head_key",
                                        F.when(F.col("_pk") == F.col("_head_key"), F.col("_pr")).alias("_carry"))
    out = inner.join(F.broadcast(edge), SEG)
    carry = F.when(F.col(key) == F.col("_head_key"), F.col("_carry"))
    return out.withColumn(out_col, F.coalesce(F.col("_inside"), carry)).drop(SEG, "_inside", "_head_key", "_carry")
