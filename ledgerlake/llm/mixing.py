"""Mix document sources to target weights under a cap on repetition.

Sources get shares of the corpus by weight. A source never supplies more than
``max_epochs`` times its own size: its target is clamped there and the excess
goes to the other sources in proportion to their weights, until every target
is feasible (water-filling). A source's documents are then repeated whole
times, and a seeded choice of them once more for the fractional part.

The choice takes documents in the order of a seeded hash up to a cut per
source. The cut is repeated over the later documents that fit into the gap
that is left, until none fits. All cuts of a source are one row, so the texts
need no shuffle, and a rerun over the same rows decides the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import number_in_order
from ..session import ensure_checkpoint_dir

_BUCKET_BITS = 16
_LAST = (1 << 63) - 1
# Up to so many sources, about a kilobyte each, their plan is sent to every task instead of shuffling the texts.
_BROADCAST_SOURCES = 10_000
# The same for the sizes of documents that stand in several rows.
_BROADCAST_REPEATED = 100_000


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size): capped shares of the total size.

    ``weights`` are dealt to the sources in code-point order, NULL last, and
    repeat. The result is checkpointed; each round brings three numbers to the
    driver.
    """
    dealt = number_in_order(sizes, F.col("source").asc_nulls_last(), "_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    capped = dealt.select("source", "source_size", weight.alias("_weight"),
                          (F.col("source_size") * float(max_epochs)).alias("_cap")).checkpoint()
    level, full_before = 0.0, -1
    while True:
        full = F.col("_cap") <= F.col("_weight") * level
        row = capped.agg(F.sum("source_size").alias("total"), F.count(F.when(full, 1)).alias("full"),
                         F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).alias("held"),
                         F.sum(F.when(~full, F.col("_weight"))).alias("free")).first()
        if row["free"] is None or row["full"] == full_before:
            break
        level, full_before = (row["total"] - row["held"]) / row["free"], row["full"]
    return capped.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))


def _units(docs: DataFrame, seed: int) -> DataFrame:
    """(_doc, source, _size, _u, _id): every row whole in ``_doc``, its words, and its seeded position.

    The position is a non-negative hash, ties by id. Rows without doc_id are
    documents of their own; they are written with a number each, so that every
    later reading tells them apart alike.
    """
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "source", "text", doc_id.alias("_named"))
    unnamed = (rows.filter("_named IS NULL").withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    rows = rows.filter("_named IS NOT NULL").withColumn("_row", F.lit(None).cast("long")).unionByName(unnamed)
    return rows.select("_doc", "source", word_count(F.col("text")).alias("_size"),
                       F.shiftrightunsigned(F.xxhash64("_named", "_row", F.lit(seed)), 1).alias("_u"),
                       F.coalesce("_named", "_row").alias("_id"))


def _next_cuts(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """Cut once more: (_source, gap, cut_u, cut_id, left) of the sources with documents that fit.

    ``gaps`` has (_source, left, cut_u, cut_id): the gap of a source and the
    last document it has considered.
    """
    later = (F.col("_u") > F.col("cut_u")) | ((F.col("_u") == F.col("cut_u")) & (F.col("_id") > F.col("cut_id")))
    fitting = (units.join(gaps, F.col("source").eqNullSafe(F.col("_source")))
               .filter(later & (F.col("_size") <= F.col("left")) & (F.col("_size") > 0))
               .select("source", "_u", "_id", "_size", F.shiftright("_u", 63 - _BUCKET_BITS).alias("_bucket"),
                       F.col("left").alias("gap")))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("_before") + F.col("_held") > F.col("gap")
    edges = (fitting.groupBy("source", "gap", "_bucket").agg(F.sum("_size").alias("_held"))
             .withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
             .groupBy(F.col("source").alias("_source"), "gap")
             .agg(F.min(F.when(over, F.struct("_bucket", "_before"))).alias("_edge"), F.sum("_held").alias("_all"))
             .checkpoint())
    upto = Window.partitionBy("source", "_bucket").orderBy("_u", "_id")
    last = (fitting.drop("gap").join(edges, F.col("source").eqNullSafe(F.col("_source"))
                                     & (F.col("_bucket") == F.col("_edge._bucket")))
            .withColumn("_taken", F.col("_edge._before") + F.sum("_size").over(upto))
            .filter(F.col("_taken") <= F.col("gap"))
            .groupBy("source").agg(F.max(F.struct("_u", "_id", "_taken")).alias("_cut")))
    # Without an edge all fit; without a document before the cut in its bucket, the bucket before ends the choice.
    bucket_start = F.shiftleft(F.col("_edge._bucket"), 63 - _BUCKET_BITS)
    return (edges.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("_source", "gap", F.coalesce("_cut._u", bucket_start - 1, F.lit(_LAST)).alias("cut_u"),
                    F.coalesce("_cut._id", F.lit(_LAST)).alias("cut_id"),
                    (F.col("gap") - F.coalesce("_cut._taken", "_edge._before", "_all")).alias("left")).checkpoint())


def _plan(rows: DataFrame, weights: Sequence[float], max_epochs: float) -> tuple[DataFrame, DataFrame]:
    """One row per source, and the sizes of documents that stand in several rows.

    A source has its target, whole repetitions, and the ``cuts`` that decide
    which documents get one more: those that fit into the gap of a cut and are
    not after it in the seeded order.
    """
    units = (rows.groupBy("source", "_u", "_id").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
             .checkpoint())
    targets = source_targets(units.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.floor(rate + 1e-12))
               .withColumn("_extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
               .withColumnRenamed("source", "_source").checkpoint())

    found = [_next_cuts(units, targets.select("_source", F.col("_extra").alias("left"), F.lit(-1).alias("cut_u"),
                                              F.lit(_LAST).alias("cut_id")))]
    while not found[-1].isEmpty():
        found.append(_next_cuts(units, found[-1].drop("gap")))
    # Gaps shrink from cut to cut, so the first cut has the largest.
    cuts = (reduce(DataFrame.unionByName, found).groupBy(F.col("_source").alias("_c"))
            .agg(F.sort_array(F.collect_list(F.struct("gap", "cut_u", "cut_id")), asc=False).alias("cuts")))
    plan = targets.drop("_extra").join(cuts, F.col("_source").eqNullSafe(F.col("_c")), "left").drop("_c").checkpoint()
    repeated = units.filter("_rows > 1").select(F.col("source").alias("_s"), F.col("_u").alias("_v"), F.col("_id").alias("_i"),
                                                F.col("_size").alias("_unit"))
    return plan, repeated


def _once_more(unit_size: Column) -> Column:
    """Whether one of the ``cuts`` takes the document; one without words follows the first."""
    def takes(cut: Column) -> Column:
        before = (F.col("_u") < cut["cut_u"]) | ((F.col("_u") == cut["cut_u"]) & (F.col("_id") <= cut["cut_id"]))
        return before & (unit_size <= cut["gap"])

    return F.coalesce(F.exists(F.when(unit_size > 0, F.col("cuts")).otherwise(F.slice("cuts", 1, 1)), takes), F.lit(False))


def _mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3.0, seed: int = 1) -> DataFrame:
    """(_doc, size, source_size, target, repeats) of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _units(docs, seed)
    plan, repeated = _plan(rows, weights, max_epochs)
    if plan.count() <= _BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    unit_size, n_repeated = F.col("_size"), repeated.count()
    if n_repeated:
        repeated = F.broadcast(repeated) if n_repeated <= _BROADCAST_REPEATED else repeated
        rows = rows.join(repeated, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_u") == F.col("_v"))
                         & (F.col("_id") == F.col("_i")), "left")
        unit_size = F.coalesce("_unit", "_size")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("_doc", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("whole") + _once_more(unit_size).cast("long")).alias("repeats")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` (how often the mix takes the document).

    Options are ``weights``, ``max_epochs`` and ``seed``. Columns of ``docs``
    with the names of the new ones are left out. Documents without words have
    size 0 and repeat like the others of their source. Rows with equal doc_id
    share one fate; rows without one are documents of their own. ``repeats`` is
    at most ``max_epochs`` rounded up.
    """
    added = ("size", "source_size", "target", "repeats")
    return _mixed(docs, **options).select(*[F.col(f"_doc.`{c}`") for c in docs.columns if c not in added], *added)


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document of ``docs``, all columns as they were, as often as :func:`mix_sources` takes it."""
    taken = _mixed(docs, **options).filter("repeats > 0").select("_doc", F.explode(F.sequence(F.lit(1), "repeats")))
    return taken.select([F.col(f"_doc.`{c}`") for c in docs.columns])


def source_mix(spark, input_dir: str) -> DataFrame:
    """What the mix takes of every document: (doc_id, size, source_size, target, taken), in words."""
    return (mix_sources(spark.read.parquet(f"{input_dir}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))
