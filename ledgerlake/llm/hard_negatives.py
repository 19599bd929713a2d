"""Hard negatives: vectors of another label that score just below an anchor's positives.

Scores are exact integer inner products of quantised vectors. Blocks of vectors
are stored by dimension and scanned one dimension at a time (BOND), for every
anchor in the order of its largest components. The smallest and largest value of
each dimension still to come bound what a vector's score can be, and vectors
that can no longer be among the wanted ones leave the scan. A first pass finds the
positives of every anchor, which set the score windows of its negatives; a second
one finds the best negatives in every window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .vectors import blocks_of

# Dimensions read between two looks at the bounds.
_STEP = 8


class Block:
    """Vectors by dimension, sorted by label, with the extremes of every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = np.argsort(labels, kind="stable")
        largest = int(np.abs(rows).max(initial=0))
        small = rows.shape[1] * largest * largest < 2 ** 31
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(rows[order].T, np.int32 if small else np.int64)
        self.lowest, self.highest = rows.min(axis=0), rows.max(axis=0)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``alive`` that stay wanted to the end, and their scores.

        ``wanted`` tells from the least and the greatest possible scores which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.lowest, anchor * self.highest], axis=0)[:, order]
        least, greatest = ends[:, ::-1].cumsum(axis=1)[:, ::-1]
        least, greatest = np.append(least, 0), np.append(greatest, 0)
        score = np.zeros(len(alive), self.columns.dtype)
        anchor = anchor.astype(self.columns.dtype)
        for start in range(0, len(order), _STEP):
            every = len(alive) and alive[-1] - alive[0] + 1 == len(alive)
            rows = slice(alive[0], alive[-1] + 1) if every else alive
            for dimension in order[start:start + _STEP]:
                score += anchor[dimension] * self.columns[dimension, rows]
            end = min(start + _STEP, len(order))
            stay = wanted(score + least[end], score + greatest[end])
            if not stay.all():
                alive, score = alive[stay], score[stay]
        return alive, score.astype(np.int64)

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best other rows of the label, and all that score like the last of them."""
        def wanted(least, greatest):
            return greatest >= np.partition(least, len(least) - count)[len(least) - count] if len(least) > count else greatest >= least

        same = np.arange(*np.searchsorted(self.labels, [label, label + 1]))
        found, score = self.scan(anchor, same[self.ids[same] != anchor_id], wanted)
        return self.ids[found], score

    def negatives(self, label: int, anchor: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest, highest score), its best rows of other labels, at least ``count`` if there are as many."""
        def wanted(least, greatest):
            stay = np.zeros(len(least), bool)
            for low, high in windows:
                inside = (greatest >= low) & (least <= high)
                sure = least[(least >= low) & (greatest <= high)]
                if len(sure) > count:
                    inside &= greatest >= np.partition(sure, len(sure) - count)[len(sure) - count]
                stay |= inside
            return stay

        start, end = np.searchsorted(self.labels, [label, label + 1])
        found, score = self.scan(anchor, np.delete(np.arange(len(self.ids)), np.s_[start:end]), wanted)
        best = []
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            inside = inside[np.lexsort((self.ids[found[inside]], -score[inside]))][:count]
            best.append((self.ids[found[inside]], score[inside]))
        return best


def _compare(rows: DataFrame, asked: DataFrame, find: Callable, shape: str, block_rows: int, asked_rows: int) -> DataFrame:
    """``find(block, anchors)`` for every block of ``rows`` and group of ``asked``, vectors of one length at a time."""
    blocks, groups = blocks_of(rows.count(), block_rows), blocks_of(asked.count(), asked_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    columns = ["vec_id", "label", "codes"]
    work = (rows.select(*columns, F.lit(None).cast(asked.schema["windows"].dataType).alias("windows"), F.lit(False).alias("asks"),
                        dealt(blocks).alias("block"), every(groups).alias("group"))
            .unionByName(asked.select(*columns, "windows", F.lit(True).alias("asks"), every(blocks).alias("block"), dealt(groups).alias("group"))))

    def search(key, table):
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), key[2].as_py())
        if asks.all() or not asks.any():
            return find(None, [])
        windows = table["windows"].filter(pa.array(asks)).to_pylist()
        return find(Block(ids[~asks], labels[~asks], codes[~asks]), zip(ids[asks], labels[asks], codes[asks], windows))

    return work.groupBy("block", "group", F.size("codes")).applyInArrow(search, shape)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256, block_rows: int = 16384, anchor_rows: int = 2048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``vectors`` has vec_id, embedding and an integer label; components x count as
    floor(``scale`` * x), and 100 times a score must fit in 64 bits. Anchors are the rows where
    ``is_anchor`` holds. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; each gets the ``negatives`` highest scoring rows of
    other labels whose score is from ``least_percent`` to ``most_percent`` of the
    positive's. Equal scores go to the smaller vec_id. Rows without vec_id or label, or
    with a vector that is NULL or holds NULL or non-finite components, take no part; of
    rows with one vec_id the one with the smallest label, then vector, counts; vectors
    are compared with those of their own length.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes")).alias("v"),
                    is_anchor.alias("anchor"))
            .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("anchor").alias("anchor"))
            .select("vec_id", "v.label", "v.codes", "anchor").checkpoint())
    anchors = rows.filter("anchor")

    def table(names, parts):
        columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*parts)] or [np.empty(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def find_positives(block, asked):
        parts = []
        for anchor_id, label, code, _ in asked:
            ids, score = block.positives(anchor_id, label, code, positives)
            best = np.lexsort((ids, -score))[:positives]
            parts.append((np.full(len(best), anchor_id), ids[best], score[best]))
        return table(["anchor_id", "positive_id", "positive_score"], parts)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (_compare(rows, anchors.withColumn("windows", F.lit(None).cast("array<struct<id:long,score:long>>")), find_positives,
                      "anchor_id long, positive_id long, positive_score long", block_rows, anchor_rows)
             .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("windows"))

    def find_negatives(block, asked):
        parts = []
        for anchor_id, label, code, wanted in asked:
            scores = np.array([w["score"] for w in wanted], np.int64)
            edges = np.stack([-(-least_percent * scores // 100), most_percent * scores // 100], axis=1)
            for positive, (ids, score) in zip(wanted, block.negatives(label, code, edges, negatives)):
                parts.append((np.full(len(ids), anchor_id), np.full(len(ids), positive["id"]), np.full(len(ids), positive["score"]), ids, score))
        return table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], parts)

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (_compare(rows, anchors.join(windows, "vec_id"), find_negatives,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", block_rows, anchor_rows)
            .withColumn("rank", rank).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
