"""Nearest neighbours by a permutation index.

A fixed set of pivots, drawn from the vectors, describes every vector by the
order of its nearest pivots: vectors that point the same way see the pivots in
nearly the same order. Each vector is posted, with its place in that order, to
the inverted files of its nearest pivots. A query reads the files of its own
nearest pivots, which sums up the footrule distance between the two orders,
and only the vectors with the most similar orders are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import blocks_of, matrix, one_row_per_id


def spread_pivots(sample: np.ndarray, count: int, too_close: float = 0.9) -> np.ndarray:
    """Up to ``count`` unit vectors of ``sample``, leaving out those close to an earlier one.

    Copies would otherwise fill the pivots with one direction.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    earlier = np.tril(unit @ unit.T >= too_close, -1).any(axis=1)
    return unit[~earlier][:count].astype(np.float32)


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` nearest pivots of each vector, nearest first."""
    near = -(vectors.astype(np.float32) @ pivots.T)
    some = np.argpartition(near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


class PermutationIndex:
    """Inverted files of one block of vectors: for every pivot, who is near it and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.rows, self.length = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.posted, self.place = np.divmod(by_pivot, self.length)
        self.begins = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How well each vector's order matches ``order``: the largest possible footrule distance
        minus the actual one, halved; a pivot missing from an order counts as just after its end."""
        credit = np.zeros(self.rows, np.int32)
        for place, pivot in enumerate(order):
            file = slice(self.begins[pivot], self.begins[pivot + 1])
            credit[self.posted[file]] += (self.length - np.maximum(self.place[file], place)).astype(np.int32)
        return credit


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 512, order_length: int = 128,
                    share: float = 0.05, least: int = 500, block_rows: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    Queries are the rows of ``vectors`` where ``is_query`` holds; every other
    row is a candidate. Per block of ``block_rows``, the ``share`` (at least
    ``least``) of vectors whose pivot order agrees best is compared in full,
    and so is every vector that agrees as well as close copies do, however
    many there are. Equal scores go to the smaller vec_id. Vectors that are
    NULL, zero or hold NULL or non-finite components take no part; ids given
    twice count once; a vector of another length than most pivots is left out.
    """
    single = one_row_per_id(vectors).filter("vec_id IS NOT NULL AND embedding IS NOT NULL").checkpoint()
    sample = single.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).toPandas()["embedding"]
    shape = "query_id long, vec_id long, score double"
    if not len(sample):
        return single.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = int(np.bincount([len(v) for v in sample]).argmax())
    chosen = spread_pivots(np.array([v for v in sample if len(v) == dims], np.float64), pivots)
    length = min(order_length, len(chosen))

    good = single.filter(F.size("embedding") == dims)
    asked = good.filter(is_query)
    blocks, groups = blocks_of(good.count(), block_rows), blocks_of(asked.count(), block_rows)
    row = lambda query, block, group: ["vec_id", "embedding", F.lit(query).alias("query"), block.alias("block"), group.alias("group")]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    work = (good.select(*row(False, dealt(blocks), every(groups)))
            .unionByName(asked.select(*row(True, every(blocks), dealt(groups)))))

    def search(key, table):
        query = table["query"].to_numpy(zero_copy_only=False).astype(bool)
        ids, values = table["vec_id"].to_numpy(), matrix(table["embedding"], dims)
        ids, asked_ids, values, queries = ids[~query], ids[query], values[~query], values[query]
        out = []
        if len(ids) and len(asked_ids):
            index = PermutationIndex(pivot_orders(values, chosen, length), len(chosen))
            count = min(len(ids), max(least, int(share * len(ids))))
            alike = length * (length + 1) // 4
            for asked_id, vector, order in zip(asked_ids, queries, pivot_orders(queries, chosen, length)):
                credit = index.agreement(order)
                lowest = min(np.partition(credit, len(ids) - count)[len(ids) - count], alike)
                found = np.flatnonzero(credit >= lowest)
                found = found[ids[found] != asked_id]
                score = values[found] @ vector
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), asked_id), ids[found[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = work.groupBy("block", "group").applyInArrow(search, shape)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, input_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
