"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Unit vectors are rounded to eight-bit integers with one scale each. The
product of two rounded vectors differs from the true cosine by at most what
their rounding errors allow, and those errors are known per vector. So most
pairs are decided by integer tile products alone, and only pairs that the
bound leaves open are computed again in double precision: the links are
exactly those of a full comparison.

Vectors are dealt into blocks, and every pair of blocks is one task's work.
A task returns, per vector, a number of links and one representative it is
connected to, so dense groups of copies never turn into lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .vectors import blocks_of, matrix, one_row_per_id

_TILE = 1024
_ROUNDING = 1e-5


class Quantised:
    """Unit vectors with their int8 values, scales and rounding errors (Euclidean norms)."""

    def __init__(self, vectors: np.ndarray):
        peak = np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / peak
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.int8 = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.int8 * self.scale[:, None], axis=1)


def linked_pairs(a: Quantised, b: Quantised, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in a, in b) of all pairs with cosine >= ``threshold``, tile by tile."""
    # Sums of int8 products stay exact in single precision up to 1040 dimensions.
    kind = np.float32 if a.int8.shape[1] <= 1040 else np.float64
    for i in range(0, len(a.int8), _TILE):
        rows = slice(i, i + _TILE)
        left, left_error = a.int8[rows].astype(kind), a.error[rows]
        for j in range(0, len(b.int8), _TILE):
            columns = slice(j, j + _TILE)
            right_error = b.error[columns]
            about = left @ b.int8[columns].astype(kind).T
            about *= a.scale[rows, None].astype(kind)
            about *= b.scale[columns].astype(kind)
            widest = left_error.max() + (1 + left_error.max()) * right_error.max() + _ROUNDING
            x, y = np.nonzero(about >= threshold - widest)
            bound = left_error[x] + (1 + left_error[x]) * right_error[y] + _ROUNDING
            value = about[x, y].astype(np.float64)
            linked = value - bound >= threshold
            open_ = np.flatnonzero(~linked & (value + bound >= threshold))
            for part in np.split(open_, range(1 << 16, len(open_), 1 << 16)):
                linked[part] = np.einsum("ij,ij->i", a.unit[i + x[part]], b.unit[j + y[part]]) >= threshold
            yield i + x[linked], j + y[linked]


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the trees of ``root`` (each node's parent, smallest on top) along links x-y, in place."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def near_vectors(vectors: DataFrame, threshold: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """Links and components of vectors with cosine >= ``threshold``: (vec_id, n_links, component_id, kept).

    One row per vec_id; ids given twice count once. Vectors that are NULL,
    zero or hold NULL or non-finite components link with nothing, nor do
    vectors of different lengths. ``component_id`` is the smallest vec_id
    reachable, ``kept`` marks the vector that has it.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    single = one_row_per_id(vectors).checkpoint()
    good = single.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    blocks = blocks_of(good.count(), block_rows)
    dealt = (good.select("vec_id", "embedding", F.size("embedding").alias("dims"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(key, table):
        dims, low, high = (k.as_py() for k in key)
        own = table["own"].to_numpy()
        ids, values = table["vec_id"].to_numpy(), matrix(table["embedding"], dims)
        sides = [np.flatnonzero(own == block) for block in (low, high)]
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if all(map(len, sides)):
            a = Quantised(values[sides[0]])
            b = a if low == high else Quantised(values[sides[1]])
            for x, y in linked_pairs(a, b, threshold):
                if low == high:
                    x, y = x[x < y], y[x < y]
                x, y = sides[0][x], sides[1][y]
                count += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
                _unite(root, x, y)
        linked = count > 0
        return pa.table({"src": ids[linked], "dst": ids[root[linked]], "n": count[linked]})

    found = dealt.groupBy("dims", "low", "high").applyInArrow(compare, "src long, dst long, n long").checkpoint()
    components = connected_components(single.filter("vec_id IS NOT NULL").select("vec_id"), "vec_id", [found])
    links = found.groupBy(F.col("src").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    return (single.select("vec_id").join(links, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept")))


def embedding_near_duplicates(spark, input_dir: str) -> DataFrame:
    """Compare all embeddings; link those with cosine 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet").select("vec_id", "embedding"))
