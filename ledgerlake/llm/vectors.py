"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """True for vectors that have a direction: not NULL, all components finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def one_row_per_id(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with one row per id; of several the smallest usable embedding counts."""
    good = F.when(usable(F.col("embedding")), F.col("embedding"))
    return vectors.groupBy("vec_id").agg(F.min(good).alias("embedding"))


def blocks_of(rows: int, block_rows: int) -> int:
    """Number of blocks that hold about ``block_rows`` each."""
    return max(1, -(-rows // block_rows))


def matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Rows of a list column of equally long vectors, in double precision."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(-1, dimensions)
