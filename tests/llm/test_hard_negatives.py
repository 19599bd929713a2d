"""Hard negatives against a full comparison, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def brute(rows, is_anchor, positives, negatives):
    ids = np.array([r[0] for r in rows])
    codes = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    labels, found = np.array([r[2] for r in rows]), []
    for i in np.flatnonzero(is_anchor(ids)):
        score = codes @ codes[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            fit = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found += [(ids[i], ids[p], rank + 1, ids[j], score[p], score[j]) for rank, j in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 3e3])
def test_equal_to_a_full_comparison(spark, size):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(500, 12)) * rng.uniform(0.1, 2, 12) * size).astype(np.float32)
    x[100:180] = x[0]  # ties
    x[200:205] = 0
    # A label with most of the rows, and one with two.
    labels = np.where(rng.random(500) < 0.5, 7, rng.integers(0, 5, 500))
    labels[[3, 60]] = 99
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1), (1001, [1.0] * 12, None), (1002, [None] + [1.0] * 11, 1), (1003, [float("nan")] * 12, 1),
           (1004, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (1010, [], 1), (1020, [5.0], 1), (0, x[0].tolist(), int(labels[0]))]
    vectors = spark.createDataFrame([(*r, 0.5) for r in rows + odd], SCHEMA)
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=130, anchor_rows=20)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0, 5, 3)


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(10, [1.0, 0.0], 1, 0.0), (11, [1.0, 0.5], 1, 0.0), (12, [0.8, 0.0], 2, 0.0)], SCHEMA)
    assert [tuple(r) for r in hard_negatives(few, F.col("vec_id") == 10).collect()] == [(10, 11, 1, 12, 65536, 52224)]
    assert hard_negatives(few.limit(0), F.lit(True)).count() == 0
