"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are the presence of hashed word n-grams and skip-grams: single words,
word stems (their first letters, so inflected and compounded forms share
evidence), pairs of neighbouring stems and pairs with one word between. The
follow-the-regularised-leader update gives every coordinate its own learning
rate, and its L1 term keeps most weights at exactly zero, so the fitted model
is a short list of weights that is cheap to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from .labelled import crc_remainder, labelled_sample

BITS = 20
STEMS = (4, 5)
_CHUNK_BYTES = 4 << 20
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _word_bytes() -> np.ndarray:
    """A-Z lower-cased, digits and non-ASCII bytes kept, everything else 0 (between words)."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for low, high in (b"09", b"az"):
        table[low:high + 1] = np.arange(low, high + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


WORD_BYTES = _word_bytes()


def _chunks(texts):
    """Lists of whole UTF-8 texts of about _CHUNK_BYTES together."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= _CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _hashed(parts: list[np.ndarray]) -> np.ndarray:
    """Feature numbers of arrays of codes, combined position by position."""
    mixed = parts[0] * _MULTIPLIERS[0]
    for code, k in zip(parts[1:], _MULTIPLIERS[1:]):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * k + code * _MULTIPLIERS[0]
    return ((mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIERS[1]) >> np.uint64(64 - BITS)


def hashed_features(encoded: list[bytes], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text position, feature number) pairs of whole texts, sorted.

    ``used``, one boolean per feature, keeps only features a model has weights
    for. A word is told by its length and its first and last eight bytes.
    """
    pad = bytes(8)
    kept = WORD_BYTES[np.frombuffer(pad + b" ".join(encoded) + b" " + pad, np.uint8)]
    edges = np.flatnonzero(np.diff(kept != 0))
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    length = ends - starts
    eight = np.ndarray((len(kept) - 7,), "<u8", kept.tobytes(), strides=(1,))
    first = eight[starts] & _FIRST_BYTES[np.minimum(length, 8)]
    last = np.where(length > 8, eight[ends - 8], np.uint64(0))
    stems = [first & _FIRST_BYTES[n] for n in STEMS]
    begins = np.cumsum([8, *(len(e) + 1 for e in encoded)])
    text = np.searchsorted(begins, starts, "right") - 1

    kinds = [(text, [first, last, length.astype(np.uint64)])]
    kinds += [(text, [stem, np.full(len(stem), n, np.uint64)]) for stem, n in zip(stems, STEMS)]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        kinds.append((text[gap:][same], [stems[0][:-gap][same], stems[0][gap:][same],
                                         np.full(int(same.sum()), gap, np.uint64)]))
    found = []
    for rows, codes in kinds:
        feature = _hashed(codes).astype(np.int64)
        at = slice(None) if used is None else used[feature]
        found.append(rows[at] << BITS | feature[at])
    every = np.sort(np.concatenate(found))
    distinct = every[np.diff(every, prepend=-1) != 0]
    return distinct >> BITS, distinct & ((1 << BITS) - 1)


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights learned by FTRL-proximal over 0/1-labelled feature sets; the last one is the intercept."""
    size = (1 << BITS) + 1
    z, squares = np.zeros(size), np.zeros(size)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == size - 1, 0, l1), 0)
        return -shrunk / ((1 + np.sqrt(squares[i])) / rate + l2)

    for _ in range(passes):
        for features, label in examples:
            i = np.append(features, size - 1)
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = squares[i] + error * error
            z[i] += error - (np.sqrt(grown) - np.sqrt(squares[i])) / rate * w
            squares[i] = grown
    return weights(np.arange(size))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.features] = self.weights
        used, odds = dense != 0, []
        for encoded in _chunks(texts):
            rows, features = hashed_features(encoded, used)
            odds.append(np.bincount(rows, dense[features], len(encoded)))
        odds = np.concatenate([*odds, np.empty(0)]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; an empty or NULL text has the intercept's."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.probabilities(texts), dtype="float64")

        return scored(text)


@F.pandas_udf(ArrayType(IntegerType()))
def _features(text: pd.Series) -> pd.Series:
    out = []
    for encoded in _chunks(text):
        rows, features = hashed_features(encoded)
        out += np.split(features.astype(np.int32), np.searchsorted(rows, np.arange(1, len(encoded))))
    return pd.Series(out, dtype=object)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 5_000, passes: int = 3,
                 rate: float = 1.0, l1: float = 5.0, l2: float = 1.0) -> ToxicityModel:
    """Learn toxicity weights from at most ``per_class`` labelled documents of each class.

    Features are made in parallel; FTRL is a sequential learner, so one task
    then reads the bounded sample, in a fixed hashed order, and returns the
    non-zero weights: at most 2**BITS of them reach the driver. Without
    labels every weight is zero and every text scores 0.5.
    """
    sample = (labelled_sample(docs, labels, "toxic", usable, per_class)
              .select("doc_id", "label", _features("text").alias("features")))

    def learn(batches):
        examples = [(np.asarray(f, np.int64), y) for b in batches for f, y in zip(b["features"], b["label"])]
        found = ftrl(examples, passes, rate, l1, l2)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"feature": at, "weight": found[at]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "features")
    rows = ordered.mapInPandas(learn, "feature long, weight double").toPandas()
    words = rows[rows["feature"] < 1 << BITS]
    intercept = rows.loc[rows["feature"] == 1 << BITS, "weight"].sum()
    return ToxicityModel(words["feature"].to_numpy(np.int64), words["weight"].to_numpy(np.float32), float(intercept))


def score_toxicity(spark, input_dir: str) -> DataFrame:
    """Score the toxicity of every document: (doc_id, held_out, score, predicted).

    Labels are learned from documents outside the held-out fold (CRC-32 of
    doc_id, remainder 0 of 5). Every row of ``documents`` gives one row.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = crc_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, labels, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
