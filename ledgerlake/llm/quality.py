"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few transformed statistics (symbol, digit, capital
and punctuation rates, word length, vocabulary richness, repetition). Each
class gets a mean and a covariance that is shrunk towards the pooled
covariance and towards its own diagonal, so that few labelled documents are
enough. A text's score is the logistic of the difference of the two class
log-densities, whose Mahalanobis terms come from Cholesky factors computed
once when the model is fitted.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .labelled import crc_remainder, labelled_sample

STATISTICS = ["symbols", "digits", "capitals", "punctuation", "word_length", "richness", "repeats"]

_LETTER, _SPACE, _DIGIT, _CAPITAL, _PUNCTUATION, _SYMBOL = range(6)


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte; bytes of non-ASCII characters count as letters."""
    kinds = np.full(256, _LETTER, np.uint8)
    kinds[:128] = _SYMBOL
    for chars, kind in ((b" \t\n\v\f\r", _SPACE), (b".,;:!?'\"()-", _PUNCTUATION)):
        kinds[list(chars)] = kind
    kinds[ord("a"):ord("z") + 1] = _LETTER
    kinds[ord("A"):ord("Z") + 1] = _CAPITAL
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    return kinds


BYTE_CLASSES = _byte_classes()


def document_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``STATISTICS``.

    Rates are logarithms of smoothed shares, so short texts stay close to
    the middle instead of at an extreme; a missing or empty text has the
    smoothing values only.
    """
    text = text or ""
    kinds = np.bincount(BYTE_CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    words = text.split()
    n, visible = len(words), int(kinds.sum() - kinds[_SPACE])
    repeats = sum(map(operator.eq, words, words[1:]))
    return [
        np.log((kinds[_SYMBOL] + 1) / (visible + 100)),
        np.log((kinds[_DIGIT] + 5) / (visible + 200)),
        np.log((kinds[_CAPITAL] + 3) / (visible + 100)),
        np.log((kinds[_PUNCTUATION] + 3) / (visible + 100)),
        np.log((visible + 50) / (n + 10)),
        np.log(len(set(words)) + 10) / np.log(n + 10),
        np.log((repeats + 1) / (n + 50)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(text: pd.Series) -> pd.Series:
    return pd.Series([document_statistics(t) for t in text])


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log-density constants; class 1 is good quality."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 minus that of class 0 for each row of ``x``."""
        density = [c - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiten, self.constants)]
        return density[1] - density[0]

    def score(self, text: Column) -> Column:
        """Probability-like score from 0 to 1 that a text is of good quality; never NULL."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype="float64")
            odds = model.log_odds(np.array([document_statistics(t) for t in texts]))
            return pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 10_000,
                pooled_share: float = 0.5, diagonal_share: float = 0.1) -> QualityModel:
    """Fit the discriminant on at most ``per_class`` labelled documents of each class.

    Means and covariances are Spark aggregates: one row per class reaches the
    driver. ``pooled_share`` of each covariance comes from the pooled one,
    ``diagonal_share`` from its own diagonal. A class without documents takes
    the pooled values, so a model without labels scores every text 0.5.
    """
    d = len(STATISTICS)
    rows = (labelled_sample(docs, labels, "quality", usable, per_class)
            .select("label", _statistics("text").alias("x")))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("x")[i]) for i in range(d)]).alias("mean"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("cov")).collect()

    counts, means, covs = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in moments:
        counts[r.label], means[r.label] = r.n, r.mean
        for (i, j), v in zip(pairs, r["cov"]):
            covs[r.label, i, j] = covs[r.label, j, i] = v
    total = max(counts.sum(), 1)
    pooled = np.tensordot(counts, covs, 1) / total + 1e-3 * np.eye(d)
    middle = counts @ means / total
    whiten, constants = np.zeros((2, d, d)), np.zeros(2)
    for c in (0, 1):
        if not counts[c]:
            means[c], covs[c] = middle, pooled
        own = 1 - pooled_share - diagonal_share
        cov = own * covs[c] + pooled_share * pooled + diagonal_share * np.diag(np.diag(covs[c])) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        whiten[c] = np.linalg.inv(factor)
        constants[c] = np.log(max(counts[c], 1) / total) - np.log(np.diag(factor)).sum()
    if not counts.all():
        constants[:] = constants.mean()
    return QualityModel(means, whiten, constants)


def score_quality(spark, input_dir: str) -> DataFrame:
    """Score the quality of every document: (doc_id, held_out, score, predicted).

    Labels are learned from documents outside the held-out fold (CRC-32 of
    doc_id, remainder 1 of 3). Every row of ``documents`` gives one row.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = crc_remainder("doc_id", 3) == 1
    model = fit_quality(docs, labels, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
