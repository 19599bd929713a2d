"""Bounded, reproducible samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_remainder(doc_id: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text: splits documents into stable folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column,
                    per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class: (doc_id, text, label).

    ``labels`` holds doc_id and a 0/1 column ``target``; only rows where
    ``usable`` holds are drawn, in the order of a hash of doc_id, so the same
    tables always give the same sample. NULL labels are never drawn; a document
    labelled twice with different values is drawn with the smaller one. The
    drawn ids are at most ``2 * per_class`` rows, which bounds the broadcast
    that picks their texts in one scan of ``docs``.
    """
    known = (labels.filter(usable & F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
             .groupBy("doc_id").agg(F.min(target).cast("int").alias("label")))
    mixed = F.xxhash64("doc_id"), F.col("doc_id")
    drawn = [known.filter(F.col("label") == c).orderBy(*mixed).limit(per_class) for c in (0, 1)]
    return (docs.select("doc_id", "text")
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id"))
