"""From crawled documents to token ids, stage by stage.

Every stage takes (spark, docs, input_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents, so a failed
run can go on from the last stage that ended.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import tokenise
from ledgerlake.llm.mixing import mixed_corpus
from ledgerlake.llm.pseudonyms import pseudonymise, secret_key
from ledgerlake.llm.quality import fit_quality
from ledgerlake.llm.simhash import near_duplicate_groups
from ledgerlake.session import fresh_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labels, rejects."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    model = fit_quality(docs, labels, F.lit(True))
    return docs.filter(model.score(F.col("text")) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the first with the smallest id, or with none if no row has an id.

    Ids may be missing or repeated, so rows are told apart by a key of their
    own, which is written with them to stay the same in every later reading.
    """
    folder = fresh_run_folder(spark, "corpus-rows")
    row = "_row" + "_" * max(map(len, docs.columns))  # longer than any column's name
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("_row"))
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
    copies = groups.filter(F.col("doc_id._row") != F.col("component_id._row")).select(F.col("doc_id._row").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonymise(docs, secret_key())


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, ids, decoded)."""
    return tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's result."""
    folder = f"{fresh_run_folder(spark, 'corpus')}-{uuid.uuid4().hex[:8]}"
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{place}"
        stage(spark, docs, input_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
