"""The whole pipeline on documents made up here, with missing and repeated ids, odd texts and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def corpus(spark, tmp_path):
    rng = random.Random(8)
    words = ["river", "stone", "walks", "slowly", "under", "green", "light", "house", "seven", "and", "the"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(30, 90))) + "." for _ in range(200)]
    texts[::5] = [text.replace(" ", " %%% @@ ") for text in texts[::5]]  # junk
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    # Made-up personal values, copies, rows without an id and odd texts.
    rows += [(501, texts[1] + " call (988) 555-2485 today", "a"), (502, texts[2], "b"), (502, texts[2], "b"), (None, texts[3] + " once more", "a"),
             (None, None, None), (503, "", "a"), (504, " \n", "b"), (505, "word " * 20_000, "a")]
    docs = spark.createDataFrame([(*r, "s", 7) for r in rows], "doc_id long, text string, source string, size string, _row long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(150)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return docs, str(tmp_path)


def test_every_stage_takes_effect_and_keeps_columns(spark, corpus):
    docs, folder = corpus
    good = corpus_pipeline.keep_good_quality(spark, docs, folder).checkpoint()
    assert good.columns == docs.columns
    assert 0.9 < good.filter("doc_id < 200 AND doc_id % 5 <> 0").count() / 160 and good.filter("doc_id < 200 AND doc_id % 5 = 0").count() < 4
    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder).checkpoint()
    assert single.columns == docs.columns and single.filter("doc_id = 502").count() == 0 and single.filter("_row <> 7").count() == 0
    hidden = corpus_pipeline.hide_personal_data(spark, docs, folder)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    assert hidden.filter(F.col("text").contains("555-2485")).count() == 0
    mixed = corpus_pipeline.mix(spark, single, folder)
    assert mixed.columns == docs.columns and {r.size for r in mixed.select("size").distinct().collect()} == {"s"}


def test_run_ends_with_tokens_that_decode(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[1])
    assert tokens.columns == ["doc_id", "ids", "decoded"] and tokens.count() > 100
    assert tokens.filter((F.size("ids") == 0) & (F.length("decoded") > 0)).count() == 0
