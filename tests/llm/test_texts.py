"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import bpe, language_model, mixing, pseudonyms, quality, simhash, toxicity

ODD = [None, "", " \n\t", "word", "Word word WORD.", "é 日本 😀", "x" * 5000, "same text of a few words here", "same text of a few words here"]
SCHEMA = "doc_id long, text string, source string, score double, size string"


def frame(spark, texts):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, [None, "b", "a"][i % 3], 0.5, "x") for i, t in enumerate(texts)], SCHEMA)


def labelled(spark, n, column, marked):
    rng = random.Random(3)
    plain = ["river", "stone", "walks", "slowly", "under", "green", "light", "house"]
    rows = [(i, " ".join(marked(rng.choice(plain)) if i % 3 == 0 and rng.random() < 0.4 else rng.choice(plain)
                         for _ in range(rng.randrange(20, 60)))) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], f"doc_id long, {column} int")
    return spark.createDataFrame(rows, "doc_id long, text string"), labels


def test_quality_held_out_accuracy_and_odd_texts(spark):
    docs, labels = labelled(spark, 300, "junk", lambda w: w + "%%%")
    labels = labels.select("doc_id", (1 - F.col("junk")).alias("quality"))
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 200)
    scored = docs.join(labels, "doc_id").filter("doc_id >= 200").select("quality", model.score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.quality) for r in scored]) > 0.95
    odd = [r.s for r in frame(spark, ODD).select(model.score(F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[-1] == odd[-2]


def test_toxicity_held_out_accuracy_and_odd_texts(spark):
    docs, labels = labelled(spark, 600, "toxic", lambda w: "grumblefoo")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    scored = docs.join(labels, "doc_id").filter("doc_id >= 400").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.toxic) for r in scored]) > 0.95
    assert all(0 <= r.s <= 1 for r in frame(spark, ODD).select(model.score(F.col("text")).alias("s")).collect())


def test_classifiers_without_labels_score_one_half(spark):
    docs, labels = frame(spark, ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit in (quality.fit_quality, toxicity.fit_toxicity):
        model = fit(docs, labels, F.lit(True))
        assert {round(r.s, 6) for r in docs.select(model.score(F.col("text")).alias("s")).collect()} == {0.5}


def brute_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    long_text = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(400)) for _ in range(10)]
    texts = ODD + long_text + [t + " end" for t in long_text] + [t.replace("aaa", "aab", 1) for t in long_text] + long_text[:2] * 20
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    prints = [brute_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j, q in enumerate(prints) if bin(p ^ q).count("1") <= 4) for p in prints]
        if new == group:
            break
        group = new
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("distance,segments", [(4, 3), (3, 4), (6, 3)])
def test_segment_balls_miss_no_close_pair(distance, segments):
    balls, rng = simhash.segment_balls(distance, segments), random.Random(1)
    for _ in range(300):
        diff = sum(1 << b for b in rng.sample(range(64), distance))
        assert any((diff >> shift) & ((1 << width) - 1) in flips for shift, width, flips in balls)


def test_bpe_equals_the_tokenizers_library(spark):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(2)
    texts = ODD + ["<|endoftext|> a<|endoftext|>", "I'll  don't\r\n\n x", "-" * 300, " " * 400 + "z"]
    texts += ["".join(rng.choice("abcinrst ,.\n'é") for _ in range(400)) for _ in range(50)]
    rows = {r.doc_id: r for r in bpe.tokenise(frame(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == want and rows[i].decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_language_model_equals_brute_force(spark):
    texts = ODD + ["a b a b c", "A B c d", "b a unseen words", "a a a a"] * 3
    got = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 4 != 3, batch_documents=5).collect()
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w] + [""] for t in texts]
    single, pair = collections.Counter(), collections.Counter()
    for i, row in enumerate(words):
        if i % 4 != 3:
            single.update(row)
            pair.update(zip(["", *row], row))
    total, kinds = sum(single.values()), len(single)
    root = lambda w: (single[w] - 0.5) / total if single[w] else 0.5 * kinds / total
    follow = lambda a, b: 0.3 * pair[a, b] / single[a] + 0.7 * root(b) if single[a] else root(b)
    assert abs(sum(map(root, single)) + root("never seen") - 1) < 1e-9
    for r in got:
        row = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(single[w] > 0 for w in row), total)
        assert r.base_score == pytest.approx(sum(np.log10((single[w] + 1) / (total + kinds + 1)) for w in row))
        assert r.score == pytest.approx(sum(np.log10(follow(a, b)) for a, b in zip(["", *row], row)))


def test_mix_meets_capped_targets(spark):
    texts = ["w " * (i % 17 + 1) for i in range(600)] + ODD
    taken = mixing.mix_sources(frame(spark, texts)).toPandas()
    assert len(taken) == len(texts) and taken.repeats.max() <= 3
    assert taken.fillna({"source": "none"}).drop_duplicates("source").target.sum() == pytest.approx(taken["size"].sum())
    for _, rows in taken.groupby(taken.source.fillna("none")):
        target = rows.target.iloc[0]
        assert target <= 3 * rows["size"].sum() + 1e-6 and abs((rows["size"] * rows.repeats).sum() - target) < 20
    again = mixing.mix_sources(frame(spark, texts)).toPandas()
    assert dict(zip(again.doc_id, again.repeats)) == dict(zip(taken.doc_id, taken.repeats))
    assert len(mixing.mixed_corpus(frame(spark, texts)).collect()) == taken.repeats.sum()


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal values.
    values = ["4532015112830366", "(988) 555-2485", "70.123.182.155", "1987-02-28", "123-45-6789", "jo.e42@mail.example.com"]
    alike = ["4532015112830367", "999.1.1.1", "1987-02-30", "666-45-6789", "version 4.0."]
    texts = [f"a {v}, b" for v in values] + [f"{v} again" for v in values] + alike + ODD
    got = [r.text for r in pseudonyms.pseudonymise(frame(spark, texts), "key").orderBy("doc_id").collect()]
    n = len(values)
    for value, first, second in zip(values, got, got[n:]):
        new = first[2:-3]
        assert new != value and second == f"{new} again"
        assert len(new) == len(value) or "." in value
    assert got[2 * n:] == alike + ODD


def test_mix_fills_the_gap_before_a_very_long_document(spark):
    # The long document overshoots wherever the cut comes to it; short ones are left to fill the gap.
    rows = [(i, "w " * (5000 if i == 0 else 7 + i % 5), "a") for i in range(1000)] + [(5, "w " * 9, "a")] * 3
    rows += [(2000 + i, "w " * 10, "b") for i in range(2800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(1, 5):
        taken = mixing.mix_sources(docs, weights=(1, 1), max_epochs=3.0, seed=seed).toPandas()
        for _, source in taken.groupby("source"):
            assert 0 <= source.target.iloc[0] - (source["size"] * source.repeats).sum() < 12
        assert taken[taken.doc_id == 5].repeats.nunique() == 1


def test_mix_takes_documents_without_ids_and_keeps_their_columns(spark):
    rows = [(None, "one two three four five six seven eight", "a", "s", "t")] * 1000
    rows += [(i, "w " * 10, "b", "s", "t") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target string")
    docs = docs.withColumn("source_size", F.lit("u")).withColumn("repeats", F.lit("v")).withColumn("_id", F.lit("w"))
    sizes = mixing.mix_sources(docs, weights=(1, 3)).groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken")).collect()
    assert all(0 <= r.target - r.taken <= 10 for r in sizes) and {r.target for r in sizes} == {4000.0, 12000.0}
    mixed = mixing.mixed_corpus(docs, weights=(1, 3))
    assert mixed.columns == docs.columns
    assert [tuple(r) for r in mixed.select("size", "target", "source_size", "repeats", "_id").distinct().collect()] == [tuple("stuvw")]
    assert mixed.filter("source = 'a'").count() == 500


def test_water_filling_matches_brute_force(spark):
    rng = random.Random(2)
    for weights, cap in (((5, 2, 1), 3.0), ((1, 1), 1.0), ((7, 1, 1, 1), 1.5)):
        sizes = {f"s{i}": rng.randrange(1, 10_000) for i in range(9)}
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), weights, cap)
        given = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
        total, full = sum(sizes.values()), set()
        while True:
            left = total - sum(cap * sizes[s] for s in full)
            free = sum(w for s, w in given.items() if s not in full)
            more = {s for s, w in given.items() if s not in full and w * left / free > cap * sizes[s]}
            if not more:
                break
            full |= more
        want = {s: cap * sizes[s] if s in full else w * left / free for s, w in given.items() if s in full or free}
        assert {r.source: pytest.approx(r.target) for r in got.collect()} == want


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rng = random.Random(7)
    a, b, c, d, e = (" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(200)) for _ in range(5))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (8, c), (8, d), (9, d), (None, e), (4, e)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (None, b), (3, c), (8, d), (4, e)} and kept.count() == 5


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up card numbers with valid check digits.
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "4222222222222"]
    beside = ["{} 12/27", "{} 123", "2 {}", "1234 {}", "12 2024 {} 99", "123456 {}", "{} 2024"]
    texts = [form.format(card) for card in cards for form in beside]
    # Values of other kinds beside a card are replaced too.
    others = ["152.143.123.131", "1987-02-28", "555 123 4567", *cards]
    pairs = [(card, other) for card in cards for other in others]
    texts += [f"{card} {other}" for card, other in pairs] + [f"{other} {card}" for card, other in pairs]
    alone = [r.text for r in pseudonyms.pseudonymise(frame(spark, cards + others), "key").orderBy("doc_id").collect()]
    new = dict(zip(cards + others, alone))
    assert all(new[value] != value for value in new)
    want = [form.format(new[card]) for card in cards for form in beside]
    want += [f"{new[card]} {new[other]}" for card, other in pairs] + [f"{new[other]} {new[card]}" for card, other in pairs]
    long_run = "1234 " * 20_000
    got = [r.text for r in pseudonyms.pseudonymise(frame(spark, [*texts, long_run]), "key").orderBy("doc_id").collect()]
    assert got == [*want, long_run]


def test_written_forms_of_phones_and_dates(spark):
    # Made-up phone numbers and dates.
    phones = ["555-123-4567", "+1-555-123-4567", "+1.555.123.4567", "+15551234567", "+1 (555) 123-4567", "1-555-123-4567"]
    texts = [*phones, "+442079460958", "+4712345678", "+471234567", "2024-01-02", "2024-01-02T10:00", "01/02/2024", "1/2/2024",
             "31/12/2024", "13/13/2024", "02/30/2024", "a/01/02/2024"]
    got = [r.text for r in pseudonyms.pseudonymise(frame(spark, texts), "key").orderBy("doc_id").collect()]
    new = dict(zip(texts, got))
    own = re.sub("[^0-9]", "", new["555-123-4567"])
    assert own != "5551234567" and {re.sub("[^0-9]", "", new[p])[-10:] for p in phones} == {own}
    assert [re.sub("[0-9]", "0", new[p]) for p in phones] == [re.sub("[0-9]", "0", p) for p in phones]
    assert all(new[p].startswith(p[:3]) and new[p] != p for p in ("+442079460958", "+471234567"))
    year, month, day = new["2024-01-02"].split("-")
    assert new["2024-01-02"] != "2024-01-02" and new["2024-01-02T10:00"] == f"{year}-{month}-{day}T10:00"
    assert new["01/02/2024"] == f"{month}/{day}/{year}" and new["1/2/2024"] == f"{int(month)}/{int(day)}/{year}"
    assert new["31/12/2024"] != "31/12/2024" and int(new["31/12/2024"][:2]) > 12
    assert got[-3:] == texts[-3:]


def test_endless_hosts_numbers_and_dots_leave_the_job_alive(spark):
    # Made-up texts that repeat one part of a personal value 100,000 times.
    n = 100_000
    texts = ["x@" + "a." * n + "com", "1234 " * n, "1234-" * n, "1." * n, "12 " * n, "a." * n + "@b.com", "2024-01-02 " * 200 + "-" * n,
             "+1 " * n, "(555) " * n, "x@" + "a-" * n + ".com", "@" * n, "1/" * n]
    got = [r.text for r in pseudonyms.pseudonymise(frame(spark, texts), "k").orderBy("doc_id").collect()]
    assert [len(t) for t in got] == [len(t) for t in texts] and got[0] == texts[0] and got[3] == texts[3]


def test_cards_in_long_runs_are_found_wherever_they_start(spark):
    # A made-up card number among groups that form no valid one.
    card, filling = "4532 0151 1283 0366", "1111 "
    alone, *got = [r.text for r in pseudonyms.pseudonymise(frame(
        spark, [card] + [filling * n + card + " 1111" * 70 for n in range(55, 66)]), "k").orderBy("doc_id").collect()]
    assert alone != card and got == [filling * n + alone + " 1111" * 70 for n in range(55, 66)]


def test_permutation_is_one_to_one(spark):
    new = spark.range(319 * 229).select(pseudonyms.permuted(F.col("id"), F.lit(319), F.lit(229), "k", "t").alias("n"))
    assert new.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (73051, 0, 73050)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (simhash.near_duplicate_groups(none), bpe.tokenise(none, path), mixing.mixed_corpus(none),
                   language_model.score_texts(none, F.lit(True)), pseudonyms.pseudonymise(none, "k")):
        assert result.count() == 0
