"""Runs against a brute-force search, on word lists made up here."""

import random

import numpy as np

from ledgerlake.llm import periodic_runs as P


def brute_runs(words, least_length, least_periods):
    n, found = len(words), set()
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least_length, least_periods * period) and not any(
                    all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period)):
                found.add((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def test_extensions_equal_brute_force():
    rng = random.Random(4)
    for _ in range(40):
        text = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))]
        tree = P.SuffixTree(text)
        assert [text[i:] for i in tree.order] == sorted(text[i:] for i in range(len(text) + 1))
        a, b = np.array([(i, j) for i in range(len(text) + 1) for j in range(len(text) + 1) if i != j]).T
        want = [next((k for k, (x, y) in enumerate(zip(text[i:], text[j:])) if x != y), len(text) - max(i, j)) for i, j in zip(a, b)]
        assert P.SuffixTree(text).extension(a, b).tolist() == want


def test_runs_equal_brute_force():
    rng = random.Random(9)
    for case in range(300):
        words = [rng.randrange(1, 2 + case % 4) for _ in range(rng.randrange(0, 70))]
        if case % 3 == 0:
            root = [rng.randrange(1, 5) for _ in range(rng.randrange(1, 9))]
            words += root * rng.randrange(2, 7) + [rng.randrange(1, 5) for _ in range(9)]
        for length, periods in ((24, 3), (6, 3), (2, 2), (9, 4)):
            want = brute_runs(words, length, periods)
            assert [tuple(r) for r in P.find_runs(words, length, periods).tolist()] == want
            assert [tuple(r) for r in P.runs_of_text([b"%d" % w for w in words], length, periods).tolist()] == want


def test_documents_collapse_to_one_period(spark):
    line = "all work and no play makes\n"
    texts = [None, "", " \t\n", "word", "é " * 30, "a b " + line * 5 + "end", "a b " + line * 5 + "end", "x y z " * 7 + "x y", "w" * 9000,
             "one two " * 20_000, " ".join(map(str, range(3000))) * 2]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], bytes(r.collapsed).decode()) for r in P.periodic_runs(docs).collect()}
    assert [got[i] for i in range(5)] == [([], ""), ([], ""), ([], ""), ([], "word"), ([(0, 30, 1)], "é")]
    assert got[5] == got[6] == ([(2, 30, 6)], "a b " + line.strip() + " end")
    assert got[7] == ([], texts[7]) and got[8] == ([], texts[8]) and got[9] == ([(0, 40_000, 2)], "one two") and got[10] == ([], texts[10])


def test_empty_table(spark):
    assert P.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
