"""Embedding searches against brute force, and archive round trips, on rows made up here."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import near_vectors, nearest, warc

SCHEMA = "vec_id long, embedding array<float>"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]


def vectors(seed=1, n=400):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 16))
    x[50:120] = x[0] + rng.normal(size=(70, 16)) * 0.25
    x[120:140] = x[1]
    return x.astype(np.float32)


def table(spark, x):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_vectors_equal_a_full_comparison(spark):
    x = vectors()
    got = {r.vec_id: r for r in near_vectors.near_vectors(table(spark, x), block_rows=90).collect()}
    u = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = u @ u.T >= 0.95
    group = np.arange(len(x))
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            break
        group = new
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(ODD)))


def test_nearest_vectors_find_the_best(spark):
    x = vectors(2)
    found = nearest.nearest_vectors(table(spark, x), F.col("vec_id") % 20 == 0, k=10, least=100, block_rows=150).toPandas()
    hits = 0
    for q in range(0, len(x), 20):
        exact = x.astype(np.float64) @ x[q].astype(np.float64)
        exact[q] = -np.inf
        mine = found[found.query_id == q].sort_values("rank")
        hits += len(set(mine.vec_id) & set(np.lexsort((np.arange(len(x)), -exact))[:10]))
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, exact[mine.vec_id])
    assert hits >= 0.9 * 10 * len(range(0, len(x), 20)) and found.vec_id.max() < 1000


def test_empty_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(none).count() == nearest.nearest_vectors(none, F.lit(True)).count() == 0


def test_archives_round_trip_and_assemble(spark, tmp_path):
    # The payload imitates record borders to test that lengths, not contents, end a record.
    payload = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [("response", "a", None, f"HTTP/1.1 200 OK\r\n\r\n{payload}"), ("request", "b", "a", "GET / HTTP/1.1\r\n\r\n"),
            ("metadata", "c", "b", "note: 1"), ("metadata", "d", "gone", "")]
    texts = [spark.createDataFrame([(i, c, b)], "id string, to string, block string").select(
        warc.record_text(kind, F.col("id"), F.lit(None).cast("string"), F.lit("2024-01-01T00:00:00Z"),
                         "application/http" if kind[0] == "r" else "application/warc-fields", F.col("block"),
                         concurrent_to=F.concat(F.lit("<"), "to", F.lit(">"))).alias("r")) for kind, i, c, b in rows]
    records = texts[0].union(texts[1]).union(texts[2]).union(texts[3])
    warc.write_warc(records, "r", str(tmp_path / "archive"))
    got = {r.capture_id: r for r in warc.assemble_captures(warc.read_warc(spark, str(tmp_path / "archive"))).collect()}
    assert set(got) == {"a", "d"} and got["d"].capture is None
    main = got["a"].capture
    assert main.payload_bytes == len(payload.encode())
    assert main.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
    assert [r.record_id for r in got["a"].requests] == ["b"] and got["a"].metadata[0].block == b"note: 1"


def test_repeated_payloads_name_the_first(spark):
    pages = spark.createDataFrame([(3, "x"), (1, "x"), (2, None), (5, ""), (4, "y")], "page_id long, html string")
    got = {r.page_id: r.first_key for r in warc.first_with_payload(pages, "page_id", "html").collect()}
    assert got == {3: 1, 1: None, 2: None, 5: 2, 4: None}
    digest = pages.filter("page_id = 4").select(warc.payload_digest(F.col("html"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(b"y").digest()).decode()
