"""Log-probabilities of texts under a word-pair model learned from the corpus itself.

The model is a weighted backoff automaton. A state is the word just read; it
has an arc for every word that followed it in the training texts, weighted with
a smoothed probability, and a failure arc to the root, where every word has its
own probability. One left-to-right traversal per text carries the state and
adds up the weights.

No table of all word pairs is ever held in one place. Documents are scored in
batches of neighbouring ids. Each batch sends out the hashed words and pairs it
contains, with their training counts; these are added up over the corpus, and a
batch gets back the totals of those that other batches count as well. That is
all its part of the automaton needs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_run_folder
from .labelled import crc_remainder

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HELD_BYTES = 12 << 20
# Bits of the hashes that tell words and word pairs apart, by kind (0 and 1). Pairs only refine
# probabilities, and there are many more of them, so theirs are shorter.
_KEY_BITS = (64, 52)
END = 0


class Batch:
    """Texts as numbers: one per distinct word, with END after each text, and the distinct pairs."""

    def __init__(self, texts: list[str | None], trained: np.ndarray):
        known, rows = {b"": END}, []
        for text in texts:
            words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
            rows.append(np.array([*(known.setdefault(w, len(known)) for w in words), END], np.int64))
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.tokens = np.concatenate([*rows, np.empty(0, np.int64)])
        self.size = len(known)
        learned = np.repeat(trained, self.lengths)
        self.word_keys = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
        self.word_counts = np.bincount(self.tokens[learned], minlength=self.size)
        # The word before the first one is END, as if all texts followed each other.
        pairs = np.concatenate([[END], self.tokens[:-1]])[:len(self.tokens)] * self.size + self.tokens
        order = np.argsort(pairs)
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        self.pairs = pairs[order[first]]
        self.pair_counts = np.add.reduceat(learned[order].astype(np.int64), first) if len(first) else first
        before, after = self.word_keys[self.pairs // self.size], self.word_keys[self.pairs % self.size]
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + after
        self.pair_keys = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        self.pair_keys >>= np.uint64(64 - _KEY_BITS[1])


def packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, in byte planes."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)


def planes(values: np.ndarray) -> bytes:
    """64-bit numbers with their highest bytes together, and so on: mostly zeros, which compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _requests(batch_id: int, batch: Batch, shard_bits: int):
    """Rows (kind, shard, batch, keys, counts) of one batch; kind 0 is words, 1 is pairs."""
    for kind, keys, counts in ((0, batch.word_keys, batch.word_counts), (1, batch.pair_keys, batch.pair_counts)):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        shard = (keys >> np.uint64(_KEY_BITS[kind] - shard_bits)).astype(np.int64)
        edges = np.searchsorted(shard, np.arange((1 << shard_bits) + 1))
        for s, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                yield kind, s, batch_id, packed(keys[a:b]), planes(counts[a:b])


def _count_batches(shard_bits: int):
    names = ("kind", "shard", "batch", "keys", "counts")

    def emptied(held):
        for batch_id, rows in held.items():
            texts, trained = zip(*rows)
            found = zip(*_requests(batch_id, Batch(texts, np.array(trained, bool)), shard_bits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(found, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names)

    def run(batches):
        held, size = {}, 0
        for rows in batches:
            for batch_id, text, trained in zip(*(rows[c].to_pylist() for c in ("batch", "text", "trained"))):
                held.setdefault(batch_id, []).append((text, trained))
                size += len(text or "")
                if size > _HELD_BYTES:
                    yield from emptied(held)
                    held, size = {}, 0
        yield from emptied(held)

    return run


def _totals(table):
    """Corpus totals of one shard: per batch those it can't know by itself, and one row of sums."""
    keys = [unpacked(k) for k in table["keys"].to_pylist()]
    counts = [from_planes(c).astype(np.int64) for c in table["counts"].to_pylist()]
    every, added = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    first = np.flatnonzero(np.diff(every[order], prepend=every[order[0]] ^ np.uint64(1)))
    distinct, total = every[order[first]], np.add.reduceat(added[order], first)
    kind = table["kind"][0].as_py()
    out = [(kind, -1, b"", b"", int(total.sum()), int((total > 0).sum()))]
    for batch_id, own, count in zip(table["batch"].to_pylist(), keys, counts):
        full = total[np.searchsorted(distinct, own)]
        news = full != count
        if news.any():
            out.append((kind, batch_id, packed(own[news]), planes(full[news]), 0, 0))
    names = ("kind", "batch", "keys", "totals", "tokens", "types")
    types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def _with_totals(keys: np.ndarray, counts: np.ndarray, replies: list[tuple[bytes, bytes]]) -> np.ndarray:
    """Local counts replaced by the corpus totals that came back."""
    order = np.argsort(keys)
    counts = counts.copy()
    for reply_keys, totals in replies:
        counts[order[np.searchsorted(keys, unpacked(reply_keys), sorter=order)]] = from_planes(totals)
    return counts


class BackoffAutomaton:
    """The part of the automaton that one batch of texts can reach; weights are log10 probabilities."""

    def __init__(self, batch: Batch, words: np.ndarray, pairs: np.ndarray, tokens: int, types: int,
                 pair_share: float, discount: float):
        with np.errstate(divide="ignore", invalid="ignore"):
            root = np.where(words > 0, words - discount, discount * types) / tokens if tokens else np.ones(len(words))
            self.root = np.log10(root)
            self.fail = np.where(words > 0, np.log10(1 - pair_share), 0.0)
            seen = pairs > 0
            self.arcs = batch.pairs[seen]
            before, after = self.arcs // batch.size, self.arcs % batch.size
            self.weights = np.log10(pair_share * pairs[seen] / words[before] + (1 - pair_share) * root[after])
        self.size = batch.size

    def traverse(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text; all texts of the batch advance together, a token at a time."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state, total = np.full(len(order), END), np.zeros(len(order))
        for step, live in enumerate(running):
            token = tokens[starts[:live] + step]
            arc = state[:live] * self.size + token
            weight = self.fail[state[:live]] + self.root[token]
            if len(self.arcs):
                at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
                weight = np.where(self.arcs[at] == arc, self.weights[at], weight)
            total[:live] += weight
            state[:live] = token
        out = np.empty(len(order))
        out[order] = total
        return out


def score_texts(docs: DataFrame, trained: Column, pair_share: float = 0.3, discount: float = 0.5,
                batch_documents: int = 3072) -> DataFrame:
    """Score every text of ``docs`` with a model of those where ``trained`` holds.

    Returns doc_id, trained, n_tokens, n_known, train_tokens, base_score and
    score. Words are lower-cased and separated by ASCII white space; the end of
    a text counts as a token; NULL is an empty text. ``base_score`` comes from
    single words with add-one smoothing. ``score`` mixes, for every token, the
    share it has after the previous word (weight ``pair_share``) with its share
    of all tokens, from which ``discount`` per distinct word is set aside for
    unknown words. Without training texts every token has probability one.
    Documents are batched by doc_id, so ids should be spread over a range;
    equal ids are scored together, row by row.
    """
    batch = F.floor(F.coalesce("doc_id", F.lit(0)) / batch_documents).cast("long")
    rows = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"), batch.alias("batch"))
    shard_bits = max(3, int(np.ceil(np.log2(max(1, docs.count() / batch_documents)))))
    folder = fresh_run_folder(docs.sparkSession, "word-counts")
    (rows.select("batch", "text", "trained")
     .mapInArrow(_count_batches(shard_bits), "kind int, shard int, batch long, keys binary, counts binary")
     .groupBy("kind", "shard")
     .applyInArrow(_totals, "kind int, batch long, keys binary, totals binary, tokens long, types long")
     .write.option("compression", "zstd").parquet(folder))
    replies = docs.sparkSession.read.parquet(folder)
    sums = replies.filter("kind = 0").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = (int(v or 0) for v in sums)

    def score(texts, totals):
        learned = texts["trained"].to_numpy(zero_copy_only=False).astype(bool)
        batch = Batch(texts["text"].to_pylist(), learned)
        news = list(zip(*(totals[c].to_pylist() for c in ("kind", "keys", "totals"))))
        words, pairs = (_with_totals(keys, counts, [(k, t) for of, k, t in news if of == kind]) for kind, keys, counts in
                        ((0, batch.word_keys, batch.word_counts), (1, batch.pair_keys, batch.pair_counts)))
        automaton = BackoffAutomaton(batch, words, pairs, tokens, types, pair_share, discount)
        text = np.repeat(np.arange(len(batch.lengths)), batch.lengths)
        count = words[batch.tokens]
        base = np.bincount(text, np.log10((count + 1) / (tokens + types + 1)), len(batch.lengths))
        return pa.table({
            "doc_id": texts["doc_id"], "trained": pa.array(learned), "n_tokens": batch.lengths,
            "n_known": np.bincount(text[count > 0], minlength=len(batch.lengths)),
            "train_tokens": np.full(len(batch.lengths), tokens), "base_score": base,
            "score": automaton.traverse(batch.tokens, batch.lengths)})

    return (rows.withColumn("doc_id", F.col("doc_id").cast("long")).groupBy("batch")
            .cogroup(replies.filter("length(keys) > 0").groupBy("batch"))
            .applyInArrow(score, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def score_documents(spark, input_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them.

    The documents whose CRC-32 of doc_id leaves 2 of 7 are held out of training.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    scored = score_texts(docs, crc_remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
