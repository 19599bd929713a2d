"""Byte-level BPE by recursive queries over a table of merges, and decoding by ordered aggregation.

A rank file lists the tokens of a vocabulary in the order in which they were
learned. Any two tokens whose bytes together are a token can merge, and the
pair whose token has the lowest rank merges first, of equal ones the left one.
Every task holds the merges in an in-process DuckDB database. The tokens of its
new words are rows (word, place, token); a recursive query joins neighbours to
the merges and contracts the leftmost pair of lowest rank in each word until no
word has a pair left. Texts are then joined to the words they consist of, and
an ordered aggregation of token bytes decodes them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of ASCII characters only, which the plainer engine splits faster.
ASCII_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
# Bounds of the text encoded at a time (a longer text goes alone), of the words a task remembers, and of the rows of one
# recursive query, which keeps those of all its rounds.
_BYTES_TOGETHER = 4_000_000
_KNOWN_WORDS = 500_000
_ROWS_TOGETHER = 8_000_000
_MEMORY = "400MB"
# Longer words contract many pairs in one round.
_LONG_WORD = 100

# One round of usual words: tokens are joined to their right neighbours and these to the merges, and the leftmost pair of
# lowest rank contracts in every word. ``after`` is where the next token begins.
CONTRACT = """
WITH RECURSIVE part AS (
  SELECT word, place, token, place + 1 AS after, 0 AS round FROM start
  UNION ALL
  (WITH pair AS (
     SELECT a.*, b.after AS beyond, m.made
     FROM part a LEFT JOIN part b ON b.word = a.word AND b.place = a.after
                 LEFT JOIN merge m ON m.first = a.token AND m.second = b.token),
   best AS (
     SELECT word, min(made::BIGINT << 32 | place) AS lowest, arg_min(after, made::BIGINT << 32 | place) AS gone
     FROM pair WHERE made IS NOT NULL GROUP BY word)
   SELECT word, place, CASE WHEN place = lowest & 4294967295 THEN (lowest >> 32)::INTEGER ELSE token END,
          CASE WHEN place = lowest & 4294967295 THEN beyond ELSE after END, round + 1
   FROM pair JOIN best USING (word) WHERE place <> gone))
SELECT word, place, token, false AS unfinished
FROM part JOIN (SELECT word, max(round) AS round FROM part GROUP BY word) USING (word, round)
"""

# The same for long words, at most $rounds at once. A token that only merges at higher ranks than its own cannot come
# before the other pairs like it, so all of them contract in one round; of overlapping pairs, which only equal tokens
# form, every second one.
CONTRACT_LONG = """
WITH RECURSIVE part AS (
  SELECT word, place, token, 0 AS round FROM start
  UNION ALL
  (WITH neighbour AS (
     SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS next FROM part WHERE round < $rounds),
   pair AS (
     SELECT n.*, m.made, m.alike, min(m.made) OVER (PARTITION BY word) AS lowest
     FROM neighbour n LEFT JOIN merge m ON m.first = n.token AND m.second = n.next),
   candidate AS (
     SELECT *, made IS NOT DISTINCT FROM lowest AS fits,
            row_number() OVER (PARTITION BY word ORDER BY place)
            - row_number() OVER (PARTITION BY word, made IS NOT DISTINCT FROM lowest ORDER BY place) AS stretch
     FROM pair WHERE lowest IS NOT NULL),
   chosen AS (
     SELECT *, fits AND row_number() OVER (PARTITION BY word, fits, stretch ORDER BY place) % 2 = 1
               AND (alike OR place = min(CASE WHEN fits THEN place END) OVER (PARTITION BY word)) AS merges
     FROM candidate),
   contracted AS (
     SELECT *, lag(merges, 1, false) OVER (PARTITION BY word ORDER BY place) AS taken FROM chosen)
   SELECT word, place, CASE WHEN merges THEN lowest ELSE token END, round + 1 FROM contracted WHERE NOT taken))
SELECT word, place, token, round = $rounds AS unfinished
FROM part JOIN (SELECT word, max(round) AS round FROM part GROUP BY word) USING (word, round)
"""

ENCODE = """
SELECT place, tokens FROM piece JOIN word USING (word)
"""

# The bytes of all tokens in rank order are one list; those of a text's ids are aggregated in the order of the ids.
DECODE = """
SELECT text, from_hex(list_aggregate(list_transform(ids, lambda id: contents[id + 1]), 'string_agg', '')) AS decoded
FROM encoded, (SELECT list(hex ORDER BY token) AS contents FROM token) ORDER BY text
"""


class RankVocabulary:
    """Tokens and merges of a rank file; sent to every task, which opens a database over them when it needs one."""

    def __init__(self, content: bytes):
        """``content``: lines of a base64 token and its rank."""
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        pairs = np.array([(ranks[t[:cut]], ranks[t[cut:]], rank) for t, rank in ranks.items()
                          for cut in range(1, len(t)) if t[:cut] in ranks and t[cut:] in ranks], "i4").reshape(-1, 3)
        # The lowest rank at which each token merges on.
        onward = np.full(max(ranks.values(), default=0) + 1, np.iinfo("i4").max)
        for side in (0, 1):
            np.minimum.at(onward, pairs[:, side], pairs[:, 2])
        self.ranks = ranks
        self.merges = pa.table({"first": pairs[:, 0], "second": pairs[:, 1], "made": pairs[:, 2],
                                "alike": onward[pairs[:, 2]] > pairs[:, 2]})

    def __getstate__(self):
        return {"ranks": self.ranks, "merges": self.merges}

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        database = duckdb.connect(config={"threads": 1, "memory_limit": _MEMORY, "temp_directory": ""})
        merges = self.merges
        # Ranks that no token has get an empty content.
        contents = dict.fromkeys(range(max(self.ranks.values(), default=-1) + 1), "") | {i: t.hex() for t, i in self.ranks.items()}
        tokens = pa.table({"token": pa.array(contents, pa.int32()), "hex": pa.array(contents.values(), pa.string())})
        database.execute("CREATE TABLE merge AS FROM merges")
        database.execute("CREATE TABLE token AS FROM tokens")
        return database

    @cached_property
    def _words(self) -> dict[str, int]:
        self._database.execute("CREATE OR REPLACE TABLE word (word INTEGER, tokens INTEGER[])")
        return {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their tokens; a word that is a token itself needs no merge."""
        known, whole, usual, long = self._words, [], [], []
        for word in words:
            number = known[word] = len(known)
            content = word.encode("utf-8", "replace")
            if content in self.ranks:
                whole.append((number, self.ranks[content]))
            else:
                (usual if len(content) <= _LONG_WORD else long).append((number, content))
        if whole:
            numbers, ids = zip(*whole)
            found = pa.table({"word": pa.array(numbers, pa.int32()), "token": pa.array(ids, pa.int32())})
            self._database.execute("INSERT INTO word SELECT word, [token] FROM found")
        for kind, query in ((usual, CONTRACT), (long, CONTRACT_LONG)):
            ends = np.cumsum([len(content) for _, content in kind], dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // (_ROWS_TOGETHER // 8), prepend=-1))
            for first, last in zip(cuts, [*cuts[1:], len(kind)]):
                self._contract(kind[first:last], query)

    def _contract(self, words: list[tuple[int, bytes]], query: str) -> None:
        sizes = [len(content) for _, content in words]
        start = pa.table({"word": np.repeat(np.array([number for number, _ in words], "i4"), sizes),
                          "place": np.concatenate([np.arange(n, dtype="i4") for n in sizes]),
                          "token": self._single[np.frombuffer(b"".join(content for _, content in words), np.uint8)]})
        while start.num_rows:
            rounds = {"rounds": int(np.clip(_ROWS_TOGETHER // start.num_rows, 1, 64))} if "$rounds" in query else None
            last = self._database.sql(query, params=rounds).to_arrow_table()
            done = last.filter(pc.invert(last["unfinished"]))
            self._database.execute("INSERT INTO word SELECT word, list(token ORDER BY place) FROM done GROUP BY word")
            start = last.filter(last["unfinished"])

    @cached_property
    def _single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], "i4")

    def encode_and_decode(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Token ids of whole texts and the bytes they decode to; none of either for NULL or empty texts."""
        split = [split_words(text or "") for text in texts]
        if len(self._words) >= _KNOWN_WORDS:
            del self._words
        known = self._words
        self._learn([word for word in dict.fromkeys(chain.from_iterable(split)) if word not in known])
        sizes = [len(words) for words in split]
        piece = pa.table({"place": np.arange(sum(sizes), dtype="i4"),
                          "word": np.fromiter(map(known.__getitem__, chain.from_iterable(split)), "i4", sum(sizes))})
        found = self._database.sql(ENCODE).to_arrow_table()
        tokens = found["tokens"].combine_chunks().take(pa.array(np.argsort(found["place"].to_numpy(), kind="stable")))
        # All tokens lie in the order of the texts, so a text's ids are those from its first word to the next text's.
        first_words = np.cumsum([0, *sizes], dtype="i4")
        ids = pa.ListArray.from_arrays(tokens.offsets.take(pa.array(first_words)), tokens.flatten())
        encoded = pa.table({"text": np.arange(len(texts), dtype="i4"), "ids": ids})
        decoded = self._database.sql(DECODE).to_arrow_table()
        return ids, decoded["decoded"].combine_chunks().fill_null(b"")


_SPLIT, _ASCII_SPLIT = regex.compile(SPLIT), re.compile(ASCII_SPLIT)


def split_words(text: str) -> list[str]:
    """The matches of SPLIT in ``text``."""
    return (_ASCII_SPLIT if text.isascii() else _SPLIT).findall(text)


def tokenise_by_ranks(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document: its token ids and the bytes they decode to.

    Repeated rows stay repeated; NULL and empty texts have no ids and decode to
    nothing. Special tokens count as ordinary text. ``rank_file`` lies on the
    submitting machine and holds a token for every single byte.
    """
    with open(rank_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(RankVocabulary(file.read()))

    def run(batches):
        for rows in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(read // _BYTES_TOGETHER)) + 1), rows.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = rows.slice(start, end - start)
                ids, decoded = vocabulary.value.encode_and_decode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def rank_token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The rank file byte_bpe_50k.tiktoken lies in the folder named by
    TOKENIZER_DIR. ``ids_sha256`` digests the decimal ids joined by blanks,
    ``decoded_sha256`` the decoded bytes.
    """
    tokens = tokenise_by_ranks(spark.read.parquet(f"{input_dir}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
