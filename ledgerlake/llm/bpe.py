"""Byte-level BPE encoding by a prefix-sharing trie, and decoding.

BPE has a property that makes prefixes reusable: the encoding of a text starts
with the encoding of each of its prefixes up to that prefix's last token, and
two tokens may stand side by side exactly if encoding their joined bytes gives
back those two tokens. So a prefix's encoding is told by its last token alone.
The distinct words of a batch of texts form a trie, held as the sorted words; a
depth-first walk gives every node the last token of its prefix, found from the
tokens of the nodes above it, so a prefix shared by many words is encoded once.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

# How the vocabulary's training data was split into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bounds of what a task remembers between batches, and of the text it takes at a time (a longer text goes alone).
_CACHED_WORDS = 200_000
_CACHED_PAIRS = 500_000
_BYTES_TOGETHER = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with one tokenizer file; a small object that is sent to every task."""

    def __init__(self, tokenizer_json: str):
        """``tokenizer_json``: contents of a byte-level BPE file of the tokenizers library."""
        content = json.loads(tokenizer_json)
        self.vocabulary, self.merges = content["model"]["vocab"], content["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("vocabulary", "merges", "special")}

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        symbols = byte_symbols()
        known = {i: bytes(symbols[c] for c in token) for token, i in self.vocabulary.items()}
        return known | {i: token.encode() for token, i in self.special.items()}

    @cached_property
    def ranks(self) -> dict[tuple[int, int], tuple[int, int]]:
        """(left id, right id) of each merge: its rank and the id it makes."""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.merges)
        ids = self.vocabulary
        return {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def single_bytes(self) -> list[int]:
        return [self.vocabulary[c] for c, _ in sorted(byte_symbols().items(), key=lambda item: item[1])]

    def merged(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a short sequence of tokens, lowest rank first."""
        while len(tokens) > 1:
            rank, at = min((self.ranks.get(pair, (len(self.ranks), 0))[0], i)
                           for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == len(self.ranks):
                break
            tokens = [*tokens[:at], self.ranks[tokens[at], tokens[at + 1]][1], *tokens[at + 2:]]
        return tokens

    @cached_property
    def reachable(self) -> dict[bytes, int]:
        """Tokens that encode to themselves; no other token ever appears in an encoding."""
        single, content = self.single_bytes, self.token_bytes
        return {content[i]: i for i in self.vocabulary.values() if self.merged([single[b] for b in content[i]]) == [i]}

    @cached_property
    def endings(self) -> dict[bytes, int | None]:
        """Every ending of a reachable token, with the token's id where it is one itself."""
        return {t[i:]: self.reachable.get(t[i:]) for t in self.reachable for i in range(len(t))}

    @cached_property
    def _neighbours(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def _edges(self) -> tuple[dict, dict]:
        """Per token, the tokens once at its right and left edge, each with the rank of the merge that took it in."""
        made = {new: (rank, *pair) for pair, (rank, new) in self.ranks.items()}
        whole = len(self.ranks)
        right, left = {}, {}
        for edges, side in ((right, 2), (left, 1)):
            for token in self.reachable.values():
                edges[token], inner = [(token, whole)], token
                while inner in made:
                    rank, inner = made[inner][0], made[inner][side]
                    edges[token].append((inner, rank))
        return right, left

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand directly after ``left`` in an encoding.

        It can unless some merge across the border comes before the merges
        that take in its two sides; of equal merges the left one goes first.
        """
        known = self._neighbours.get((left, right))
        if known is None:
            if len(self._neighbours) >= _CACHED_PAIRS:
                self._neighbours.clear()
            ranks, (rights, lefts) = self.ranks, self._edges
            known = not any((merge := ranks.get((a, b))) and merge[0] < until and merge[0] <= before
                            for a, until in rights[left] for b, before in lefts[right])
            self._neighbours[left, right] = known
        return known

    def encode_words(self, words) -> dict[str, bytes]:
        """Token ids of each distinct word, as little-endian 32-bit integers, by a walk over the words' trie.

        Words in byte order are the trie in depth-first order: ``last`` is the
        path from the root to the current node, one last token per prefix
        length, and what a word shares with the one before it is kept.
        """
        endings, neighbours, content = self.endings, self._neighbours, self.token_bytes
        found, last, before = {}, [0], b""
        for word, text in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared, limit = 0, min(len(word), len(before))
            while shared < limit and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            before = word
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    token = endings[word[start:end]]
                    if token is not None:
                        if not start:
                            break
                        pair = last[start], token
                        fits = neighbours.get(pair)
                        if self.may_follow(*pair) if fits is None else fits:
                            break
                last.append(token)
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= len(content[last[at]])
            found[text] = np.array(ids[::-1], "<i4").tobytes()
        return found

    @cached_property
    def _split(self):
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        return regex.compile(f"({special})") if special else None, regex.compile(WORDS)

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    def encode(self, texts) -> list[np.ndarray]:
        """Token ids of whole texts; none for NULL or empty ones."""
        special, words = self._split
        split = []
        for text in texts:
            parts = special.split(text or "") if special else [text or ""]
            split.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else words.findall(part))])
        known = self._words
        if len(known) >= _CACHED_WORDS:
            known.clear()
        known.update((t, np.array([i], "<i4").tobytes()) for t, i in self.special.items())
        known.update(self.encode_words({w for row in split for w in row if w not in known}))
        return [np.frombuffer(b"".join(map(known.__getitem__, row)), "<i4") for row in split]

    def decode(self, rows) -> list[str]:
        """Texts of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        content = self.token_bytes
        return [b"".join(map(content.__getitem__, ids.tolist())).decode("utf-8", "replace") for ids in rows]


def load_codec(spark: SparkSession, tokenizer_file: str):
    """Broadcast codec of a tokenizer file on the submitting machine (a megabyte or two)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairCodec(f.read()))


def _slices(rows: pa.RecordBatch):
    """Consecutive parts of a batch, each of about as much text as is encoded together."""
    read = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(read // _BYTES_TOGETHER)) + 1
    for start, end in zip([0, *cuts], [*cuts, rows.num_rows]):
        yield rows.slice(start, end - start)


def tokenise(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """(doc_id, ids, decoded) of every document: its token ids and the text they decode to.

    Repeated rows stay repeated; NULL and empty texts have no ids and decode to
    an empty text. ``packed`` gives the ids as binary, four little-endian bytes
    each, instead of an array. A text is encoded and decoded in the same pass,
    because separate functions of ``ids`` would each encode it again.
    """
    codec = load_codec(docs.sparkSession, tokenizer_file)

    def run(batches):
        for rows in batches:
            for part in _slices(rows):
                ids = codec.value.encode(part["text"].to_pylist())
                if packed:
                    column = pa.array([i.tobytes() for i in ids], pa.binary())
                else:
                    ends = np.cumsum([0, *map(len, ids)]).astype("i4")
                    column = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "i4"), *ids]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], column, pa.array(codec.value.decode(ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", BinaryType() if packed else ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The tokenizer file byte_bpe_50k.json lies in the folder named by
    TOKENIZER_DIR. ``ids_sha256`` digests the ids as little-endian unsigned
    32-bit integers, ``decoded_sha256`` the decoded text in UTF-8.
    """
    tokens = tokenise(spark.read.parquet(f"{input_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), packed=True)
    return tokens.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
