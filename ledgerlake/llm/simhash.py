"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is 64 majority votes over the hashes of a text's word shingles.
Fingerprints within ``distance`` differing bits are linked. To find them the
64 bits are cut into segments: two fingerprints that close agree on at least
one segment up to a small number of bits. Each fingerprint is stored in one
table per segment, and looks up every value in the small Hamming ball around
its own segment; whatever is found is verified over all 64 bits.

Groups of near copies can be large, so links inside a group that is already
known to be connected are never listed: fingerprints are first linked to the
smallest fingerprint sharing a segment value, and the full lookup then joins
only fingerprints of different groups.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer; 0 if it has no words."""
    words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle_words, 0)
    digest, width = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in
                          zip(starts[:last + 1].tolist(), (ends[width - 1:] - 1).tolist())), np.uint64, last + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column (signed long, never NULL) over a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, flips) of each segment: the bit patterns to flip when looking up.

    If two fingerprints differ in ``distance = segments * r + a`` bits or fewer,
    then one of the first a + 1 segments differs in at most r bits, or one of
    the others in at most r - 1.
    """
    r, a = divmod(distance, segments)
    cuts = [64 * i // segments for i in range(segments + 1)]
    out = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        radius = r if i <= a else r - 1
        flips = [sum(1 << b for b in bits) for n in range(radius + 1)
                 for bits in itertools.combinations(range(high - low), n)]
        out.append((low, high - low, flips))
    return out


def _table_keys(balls: list[tuple[int, int, list[int]]], probing: bool) -> Column:
    """One row per (segment table, value) at which ``fp`` is stored, or must be looked up if ``probing``."""
    keys = []
    for table, (shift, width, flips) in enumerate(balls):
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        keys += [F.struct(F.lit(table).alias("table"), value.bitwiseXOR(F.lit(flip).cast("long")).alias("value"))
                 for flip in (flips if probing else [0])]
    return F.explode(F.array(*keys)).alias("key")


def near_links(prints: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Links (src, dst) between distinct fingerprints ``fp`` that connect all within ``distance`` bits.

    Every two fingerprints that close are joined by a path of returned links;
    a link is returned only if it was verified over all 64 bits.
    """
    balls = segment_balls(distance, segments)
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance
    keys = prints.select("fp", _table_keys(balls, probing=False))
    heads = keys.groupBy("key").agg(F.min("fp").alias("other"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = (keys.join(heads, "key").filter((F.col("fp") != F.col("other")) & close)
             .select(F.col("fp").alias("src"), F.col("other").alias("dst")).distinct())
    grouped = connected_components(prints, "fp", [stars]).checkpoint()

    stored = grouped.select(F.col("fp").alias("other"), F.col("component").alias("other_group"),
                            _table_keys(balls, probing=False))
    probes = grouped.select("fp", "component", _table_keys(balls, probing=True))
    found = (probes.join(stored, (probes["key"] == stored["key"])
                         & (F.col("component") != F.col("other_group")) & close)
             .select(F.col("component").alias("src"), F.col("other_group").alias("dst")).distinct())
    inside = grouped.filter(F.col("fp") != F.col("component")).select(
        F.col("fp").alias("src"), F.col("component").alias("dst"))
    return found.unionByName(inside)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable through links, the document's own if it has none.
    Documents without words share fingerprint zero and link like any other.
    Rows with equal ids stay separate rows; a NULL id gets a row whose
    component is that of its fingerprint.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(distinct, "fp", [near_links(distinct.select("fp"), distance)])
    named = groups.join(distinct, "fp")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark, input_dir: str) -> DataFrame:
    """Group all documents whose 4-word-shingle fingerprints differ in at most 4 bits."""
    return near_duplicate_groups(spark.read.parquet(f"{input_dir}/documents.parquet"))
