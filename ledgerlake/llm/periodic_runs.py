"""Passages that repeat themselves over and over, found exactly with suffix trees.

A run is a stretch of words with a period, at least a few periods long, that no
neighbouring word extends. Every run has a root that is a Lyndon word: one that
sorts before all its endings, under the usual or the reversed order of words.
The longest Lyndon word from each place ends where the next smaller suffix
begins, so both orders give one candidate per place. How far a candidate's
period reaches to the right and to the left is the common extension of two
suffixes, in the text and in its reversal. A suffix tree of each, built from left to
right in linear time (Ukkonen), answers that in constant time: it is the depth
of the lowest common ancestor of two leaves, the minimum of a stretch of the
tree's Euler tour.

Words of a run stand in sequences that occur at least twice. Trees are built
only over stretches made of such sequences, which is where all runs are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


class SuffixTree:
    """Suffix tree of a list of positive integers; extensions of suffixes in constant time each."""

    def __init__(self, text: list[int]):
        self.text = [*text, 0]  # the end sorts first and occurs once
        self._build()
        self.order, shared = self._tour(False)
        self.rank = np.empty(len(self.order), np.int64)
        self.rank[self.order] = np.arange(len(self.order))
        self._minima = [np.array(shared)]
        while 2 * (half := 1 << len(self._minima) - 1) <= len(shared):
            self._minima.append(np.minimum(self._minima[-1][:-half], self._minima[-1][half:]))

    def _build(self) -> None:
        """Ukkonen's algorithm: add one word at a time, at the place of the longest suffix that repeats so far."""
        text = self.text
        begins, ends, links, children = [0], [0], [0], {0: {}}
        node = edge = length = waiting = 0
        for at, word in enumerate(text):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not length:
                    edge = at
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(begins)
                    begins.append(at)
                    ends.append(len(text))
                    links.append(0)
                    parent = node
                else:
                    size = min(ends[below], at + 1) - begins[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    middle = begins[below] + length
                    if text[middle] == word:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    parent = len(begins)
                    children[node][text[edge]] = parent
                    children[parent] = {text[middle]: below, word: parent + 1}
                    begins += [begins[below], at]
                    ends += [middle, len(text)]
                    links += [0, 0]
                    begins[below] = middle
                if unlinked:
                    links[unlinked] = parent
                unlinked = parent if parent != node else 0
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1
        self._edges = begins, ends, children

    def _tour(self, reversed_order: bool) -> tuple[list[int], list[int]]:
        """Suffixes in sorted order, each with the depth of the highest node between it and the one before."""
        begins, ends, children = self._edges
        order, shared, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, highest = stack.pop()
            if node not in children:
                order.append(len(self.text) - depth)
                shared.append(highest)
                continue
            words = sorted(children[node], reverse=not reversed_order)
            if reversed_order and words[0] == 0:
                words.append(words.pop(0))  # the end sorts first in both orders
            for word in words:
                below = children[node][word]
                stack.append((below, depth + ends[below] - begins[below], highest if word == words[-1] else depth))
        return order, shared

    def extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``first`` and ``second``, never the same ones, have in common."""
        a, b = self.rank[first], self.rank[second]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        common = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = level == k
            common[of] = np.minimum(self._minima[k][low[of]], self._minima[k][high[of] - (1 << int(k)) + 1])
        return common

    def lyndon_roots(self) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of the longest Lyndon word from every place, in both orders of words."""
        starts, ends = [], []
        for order in (self.order, self._tour(True)[0]):
            rank = [0] * len(order)
            for place, suffix in enumerate(order):
                rank[suffix] = place
            open_places = []
            for at, place in enumerate(rank):
                while open_places and rank[open_places[-1]] > place:
                    starts.append(open_places.pop())
                    ends.append(at)
                open_places.append(at)
        return np.array(starts, np.int64), np.array(ends, np.int64)


def find_runs(words: list[int], least_length: int = 24, least_periods: int = 3) -> np.ndarray:
    """(start, length, period) of all runs, at least two periods long, in a list of positive integers."""
    tree, backwards = SuffixTree(words), SuffixTree(words[::-1])
    starts, ends = tree.lyndon_roots()
    right = tree.extension(starts, ends)
    left = backwards.extension(len(words) - starts, len(words) - ends)
    period, length = ends - starts, ends - starts + left + right
    long = length >= np.maximum(least_length, max(2, least_periods) * period)
    return np.unique(np.stack([starts - left, length, period], axis=1)[long], axis=0)


def repeating_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(start, end) of stretches in which every sequence of up to ``width`` words occurs at least twice in the text."""
    size, sequences = 1, words
    while 2 * size <= width and len(sequences) > size:
        pairs = sequences[:-size] * (sequences.max() + 1) + sequences[size:]
        sequences, size = np.unique(pairs, return_inverse=True)[1], 2 * size
    if not len(sequences):
        return []
    again = np.concatenate([[False], np.bincount(sequences)[sequences] > 1, [False]])
    edges = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2)
    return [(start, end + size - 1) for start, end in edges.tolist()]


def runs_of_text(words: list[bytes], least_length: int = 24, least_periods: int = 3) -> np.ndarray:
    """All runs of a text given as its words; see :func:`find_runs`."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
    # In a run of n words and period p, sequences of up to n + 1 - 2 * p words occur twice.
    width = least_length * (least_periods - 2) // least_periods + 1
    found = [find_runs(ids[start:end].tolist(), least_length, least_periods) + [start, 0, 0]
             for start, end in repeating_stretches(ids, width) if end - start >= least_length]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    Words are what ASCII white space separates. ``runs`` holds start (a word
    number from 0), length and smallest period, in words, of every run of at
    least ``least_length`` words and ``least_periods`` periods, by start, then
    period. ``collapsed`` is the text in UTF-8 with one period left of each
    run, its words joined by single blanks. NULL and empty texts have no runs
    and collapse to nothing; repeated rows stay repeated. A task needs about a
    kilobyte of memory for each word of the longest repeating stretch.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")

    def run(batches):
        for rows in batches:
            runs, collapsed = [], []
            for text in rows["text"].to_pylist():
                words = (text or b"").split()
                found = runs_of_text(words, least_length, least_periods)
                runs.append(found)
                for start, length, period in found.tolist():
                    words[start + period:start + length] = [None] * (length - period)
                collapsed.append(b" ".join(filter(None, words) if len(found) else words))
            ends = np.cumsum([0, *map(len, runs)]).astype("i4")
            fields = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
            listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pa.array(field) for field in fields], [field.name for field in RUNS.elementType.fields]))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], listed, pa.array(collapsed, pa.binary())],
                                             ["doc_id", "runs", "collapsed"])

    schema = StructType([docs.schema["doc_id"], StructField("runs", RUNS), StructField("collapsed", BinaryType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
