"""Runs of repeating words inside documents.

A run is a stretch of words that repeats with a period: words one period apart are
equal.  It lasts at least ``LEAST_PERIODS`` of its smallest period and ``LEAST_WORDS``
words, and no neighbouring word continues it.

Runs are found by matching blocks inside a text.  Blocks of dyadic lengths (8, 12, 16, 24,
32, ...) are laid over the text so densely that every run holds one that is at least as
long as the period and has a period's room behind it.  Such a block occurs again after
exactly one period and not before.  Its next occurrence is the range successor of its
place among the suffixes that start with the block, which a wavelet tree over the suffix
array answers.  Blocks that follow each other at the same distance form a progression,
whose first one is extended to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.llm.repeats import RunHashes, word_hashes
from palate.llm.tables import bound_batches
from palate.llm.word_index import BitRank

LEAST_WORDS = 24
LEAST_PERIODS = 3
SHORTEST_BLOCK = LEAST_WORDS // LEAST_PERIODS
INDEXED_WORDS = 1 << 19  # texts are indexed together up to this many words


class PlaceTree:
    """A wavelet tree over the places of a suffix array."""

    def __init__(self, places: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(len(places)).bit_length()))):
            ones = (places >> shift & 1).astype(bool)
            self.levels.append((shift, BitRank(ones), int(len(ones) - ones.sum())))
            places = np.concatenate([places[~ones], places[ones]])

    def up_to(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the rows from ``low`` to ``high`` hold at most ``place``."""
        count, bound = np.zeros_like(low), place + 1
        for shift, bits, zeros in self.levels:
            ones_low, ones_high = bits.ones(low), bits.ones(high)
            right = (bound >> shift & 1).astype(bool)
            count += np.where(right, (high - ones_high) - (low - ones_low), 0)
            low = np.where(right, zeros + ones_low, low - ones_low)
            high = np.where(right, zeros + ones_high, high - ones_high)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The smallest place in the rows after ``skip`` smaller ones."""
        found = np.zeros_like(low)
        for shift, bits, zeros in self.levels:
            ones_low, ones_high = bits.ones(low), bits.ones(high)
            left = (high - ones_high) - (low - ones_low)
            right = skip >= left
            skip = np.where(right, skip - left, skip)
            found |= right.astype(np.int64) << shift
            low = np.where(right, zeros + ones_low, low - ones_low)
            high = np.where(right, zeros + ones_high, high - ones_high)
        return found


class RunFinder:
    """Finds the runs of several texts with one suffix array."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        self.begins = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.begins + sizes
        _, codes = np.unique(np.concatenate(texts), return_inverse=True)
        words = np.zeros(int(self.ends[-1]) + 1, dtype=np.int64)
        inside = np.ones(len(words), dtype=bool)
        inside[self.ends] = False
        words[inside] = codes + 1
        # ranks[k]: equal where the next 2**k words are equal, and in their order.
        self.ranks = [words.astype(np.int32)]
        order = np.argsort(words, kind="stable")
        while 1 << len(self.ranks) <= sizes.max():
            rank, step = self.ranks[-1].astype(np.int64), 1 << (len(self.ranks) - 1)
            following = np.zeros_like(rank)
            following[:-step] = rank[step:] + 1
            key = rank * (len(rank) + 2) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            self.ranks.append(rank.astype(np.int32))
        self.order = order
        self.place_of = np.empty(len(order), dtype=np.int64)
        self.place_of[order] = np.arange(len(order))
        self.tree = PlaceTree(order)
        end = np.full(len(order) - 1, len(order))
        self.shared = self._equal_after(order[:-1], order[1:], end)

    def _equal_after(self, i: np.ndarray, j: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many words from ``i`` and ``j`` on are equal; both stay before ``end``."""
        size, last = np.zeros_like(i), np.maximum(i, j)
        for k in reversed(range(len(self.ranks))):
            fits = last + size + (1 << k) <= end
            at = np.where(fits, size, 0)
            size += (fits & (self.ranks[k][i + at] == self.ranks[k][j + at])).astype(np.int64) << k
        return size

    def _equal_before(self, i: np.ndarray, j: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """How many words before ``i`` and ``j`` are equal; ``i < j`` stays from ``begin`` on."""
        size = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            step = size + (1 << k)
            fits = i - step >= begin
            back = np.where(fits, step, 0)
            size += (fits & (self.ranks[k][i - back] == self.ranks[k][j - back])).astype(np.int64) << k
        return size

    def _next_places(self, at: np.ndarray, size: int) -> np.ndarray:
        """Where the ``size`` words at each place occur next; places before it if nowhere."""
        firsts = np.concatenate([[0], np.flatnonzero(self.shared < size) + 1, [len(self.order)]])
        block = np.searchsorted(firsts, self.place_of[at], side="right")
        low, high = firsts[block - 1], firsts[block]
        earlier = self.tree.up_to(low, high, at)
        more = earlier < high - low
        return np.where(more, self.tree.smallest(low, high, np.where(more, earlier, 0)), at)

    def find(self) -> np.ndarray:
        """Rows of text, start, length and period, in that order."""
        found = [np.zeros((0, 4), dtype=np.int64)]
        longest = int((self.ends - self.begins).max())
        size, shorter = SHORTEST_BLOCK, 0
        while shorter < longest // LEAST_PERIODS:
            # 8, 12, 16, 24, 32, ...; periods from the last size to this one.
            apart = size if size == SHORTEST_BLOCK else size // 2 if size & (size - 1) == 0 else size // 3
            at = np.arange(0, len(self.order) - size, apart)
            text = np.searchsorted(self.begins, at, side="right") - 1
            inside = at + size < self.ends[text]
            at, text = at[inside], text[inside]
            period = self._next_places(at, size) - at
            near = (period > 0) & (period <= size) & (at + period + size <= self.ends[text])
            at, text, period = at[near], text[near], period[near]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) != apart) | (np.diff(period) != 0) | (np.diff(text) != 0)
            at, text, period = at[new], text[new], period[new]
            start = at - self._equal_before(at, at + period, self.begins[text])
            stop = at + period + self._equal_after(at, at + period, self.ends[text])
            length = stop - start
            whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([text, start - self.begins[text], length, period], axis=1)[whole])
            size, shorter = (size * 3 // 2 if size & (size - 1) == 0 else size * 4 // 3), size
        runs = np.unique(np.concatenate(found), axis=0)
        return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def may_repeat(words: np.ndarray) -> bool:
    """Whether a shortest block occurs twice, as it does in every run."""
    if len(words) < LEAST_WORDS:
        return False
    at = np.arange(len(words) - SHORTEST_BLOCK + 1)
    blocks = np.sort(RunHashes(words).of(at, at + SHORTEST_BLOCK))
    return bool((blocks[1:] == blocks[:-1]).any())


def runs_of_texts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of each text's runs."""
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    waiting, size = [], 0
    repeating = [i for i, words in enumerate(texts) if may_repeat(words)]
    for i in repeating:
        waiting.append(i)
        size += len(texts[i])
        if size >= INDEXED_WORDS or i == repeating[-1]:
            found = RunFinder([texts[k] for k in waiting]).find()
            edges = np.searchsorted(found[:, 0], np.arange(len(waiting) + 1))
            for k, lo, hi in zip(waiting, edges, edges[1:]):
                runs[k] = found[lo:hi, 1:]
            waiting, size = [], 0
    return runs


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        runs = runs_of_texts([word_hashes(t) for t in texts])
        kept = []
        for text, found in zip(texts, runs):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            if len(found):
                stays = np.ones(len(words), dtype=bool)
                for start, length, period in found.tolist():
                    stays[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        flat = np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64)
        columns = [pa.array(flat[:, i]) for i in range(3)]
        edges = pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(kept, pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` per row of ``docs`` (doc_id, text; other columns are not read).

    ``runs`` are (start, length, period) in words, by start and period.  ``text`` holds the
    first period of every run and all words outside runs, joined by single spaces.  Null
    texts have no words.  Rows are independent: ids may be null or repeat.  A text is
    indexed whole, with about 200 bytes of memory per word.
    """
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its number of runs, the run with the most periods (the first of
    equals, then that of the shortest period), and checksums of all runs and of the text left."""
    found = collapse_runs(docs)
    most = F.expr(
        "array_min(transform(runs, r -> struct(-r.length / r.period AS periods, r.start AS start, r.period AS period, r.length AS length)))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select("*", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
