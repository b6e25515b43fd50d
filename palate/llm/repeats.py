"""Removal of passages that an earlier document already holds.

A window is 50 consecutive words.  Every word covered by a window that also occurs in a
document with a smaller id is removed; windows are judged on the texts as given.

An index can only find what its shard holds, so shards are made by content.  Each window
is named by its *anchor*, the smallest hash among its runs of 19 words: equal windows
have equal anchors, and neighbouring windows mostly share one, which makes them a
*stretch*.

1. Equal stretches are found by their hashes alone: all but those in the first document
   are repeats as a whole.
2. Stretches with the same anchor but different words go to the anchor's shard, where an
   FM-index finds what each shares with earlier documents.
3. An anchor inside a very common passage may have any number of different stretches,
   because the text around the passage differs.  Above ``CROWD`` of them, their windows
   are compared one by one, by hash, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.tables import bound_batches, read_table, saved
from palate.llm.word_index import WordIndex

WINDOW = 50
GRAM = 19  # a window holds 32 runs of this many words
STRETCH_WINDOWS = 64
CROWD = 1000
SHARD_WORDS = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(text: str | None) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in (text or "").encode("utf-8", "surrogatepass").split()], dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of words of one text, equal for equal runs."""

    def __init__(self, words: np.ndarray):
        def powers(base: int) -> np.ndarray:
            factors = np.full(len(words) + 1, base, dtype=np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE)[:-1], dtype=np.uint64)])
        self.back = powers(INVERSE)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stops] - self.sums[starts]) * self.back[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)
        return mixed ^ (mixed >> np.uint64(29))


def stretches(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, body, start, stop`` of every stretch; ``body`` is the hash of its words."""
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    runs = RunHashes(words)
    at = np.arange(len(words) - GRAM + 1)
    anchor = runs.of(at, at + GRAM)
    for step in (1, 2, 4, 8, 16):
        anchor = np.minimum(anchor[:-step], anchor[step:])
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    at = np.arange(windows)
    since = at - np.maximum.accumulate(np.where(new, at, 0))
    starts = np.flatnonzero(since % STRETCH_WINDOWS == 0)
    stops = np.append(starts[1:], windows) + WINDOW - 1
    return anchor[starts], runs.of(starts, stops), starts, stops


def _record(names: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names.split())


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [stretches(word_hashes(t.as_py())) for t in batch.column("text")]
        if not parts:
            continue
        rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        anchor, body, start, stop = (np.concatenate(column) for column in zip(*parts))
        yield _record(
            "doc_id mark anchor body start stop",
            [batch.column("doc_id").take(pa.array(rows)), batch.column("mark").take(pa.array(rows))]
            + [pa.array(c.view(np.int64)) for c in (anchor, body, start, stop)],
        )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with the hashes of their words; those of crowded anchors as bare windows."""
    for batch in batches:
        for doc_id, mark, text, places in zip(*(batch.column(c) for c in ("doc_id", "mark", "text", "places"))):
            words = word_hashes(text.as_py())
            runs = RunHashes(words)
            anchors, bodies, starts, held = [], [], [], []
            for place in places.as_py():
                start, stop = place["start"], place["stop"]
                if place["crowded"]:
                    at = np.arange(start, stop - WINDOW + 1)
                    bodies += runs.of(at, at + WINDOW).view(np.int64).tolist()
                    starts += at.tolist()
                    held += [None] * len(at)
                else:
                    bodies.append(None)
                    starts.append(start)
                    held.append(words[start:stop].tobytes())
                anchors += [place["anchor"]] * (len(starts) - len(anchors))
            yield _record(
                "doc_id mark anchor body start words",
                [pa.array([doc_id.as_py()] * len(starts), pa.int64()), pa.array([mark.as_py()] * len(starts), pa.int64())]
                + [pa.array(c, pa.int64()) for c in (anchors, bodies, starts)]
                + [pa.array(held, pa.binary())],
            )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; whole anchors are indexed together up to a bound."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, marks, starts = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1, 3))
        index = WordIndex([np.frombuffer(r[4], dtype=np.uint64) for r in rows], doc_ids)
        who, first, end = index.earlier_matches(WINDOW)
        return _record("doc_id mark start stop", [pa.array(c) for c in (doc_ids[who], marks[who], starts[who] + first, starts[who] + end)])

    rows, size, anchor = [], 0, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "mark", "anchor", "start", "words"))):
            if size >= SHARD_WORDS and row[2] != anchor:
                yield search(rows)
                rows, size = [], 0
            anchor = row[2]
            rows.append(row)
            size += len(row[4]) // 8
    if rows:
        yield search(rows)


def repeated_spans(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, mark, start, stop`` of repeated words in ``texts`` (doc_id, mark, text).
    Spans may overlap."""
    known = texts.where("doc_id is not null")
    spans = known.mapInArrow(_all_stretches, "doc_id long, mark long, anchor long, body long, start long, stop long")
    spans = saved(spans, "stretches")
    bodies = spans.groupBy("anchor", "body").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    forms = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms"))
    shared = bodies.join(forms, "anchor").where("forms > 1 or first < last").drop("last")
    placed = saved(spans.join(shared, ["anchor", "body"]), "shared-stretches")

    variants = placed.where("doc_id = first and forms > 1").groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("anchor", "start", "stop", (F.col("forms") > crowd).alias("crowded"))).alias("places")
    )
    cut = known.join(variants, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"])
    cut = saved(
        cut.select("doc_id", "mark", "text", "places").mapInArrow(
            _cut_out, "doc_id long, mark long, anchor long, body long, start long, words binary"
        ),
        "variants",
    )
    in_shards = (
        cut.where("words is not null")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search_shards, "doc_id long, mark long, start long, stop long")
    )
    windows = cut.where("words is null")
    firsts = windows.groupBy("anchor", "body").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    in_crowds = windows.join(firsts.where("first < last"), ["anchor", "body"]).where("doc_id > first")
    return (
        placed.where("doc_id > first").select("doc_id", "mark", "start", "stop")
        .unionByName(in_shards)
        .unionByName(in_crowds.select("doc_id", "mark", "start", (F.col("start") + WINDOW).alias("stop")))
    )


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            keep = np.ones(len(words), dtype=bool)
            for span in spans.as_py() or ():
                keep[span["start"] : span["stop"]] = False
            kept = [words[i] for i in np.flatnonzero(keep)]
            totals.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
        yield _record("doc_id n_words n_removed text", [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())])


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row of ``docs`` (doc_id, text; other columns
    are not read).  ``text`` holds the words left, joined by single spaces.

    Null texts have no words.  Rows with the same id do not count as earlier than each
    other.  Rows without an id stay whole and take nothing from others.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("mark"), "text")
    spans = repeated_spans(texts, crowd).groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return (
        texts.join(spans, ["doc_id", "mark"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_keep_rest, "doc_id long, n_words long, n_removed long, text string")
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
