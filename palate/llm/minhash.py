"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its distinct word shingles; documents with equal sets are taken
as one.  Each set has ``HASHES`` minimum hashes, of which two sets share about as large a
part as their similarity.

The forest is a number of sorted orders of all signatures, each led by other hashes.
Signatures that share a long prefix are neighbours in an order, and every signature is
compared with the next ``NEIGHBOURS``.  So depth adapts by itself: where few documents
share a prefix it suffices to share one or two hashes, in crowded regions it takes more.
Neighbours whose signatures agree enough are candidates.

Candidates are confirmed on their full sets, in two steps: first each document's most
similar neighbours, then only pairs that this left in different groups.  A large group of
copies thus costs some comparisons per member, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.components import connected_components
from palate.llm.repeats import BASE
from palate.llm.tables import bound_batches, read_table, saved

HASHES = 200
BYTES = HASHES // 2
ORDERS = 20
NEIGHBOURS = 12
MARGIN = 0.09  # three standard deviations of the similarity that signatures show
SHINGLES_AT_ONCE = 1 << 14
ROWS_AT_ONCE = 1 << 15
FACTORS = np.random.default_rng(7).integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``shingle_words`` words, or of the whole text if it
    has fewer; A-Z count as a-z."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words = np.array([xxhash.xxh64_intdigest(p) for p in parts], dtype=np.uint64)
    runs = max(0, len(words) - shingle_words + 1) or min(1, len(words))
    found = np.zeros(runs, dtype=np.uint64)
    for i in range(len(words) - runs + 1 if runs else 0):
        found = (found ^ words[i : i + runs]) * np.uint64(BASE)
        found ^= found >> np.uint64(31)
    return np.unique(found)


def signature(shingles: np.ndarray) -> bytes:
    """Four bits of each minimum hash."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        block = shingles[at : at + SHINGLES_AT_ONCE, None] * FACTORS
        lowest = np.minimum(lowest, block.min(axis=0))
    bits = (lowest * np.uint64(BASE) >> np.uint64(60)).astype(np.uint8)
    return (bits[::2] << 4 | bits[1::2]).tobytes()


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The similarity that pairs of signatures show, less what four bits share by chance."""
    differ = one ^ other
    equal = np.count_nonzero(differ & 15 == 0, axis=1) + np.count_nonzero(differ < 16, axis=1)
    return (equal / HASHES - 1 / 16) * 16 / 15


def sign_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id, mark, n_shingles, digest, signature`` per row of ``docs`` (doc_id, mark, text);
    the last two are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("mark"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "mark", "n_shingles", "digest", "signature"],
            )

    return docs.mapInArrow(sign, "doc_id long, mark long, n_shingles long, digest binary, signature binary")


def neighbours(
    order: np.ndarray, signs: np.ndarray, ids: np.ndarray, known: int, similarity: float
) -> list[np.ndarray]:
    """``a, b, likeness`` of sorted rows at most ``NEIGHBOURS`` apart that may be similar.

    Pairs among the first ``known`` rows are left out.  Rows that are surely similar form
    trees, each row hanging from the most similar one before it; no other pairs are needed
    inside a tree.
    """
    rows = np.arange(len(ids))
    above, best = rows.copy(), np.full(len(ids), similarity + MARGIN)
    found = [(rows[:0], rows[:0], np.zeros(0))]
    for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
        later = rows[step:][order[step:] == order[:-step]]
        alike = likeness(signs[later], signs[later - step])
        better = alike > best[later]
        above[later[better]], best[later[better]] = later[better] - step, alike[better]
        close = (alike >= similarity - MARGIN) & (later >= known)
        found.append((later[close], later[close] - step, alike[close]))
    later, earlier, alike = (np.concatenate(part) for part in zip(*found))
    top = above[above]
    while (top != top[top]).any():
        top = top[top]
    needed = (top[later] != top[earlier]) | (above[later] == earlier)
    one, other = ids[later[needed]], ids[earlier[needed]]
    return [np.minimum(one, other), np.maximum(one, other), alike[needed]]


def candidate_pairs(sets: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``a, b, likeness`` between the ids of ``sets`` (id, signature) that may be similar."""
    turn = BYTES // ORDERS
    orders = [
        F.struct(
            F.lit(k).alias("order"),
            F.concat(F.expr(f"substring(signature, {k * turn + 1})"), F.expr(f"substring(signature, 1, {k * turn})")).alias("key"),
        )
        for k in range(ORDERS)
    ]
    # Only neighbours in the same task are compared; a border between tasks can separate a
    # pair in one order, not in all.
    rows = (
        sets.select("id", F.explode(F.array(*orders)).alias("o")).select("id", "o.*")
        .repartitionByRange("order", "key", "id").sortWithinPartitions("order", "key")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").combine_chunks()
            signs = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint8).reshape(-1, BYTES)
            parts = neighbours(table.column("order").to_numpy(), signs, table.column("id").to_numpy(), known, similarity)
            return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["a", "b", "likeness"])

        held, known, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size - known >= ROWS_AT_ONCE:
                yield found()
                held = pa.Table.from_batches(held).slice(max(0, size - NEIGHBOURS)).to_batches()
                known = size = sum(b.num_rows for b in held)
        if size > known:
            yield found()

    pairs = rows.mapInArrow(compare, "a long, b long, likeness double")
    return pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def _similar(similarity: float) -> Column:
    share = Fraction(similarity).limit_denominator(1000)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for one, two in zip(left, right):
            x, y = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (one, two))
            both = len(x) + len(y) - len(np.union1d(x, y))
            found.append(share.denominator * both >= share.numerator * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return similar(F.col("left"), F.col("right"))


def confirmed(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose sets in ``shingles`` (id, shingles) are similar."""
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(_similar(similarity)).select("a", "b")


def link_sets(sets: DataFrame, texts: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``node, component`` of the ids of ``sets`` (id, signature, doc_id, mark) that are linked,
    but for each component's smallest; ``texts`` (doc_id, mark, text) hold their words."""
    pairs = saved(candidate_pairs(sets, similarity), "candidates")

    @F.arrow_udf("binary")
    def shingles_of(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, shingle_words).tobytes() for t in texts.to_pylist()], pa.binary())

    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    owners = sets.join(asked, "id").select("id", "doc_id", "mark")
    owned = texts.join(owners, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"])
    shingles = saved(owned.select("id", shingles_of(F.col("text")).alias("shingles")), "shingles")

    nearest = pairs.groupBy("b").agg(F.max_by("a", "likeness").alias("a"))
    nearest = nearest.unionByName(pairs.groupBy("a").agg(F.max_by("b", "likeness").alias("b"))).distinct()
    links = saved(confirmed(nearest, shingles, similarity), "confirmed")
    groups = saved(connected_components(links), "groups")
    of_a, of_b = (groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")) for side in "ab")
    apart = (
        pairs.join(of_a, "a", "left").join(of_b, "b", "left")
        .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
    )
    more = saved(confirmed(apart, shingles, similarity), "confirmed")
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def minhash_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs`` (doc_id, text; other
    columns are not read).

    ``component_id`` is the smallest doc_id reachable over links between documents whose
    shingle sets are at least ``similarity`` alike, the row's own if it has none; the
    document with that id is ``kept``.  Null texts and texts without words are linked with
    nothing.  Rows without an id take no part: they are kept, with a null component.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("mark"), "text")
    signed = saved(sign_documents(texts, shingle_words), "signatures")
    sets = signed.where("digest is not null and doc_id is not null").groupBy("digest", "signature")
    sets = sets.agg(F.min(F.struct("doc_id", "mark")).alias("first")).select("digest", "signature", "first.*")
    sets = saved(sets.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    groups = link_sets(sets, texts, shingle_words, similarity)
    named = sets.join(groups, sets["id"] == groups["node"], "left").select(
        "digest", "doc_id", F.coalesce("component", "id").alias("component")
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = signed.join(named.join(least, "component").select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words."""
    return minhash_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2)
