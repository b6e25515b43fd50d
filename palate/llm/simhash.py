"""Near-duplicate documents by SimHash and BK-trees.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of the
document's word shingles.  Fingerprints at most ``max_bits`` apart are linked.

Distinct fingerprints are dealt to shards by the bits they agree on: cut into
``4 * max_bits`` blocks, two linked fingerprints agree on all but ``max_bits`` of
them, so every link lies inside a shard.  Members of a shard differ in at most 16
bits, which bounds it by 65,536 fingerprints whatever the corpus holds.  Each shard
builds a BK-tree (children keyed by their distance to the parent) and follows only
the edges that the radius allows.  Trees travel with their shard in a shuffle, since
all trees together grow with the corpus and could not be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.components import connected_components
from palate.llm.tables import bound_batches, read_table, saved

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned number; 0 without words.  A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    firsts = starts[: len(words) - span + 1].tolist()
    lasts = ends[span - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(firsts), HASHES_AT_ONCE):
        block = zip(firsts[at : at + HASHES_AT_ONCE], lasts[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in block], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(firsts), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint's 64 bits as a (signed) bigint."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return prints(text)


class BKTree:
    """A BK-tree over distinct codes, searched with many queries at a time."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.centres: list[int] = []
        self.children: list[dict[int, int]] = []
        waiting = [(np.arange(len(codes)), -1, 0)] if len(codes) else []
        while waiting:
            members, parent, edge = waiting.pop()
            node = len(self.centres)
            self.centres.append(int(members[0]))
            self.children.append({})
            if parent >= 0:
                self.children[parent][edge] = node
            rest = members[1:]
            if len(rest):
                distance = np.bitwise_count(codes[rest] ^ codes[members[0]])
                for d in np.unique(distance):
                    waiting.append((rest[distance == d], node, int(d)))

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per visited code: its position and those of the queries within ``radius``."""
        waiting = [(0, np.arange(len(queries)))] if self.centres else []
        while waiting:
            node, asked = waiting.pop()
            distance = np.bitwise_count(queries[asked] ^ self.codes[self.centres[node]]).astype(np.int64)
            yield self.centres[node], asked[distance <= radius]
            for edge, child in self.children[node].items():
                near = asked[np.abs(distance - edge) <= radius]
                if len(near):
                    waiting.append((child, near))


def shard_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect every group of ``codes`` within ``radius``: a spanning forest."""
    parent = list(range(len(codes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for centre, hits in BKTree(codes).search(codes, radius):
        for hit in hits.tolist():
            a, b = root(centre), root(hit)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((centre, hit))
    return links


def _agreement_masks(max_bits: int) -> list[int]:
    """One mask per choice of blocks that two linked fingerprints may agree on."""
    blocks = 4 * max_bits
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    every = (1 << 64) - 1
    masks = [every - sum(free) for free in combinations(parts, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(representatives: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between the ids of ``representatives`` (id, fingerprint), whose
    fingerprints are distinct, that connect all those at most ``max_bits`` apart."""
    masks = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed"))
        for i, m in enumerate(_agreement_masks(max_bits))
    ])
    shards = (
        representatives.select("id", "fingerprint", F.explode(masks).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                ids, codes = (part.to_numpy() for part in members.values.flatten())
                for i, j in shard_links(codes.view(np.uint64), max_bits):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return shards.mapInArrow(search, "a long, b long").distinct()


def grouped_rows(rows: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, row_id, fingerprint, component_id, is_first`` per row of ``rows`` (doc_id,
    row_id, text), whose row_id is unique.

    One row of each near-duplicate group ``is_first``: that with the smallest doc_id, null
    being the largest, and then the smallest row_id.  ``component_id`` is its doc_id.
    """
    bound_batches(rows.sparkSession)
    prints = saved(rows.select("doc_id", "row_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    ordered = prints.orderBy(F.asc_nulls_last("doc_id"), "row_id")
    prints = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "places")
    distinct = prints.groupBy("fingerprint").agg(F.min("place").alias("id"), F.min("doc_id").alias("component_id"))
    links = link_fingerprints(distinct, max_bits) if max_bits else distinct.selectExpr("id a", "id b").limit(0)
    groups = connected_components(links)
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("first")
    )
    firsts = distinct.select(F.col("id").alias("first"), "component_id")
    return prints.join(named.join(firsts, "first"), "fingerprint").select(
        "doc_id", "row_id", "fingerprint", "component_id", (F.col("place") == F.col("first")).alias("is_first")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's own if it
    has none.  Null and empty texts have fingerprint 0 and are linked like others.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id"))
    return grouped_rows(rows, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
