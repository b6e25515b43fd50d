"""Packing documents into training sequences by concatenating and cutting.

Documents are encoded once, each partition numbers its ids from 0, and a running sum
over the partitions' totals turns those numbers into places in one long stream.  The
stream is cut every ``length`` ids; a document that crosses a cut gives one piece per
sequence.  Only the last sequence can be shorter.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.llm.tables import bound_batches, read_table, saved

# The code points with the White_Space property.
WHITE_SPACE = (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SPACE = "".join(map(chr, WHITE_SPACE))
# How byte-level BPE vocabularies of this kind cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A white-space character that no token joins with others.
BREAK = "\v"
# PATTERN always cuts before a space that follows a text and precedes a visible character.
# Texts with other spaces, or with BREAK, are encoded whole.
UNEVEN = f" [{SPACE}]|^ | $|{BREAK}"
# Matching PATTERN against white space of some 100,000 characters can fail.
LONG_SPACE = re.compile(f"[{SPACE}]{{50000,}}")


class TextEncoder:
    """Ids of texts by a file of byte-level BPE ranks.

    Words are encoded once per batch, all in one call, since most words repeat.  The
    text of ``end_of_text`` gets the id after the last rank.
    """

    def __init__(self, ranks_file: str, end_of_text: str = "<|endoftext|>"):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if sum(BREAK.encode() in token for token in ranks) != 1:
            raise ValueError("the vocabulary joins vertical tabs with other characters")
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)}
        )
        self.end_of_text = end_of_text
        self.separator = ranks[BREAK.encode()]

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text.  PATTERN takes white space as one part, but for the last character
        of it before a visible one; very long ones are cut out that way beforehand."""
        ids, done = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 50_000 else ():
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode(text[done : space.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[space.start() : end])
            done = end
        return np.array(ids + self.encoding.encode(text[done:], allowed_special="all"), dtype=np.int32)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, and the edges between words."""
        if not words:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        ids = np.array(self.encoding.encode_ordinary(BREAK.join([f" {w}" for w in words])), dtype=np.int32)
        at = np.flatnonzero(ids == self.separator)
        edges = np.concatenate([[0], at - np.arange(len(at)), [len(ids) - len(at)]])
        return np.delete(ids, at), edges

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text, then ``end_id``; that alone for a null text."""
        texts = pc.fill_null(texts, "")
        uneven = pc.or_(pc.match_substring_regex(texts, UNEVEN), pc.match_substring(texts, self.end_of_text))
        uneven = uneven.to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(pc.utf8_length(texts).to_numpy() >= 50_000):
            uneven[i] |= LONG_SPACE.search(texts[i].as_py()) is not None
        rows = np.arange(len(texts))
        single = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts)
        split = pc.split_pattern(texts, " ")
        parts = pa.concat_arrays([split, single]).take(pa.array(np.where(uneven, rows + len(texts), rows)))
        edges = parts.offsets.to_numpy()
        flat = parts.flatten().dictionary_encode()
        # The first word of a text has no space before it, nor has a text taken whole.
        firsts = edges[:-1]
        starts = [self.whole(w) for w in parts.flatten().take(pa.array(firsts)).to_pylist()]
        index = flat.indices.to_numpy().astype(np.int64)
        used = np.ones(len(index), dtype=bool)
        used[firsts] = False
        wanted = np.zeros(len(flat.dictionary), dtype=bool)
        wanted[index[used]] = True
        needed = np.flatnonzero(wanted)
        ids, bounds = self.words(flat.dictionary.take(pa.array(needed)).to_pylist())
        index = (np.cumsum(wanted) - 1)[index]
        index[firsts] = len(needed) + rows
        index = np.insert(index, edges[1:], len(needed) + len(texts))
        values = np.concatenate([ids, *starts, [end_id]]).astype(np.int32)
        sizes = np.concatenate([np.diff(bounds), [len(s) for s in starts], [1]]).astype(np.int32)
        table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))
        joined = table.take(pa.array(index)).flatten()
        ends = np.concatenate([[0], np.cumsum(sizes[index], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(ends[edges + np.arange(len(edges))].astype(np.int32)), joined)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task works on few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, ranks_file: str, end_id: int = 0) -> DataFrame:
    """``doc_id, part, before, ids`` per row of ``docs`` (doc_id, text): its ids with
    ``end_id`` last, and how many ids its partition ``part`` holds before it."""
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind),
        T.StructField("part", T.IntegerType()),
        T.StructField("before", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ])

    def encode(batches):
        encoder, before = TextEncoder(ranks_file), 0
        for rows in slices(batches):
            ids = encoder.encode(rows.column("text"), end_id)
            edges = ids.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array(before + edges[:-1]), ids],
                ["doc_id", "part", "before", "ids"],
            )
            before += int(edges[-1])

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(encode, schema)


def pack(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of ``length`` ids.

    Per piece: ``doc_id``, ``start`` (the document's ids before it), ``ids``, their CRC-32
    as little-endian unsigned 32-bit numbers (``ids_crc32``), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A null or empty
    text is its end id alone; repeated rows are packed as often as they occur.
    """
    bound_batches(docs.sparkSession)
    encoded = saved(encode_documents(docs, ranks_file, end_id), "token-ids")
    totals = encoded.groupBy("part").agg(F.sum(F.size("ids")).alias("total")).orderBy("part").collect()
    # One number per partition, which every task of the second pass gets.
    bases = np.zeros(max((r["part"] for r in totals), default=0) + 1, dtype=np.int64)
    bases[[r["part"] for r in totals]] = [0, *accumulate(r["total"] for r in totals)][: len(totals)]
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def cut(batches):
        for rows in slices(batches):
            yield _cut(rows, bases, length)

    return encoded.mapInArrow(cut, schema)


def _cut(batch: pa.RecordBatch, bases: np.ndarray, length: int) -> pa.RecordBatch:
    """The pieces of a batch of encoded documents."""
    place = bases[batch.column("part").to_numpy()] + batch.column("before").to_numpy()
    lists = batch.column("ids")
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    ends = place + sizes
    pieces = (ends - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(place)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sequence = place[row] // length + number
    first = np.maximum(place[row], sequence * length)
    size = np.minimum(ends[row], (sequence + 1) * length) - first
    edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    ids = lists.flatten()
    raw = ids.to_numpy().astype("<u4")
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").take(pa.array(row)),
            pa.array(first - place[row]),
            pa.ListArray.from_arrays(pa.array(edges), ids),
            pa.array([zlib.crc32(raw[a:b]) for a, b in zip(edges, edges[1:])], pa.int64()),
            pa.array(sizes[row]),
            pa.array(sequence),
            pa.array(first - sequence * length),
        ],
        ["doc_id", "start", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 ids, with a checksum of their ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack(read_table(spark, sf_dir, "documents"), ranks)
    return pieces.select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
