"""How the tokens of two tokenizers line up over a corpus.

A text is taken with a space before it.  Byte offsets at which a token of both
tokenizers ends cut the text into groups; every pair of tokens (one from each side) in
a group is a link.  A pair of ids counts as often as documents hold it linked.

Documents are shuffled by their full text, so that each distinct text is tokenised and
aligned once; its pairs count as often as it occurs, and its measures go back to all
documents that hold it.

Most links belong to few pairs.  Those are looked up in a table of at most
``frequent_pairs`` rows that every task gets; the links of all other pairs are joined
with their counts in a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.packing import SPACE
from palate.llm.tables import bound_batches, read_table, saved

# Both tokenizers cut before a space that follows a text and precedes a visible character.
# Texts with other spaces are taken whole.
UNEVEN = f" [{SPACE}\x1c-\x1f]|^ | $"
WORDS_AT_ONCE = 1 << 17
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is
    visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Lists:
    """Many short lists of ids, end to end."""

    def __init__(self, lists: list[list[int]]):
        self.edges = np.cumsum([0, *map(len, lists)])
        self.ids = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(self.edges[-1]))

    def joined(self, token_bytes: pa.Array) -> list[bytes]:
        """The bytes of each list's tokens."""
        text = token_bytes.take(pa.array(self.ids))
        ends = np.frombuffer(text.buffers()[1], dtype=np.int64)[self.edges].tolist()
        letters = (text.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        return [letters[i:j] for i, j in zip(ends, ends[1:])]

    def take(self, which: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists ``which``, and where groups of them (``edges``) begin and end."""
        sizes = np.diff(self.edges)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.edges[which] - ends[:-1], sizes)], ends[edges]


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number of each word in them, and their edges."""
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
    rows = np.arange(len(texts))
    whole = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts)
    parts = pa.concat_arrays([pc.split_pattern(texts, " "), whole]).take(pa.array(np.where(uneven, rows + len(texts), rows)))
    words = parts.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), parts.offsets.to_numpy().astype(np.int64)


class Aligner:
    """Aligns texts by a byte-level BPE file and a model of pieces."""

    def __init__(self, byte_bpe_file: str, piece_model_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.byte_bpe = Tokenizer.from_file(byte_bpe_file)
        self.byte_bpe.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model_file)
        byte_of = byte_characters()
        a_bytes = [b""] * self.byte_bpe.get_vocab_size()
        for token, i in self.byte_bpe.get_vocab().items():
            a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model joins words")
        b_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (a_bytes, b_bytes))
        ids = range(max(len(a_bytes), len(b_bytes)))
        self.written = pa.array([f"{i}{sign}" for i in ids for sign in ",|;"], pa.large_string())

    def tokens(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each stretch of text, with a space before it."""
        a = self.byte_bpe.encode_batch([f" {w}" for w in words], add_special_tokens=False)
        return [x.ids for x in a], self.pieces.encode(words, num_threads=1)

    def align(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Per text its measures, the digest of its groups, its distinct pairs and how
        often each is linked, for some texts at a time.  Equal words are tokenised once."""
        words, word, edges = split_words(texts)
        a_ids, b_ids = (Lists(ids) for ids in self.tokens(words))
        joined = zip(words, a_ids.joined(self.a_bytes), b_ids.joined(self.b_bytes))
        exact = np.array([a == b == f" {w}".encode() for w, a, b in joined])
        cuts = np.searchsorted(edges[:-1], np.arange(0, edges[-1], WORDS_AT_ONCE))
        cuts = np.unique(np.append(cuts, len(texts)))
        for first, last in zip(cuts, cuts[1:]):
            some = edges[first : last + 1]
            yield self._align(word[some[0] : some[-1]], some - some[0], exact, a_ids, b_ids)

    def _align(self, word: np.ndarray, edges: np.ndarray, exact: np.ndarray, a_ids: Lists, b_ids: Lists) -> pa.RecordBatch:
        texts = len(edges) - 1
        used = np.logical_and.reduceat(exact[word], edges[:-1])
        word = word[np.repeat(used, np.diff(edges))]
        edges = np.cumsum([0, *(np.diff(edges) * used)])

        # Tokens of all texts in one row; both rows have the same bytes.
        (a, a_edges), (b, b_edges) = a_ids.take(word, edges), b_ids.take(word, edges)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        same = np.searchsorted(b_ends, a_ends)
        a_closes = b_ends[same] == a_ends if len(a) else np.zeros(0, dtype=bool)
        b_closes = np.zeros(len(b), dtype=bool)
        b_closes[same[a_closes]] = True
        groups = np.concatenate([[0], np.cumsum(a_closes)])  # closed before each token
        a_firsts, b_firsts = (np.append(0, np.flatnonzero(c) + 1) for c in (a_closes, b_closes))
        partners = np.diff(b_firsts)[groups[:-1]]
        links = np.concatenate([[0], np.cumsum(partners)])
        other = np.arange(links[-1]) - np.repeat(links[:-1] - b_firsts[groups[:-1]], partners)
        text = np.repeat(np.arange(texts), np.diff(links[a_edges]))
        keys = np.sort((text * len(self.a_sizes) + np.repeat(a, partners)) * len(self.b_sizes) + b[other])
        del other, text
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        times = np.diff(np.append(first, len(keys)))
        text, pair = np.divmod(keys[first], len(self.a_sizes) * len(self.b_sizes))
        pairs = pair // len(self.b_sizes) << 32 | pair % len(self.b_sizes)
        pair_edges = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)

        # The groups as text: each id with the sign after it.
        signs = np.empty(len(a) + len(b), dtype=np.int64)
        signs[np.arange(len(a)) + b_firsts[groups[:-1]]] = a * 3 + a_closes
        b_groups = np.cumsum(b_closes) - b_closes
        signs[np.arange(len(b)) + a_firsts[b_groups + 1]] = b * 3 + 2 * b_closes
        written = self.written.take(pa.array(signs))
        ends = np.frombuffer(written.buffers()[1], dtype=np.int64)[a_edges + b_edges]
        letters = memoryview(written.buffers()[2] or b"")
        digests = [hashlib.sha256(letters[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]
        columns = [np.diff(e) for e in (a_edges, b_edges, groups[a_edges], links[a_edges])]
        lists = [pa.ListArray.from_arrays(pair_edges, pa.array(v)) for v in (pairs, times)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(digests, pa.string()), *lists], [*MEASURES, "groups_sha256", "pairs", "times"])


@lru_cache(maxsize=1)
def loaded(byte_bpe_file: str, piece_model_file: str) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_bpe_file, piece_model_file)


def align_texts(docs: DataFrame, byte_bpe_file: str, piece_model_file: str) -> DataFrame:
    """One row per distinct, not empty text of ``docs``: its SHA-256 ``digest``, ``copies``,
    measures, ``groups_sha256``, linked ``pairs`` and their ``times``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(byte_bpe_file, piece_model_file)
        for rows in batches:
            texts, done = rows.column("text"), 0
            keys = pa.array([hashlib.sha256(t.as_py().encode()).digest() for t in texts], pa.binary())
            for found in aligner.align(texts) if len(texts) else ():
                own = [column.slice(done, found.num_rows) for column in (keys, rows.column("copies"))]
                yield pa.RecordBatch.from_arrays([*own, *found.columns], ["digest", "copies", *found.schema.names])
                done += found.num_rows

    columns = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return texts.mapInArrow(align, f"{columns}, pairs array<long>, times array<long>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, documents, is_best``: how many documents hold each pair linked, and whether
    that is the most of all pairs with its first id."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def _most_frequent(counts: DataFrame, bound: int) -> DataFrame:
    """The pairs in the most documents, by powers of two, at most ``bound`` of them."""
    power = F.floor(F.log2("documents")).cast("int")
    sizes = counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    fitting = [r["power"] for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= bound]
    return counts.where(power >= min(fitting, default=64))


def align_tokenizers(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, frequent_pairs: int = 1 << 20) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are not read): ``n_a``, ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` links whose pair is in the most documents of all
    pairs with the same first id, ``count_sum`` over all links, and ``groups_sha256`` of
    ``a1,a2|b1;a3|b2,b3``, the ids by group.

    A null or empty text, and one whose tokens do not join to the text again, has no
    tokens: zeros and an empty digest.  Repeated rows and null ids are kept as they are.
    """
    bound_batches(docs.sparkSession, 2 << 20)
    aligned = saved(align_texts(docs, byte_bpe_file, piece_model_file), "aligned-texts")
    counts = saved(count_pairs(aligned), "counted-pairs")
    table = _most_frequent(counts, frequent_pairs).toArrow().sort_by("pair")
    known, documents, best = (table.column(c).to_numpy() for c in ("pair", "documents", "is_best"))
    shared = docs.sparkSession.sparkContext.broadcast((known, documents, best.astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            place = np.searchsorted(known, pairs)
            place[place == len(known)] = 0
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, len(lists)), dtype=np.int64)
            np.add.at(sums[0], row[found], times[found] * best[place[found]])
            np.add.at(sums[1], row[found], times[found] * documents[place[found]])
            rare = np.flatnonzero(~found)
            rows = np.concatenate([np.arange(len(lists)), row[rare]])
            none = np.zeros(len(rare), dtype=np.int64)
            is_rare = np.arange(len(rows)) >= len(lists)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("digest").take(pa.array(rows)),
                    pa.array(np.concatenate([sums[0], none])),
                    pa.array(np.concatenate([sums[1], none])),
                    pa.array(np.concatenate([sums[0], pairs[rare]]), mask=~is_rare),
                    pa.array(np.concatenate([sums[0], times[rare]]), mask=~is_rare),
                ],
                ["digest", "n_best", "count_sum", "pair", "times"],
            )

    looked_up = aligned.select("digest", "pairs", "times").mapInArrow(
        look_up, "digest binary, n_best long, count_sum long, pair long, times long"
    )
    looked_up = saved(looked_up, "looked-up-pairs")
    rare = looked_up.where("pair is not null").select("digest", "pair", "times").join(counts, "pair")
    rare = rare.select(
        "digest", (F.col("is_best").cast("long") * F.col("times")).alias("n_best"), (F.col("documents") * F.col("times")).alias("count_sum")
    )
    sums = looked_up.where("pair is null").select("digest", "n_best", "count_sum").unionByName(rare)
    sums = sums.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measured = aligned.select("digest", *MEASURES, "groups_sha256").join(sums, "digest")
    texts = docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    numbers = (*MEASURES, "n_best", "count_sum")
    return texts.join(measured, "digest", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, sf_dir, "documents"), *files)
