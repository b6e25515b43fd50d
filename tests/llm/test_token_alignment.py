"""Token alignment against texts that are encoded whole and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from palate.llm.token_alignment import align_tokenizers, byte_characters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts):
    """The expected row of each text."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    byte_of = byte_characters()
    found = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        names = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if b_model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        groups, at, ends = [], 0, [0, 0]
        if text and b"".join(a_bytes) == (" " + text).encode() == b"".join(b_bytes):
            places = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in (a_bytes, b_bytes)]
            for at in sorted(set(places[0]) & set(places[1])):
                stops = [p.index(at) + 1 for p in places]
                groups.append((a[ends[0] : stops[0]], b[ends[1] : stops[1]]))
                ends = stops
        found.append(groups)
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for groups in found]
    documents = Counter(pair for held in links for pair in held)
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    rows = []
    for groups, held in zip(found, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), held.total(),
            sum(n for pair, n in held.items() if documents[pair] == most[pair[0]]),
            sum(n * documents[pair] for pair, n in held.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def made_up_texts():
    """Made up: white space of all kinds, marks of both vocabularies, scripts, repeated texts."""
    random.seed(3)
    bits = ["a", "the", "Word", " ", " ", "  ", "\n", "\t", "é", "中文", "'s", "1", "23", "<|endoftext|>", "<s>", "<0x0A>"]
    bits += ["▁", "\x1c", "😀", "​", "　", "\x85", "ﬁ", "-", "0x", "ing"]
    texts = ["".join(random.choices(bits, k=random.randrange(1, 25))) for _ in range(400)]
    return texts + texts[:40] + [None, "", " ", "<|endoftext|>", "one two " * 900, "x" * 3000]


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 40, 0])
def test_rows_equal_brute_force(spark, frequent_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    got = align_tokenizers(docs, *FILES, frequent_pairs=frequent_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    got = [tuple(r) for r in align_tokenizers(docs, *FILES).collect()]
    assert sorted(r[5:7] for r in got) == [(0, 0), (2, 6), (2, 6), (2, 6)]
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
