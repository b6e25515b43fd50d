"""Operators on documents, against brute force or exact round trips."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from palate.llm import fingerprints, language_id, mixing, packing, secret_scan, simhash

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    """Made up: null, empty, blank, repeated, long and nearly equal texts."""
    base = " ".join(f"word{i % 97}" for i in range(400))
    return [None, "", " \t\n", base, base, base + " tail", "word7 " * 20_000, "One two", "one  TWO", "été ÉTÉ"]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [(i, t, None, None if i % 3 else f"s{i % 2}", None) for i, t in enumerate(odd_texts())])


def test_languages_are_learned_and_held_out_texts_recognised(spark):
    random.seed(4)
    words = {"en": "the of and that with from", "de": "der und nicht ist ein auch", "fr": "les que dans pour est une"}
    rows = [(i, " ".join(random.choices(words[lang].split(), k=12)), lang, "s", 0) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    model = language_id.fit_language_model(frame(spark, rows[:90]))
    assert all(model.predict(text)[0] == lang for _, text, lang, _, _ in rows[90:])
    assert [model.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3
    assert 0 <= model.predict("der the les")[1] <= 1


def test_a_language_model_without_labels_knows_nothing(spark, odd):
    assert language_id.fit_language_model(odd).predict("some text") == ("und", 0.0)


def test_targets_stop_at_the_cap_and_the_excess_is_shared(spark):
    rows = [("a", 10), ("b", 1000), ("c", 1000), (None, 0)]
    sized = spark.createDataFrame(rows, "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.add_targets(mixing.source_sizes(sized)).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(1980 * 2 / 3) and got["c"] == pytest.approx(1980 / 3)


def test_the_mix_repeats_rows_and_keeps_columns(spark, odd):
    plan = {r["doc_id"]: r["copies"] for r in mixing.plan_mix(odd).collect()}
    mixed = mixing.mix(odd)
    assert mixed.columns == odd.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == {k: n for k, n in plan.items() if n}
    assert mixing.mix(odd.limit(0)).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    random.seed(5)
    pairs = []
    for i in range(60):
        a = random.choices([f"w{j}" for j in range(300)], k=500)
        b = a[: 8 * i] + random.choices([f"v{j}" for j in range(300)], k=500 - 8 * i)
        pairs.append((i, " ".join(a), " ".join(b)))
    found = fingerprints.fingerprints(spark.createDataFrame(pairs, "id long, a string, b string"), ["id"], {"x": "a", "y": "b"})
    near = {r["id"]: r["near"] for r in found.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect()}

    def jaccard(a, b):
        a, b = Counter(a.split()), Counter(b.split())
        return sum((a & b).values()) / sum((a | b).values())

    errors = [near[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.1


def test_a_dominant_word_counts_with_its_whole_weight(spark):
    # Made-up words.
    def text(hot, *singles):
        return " ".join([hot] * 1000 + [f"{name}{i}" for name, n in singles for i in range(n)])

    pairs = [
        (0, text("hot", ("a", 100)), text("hot", ("b", 100))),
        (1, text("hot", ("c", 300)), text("cold", ("c", 300))),
    ]
    found = fingerprints.fingerprints(
        spark.createDataFrame(pairs, "id long, a string, b string"), ["id"], {"x": "a", "y": "b"}, samples=256
    )
    near = {r["id"]: r["near"] for r in found.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect()}
    assert near[0] == pytest.approx(1000 / 1200, abs=0.1) and near[1] == pytest.approx(300 / 2300, abs=0.1)


def test_equal_texts_have_equal_fingerprints(spark, odd):
    got = {r["doc_id"]: r["f"] for r in fingerprints.fingerprints(odd, ["doc_id"], {"f": "text"}).collect()}
    assert got[0] == got[1] == got[2] and got[3] == got[4] != got[5] and len(got) == 10


def test_repeated_rows_and_rows_without_an_id_keep_their_fingerprints(spark, odd):
    rows = frame(spark, [(1, "a b", None, None, 0)] * 3 + [(None, "a b", None, None, 0)])
    got = [r["f"] for r in fingerprints.fingerprints(rows, ["doc_id"], {"f": "text"}).collect()]
    assert len(got) == 4 and len(set(got)) == 1
    assert fingerprints.fingerprints(odd.limit(0), ["doc_id"], {"f": "text"}).count() == 0


def test_samples_do_not_depend_on_how_words_are_chunked():
    words, weights = np.arange(1, 10_001, dtype=np.uint64), np.arange(10_000) % 7 + 1
    edges = np.array([0, 1, 4096, 4097, 9000, 10_000])
    whole = fingerprints.scores(words, weights, 8)
    want = [whole[a:b].min(axis=0) for a, b in zip(edges, edges[1:])]
    assert np.allclose(fingerprints.smallest_scores(words, weights, edges, 8), want)


def test_simhash_groups_equal_brute_force(spark, odd):
    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [plain(t) for t in odd_texts()]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(10)] == codes
    group = list(range(10))
    for _ in codes:
        group = [min(group[j] for j in range(10) if (codes[i] ^ codes[j]).bit_count() <= 2) for i in range(10)]
    assert [got[i]["component_id"] for i in range(10)] == group


def test_links_connect_all_codes_within_the_radius(spark):
    random.seed(6)
    centres = [random.getrandbits(64) for _ in range(20)]
    codes = list({c ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for c in centres for _ in range(15)})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")

    def groups(pairs):
        group = list(range(len(codes)))
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(group[a], group[b])
                changed |= group[a] != low or group[b] != low
                group[a] = group[b] = low
        return group

    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    assert groups([tuple(r) for r in simhash.link_fingerprints(rows).collect()]) == groups(near)


def test_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    random.seed(7)
    parts = ["a", "The", "é", "中", "'s", "'", " ", "  ", "\n", "\t", "\v", "\xa0", "1", "²", "!", "<|endoftext|>", " x"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(3000)]
    got = packing.TextEncoder(RANKS).encode(pa.array(texts), 0).to_pylist()
    assert got == [plain.encode(t, add_special_tokens=False).ids + [0] for t in texts]


def test_packed_pieces_give_every_document_back(spark, odd):
    encoder = packing.TextEncoder(RANKS)
    want = {i: encoder.encode(pa.array([t], pa.string()), 0)[0].as_py() for i, t in enumerate(odd_texts())}
    pieces = packing.pack(odd.repartition(3), RANKS, length=64).collect()
    for i, ids in want.items():
        own = sorted((p["start"], p) for p in pieces if p["doc_id"] == i)
        assert [x for _, p in own for x in p["ids"]] == ids
        assert all(zlib.crc32(np.array(p["ids"], "<u4")) == p["ids_crc32"] for _, p in own)
    places = sorted((p["sequence_id"] * 64 + p["offset"], len(p["ids"])) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert packing.pack(odd.limit(0), RANKS).count() == 0


def test_secrets_are_found_and_lookalikes_left(spark):
    # All credentials and numbers here are made up for the test.
    random.seed(8)

    def digits(n, of="0123456789abcdef"):
        return "".join(random.choices(of, k=n))

    texts = [f'some words token = "{digits(40)}" and more' for _ in range(60)]
    texts += [f"pay {digits(16, '0123456789')} by card, commit {digits(40)} there" for _ in range(60)]
    docs = frame(spark, [(i, t, None, "s", 0) for i, t in enumerate([*texts, None, ""])])
    model = secret_scan.fit_from_corpus(docs)
    clean = docs.select("doc_id", secret_scan.redact(F.col("text"), F.col("source"), model, spark).alias("text"))
    got = [r["text"] for r in clean.orderBy("doc_id").collect()]
    assert all(t == f'some words token = "{secret_scan.MARK}" and more' for t in got[:60])
    assert got[60:] == [*texts[60:], None, ""]


def test_secrets_in_settings_and_urls_are_found(spark):
    # All credentials here are made up for the test, with few letters in a row: those would
    # count as words of so small a corpus.
    random.seed(9)

    def made_up(n):
        return "".join(random.choices("0123456789abcdef", k=n))

    forms = ["api_key={}", "DB_PASSWORD={}", "MY_SERVICE_DB_PASSWORD={}", "https://shop.invalid/?access_token={}&page=2"]
    rows = [(form, made_up(32)) for form in forms for _ in range(20)]
    rows += [("AWS_ACCESS_KEY_ID={}", "AKIA" + "".join(random.choices("0123456789XZ", k=16))) for _ in range(20)]
    texts = [form.format(value) for form, value in rows]
    for text, (_, value) in zip(texts, rows):
        assert [text[a:b] for a, b in secret_scan.candidates(text)] == [value]
    assert [*secret_scan.candidates("run " + "ab1+" * 5 + "== end")] == [(4, 26)]
    numbers = [f"pay {random.randrange(10**15, 10**16)} by card" for _ in range(60)]
    docs = frame(spark, [(i, t, None, "s", 0) for i, t in enumerate([*texts, *numbers])])
    model = secret_scan.fit_from_corpus(docs)
    clean = docs.select("doc_id", secret_scan.redact(F.col("text"), F.col("source"), model, spark).alias("text"))
    got = [r["text"] for r in clean.orderBy("doc_id").collect()]
    assert got == [form.format(secret_scan.MARK) for form, _ in rows] + numbers


def test_a_long_value_is_judged_by_all_of_it():
    start = "0" * 5000
    plain, mixed = (secret_scan.describe(t, 0, len(t), None, frozenset()) for t in (start, start + "aB3/" * 5000))
    assert plain[2] == 0 and mixed[2] > 1


def test_very_long_white_space_is_encoded_like_any_other():
    """Made up: white space of a million characters, whose ids the tokenizer file gives."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(RANKS.replace("tiktoken", "json"))
    blank, lines = " " * 1_000_000, "\n" * 200_000
    texts = [blank, f"a{blank}b", f"a{lines}b", f"{lines}{blank}.", f"x {lines}", f"a b{lines}"]
    ids = packing.TextEncoder(RANKS).encode(pa.array(texts), 0).to_pylist()
    assert ids == [[*whole.encode(t, add_special_tokens=False).ids, 0] for t in texts]
