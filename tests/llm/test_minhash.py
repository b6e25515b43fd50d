"""MinHash near-duplicates against all pairs."""

import random

import pytest

from palate.llm import minhash


def brute_force(rows, size, similarity=0.8):
    """Smallest id reachable from each document, comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and both >= similarity * (len(sets[i]) + len(sets[j]) - both) - 1e-9:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_texts():
    """Made up: groups of copies with more and more words changed, common passages, odd texts."""
    random.seed(12)
    word = lambda: f"w{random.randrange(5000)}"
    common = [word() for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "ONE two", "one  TWO", "same " * 5000]
    for _ in range(60):
        text = common[: random.randrange(40)] + [word() for _ in range(random.randrange(5, 120))]
        texts.append(" ".join(text))
        for _ in range(random.randrange(5)):
            text = [word() if random.random() < 0.04 else w for w in text]
            texts.append(" ".join(text))
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.minhash_duplicates(docs, size).collect()}
    assert got == brute_force(rows, size)


def test_a_large_group_of_copies_needs_few_comparisons(spark):
    random.seed(5)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(3000):
        at = random.randrange(120)
        rows.append((i, " ".join([*base[:at], f"x{i}", *base[at + 1 :]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in minhash.minhash_duplicates(docs, 2).collect()} == {0}


def test_rows_without_an_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, None), (4, text), (4, text), (4, "other words"), (9, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in minhash.minhash_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert minhash.minhash_duplicates(docs.limit(0)).count() == 0
