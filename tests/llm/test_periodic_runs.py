"""Runs of repeating words against a brute-force search."""

import random

import numpy as np

from palate.llm import periodic_runs


def brute_force(words):
    """Every stretch that no neighbouring word extends, tried period by period."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                stretch = words[start : i + q]
                if len(stretch) >= max(24, 3 * q):
                    if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                        found.append((start, len(stretch), q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Made up: periodic stretches of all lengths and periods, nested, touching and broken."""
    random.seed(2)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12, ["a"] * 700]
    for _ in range(400):
        words = []
        for _ in range(random.randrange(1, 5)):
            alphabet = "abcdefgh"[: random.randrange(1, 9)]
            unit = random.choices(alphabet, k=random.choice([1, 2, 3, 5, 7, 8, 9, 12, 13, 16, 17, 24, 25, 31, 40]))
            if random.random() < 0.3:
                unit = unit * random.randrange(3, 9) + [random.choice(alphabet)]
            words += (unit * 9)[: int(len(unit) * random.uniform(1, 6))]
            words += random.choices("abcdefghij", k=random.randrange(6))
        texts.append(words)
    return texts


def test_runs_and_texts_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, " ".join(words), 1) for i, words in enumerate(texts)] + [(None, None, 1), (7, "x  y\n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = {(r["doc_id"], r["text"]): [tuple(x) for x in r["runs"]] for r in periodic_runs.collapse_runs(docs).collect()}
    assert got.pop((None, "")) == [] and got.pop((7, "x y")) == []
    want = {}
    for i, words in enumerate(texts):
        runs = brute_force(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want[i, " ".join(w for k, w in enumerate(words) if k not in gone)] = runs
    assert got == want
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_texts_are_searched_whole():
    rng = np.random.default_rng(1)
    unit, noise = rng.integers(1 << 62, size=20_000), rng.integers(1 << 62, size=70_000)
    text = np.concatenate([noise, np.tile(unit, 4)[:65_000], noise[:1000]]).astype(np.uint64)
    assert periodic_runs.runs_of_texts([text])[0].tolist() == [[70_000, 65_000, 20_000]]


def test_the_run_with_the_most_periods_is_described(spark):
    rows = [(1, "a b " * 20 + "x " + "c " * 30 + "y " + "d " * 30), (2, "no run")]
    got = periodic_runs.describe_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(got[0])[:6] == (1, 3, 41, 30, 1, 30_000)
    assert tuple(got[1])[:6] == (2, 0, None, None, None, None)
