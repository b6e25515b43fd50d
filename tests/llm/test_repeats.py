"""Removal of repeated passages against a brute-force version."""

import random

import numpy as np
import pytest

from palate.llm import repeats
from palate.llm.word_index import WordIndex


def brute_force(rows):
    """Words left of each row, comparing every window with those of smaller ids."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    left = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc_id for j in range(i, i + 50)}
        left.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(left)


def made_up_texts():
    """Made up: shared passages around the threshold in differing surroundings, copies,
    periodic, short, empty and null texts."""
    random.seed(9)

    def prose(n):
        return [f"w{random.randrange(300)}" for _ in range(n)]

    passages = [prose(n) for n in (49, 50, 51, 70, 130, 400)]
    texts = []
    for i in range(90):
        words = prose(random.randrange(80))
        for passage in random.sample(passages, 2):
            at = random.randrange(len(passage))
            words += random.choice([passage, passage, passage[at:], passage[:at]]) + prose(random.randrange(60))
        texts.append(" ".join(words))
    texts += texts[:10] + ["same " * 900, "same " * 300, "a b c " * 200, "x a b c " + "a b c " * 90, None, "", " \n", "é ü"]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5, 1])
def test_what_is_left_equals_brute_force(spark, crowd):
    rows = list(enumerate(made_up_texts())) + [(7, " ".join(f"w{i}" for i in range(60))), (3, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), crowd)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_rows_without_an_id_stay_whole_and_empty_tables_stay_empty(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text, 1), (1, text, 1), (2, text, 1)], "doc_id long, text string, start long")
    assert {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(rows).collect()} == {None: 0, 1: 0, 2: 60}
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def test_the_index_finds_what_lower_owners_hold():
    random.seed(10)
    passages = [np.array(random.choices(range(3), k=random.randrange(1, 150)), dtype=np.uint64) for _ in range(60)]
    owners = np.array([random.randrange(20) for _ in passages])
    got = [set() for _ in passages]
    for who, first, end in zip(*WordIndex(passages, owners).earlier_matches(6)):
        got[who] |= set(range(first, end))
    for i, mine in enumerate(passages):
        lower = {tuple(p[j : j + 6]) for p, o in zip(passages, owners) if o < owners[i] for j in range(len(p) - 5)}
        assert got[i] == {k for j in range(len(mine) - 5) if tuple(mine[j : j + 6]) in lower for k in range(j, j + 6)}
