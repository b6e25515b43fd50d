"""The ranking on hand-checkable inputs, on odd rows, and against a brute-force
Python version."""

import random

import pytest
from pyspark.sql import functions as F

from palate.functions.labels import signed_points
from palate.operators import group_stats, rank_by
from palate.plans.ranking import rank_reviews
from tests.fixtures import ODD, TWELVE, TWELVE_SCHEMA


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def brute_force(rows, r=10.0):
    """The ranking of one scope, in plain Python, from (cuisine, label, points)."""
    stats = {}
    for cuisine, label, points in rows:
        t, n, s = stats.get(cuisine, (0, 0, 0))
        p = points or 0
        s += p if label == "Positive" else -p if label == "Negative" else 0
        stats[cuisine] = (t + 1, n + (label == "Negative"), s)
    if not stats:
        return []
    mean = sum(v[0] for v in stats.values()) / len(stats)
    kept = [(k, t, n, s, s / t) for k, (t, n, s) in stats.items() if t >= mean and n / t < r]
    kept.sort(key=lambda x: (-x[4], x[0] is None, x[0] or ""))
    return [(*k, i + 1) for i, k in enumerate(kept)]


@pytest.fixture(scope="module")
def twelve(spark):
    return spark.createDataFrame(TWELVE, TWELVE_SCHEMA)


COLS = ["cuisine", "total_reviews", "negative_reviews", "score", "avg_points", "rank"]


def test_batch_ranking_default_threshold(twelve):
    got = _rows(rank_reviews(twelve), COLS)
    assert got == [
        ("Cafe", 3, 0, 9, 3.0, 1),
        ("Thai", 4, 1, 12, 3.0, 2),
        ("Pizza", 3, 2, -2, -2 / 3, 3),
    ]


def test_negative_ratio_is_strict(twelve):
    assert [r[0] for r in _rows(rank_reviews(twelve, 0.25), COLS)] == ["Cafe"]
    assert [r[0] for r in _rows(rank_reviews(twelve, 0.26), COLS)] == ["Cafe", "Thai"]


def test_signed_points_exact_labels(spark):
    df = spark.createDataFrame(ODD, TWELVE_SCHEMA).select(signed_points().alias("p"))
    assert [r.p for r in df.collect()] == [-2, 0, 4, 3, 0, 0, 1, 2, 0, 3]


def test_odd_rows_match_brute_force(spark):
    df = spark.createDataFrame(ODD, TWELVE_SCHEMA)
    got = [tuple(r) for r in rank_reviews(df).select(*COLS).orderBy("rank").collect()]
    assert got == brute_force([(c, e, p) for _, c, e, p in ODD])
    # exact text: "A" and "a", and both spellings of Café, are separate groups
    assert df.select("cuisine").distinct().count() == 6


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], TWELVE_SCHEMA)
    assert rank_reviews(df).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_input_matches_brute_force_at_any_partitioning(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "Thai", "thai", " Thai", "Pizza"] + [f"c{i}" for i in range(60)]
    labels = ["Positive", "Negative", "Neutral", "positive", None, "Negative "]
    rows = [
        (0, rng.choice(names), rng.choice(labels), rng.choice([None, -3, 0, 1, 5, 7, 10, 40]))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(rows, TWELVE_SCHEMA).repartition(rng.choice([1, 3, 11]))
    want = brute_force([(c, e, p) for _, c, e, p in rows], 0.3)
    got = [tuple(r) for r in rank_reviews(df, 0.3).select(*COLS).orderBy("rank").collect()]
    assert got == want


def test_rank_is_dense_across_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(0, 5000).select(
            (F.col("id") % 7).alias("scope"), (F.col("id") * 7919 % 5000).cast("double").alias("avg_points"),
            F.col("id").cast("string").alias("cuisine"),
        ).repartition(13)
        ranked = rank_by(df, scope=("scope",))
        check = ranked.groupBy("scope").agg(F.min("rank"), F.max("rank"), F.count("*"), F.countDistinct("rank"))
        for row in check.collect():
            assert row[1] == 1 and row[2] == row[3] == row[4]
        # order agrees with a sort within each scope
        top = ranked.where("scope = 3").orderBy("rank").select("avg_points").collect()
        values = [r[0] for r in top]
        assert values == sorted(values, reverse=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_exact_scores_are_the_nearest_double_in_any_order(spark):
    """Made up: numbers whose sum as doubles depends on the order."""
    import random
    from fractions import Fraction

    from palate.operators.stats import exact_group_stats

    random.seed(8)
    numbers = ["0.1", "0.2", "-7.25", "1E+20", "-1E20", "2.5", "1.5E-7", "0", "12345678901234567890123456789.000000001"]
    rows = [(random.choice("AB"), random.choice(["Positive", "Negative", "Mixed"]), random.choice([*numbers, None])) for _ in range(500)]
    want = {}
    for name, label, points in rows:
        total, negative, score = want.get(name, (0, 0, Fraction(0)))
        signed = Fraction(points or 0) * {"Positive": 1, "Negative": -1}.get(label, 0)
        want[name] = (total + 1, negative + (label == "Negative"), score + signed)
    for parts in (1, 5):
        frame = spark.createDataFrame(rows, "cuisine string, evaluation string, points string").repartition(parts)
        got = {r[0]: tuple(r)[1:] for r in exact_group_stats(frame).collect()}
        assert got == {k: (a, b, float(c)) for k, (a, b, c) in want.items()}


def test_spellings_of_a_name_are_one_group(spark):
    from palate.plans.ranking import rank_merged_names

    names = ["Café"] * 3 + ["Café"] * 2 + [" CAFÉ\n"] * 2 + ["Thai"] * 2 + ["thai"] * 2 + [None] * 4 + [""] * 3 + ["  "]
    rows = [(name, "Positive", 2) for name in names]
    ranked = rank_merged_names(spark.createDataFrame(rows, "cuisine string, evaluation string, points long"))
    assert [(r.cuisine, r.total_reviews) for r in ranked.collect() if r.total_reviews > 4] == [("Café", 7)]
    stats = {r.cuisine: r.total_reviews for r in merged(spark, rows).collect()}
    assert stats == {"Café": 7, "Thai": 4, None: 4, "": 4}


def merged(spark, rows):
    from palate.operators.stats import group_stats, merge_spellings

    return merge_spellings(group_stats(spark.createDataFrame(rows, "cuisine string, evaluation string, points long")))
