"""Plan shape and properties of the analysis on the smallest tables."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from palate.operators import group_stats, merge_stats
from palate.plans.ranking import rank_reviews
from palate.sources.reviews import read_reviews

COLS = ["cuisine", "total_reviews", "negative_reviews", "score", "avg_points", "rank"]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.fixture(scope="module")
def reviews(spark, data_dir):
    return read_reviews(spark, os.path.join(data_dir, "sf0.001", "reviews.parquet"))


def test_counters_scan_once_with_pruned_columns_and_no_python(reviews):
    plan = plan_of(group_stats(reviews))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<cuisine:string,evaluation:string,points:bigint>" in plan
    assert "partial_count" in plan  # map-side partial aggregation before the shuffle
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ranking_reads_the_materialized_counters_only(reviews):
    plan = plan_of(rank_reviews(reviews))
    assert "FileScan" not in plan
    assert "EvalPython" not in plan


def _rows(df, scope):
    return sorted((tuple(r) for r in df.select(*scope, *COLS).collect()), key=repr)


def test_merged_partials_equal_direct_counters(reviews):
    partials = group_stats(reviews.withColumnRenamed("file_no", "batch_no"), ("batch_no",))
    merged = merge_stats(partials.drop("batch_no"))
    direct = group_stats(reviews)
    cols = ["cuisine", "total_reviews", "negative_reviews", "score"]
    assert sorted(map(tuple, merged.select(*cols).collect()), key=repr) == sorted(map(tuple, direct.select(*cols).collect()), key=repr)


def test_result_does_not_depend_on_row_order_or_partitions(reviews):
    base = _rows(rank_reviews(reviews, 0.2), [])
    shuffled = reviews.orderBy(F.rand(7)).repartition(5)
    assert _rows(rank_reviews(shuffled, 0.2), []) == base
    assert _rows(rank_reviews(reviews.coalesce(1), 0.2), []) == base
