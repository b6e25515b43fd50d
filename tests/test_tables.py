"""Table jobs against their SQL statements, on the smallest tables."""

import ast
import math
import os

import duckdb
import pandas as pd
import pytest

from palate.plans import tables as T

PAIRS = {
    "project_fields": (T.project_fields, T.PROJECT_FIELDS_SQL),
    "signed_points": (T.signed_points, T.SIGNED_POINTS_SQL),
    "group_by_key": (T.group_by_key, T.GROUP_BY_KEY_SQL),
    "count_per_group": (T.count_per_group, T.COUNT_PER_GROUP_SQL),
    "count_negative": (T.count_negative, T.COUNT_NEGATIVE_SQL),
    "signed_score": (T.signed_score, T.SIGNED_SCORE_SQL),
    "average_points": (T.average_points, T.AVERAGE_POINTS_SQL),
    "group_stats": (T.group_stats, T.GROUP_STATS_SQL),
    "count_rows": (T.count_rows, T.COUNT_ROWS_SQL),
    "count_groups": (T.count_groups, T.COUNT_GROUPS_SQL),
    "mean_group_size": (T.mean_group_size, T.MEAN_GROUP_SIZE_SQL),
    "attach_scope_mean": (T.attach_scope_mean_job, T.ATTACH_SCOPE_MEAN_SQL),
    "filter_min_support": (T.filter_min_support, T.FILTER_MIN_SUPPORT_SQL),
    "filter_negative_ratio": (T.filter_negative_ratio, T.FILTER_NEGATIVE_RATIO_SQL),
    "sort_by_average": (T.sort_by_average, T.SORT_BY_AVERAGE_SQL),
    "ranking_batch": (T.ranking_batch, T.RANKING_BATCH_SQL),
    "dedup_reviews": (T.dedup_reviews, T.DEDUP_REVIEWS_SQL),
    "ranking_batch_dedup": (T.ranking_batch_dedup, T.RANKING_BATCH_DEDUP_SQL),
    "feed_batch_assignment": (T.feed_batch_assignment, T.FEED_BATCH_ASSIGNMENT_SQL),
}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).value
    if isinstance(v, float):
        return round(v, 9)
    return v.item() if hasattr(v, "item") else v


def _rows(df, cols):
    return sorted((tuple(_norm(pd.Timestamp(x) if hasattr(x, "year") else x) for x in r) for r in df[cols].itertuples(index=False)), key=repr)


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("reviews", "feed_files", "feed_lines"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, tables_dir, con, name):
    job, sql = PAIRS[name]
    got = job(spark, tables_dir).toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert _rows(got, cols) == _rows(want, cols)


def test_filter_that_removes_groups(spark, tables_dir, con):
    got = T.filter_negative_ratio(spark, tables_dir, 0.2).toPandas()
    want = con.execute(T.filter_negative_ratio_sql(0.2)).df()
    assert 0 < len(got) < con.execute("SELECT count(DISTINCT coalesce(cuisine, '<null>')) FROM reviews").fetchall()[0][0]
    assert _rows(got, list(got.columns)) == _rows(want, list(got.columns))


def test_text_lines_parse_back_in_rank_order(spark, tables_dir):
    lines = T.text_sink(spark, tables_dir).orderBy("line_no").collect()
    ranked = T.ranking_batch(spark, tables_dir).orderBy("rank").collect()
    assert [r.line_no for r in lines] == list(range(1, len(ranked) + 1))
    for line, row in zip(lines, ranked):
        name, (total, neg, score, avg) = ast.literal_eval(line.line)
        assert (name, total, neg, score, avg) == (row.cuisine, row.total_reviews, row.negative_reviews, row.score, row.avg_points)


def test_format_result_nests_the_statistics(spark, tables_dir):
    df = T.format_result(spark, tables_dir)
    assert df.columns == ["cuisine", "stats", "rank"]
    assert df.schema["stats"].dataType.fieldNames() == ["total_reviews", "negative_reviews", "score", "avg_points"]


def test_parse_and_quarantine_partition_the_feed(spark, tables_dir):
    parsed = T.parse_json_lines(spark, tables_dir)
    bad = T.quarantine_bad_lines(spark, tables_dir)
    assert parsed.where("corrupt").count() == bad.count() > 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"malformed", "wrong_type"}


def test_strict_parse_of_the_feed_fails(spark, tables_dir):
    with pytest.raises(Exception, match="corrupt review line"):
        T.parse_json_failfast(spark, tables_dir).collect()
