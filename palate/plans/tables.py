"""Jobs over the review tables, one per question a data team asks of them.

Every job takes ``(spark, tables_dir)``, reads ``reviews.parquet``,
``feed_files.parquet`` or ``feed_lines.parquet`` from that folder and returns
a DataFrame.  Constants ending in ``_SQL`` state the same result in SQL over
views named after the tables; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.labels import signed_points as signed_points_expr
from palate.operators.dedup import first_deliveries
from palate.operators.rank import rank_by, rank_order
from palate.operators.scope import (
    DEFAULT_MAX_NEGATIVE_RATIO,
    attach_scope_mean,
    keep_min_support,
    keep_negative_ratio_below,
    scope_summary,
)
from palate.operators.stats import group_stats as group_stats_op
from palate.operators.stats import with_average
from palate.plans.ranking import (
    rank_exact_points,
    rank_first_deliveries,
    rank_groups,
    rank_merged_names,
    rank_reviews,
    ranking_batch_job,
)
from palate.session import fresh_dir, materialize
from palate.sources.json_lines import is_blank, parse_review_lines, typed_reviews
from palate.sources.records import record_digest, sorted_lines
from palate.sources.lines import read_numbered_text
from palate.sources.reviews import project_fields as project_fields_op
from palate.sources.reviews import read_reviews
from palate.sources.sinks import shape_result, write_ranking_text


def reviews_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, f"{tables_dir}/reviews.parquet")


def feed_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/feed_files.parquet")


def feed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/feed_lines.parquet")


# Per-cuisine counters in SQL: the building block of the SQL statements below.
STATS_CTE_SQL = """stats AS (
  SELECT cuisine,
         count(*) AS total_reviews,
         count(*) FILTER (WHERE evaluation = 'Negative') AS negative_reviews,
         CAST(coalesce(sum(CASE WHEN evaluation = 'Positive' THEN points
                                WHEN evaluation = 'Negative' THEN -points END), 0) AS BIGINT) AS score
  FROM reviews
  GROUP BY cuisine
)"""


# --- fields and per-row values -------------------------------------------------

PROJECT_FIELDS_SQL = "SELECT review_id, cuisine, evaluation, points FROM reviews"


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_fields_op(reviews_table(spark, tables_dir))


SIGNED_POINTS_SQL = """SELECT review_id, cuisine, evaluation, points,
       CAST(coalesce(CASE WHEN evaluation = 'Positive' THEN points
                          WHEN evaluation = 'Negative' THEN -points END, 0) AS BIGINT) AS signed_points
FROM reviews"""


def signed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_fields_op(reviews_table(spark, tables_dir)).withColumn("signed_points", signed_points_expr())


# --- per-cuisine statistics ------------------------------------------------------

GROUP_BY_KEY_SQL = "SELECT DISTINCT cuisine FROM reviews"


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_table(spark, tables_dir).select("cuisine").distinct()


COUNT_PER_GROUP_SQL = "SELECT cuisine, count(*) AS total_reviews FROM reviews GROUP BY cuisine"


def count_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_stats_op(reviews_table(spark, tables_dir)).select("cuisine", "total_reviews")


COUNT_NEGATIVE_SQL = f"WITH {STATS_CTE_SQL} SELECT cuisine, negative_reviews FROM stats"


def count_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_stats_op(reviews_table(spark, tables_dir)).select("cuisine", "negative_reviews")


SIGNED_SCORE_SQL = f"WITH {STATS_CTE_SQL} SELECT cuisine, score FROM stats"


def signed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_stats_op(reviews_table(spark, tables_dir)).select("cuisine", "score")


AVERAGE_POINTS_SQL = (
    f"WITH {STATS_CTE_SQL} SELECT cuisine, CAST(score AS DOUBLE) / total_reviews AS avg_points FROM stats"
)


def average_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_average(group_stats_op(reviews_table(spark, tables_dir))).select("cuisine", "avg_points")


GROUP_STATS_SQL = f"""WITH {STATS_CTE_SQL}
SELECT cuisine, total_reviews, negative_reviews, score,
       CAST(score AS DOUBLE) / total_reviews AS avg_points
FROM stats"""


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_average(group_stats_op(reviews_table(spark, tables_dir)))


# --- scope-wide numbers ------------------------------------------------------------

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM reviews"


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_table(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


COUNT_GROUPS_SQL = "SELECT count(*) AS group_count FROM (SELECT cuisine FROM reviews GROUP BY cuisine)"


def count_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_summary(group_stats_op(reviews_table(spark, tables_dir))).select("group_count")


MEAN_GROUP_SIZE_SQL = f"""WITH {STATS_CTE_SQL}
SELECT CAST(coalesce(sum(total_reviews), 0) AS BIGINT) AS row_count,
       count(*) AS group_count,
       avg(total_reviews) AS mean_reviews
FROM stats"""


def mean_group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_summary(group_stats_op(reviews_table(spark, tables_dir)))


ATTACH_SCOPE_MEAN_SQL = f"""WITH {STATS_CTE_SQL}
SELECT cuisine, total_reviews, negative_reviews, score,
       CAST(score AS DOUBLE) / total_reviews AS avg_points,
       (SELECT avg(total_reviews) FROM stats) AS mean_reviews
FROM stats"""


def attach_scope_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = materialize(group_stats_op(reviews_table(spark, tables_dir)))
    return with_average(attach_scope_mean(stats)).select(
        "cuisine", "total_reviews", "negative_reviews", "score", "avg_points", "mean_reviews"
    )


# --- filters and ordering -----------------------------------------------------------

FILTER_MIN_SUPPORT_SQL = f"""WITH {STATS_CTE_SQL}
SELECT cuisine, total_reviews FROM stats
WHERE total_reviews >= (SELECT avg(total_reviews) FROM stats)"""


def filter_min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = materialize(group_stats_op(reviews_table(spark, tables_dir)))
    return keep_min_support(stats).select("cuisine", "total_reviews")


def filter_negative_ratio_sql(max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> str:
    return f"""WITH {STATS_CTE_SQL}
SELECT cuisine, total_reviews, negative_reviews FROM stats
WHERE CAST(negative_reviews AS DOUBLE) / total_reviews < {float(max_negative_ratio)!r}"""


FILTER_NEGATIVE_RATIO_SQL = filter_negative_ratio_sql()


def filter_negative_ratio(
    spark: SparkSession, tables_dir: str, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    stats = group_stats_op(reviews_table(spark, tables_dir))
    return keep_negative_ratio_below(stats, max_negative_ratio).select("cuisine", "total_reviews", "negative_reviews")


SORT_BY_AVERAGE_SQL = f"""WITH {STATS_CTE_SQL}
SELECT cuisine, CAST(score AS DOUBLE) / total_reviews AS avg_points,
       CAST(row_number() OVER (ORDER BY CAST(score AS DOUBLE) / total_reviews DESC,
                                        cuisine ASC NULLS LAST) AS BIGINT) AS rank
FROM stats"""


def sort_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = materialize(with_average(group_stats_op(reviews_table(spark, tables_dir))))
    return rank_by(stats.select("cuisine", "avg_points"), rank_order(), counted_rows=stats.count())


def ranking_sql(max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO, source: str = "reviews") -> str:
    """The whole-table ranking in SQL, over ``source`` with the review fields."""
    stats = STATS_CTE_SQL.replace("FROM reviews", f"FROM {source}")
    return f"""WITH {stats}
SELECT cuisine, total_reviews, negative_reviews, score,
       CAST(score AS DOUBLE) / total_reviews AS avg_points,
       CAST(row_number() OVER (ORDER BY CAST(score AS DOUBLE) / total_reviews DESC,
                                        cuisine ASC NULLS LAST) AS BIGINT) AS rank
FROM stats
WHERE total_reviews >= (SELECT avg(total_reviews) FROM stats)
  AND CAST(negative_reviews AS DOUBLE) / total_reviews < {float(max_negative_ratio)!r}"""


RANKING_BATCH_SQL = ranking_sql()


def ranking_batch(
    spark: SparkSession, tables_dir: str, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    """The flagship job: rank, write the text ranking to a fresh folder, return the ranking."""
    return ranking_batch_job(
        spark, f"{tables_dir}/reviews.parquet", fresh_dir(spark, "ranking"), max_negative_ratio
    )


RANKING_BATCH_RATIO_SQL = f"""WITH stats AS ({GROUP_STATS_SQL}),
kept AS (SELECT * FROM stats
         WHERE total_reviews >= (SELECT avg(total_reviews) FROM stats)
           AND negative_reviews / total_reviews < 0.2)
SELECT *, row_number() OVER (ORDER BY avg_points DESC, cuisine NULLS LAST) AS rank FROM kept"""


def ranking_batch_ratio(spark: SparkSession, tables_dir: str, max_negative_ratio: float = 0.2) -> DataFrame:
    """The dataset's ranking without cuisines that get many Negative reviews."""
    return rank_reviews(reviews_table(spark, tables_dir), max_negative_ratio)


def ranking_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers ranked as cuisines are."""
    return rank_groups(reviews_table(spark, tables_dir), key="reviewer_id")


def ranking_merged_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset's ranking with the spellings of one name taken together."""
    return rank_merged_names(reviews_table(spark, tables_dir))


def ranking_fractional_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's ranking with fractional points counted in full."""
    return rank_exact_points(feed_lines_table(spark, tables_dir))


FORMAT_RESULT_SQL = f"""SELECT cuisine,
       {{'total_reviews': total_reviews, 'negative_reviews': negative_reviews,
        'score': score, 'avg_points': avg_points}} AS stats,
       rank
FROM ({RANKING_BATCH_SQL})"""


def format_result(
    spark: SparkSession, tables_dir: str, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    return shape_result(rank_reviews(reviews_table(spark, tables_dir), max_negative_ratio))


def text_sink(
    spark: SparkSession, tables_dir: str, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    """Write the ranking as text to a fresh folder and read the lines back in order."""
    folder = fresh_dir(spark, "ranking-text")
    write_ranking_text(rank_reviews(reviews_table(spark, tables_dir), max_negative_ratio), folder)
    return read_numbered_text(spark, folder, across_files=True).select("line_no", "line")


# --- re-deliveries ----------------------------------------------------------------------

DEDUP_REVIEWS_SQL = """SELECT review_id, cuisine, evaluation, points,
       min(file_no) AS file_no, min(arrived_at) AS arrived_at
FROM reviews GROUP BY review_id, cuisine, evaluation, points"""


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_deliveries(reviews_table(spark, tables_dir)).select(
        "review_id", "cuisine", "evaluation", "points", "file_no", "arrived_at"
    )


RANKING_BATCH_DEDUP_SQL = ranking_sql(source="versions").replace(
    "WITH stats AS (",
    "WITH versions AS (SELECT DISTINCT review_id, cuisine, evaluation, points FROM reviews),\nstats AS (",
    1,
)


def ranking_batch_dedup(
    spark: SparkSession, tables_dir: str, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    return rank_first_deliveries(reviews_table(spark, tables_dir), max_negative_ratio)


# --- the feed -----------------------------------------------------------------------------

FEED_BATCH_ASSIGNMENT_SQL = """SELECT file_id, path,
       CAST(row_number() OVER (ORDER BY arrived_at, path) - 1 AS BIGINT) AS batch_no
FROM feed_files"""


def feed_batch_assignment(
    spark: SparkSession, tables_dir: str, feed: str = "feed", order: tuple[str, ...] = ("arrived_at", "path")
) -> DataFrame:
    """Number a feed's files 0, 1, ... by arrival time, ties by path (code-point order)."""
    files = spark.read.parquet(f"{tables_dir}/{feed}_files.parquet").select("file_id", "path", "arrived_at")
    ranked = rank_by(files, [F.asc(c) for c in order], name="_order", counted_rows=files.count())
    return ranked.select("file_id", "path", (F.col("_order") - 1).alias("batch_no"))


def reconcile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every line of every feed file.

    A record is new in the first file (and line) that holds it.  Only the digests of
    records are compared, and each one's first place names the file it counts for.
    """
    batches = materialize(feed_batch_assignment(spark, tables_dir).select("file_id", "batch_no"))
    lines = feed_lines_table(spark, tables_dir)
    counted = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_blank("line")).alias("blank")
    )
    records = materialize(
        sorted_lines(lines, keep=("file_id", "line_no")).select(
            "file_id", "line_no", F.when(F.col("reason").isNull(), record_digest()).alias("record")
        )
    )
    readable = records.groupBy("file_id").agg(
        F.count("record").alias("good"), F.count_if(F.col("record").isNull()).alias("unreadable")
    )
    placed = records.where("record is not null").join(batches, "file_id")
    first = placed.groupBy("record").agg(F.min(F.struct("batch_no", "file_id", "line_no")).alias("first"))
    new = first.groupBy(F.col("first.file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("new_reviews"))
    found = batches.join(counted, "file_id", "left").join(readable, "file_id", "left").join(new, "file_id", "left")
    found = found.fillna(0)
    return found.select(
        "file_id", "batch_no", "lines", "blank", "unreadable",
        (F.col("good") - F.col("new_reviews")).alias("repeated"), "new_reviews",
    )


PARSED_COLUMNS = (
    "file_id",
    "line_no",
    "review_id",
    "cuisine",
    "evaluation",
    "points",
    "reviewer_id",
    "reviewed_at",
    "comment",
)


def parse_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_review_lines(feed_lines_table(spark, tables_dir), keep=("file_id", "line_no"))
    return parsed.select(*PARSED_COLUMNS, "corrupt")


def parse_json_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse: evaluating the result fails at the first corrupt line."""
    from palate.sources.json_lines import fail_on_corrupt

    parsed = parse_review_lines(feed_lines_table(spark, tables_dir), keep=("file_id", "line_no"))
    where = F.concat(F.lit("file "), F.col("file_id"), F.lit(" line "), F.col("line_no"))
    return fail_on_corrupt(parsed, what=where).select(*PARSED_COLUMNS)


def quarantine_lines(lines: DataFrame, out_dir: str, keep=("file_id", "line_no")) -> tuple[str, str]:
    """Split non-blank lines into typed reviews and corrupt lines with a
    reason, in one pass: one write partitioned by outcome, so each line lands
    in exactly one of ``<out_dir>/outcome=good`` (the typed review fields) and
    ``<out_dir>/outcome=quarantined`` (the line text and its reason).

    ``reason`` is ``malformed`` for a line that is not a JSON object and
    ``wrong_type`` for an object with a mistyped or unreadable field.  Returns
    the two folders.
    """
    parsed = parse_review_lines(lines, keep=keep)
    corrupt = F.col("corrupt")
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(corrupt, F.lit("wrong_type"))
    fields = [f for f in typed_reviews(parsed, keep=keep).columns if f not in keep]
    out = parsed.select(
        *keep,
        *[F.when(~corrupt, F.col(f)).alias(f) for f in fields],
        F.when(corrupt, F.col("line")).alias("line"),
        reason.alias("reason"),
        F.when(corrupt, F.lit("quarantined")).otherwise(F.lit("good")).alias("outcome"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=good", f"{out_dir}/outcome=quarantined"


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantined = quarantine_lines(feed_lines_table(spark, tables_dir), fresh_dir(spark, "quarantine"))
    schema = "file_id BIGINT, line_no BIGINT, line STRING, reason STRING"
    return spark.read.schema(schema).parquet(quarantined)
