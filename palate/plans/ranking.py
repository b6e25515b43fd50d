"""The batch ranking and its variants.

``rank_reviews`` is the whole analysis for one or many scopes: per-cuisine
counters, scope mean, both filters, average and rank.  The counters are
materialized once (one row per scope and cuisine), so the input is scanned a
single time although the mean and the filter both read the counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.schema import RANKED_FIELDS
from palate.operators.dedup import first_deliveries
from palate.operators.scope import DEFAULT_MAX_NEGATIVE_RATIO, rank_cuisines
from palate.operators.stats import exact_group_stats, group_stats, merge_spellings
from palate.sources.json_lines import (
    JSON_OPTIONS,
    infer_json_fields,
    is_blank,
    read_review_lines,
    reviews_with_any_number,
    scan_review_json,
)
from palate.session import materialize
from palate.sources.reviews import read_reviews
from palate.sources.sinks import write_ranking_text

RANKING_COLUMNS = ("cuisine", "total_reviews", "negative_reviews", "score", "avg_points", "rank")


def rank_reviews(
    reviews: DataFrame,
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Rank the cuisines of each scope of ``reviews``."""
    stats = materialize(group_stats(reviews, scope))
    return rank_cuisines(stats, max_negative_ratio, scope)


def rank_groups(
    reviews: DataFrame,
    key: str = "cuisine",
    label: str = "evaluation",
    points: str = "points",
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
) -> DataFrame:
    """Rank the values of any column by the rule for cuisines; ties in its order, null last."""
    named = reviews.select(
        F.col(key).alias("cuisine"), F.col(label).alias("evaluation"), F.col(points).alias("points")
    )
    return rank_reviews(named, max_negative_ratio).withColumnRenamed("cuisine", key)


def ranking_batch_job(
    spark: SparkSession,
    dataset_path: str,
    result_dir: str,
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
) -> DataFrame:
    """Rank a typed review dataset, replace ``result_dir`` with the text
    ranking, and return the ranking."""
    ranked = rank_reviews(read_reviews(spark, dataset_path), max_negative_ratio)
    write_ranking_text(ranked, result_dir)
    return ranked


def ranking_json_job(
    spark: SparkSession,
    folder: str,
    result_dir: str,
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
) -> DataFrame:
    """Rank a folder of JSON-lines reviews read with the declared schema,
    tolerating bad lines, and write the text ranking."""
    ranked = rank_reviews(scan_review_json(spark, folder, RANKED_FIELDS), max_negative_ratio)
    write_ranking_text(ranked, result_dir)
    return ranked


def ranking_inferred_job(
    spark: SparkSession,
    folder: str,
    result_dir: str,
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
) -> DataFrame:
    """Rank a JSON-lines folder whose schema is inferred.

    The three fields are found by their exact names and taken as inference typed them:
    ``points`` with a fraction make the score a double, and quoted ones make the field text,
    of which those that read as numbers count.  A field that no line has is null.  Lines
    that are not objects are neutral reviews of the null group.
    """
    types = {r["field"]: r["type"] for r in infer_json_fields(spark, folder).where(F.col("field").isin(*RANKED_FIELDS.names)).collect()}
    lines = read_review_lines(spark, folder).where(~is_blank("line"))
    schema = ", ".join(f"{name} STRING" for name in RANKED_FIELDS.names)
    fields = lines.select(F.from_json("line", schema, JSON_OPTIONS).alias("found")).select("found.*")
    number = "bigint" if types.get("points") == "BIGINT" else "double"
    reviews = fields.withColumn("points", F.col("points").try_cast(number).cast("string"))
    ranked = rank_cuisines(materialize(exact_group_stats(reviews)), max_negative_ratio)
    write_ranking_text(ranked, result_dir)
    return ranked


def rank_exact_points(lines: DataFrame, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> DataFrame:
    """Rank JSON lines with whole and fractional points counted in full."""
    return rank_cuisines(materialize(exact_group_stats(reviews_with_any_number(lines))), max_negative_ratio)


def rank_merged_names(reviews: DataFrame, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> DataFrame:
    """Rank cuisines whose names may be spelled in several ways, each cuisine once."""
    return rank_cuisines(materialize(merge_spellings(group_stats(reviews))), max_negative_ratio)


def rank_first_deliveries(
    reviews: DataFrame, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO
) -> DataFrame:
    """The batch ranking counting each re-delivered review version once."""
    return rank_reviews(first_deliveries(reviews), max_negative_ratio)


__all__ = [
    "RANKING_COLUMNS",
    "infer_json_fields",
    "rank_exact_points",
    "rank_first_deliveries",
    "rank_merged_names",
    "rank_reviews",
    "ranking_batch_job",
    "ranking_inferred_job",
    "ranking_json_job",
    "read_review_lines",
]
