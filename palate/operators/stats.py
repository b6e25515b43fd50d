"""Per-cuisine counters.

A cuisine's statistics are three additive counters, so the counters of any set
of rows are the sums of the counters of its parts.  Streams keep per-batch
counters and merge them per window; averages are only taken at the end.

Spark aggregates these with a partial (map-side) aggregation before the
shuffle, so a cuisine that holds a large share of all rows still moves one row
per task and key, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.functions.decimals import decimal_parts, nearest_double
from palate.functions.labels import NEGATIVE, POSITIVE, is_negative, signed_points
from palate.functions.names import name_key

STAT_COLUMNS = ("total_reviews", "negative_reviews", "score")


def counters(label: str = "evaluation", points: str = "points") -> list[Column]:
    """The three counters as aggregates, for batches and streams alike."""
    return [
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(is_negative(label)).alias("negative_reviews"),
        F.coalesce(F.sum(signed_points(label, points)), F.lit(0)).cast("bigint").alias("score"),
    ]


def group_stats(
    reviews: DataFrame,
    scope: Sequence[str] = (),
    key: str = "cuisine",
    label: str = "evaluation",
    points: str = "points",
) -> DataFrame:
    """One row per scope and key with ``total_reviews``, ``negative_reviews``
    and ``score``.

    The key is grouped as exact text (case, blanks and Unicode form count) and
    null is one group.  Every row counts, whatever its label or points.
    """
    return reviews.groupBy(*scope, key).agg(*counters(label, points))


def merge_stats(partials: DataFrame, scope: Sequence[str] = (), key: str = "cuisine") -> DataFrame:
    """Sum counters of the same scope and key, e.g. per-batch counters into a window."""
    return partials.groupBy(*scope, key).agg(*[F.sum(c).cast("bigint").alias(c) for c in STAT_COLUMNS])


def with_average(stats: DataFrame) -> DataFrame:
    """Add ``avg_points = score / total_reviews`` over all of a cuisine's reviews."""
    return stats.withColumn("avg_points", F.col("score").cast("double") / F.col("total_reviews"))


def exact_group_stats(reviews: DataFrame, key: str = "cuisine") -> DataFrame:
    """:func:`group_stats` for ``points`` that are decimal texts: ``score`` is the exact sum,
    rounded once to the nearest double, whatever the order of the rows."""
    signed = F.when(F.col("evaluation").isin(POSITIVE, NEGATIVE), decimal_parts(F.col("points")))
    parts = reviews.select(key, "evaluation", F.posexplode_outer(signed).alias("place", "number"))
    part = F.when(is_negative(), -F.col("number.part")).otherwise(F.col("number.part")).cast("decimal(38,0)")
    # A review counts with its first part; the others only add points.
    first = F.coalesce("place", F.lit(0)) == 0
    by_power = parts.groupBy(key, "number.power").agg(
        F.count_if(first).alias("total_reviews"),
        F.count_if(first & is_negative()).alias("negative_reviews"),
        F.sum(part).alias("part"),
    )
    sums = F.collect_list(F.when(F.col("power").isNotNull(), F.struct("power", "part")))
    found = by_power.groupBy(key).agg(
        F.sum("total_reviews").alias("total_reviews"), F.sum("negative_reviews").alias("negative_reviews"), sums.alias("sums")
    )
    return found.select(key, "total_reviews", "negative_reviews", nearest_double(F.col("sums")).alias("score"))


def merge_spellings(stats: DataFrame, key: str = "cuisine") -> DataFrame:
    """Add up the counters of names that differ only in case, outer blanks or Unicode form.

    A group goes by its most frequent spelling, the first in code-point order of equals.
    ``stats`` has one row per spelling, so few names are normalised however many reviews
    there are.
    """
    common = F.min(F.struct((-F.col("total_reviews")).alias("rarity"), F.col(key)))[key]
    merged = stats.withColumn("name_key", name_key(F.col(key))).groupBy("name_key")
    return merged.agg(common.alias(key), *[F.sum(c).cast("bigint").alias(c) for c in STAT_COLUMNS]).drop("name_key")
