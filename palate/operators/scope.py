"""Scope-level steps: the mean reviews per cuisine, the two filters, and the
finished ranking of one or many scopes.

A scope is the set of reviews one ranking covers: the whole dataset, one
micro-batch, or one window.  Scope columns (``batch_no``, ``window_end``...)
identify it; with no scope columns the whole input is one scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.operators.rank import rank_by, rank_order
from palate.operators.stats import with_average

DEFAULT_MAX_NEGATIVE_RATIO = 10.0


def attach_scope_mean(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``mean_reviews``: the scope's rows divided by its number of cuisines.

    The mean covers every cuisine of the scope, the null group included, and
    is taken before any filter.  For a single scope it is an uncorrelated
    scalar subquery; for many scopes a per-scope aggregate (one row per scope)
    joined back on the scope columns.
    """
    if not scope:
        mean = stats.select(F.avg("total_reviews")).scalar()
        return stats.withColumn("mean_reviews", mean)
    means = stats.groupBy(*scope).agg(F.avg("total_reviews").alias("mean_reviews"))
    return stats.join(means, list(scope))


def min_support(mean: str | Column = "mean_reviews") -> Column:
    """Inclusive support test: at least the scope's mean number of reviews."""
    m = F.col(mean) if isinstance(mean, str) else mean
    return F.col("total_reviews") >= m


def negative_ratio_below(max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> Column:
    """Strict test ``negative_reviews / total_reviews < max_negative_ratio``.

    The ratio lies in [0, 1]; the default of 10 keeps every cuisine, 0.1 keeps
    cuisines with under 10 % Negative reviews.
    """
    ratio = F.col("negative_reviews").cast("double") / F.col("total_reviews")
    return ratio < F.lit(float(max_negative_ratio))


def keep_min_support(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return attach_scope_mean(stats, scope).where(min_support()).drop("mean_reviews")


def keep_negative_ratio_below(stats: DataFrame, max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> DataFrame:
    return stats.where(negative_ratio_below(max_negative_ratio))


def rank_cuisines(
    stats: DataFrame,
    max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
    scope: Sequence[str] = (),
    groups: int | None = None,
    mean: float | None = None,
) -> DataFrame:
    """Finish scopes from their per-cuisine counters.

    Keeps cuisines with at least the scope's mean reviews and a Negative share
    below ``max_negative_ratio``, adds ``avg_points`` and ranks them within the
    scope (best average first, ties by name, null last).  ``stats`` is read
    more than once (count, mean and filter), so pass a materialized frame;
    ``groups`` and ``mean`` are its row count and mean reviews per cuisine if
    the caller already has them (see :func:`scope_profile`).  For one scope
    the mean is computed first and applied as a literal; for many scopes it is
    a per-scope aggregate joined back.
    """
    if scope:
        if groups is None:
            groups = stats.count()
        with_mean = attach_scope_mean(stats, scope)
    else:
        if groups is None or mean is None:
            groups, mean = scope_profile(stats)
        with_mean = stats.withColumn("mean_reviews", F.lit(mean).cast("double"))
    kept = with_mean.where(min_support() & negative_ratio_below(max_negative_ratio))
    ranked = rank_by(with_average(kept.drop("mean_reviews")), rank_order(), scope, counted_rows=groups)
    return ranked.select(
        *scope, "cuisine", "total_reviews", "negative_reviews", "score", "avg_points", "rank"
    )


def scope_profile(stats: DataFrame) -> tuple[int, float | None]:
    """Number of cuisines and mean reviews per cuisine of one scope, in one
    small job: the count sizes the ranking, the mean enters the filter as a
    literal."""
    row = stats.agg(F.count(F.lit(1)).alias("g"), F.avg("total_reviews").alias("m")).first()
    return row["g"], row["m"]


def scope_summary(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per scope: ``row_count``, ``group_count`` (null counted) and ``mean_reviews``."""
    return stats.groupBy(*scope).agg(
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("group_count"),
        F.avg("total_reviews").alias("mean_reviews"),
    )
