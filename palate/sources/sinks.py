"""Sinks for rankings.

Text output holds one line per ranked cuisine in rank order.  Spark writes a
globally sorted frame as range-partitioned part files in order, so the files
read in name order give the ranking; no single-task ``coalesce(1)`` is needed.
Writes replace what the target folder held (Spark's overwrite mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.text import result_line


def shape_result(ranked: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Key plus one nested record of the four statistics (and the rank)."""
    return ranked.select(
        *scope,
        "cuisine",
        F.struct("total_reviews", "negative_reviews", "score", "avg_points").alias("stats"),
        "rank",
    )


def write_ranking_text(ranked: DataFrame, path: str) -> None:
    """Replace ``path`` with the ranking as text lines, in rank order."""
    (
        ranked.orderBy("rank")
        .select(result_line().alias("value"))
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def write_scope_table(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet (one scope's result folder)."""
    df.write.mode("overwrite").parquet(path)
