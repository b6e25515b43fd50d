"""Reading review datasets.

A review dataset is a folder of files, one review per row.  Typed datasets are
Parquet; raw ones are JSON lines (see :mod:`palate.sources.json_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palate.functions.schema import REVIEWS_TABLE_SCHEMA

RANKING_FIELDS = ("review_id", "cuisine", "evaluation", "points")


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The typed review table at ``path`` (a Parquet file or folder)."""
    return spark.read.schema(REVIEWS_TABLE_SCHEMA).parquet(path)


def project_fields(reviews: DataFrame) -> DataFrame:
    """The review id and the three fields the ranking reads, unchanged."""
    return reviews.select(*RANKING_FIELDS)
