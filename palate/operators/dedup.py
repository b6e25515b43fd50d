"""Collapse re-delivered reviews.

A review delivered again carries the same values, in the same file or a later
one.  One row is kept per distinct review version (id plus the three fields the
ranking reads, nulls equal), with the file and arrival time of its first
delivery.  The aggregation is partial before the shuffle, so a review copied
many times moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_KEY = ("review_id", "cuisine", "evaluation", "points")


def first_deliveries(reviews: DataFrame, version_key: Sequence[str] = VERSION_KEY) -> DataFrame:
    return reviews.groupBy(*version_key).agg(
        F.min("file_no").alias("file_no"),
        F.min("arrived_at").alias("arrived_at"),
    )
