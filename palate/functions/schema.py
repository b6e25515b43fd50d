"""Declared schemas.

Review files are JSON lines.  The ranking reads three fields; the declared
schema also carries the other fields a review holds so that scans and
validation can type them.  Fields not listed are ignored when parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one review record as declared for JSON input, in file order.
REVIEW_FIELDS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("evaluation", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

REVIEW_JSON_SCHEMA = REVIEW_FIELDS

# The fields that the ranking reads.
RANKED_FIELDS = T.StructType([REVIEW_FIELDS[name] for name in ("cuisine", "evaluation", "points")])

# Fields whose JSON value must be a string.
STRING_FIELDS = ("cuisine", "evaluation", "comment")

# The typed review table (one row per line of the dataset files).
REVIEWS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("file_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("evaluation", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

# Per-cuisine counters, the mergeable state of every scope.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("cuisine", T.StringType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("negative_reviews", T.LongType()),
        T.StructField("score", T.LongType()),
    ]
)
