"""Column expressions and schemas shared by every job."""

from palate.functions.labels import NEGATIVE, POSITIVE, is_negative, signed_points
from palate.functions.schema import REVIEW_FIELDS, REVIEW_JSON_SCHEMA, STATS_SCHEMA
from palate.functions.text import result_line

__all__ = [
    "NEGATIVE",
    "POSITIVE",
    "REVIEW_FIELDS",
    "REVIEW_JSON_SCHEMA",
    "STATS_SCHEMA",
    "is_negative",
    "result_line",
    "signed_points",
]
