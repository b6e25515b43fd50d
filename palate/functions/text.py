"""Text form of a ranked cuisine.

One line per cuisine reads ``('<cuisine>', (<total>, <negative>, <score>,
<avg_points>))``: the name single-quoted with backslashes, quotes and line
breaks escaped, or ``None`` for the null group, the counters in decimal and the
average as Spark prints a double (it parses back to the same value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_name(name: str | Column = "cuisine") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("'"), F.lit("\\'"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def result_line(
    key: str = "cuisine",
    total: str = "total_reviews",
    negative: str = "negative_reviews",
    score: str = "score",
    average: str = "avg_points",
) -> Column:
    """The tuple-shaped text line of one ranked cuisine."""
    return F.concat(
        F.lit("("),
        quoted_name(key),
        F.lit(", ("),
        F.col(total).cast("string"),
        F.lit(", "),
        F.col(negative).cast("string"),
        F.lit(", "),
        F.col(score).cast("string"),
        F.lit(", "),
        F.col(average).cast("string"),
        F.lit("))"),
    )
