"""Review labels and the signed points they give.

Labels match exactly: only ``Positive`` adds points and only ``Negative``
subtracts them.  Any other value, another case, surrounding blanks or null is a
neutral review that counts towards a cuisine's reviews but adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two label values the ranking reads, compared case-sensitively.
POSITIVE = "Positive"
NEGATIVE = "Negative"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_negative(label: str | Column = "evaluation") -> Column:
    """True for a review labelled exactly ``Negative``; null labels give null."""
    return _col(label) == F.lit(NEGATIVE)


def signed_points(label: str | Column = "evaluation", points: str | Column = "points") -> Column:
    """Points of a Positive review, negated points of a Negative one, else 0.

    Null points add 0.  A Negative review with negative points raises the score
    (``-(-4) = 4``).
    """
    lab, pts = _col(label), _col(points)
    signed = F.when(lab == F.lit(POSITIVE), pts).when(lab == F.lit(NEGATIVE), -pts)
    return F.coalesce(signed, F.lit(0)).cast("bigint")
