"""Exact sums of decimal numbers of any size.

A number is written as whole numbers of at most 18 digits, each with the power of ten it
counts for.  Sums per power are exact and can be merged in any order; only the finished
sum is rounded, to the nearest double.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 18


def decimal_parts(number: Column) -> Column:
    """``array<struct<power: int, part: bigint>>`` of a decimal text such as ``-12.50`` or
    ``1.5E-7``; null for anything else."""
    # Sign, whole digits, digits after the point, power of ten.
    pattern = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$"
    sign, whole, rest, power = (F.regexp_extract(number, pattern, i) for i in range(1, 5))
    digits = F.concat(whole, rest)
    last = F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(rest)

    def part(i: Column) -> Column:
        """The i-th part from the right."""
        end = F.length(digits) - i * DIGITS
        start = F.greatest(end - DIGITS, F.lit(0))
        value = F.substring(digits, start + 1, end - start).cast("bigint")
        return F.struct((last + i * DIGITS).alias("power"), F.when(sign == "-", -value).otherwise(value).alias("part"))

    count = F.ceil(F.length(digits) / DIGITS).cast("int")
    return F.when(number.rlike(pattern), F.transform(F.sequence(F.lit(0), count - 1), part))


def nearest_double(sums: Column) -> Column:
    """The double nearest to the sum of ``array<struct<power: int, part: decimal(38,0)>>``."""

    @F.arrow_udf("double")
    def total(rows: pa.Array) -> pa.Array:
        exact = [sum((Fraction(int(p["part"])) * Fraction(10) ** p["power"] for p in row), Fraction(0)) for row in rows.to_pylist()]
        return pa.array([float(x) for x in exact], pa.float64())

    return total(sums)
