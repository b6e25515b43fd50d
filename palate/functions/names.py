"""Spellings of one name."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """What all spellings of a name share: Unicode NFC, no white space at the ends, lower
    case.  Null stays null."""

    @F.arrow_udf("string")
    def keys(names: pa.Array) -> pa.Array:
        return pa.array(
            [None if n is None else unicodedata.normalize("NFC", n).strip().lower() for n in names.to_pylist()], pa.string()
        )

    return keys(name)
