"""JSON-lines parsing with a declared schema.

Each non-blank line should be one JSON object.  Parsing keeps what it can:

* a field that is absent, JSON ``null``, of another JSON type or unreadable
  (e.g. ``7.5`` or ``"7"`` for an integer, a malformed timestamp) is null;
* a line that is not one JSON object (broken or truncated JSON, single quotes,
  trailing commas, text after the object, ``null``, an array, a string) gives a
  row of nulls;
* times must be ISO-8601 texts with a date; those without a zone are in UTC;
* extra fields are ignored and keys are case-sensitive;
* blank lines (empty or white space only) are not records.

A line is *corrupt* when it is not an object or a present, non-null field has
the wrong type or value; such lines are flagged, and can be quarantined or
make a strict run fail.  Spark's JSON parser reads any JSON value into a
string column, so string fields are parsed as ``VARIANT`` and accepted only
when the value is a JSON string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.functions.schema import REVIEW_FIELDS, STRING_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

# Parser options: strict JSON (no single quotes), timestamps without a zone read
# as UTC, bad records kept with their readable fields.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}


# A date, optionally with a time of day and a zone.
ISO_TIME = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"


def is_blank(line: str | Column = "line") -> Column:
    """Empty or white-space-only lines."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def _one_value(line: Column) -> Column:
    """The line, or null if something other than blanks follows its first JSON value
    (Spark's parser stops there): as an array's first item, it must end at the comma."""
    ended = F.get_json_object(F.concat(F.lit("["), line, F.lit(',"end of line"]')), "$[1]")
    return F.when(ended == "end of line", line)


def _parse_schema(fields: T.StructType) -> T.StructType:
    parsed = [
        T.StructField(f.name, T.VariantType() if f.name in STRING_FIELDS else f.dataType)
        for f in fields.fields
    ]
    return T.StructType(parsed + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def parse_review_lines(
    lines: DataFrame,
    line_col: str = "line",
    fields: T.StructType = REVIEW_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse non-blank lines into typed review fields plus flags.

    Returns ``keep`` columns, the declared fields, ``corrupt`` (the line is not
    a well-typed review object), ``malformed`` (not a JSON object at all) and,
    per field ``f``, ``f__bad`` (present, non-null and of the wrong type or
    value).  Blank lines are dropped.
    """
    parsed = lines.where(~is_blank(line_col)).select(*keep, F.col(line_col), _one_value(F.col(line_col)).alias("_value"))
    parsed = parsed.withColumn("_j", F.from_json("_value", _parse_schema(fields), JSON_OPTIONS))
    # The JSON type of each string field, taken once per row.
    parsed = parsed.select(
        "*",
        *[
            F.schema_of_variant(F.col(f"_j.{f.name}")).alias(f"_kind_{f.name}")
            for f in fields.fields
            if f.name in STRING_FIELDS
        ],
    )
    not_object = F.col("_value").isNull() | F.from_json(
        F.col("_value"), T.StructType([T.StructField(CORRUPT_COLUMN, T.StringType())]), JSON_OPTIONS
    )[CORRUPT_COLUMN].isNotNull()
    record_broken = F.col("_value").isNull() | F.col(f"_j.{CORRUPT_COLUMN}").isNotNull()
    out = [*[F.col(k) for k in keep], F.col(line_col)]
    bad_flags = []
    for f in fields.fields:
        v = F.col(f"_j.{f.name}")
        if f.name in STRING_FIELDS:
            kind = F.col(f"_kind_{f.name}")
            value = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
            bad = v.isNotNull() & ~kind.isin("STRING", "VOID")
        else:
            value = v
            raw = F.get_json_object(F.col("_value"), f"$.{f.name}")
            if isinstance(f.dataType, T.TimestampType):
                value = F.when(raw.rlike(ISO_TIME), v)
            # A typed field that failed to convert is null in a broken record;
            # it was present and non-null exactly when the raw object holds a
            # non-null value for it.
            bad = F.when(record_broken | v.isNotNull(), value.isNull() & raw.isNotNull()).otherwise(F.lit(False))
        out += [value.alias(f.name), bad.alias(f"{f.name}__bad")]
    df = parsed.select(
        *out,
        record_broken.alias("_broken"),
        F.when(record_broken, not_object).otherwise(F.lit(False)).alias("_not_object"),
    )
    malformed = F.col("_broken") & F.col("_not_object")
    any_bad = F.lit(False)
    for f in fields.fields:
        any_bad = any_bad | F.col(f"{f.name}__bad")
    return (
        df.withColumn("malformed", malformed)
        .withColumn("corrupt", F.col("_broken") | any_bad)
        .drop("_broken", "_not_object")
    )


def typed_reviews(parsed: DataFrame, keep: Sequence[str] = (), fields: T.StructType = REVIEW_FIELDS) -> DataFrame:
    """The declared fields of parsed lines (flags dropped)."""
    return parsed.select(*keep, *[f.name for f in fields.fields])


def reviews_with_any_number(lines: DataFrame) -> DataFrame:
    """``cuisine, evaluation, points`` of non-blank lines, with ``points`` as the decimal text
    of any JSON number; quoted numbers and other values are null.

    Numbers keep up to 38 digits; longer ones, and those with an exponent, are taken as
    the double nearest to them.
    """
    fields = T.StructType([REVIEW_FIELDS["cuisine"], REVIEW_FIELDS["evaluation"]])
    parsed = parse_review_lines(lines, fields=fields)
    value = F.from_json("line", "points variant", JSON_OPTIONS)["points"]
    parsed = parsed.withColumn("value", F.when(~F.col("malformed"), value))
    is_number = F.schema_of_variant("value").rlike("^(BIGINT|DECIMAL.*|DOUBLE)$")
    return parsed.select("cuisine", "evaluation", F.when(is_number, F.variant_get("value", "$", "string")).alias("points"))


def read_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` as ``line`` (line breaks are ``\\n``)."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def scan_review_json(spark: SparkSession, folder: str, fields: T.StructType = REVIEW_FIELDS) -> DataFrame:
    """Read a folder of JSON-lines review files with the declared schema.

    Never fails on a bad line: one row per non-blank line, unreadable fields
    null, non-object lines all null.
    """
    return typed_reviews(parse_review_lines(read_review_lines(spark, folder), fields=fields), fields=fields)


def fail_on_corrupt(parsed: DataFrame, where: Column | None = None, what: Column | None = None) -> DataFrame:
    """Make evaluation fail at the first corrupt line (strict parsing).

    The error names the line (``what``, default the line text).  Rows are
    returned unchanged when no line is corrupt.
    """
    bad = F.col("corrupt") if where is None else where
    label = what if what is not None else F.col("line")
    guard = F.when(bad, F.raise_error(F.concat(F.lit("corrupt review line: "), label.cast("string"))))
    return parsed.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")


def _value_kind(value: Column, text: Column) -> Column:
    """The column type that holds a JSON value; null for a JSON null.  ``text`` is the value
    as text, which tells ``2.0`` from ``2``."""
    kind = F.schema_of_variant(value)
    number = kind.rlike("^(BIGINT|DECIMAL.*|DOUBLE)$")
    return (
        F.when(kind == "VOID", None)
        .when(kind == "BOOLEAN", "BOOLEAN")
        .when(number, F.when(text.rlike("^-?[0-9]+$"), "BIGINT").otherwise("DOUBLE"))
        .otherwise("STRING")
    )


def infer_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of a JSON-lines folder and the type that holds all values of each:
    ``field, type``.

    Every line is read.  Names count as they are written, so ``cuisine`` and ``Cuisine`` are
    two fields.  Whole numbers are ``BIGINT``, numbers with a fraction make a field
    ``DOUBLE``, and mixed kinds or nothing but nulls make it ``STRING``.  Text that looks
    like a time stays text.  ``_corrupt_record`` is listed when some non-blank line is not
    a JSON object.
    """
    lines = read_review_lines(spark, folder).where(~is_blank("line"))
    parsed = lines.select(_one_value(F.col("line")).alias("line")).select(
        F.from_json("line", "map<string, variant>", JSON_OPTIONS).alias("fields"),
        F.from_json("line", "map<string, string>", JSON_OPTIONS).alias("texts"),
    )
    values = parsed.select("texts", F.col("fields").isNull().alias("corrupt"), F.explode_outer("fields").alias("field", "value"))
    kinds = values.select(
        F.when(F.col("corrupt"), CORRUPT_COLUMN).otherwise(F.col("field")).alias("field"),
        _value_kind(F.col("value"), F.element_at("texts", F.col("field"))).alias("kind"),
    )
    found = kinds.where("field is not null").groupBy("field").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
    kind = (
        F.when(F.size("kinds") == 1, F.col("kinds")[0])
        .when(F.col("kinds") == F.array(F.lit("BIGINT"), F.lit("DOUBLE")), "DOUBLE")
        .otherwise("STRING")
    )
    return found.select("field", kind.alias("type"))
