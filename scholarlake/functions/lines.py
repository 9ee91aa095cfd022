"""Records out of raw JSON Lines text, with the reader's rules made explicit.

A line that is empty or white space holds no record. A line holding one JSON
object is one record; a JSON array of objects is one record per object (an
empty array is none). Any other line (cut-off text, a bare number, ``null``,
an array with a non-object in it) is one malformed record whose fields are
all NULL. A field whose value does not fit its declared type is NULL and
marks the record malformed; the other fields are kept.

A line must be strict JSON as a whole: text after the object, a second object
or single quotes make it malformed. Files, line tables and streams of lines all
go through this module, so the same line gives the same records everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.model import CORRUPT_COLUMN

# Record status values.
OK = "ok"
TYPE_MISMATCH = "type_mismatch"
MALFORMED = "malformed"
NOT_AN_OBJECT = "not_an_object"
BLANK = "blank"

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def is_blank(line: Column) -> Column:
    """True for an empty line or one of JSON white space only."""
    return line.rlike(r"^[ \t\r\n]*$")


def _first_char(line: Column) -> Column:
    return F.regexp_extract(line, r"^[ \t\r\n]*(\S)", 1)


# Put after a line's text to see where the parser thinks the text ends.
_AFTER_TEXT = "end of line"


def _valid_json(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON value of any kind and nothing else.

    The parser stops at the end of a value and ignores what follows. Inside an
    array with one more element, a stray bracket or a second value shows: that
    element is then missing, or not the second.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_AFTER_TEXT}"]')), "array<string>",
                          {"allowSingleQuotes": "false"})
    return F.coalesce(F.slice(wrapped, 2, 2) == F.array(F.lit(_AFTER_TEXT)), F.lit(False))


def _records_of(text: Column) -> Column:
    """The records of a line that is not blank, as an array of (record_text, shape).

    Whether the line is valid is asked once for a line that is not an array: most
    lines hold one object, and each question parses the whole line.
    """
    first, valid = _first_char(text), _valid_json(text)
    elements = F.when(valid, F.from_json(text, "array<string>"))
    objects_only = F.forall(
        elements, lambda e: e.isNotNull() & (_first_char(e) == F.lit("{")))
    # A string that looks like an object is still a string; the types tell them apart.
    kinds = F.schema_of_variant(F.try_parse_json(text))
    typed = F.coalesce(kinds.rlike("^ARRAY<(OBJECT|VOID)"), F.lit(True))
    shape = F.when(~valid, MALFORMED).when(first == "{", "object").otherwise(NOT_AN_OBJECT)
    return F.when(
        (first == "[") & elements.isNotNull() & objects_only & typed,
        F.transform(elements, lambda e: F.struct(e.alias("record_text"), F.lit("object").alias("shape"))),
    ).otherwise(F.array(F.struct(text.alias("record_text"), shape.alias("shape"))))


def record_texts(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per record a line holds, keeping the line's other columns.

    Adds ``record_text`` (the JSON text of one record) and ``shape``:
    ``object`` for a record to parse, else ``malformed`` or ``not_an_object``
    for a line that is one malformed record. Blank lines give no row. Only
    array lines take the splitting path; object lines pass straight through.
    """
    text = F.col(line)
    return (
        lines.where(~is_blank(text))
        .select("*", F.explode(_records_of(text)).alias("_piece"))
        .select(*[F.col(f"`{c}`") for c in lines.columns], "_piece.record_text", "_piece.shape")
    )


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """``schema`` plus the string column that receives malformed text."""
    if CORRUPT_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of ``schema`` for each row of ``record_texts``, and ``_corrupt_record``."""
    full = with_corrupt_column(schema)
    parsed = F.when(F.col("shape") == "object", F.from_json("record_text", full, _PERMISSIVE))
    broken = F.when(F.col("shape") == "object", F.col("_rec").getField(CORRUPT_COLUMN)).otherwise(
        F.col("record_text"))
    return records.withColumn("_rec", parsed).select(
        *[F.col("_rec").getField(f.name).alias(f.name) for f in full.fields if f.name != CORRUPT_COLUMN],
        broken.alias(CORRUPT_COLUMN))


def parse_records(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse ``record_text`` into ``schema``'s fields and a ``status``.

    Keeps the input's columns (without ``record_text`` and ``shape``), then
    the typed fields, then ``status`` in (ok, type_mismatch, malformed,
    not_an_object). Non-object records have every field NULL.

    Each record is parsed as an element of an array of its own. A filter on the
    fields then stays behind the parsing, where it would otherwise parse the
    record again for every field that it names.
    """
    full = with_corrupt_column(schema)
    is_object = F.col("shape") == "object"
    parsed = F.when(is_object, F.from_json("record_text", full, _PERMISSIVE))
    status = (
        F.when(~is_object, F.col("shape"))
        .when(F.col("_rec").getField(CORRUPT_COLUMN).isNull(), F.lit(OK))
        .when(F.json_object_keys("record_text").isNotNull(), F.lit(TYPE_MISMATCH))
        .otherwise(F.lit(MALFORMED))
    )
    keep = [F.col(f"`{c}`") for c in texts.columns if c not in ("record_text", "shape")]
    return (
        texts.select(*keep, "record_text", "shape", F.explode(F.array(parsed)).alias("_rec"))
        .select(*keep, *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields],
                status.alias("status"))
    )


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Typed records of a line table: ``record_texts`` then ``parse_records``."""
    return parse_records(record_texts(lines, line), schema)


def line_status(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Every line with the worst status among its records (``blank`` for no text).

    One row per input row: a line is clean only when all its records are. The
    records of a line are those of ``record_texts``, parsed and folded within
    the row, without a shuffle.
    """
    full = with_corrupt_column(schema)

    def misfits(record: Column) -> Column:
        parsed = F.from_json(record["record_text"], full, _PERMISSIVE)
        return (record["shape"] == "object") & parsed[CORRUPT_COLUMN].isNotNull()

    records = _records_of(F.col(line))
    status = (
        F.when(is_blank(F.col(line)), BLANK)
        .when(F.exists(records, lambda r: r["shape"] != "object"), records[0]["shape"])
        .when(F.exists(records, misfits), TYPE_MISMATCH).otherwise(OK)
    )
    return lines.withColumn("status", status)
