"""JSON object decoding with declared schemas.

``decode_object`` parses text once with ``from_json``.  A field of the
wrong JSON type (a score sent as ``"70"``) or an unreadable time becomes
NULL for that field only; the rest of the object is kept.  Text that is not
a JSON object (NULL, empty, truncated, ``[]``, ``null``) decodes to a row
whose fields are all NULL, with the object flag false.

The parser stops at the end of the first value, so the text is read as the
only element of an array, followed by a second array that holds the text's
own hash.  Whatever follows the object either makes this invalid or changes
its shape, because no text can close the arrays and name its own hash.

Whether text is an object is settled by the single parse for nearly every
row.  Only rows the parser flags as corrupt (malformed text or a mistyped
field) and text fields that look like another JSON type are parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType, VariantType

from recruitflow.functions.text import parse_utc_timestamp

_CORRUPT = "_corrupt_record"
_PARSED = "_parsed"
_PARTS, _SEAL = "_parts", "_seal"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}
# Numbers, booleans, objects and arrays, as the parser renders them in a text field.
_NOT_TEXT = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false|[\[{](?s:.*))\z"


def _sealed(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_PARTS}":[['), text, F.lit(f'],[{{"{_SEAL}":"'), _seal(text), F.lit('"}]]}'))


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is a valid JSON object; never NULL."""
    read = F.from_json(_sealed(text), f"{_PARTS} array<array<map<string, string>>>", _OPTIONS)
    return _one_object(read.getField(_PARTS), text)


def _element(parts: Column, part: int) -> Column:
    return F.get(F.get(parts, F.lit(part)), F.lit(0))


def _one_object(parts: Column, text: Column) -> Column:
    alone = (F.size(parts) == 2) & (F.size(F.get(parts, F.lit(0))) == 1) & _element(parts, 0).isNotNull()
    return F.coalesce(alone & (_element(parts, 1).getItem(_SEAL) == _seal(text)), F.lit(False))


def _sent_as_text(value: Column, name: str, text: Column) -> Column:
    """``value``, or NULL where field ``name`` of the object held no JSON string."""
    field = F.from_json(text, StructType([StructField(name, VariantType())]), _OPTIONS).getField(name)
    return F.when(value.rlike(_NOT_TEXT),
                  F.when(F.schema_of_variant(field) == "STRING", value)).otherwise(value)


def decode_object(df: DataFrame, text: str, schema: StructType,
                  keep: list[str], flag: str | None = None) -> DataFrame:
    """Select ``keep`` plus the fields of ``schema`` parsed from column ``text``.

    With ``flag`` set, also add a boolean column of that name telling
    whether the text was a JSON object.
    """
    # Times are read as text first: the parser would take numbers and bare clock times.
    read_as = [StructField(f.name, StringType()) if f.dataType == TimestampType() else f
               for f in schema.fields]
    element = StructType([*read_as, StructField(_SEAL, StringType())])
    with_corrupt = StructType([StructField(_PARTS, ArrayType(ArrayType(element))),
                               StructField(_CORRUPT, StringType())])
    # The parse is produced by a generator (inline of a one-element array).
    # Filters on decoded fields cannot be pushed below a generator, so the
    # optimizer never copies the parse into them: each text is parsed once,
    # however many fields a later filter reads.
    parsed = df.select(*keep, F.inline(F.array(F.struct(
        F.col(text).alias("_text"),
        F.from_json(_sealed(F.col(text)), with_corrupt, _OPTIONS).alias(_PARSED)))))
    parts = F.col(_PARSED).getField(_PARTS)
    p = _element(parts, 0)
    is_object = (F.when(F.col(_PARSED).getField(_CORRUPT).isNull(), _one_object(parts, F.col("_text")))
                 .otherwise(is_json_object(F.col("_text"))))
    out = parsed.withColumn("_is_object", is_object)

    def value(field: StructField) -> Column:
        read = p.getField(field.name)
        if field.dataType == TimestampType():
            return parse_utc_timestamp(read)
        return _sent_as_text(read, field.name, F.col("_text")) if field.dataType == StringType() else read

    fields = [F.when(F.col("_is_object"), value(f)).alias(f.name) for f in schema.fields]
    extra = [F.col("_is_object").alias(flag)] if flag else []
    return out.select(*[F.col(c) for c in keep], *extra, *fields)
