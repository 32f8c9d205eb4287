"""Column expressions that read one CSV record out of a text column.

The landing area stores each uploaded file as rows of text lines, so Spark's CSV
reader is applied to a string column rather than to a file.  Everything here is
a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

MAX_FIELDS = 1_000_000
"""Most fields a line may have; the CSV reader stops the job at a line with more."""

# An integer field: optional sign and decimal digits, up to the very end of the text.
_INT_TEXT = r"^[+-]?[0-9]+\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.when(
        line.endswith("\r"), F.substr(line, F.lit(1), F.char_length(line) - 1)
    ).otherwise(line)


def csv_fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of a CSV record, as text, in a struct ``f1, f2, ...``.

    Double quotes enclose fields with commas, and a doubled quote stands for
    one.  A quote inside an unquoted field is an ordinary character.  Missing
    fields are NULL, further ones are ignored.
    """
    schema = ", ".join(f"f{k} STRING" for k in range(1, count + 1))
    return F.from_csv(line, schema, {"quote": '"', "escape": '"', "maxColumns": str(MAX_FIELDS)})


def field_count(line: Column) -> Column:
    """Number of fields of a CSV record: its commas outside quoted fields, and one.

    A quoted field that is never closed runs to the end, as for the CSV reader.
    """
    single = F.replace(line, F.lit('""'), F.lit(""))
    open_text = F.regexp_replace(single, r'(^|,)"[^"]*+("|\z)', "$1")
    return F.char_length(open_text) - F.char_length(F.replace(open_text, F.lit(","), F.lit(""))) + 1


def text_value(field: Column) -> Column:
    """A text field; an empty one is NULL."""
    return F.when(field != "", field)


def strict_int(text: Column) -> Column:
    """32-bit integer from text; NULL unless it is a sign plus digits within range."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def typed_value(field: Column, kind: DataType) -> Column:
    """A field as its column's type: integers strictly, anything else as text."""
    return strict_int(field) if isinstance(kind, IntegerType) else text_value(field)


def is_bad_int(text: Column) -> Column:
    """True for a non-empty field that is not a clean 32-bit integer."""
    return F.coalesce((text != "") & strict_int(text).isNull(), F.lit(False))
