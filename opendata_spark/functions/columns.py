"""Small Column helpers for missing values, numbers and JSON-safe values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DoubleType, FloatType, NumericType, StringType, StructType


def col_of(c: str | Column) -> Column:
    """A Column for a name; names are back-quoted so dots and quotes stay literal."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def is_numeric_type(dt: DataType) -> bool:
    return isinstance(dt, NumericType)


def is_float_type(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def is_blank(c: str | Column, dt: DataType | None = None) -> Column:
    """NULL, or text that is empty after trimming the space character. With the
    column's type given, only text columns are trimmed: numbers, timestamps and
    nested values never print as blank, so for them this is a NULL test."""
    c = col_of(c)
    if dt is not None and not isinstance(dt, (StringType, BinaryType)):
        return c.isNull()
    return c.isNull() | (F.trim(c.cast("string")) == F.lit(""))


def present_number(c: str | Column, dt: DataType | None = None) -> Column:
    """Non-null and, for floating types, not NaN."""
    c = col_of(c)
    if dt is not None and not is_float_type(dt):
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def number_or_null(c: str | Column) -> Column:
    """The value when it is a present number, else NULL (NaN becomes NULL)."""
    c = col_of(c)
    return F.when(~F.isnan(c.cast("double")), c)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    c = col_of(c)
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), c)


def is_finite(c: str | Column) -> Column:
    c = col_of(c)
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def as_number(c: str | Column) -> Column:
    """Printed number to double; text that is not a plain decimal number gives NULL."""
    text = F.trim(col_of(c).cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def descending_text_key(c: str | Column) -> Column:
    """Text key whose ascending order is the descending code-point order of ``c``.

    The UTF-8 bytes in hex with every digit complemented, closed by 'Z' so that a
    prefix sorts after the longer text; NULL becomes '' and sorts first. Lets
    ``max_by`` prefer the smallest text in one partial aggregation.
    """
    hexed = F.hex(F.encode(col_of(c), "UTF-8"))
    flipped = F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(flipped, F.lit("Z")), F.lit(""))


def json_record(schema: StructType, columns: list[str]) -> Column:
    """A JSON object of the named columns: NaN and infinities as null, nulls kept,
    timestamps as ISO-8601 text with microseconds."""
    fields = {f.name: f.dataType for f in schema.fields}
    values = [(finite_or_null(c) if is_float_type(fields[c]) else col_of(c)).alias(c) for c in columns]
    return F.to_json(
        F.struct(*values),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        },
    )
