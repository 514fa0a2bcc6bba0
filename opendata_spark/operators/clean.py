"""Cleaning a table for analysis in one projection (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from opendata_spark.functions.columns import col_of, is_numeric_type
from opendata_spark.functions.names import unique_identifiers


def text_form(c: Column, dt: DataType) -> Column:
    """Text of a value; timestamps as 'YYYY-MM-DD HH:MM:SS' plus '.ffffff' when
    the fraction is not zero."""
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fraction = F.date_format(c, "SSSSSS")
        return F.when(fraction == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), fraction))
    return c.cast("string")


def clean(df: DataFrame, trim_text: bool = True) -> tuple[DataFrame, dict[str, str]]:
    """Unique snake_case column names; every non-numeric column becomes its text
    with spaces trimmed and blanks as NULL (``trim_text=False`` keeps types and
    only renames). Returns the cleaned DataFrame and the map old -> new name."""
    names = unique_identifiers(df.columns)
    mapping = dict(zip(df.columns, names))
    out = []
    for field, new in zip(df.schema.fields, names):
        c = col_of(field.name)
        if trim_text and not is_numeric_type(field.dataType):
            c = F.nullif(F.trim(text_form(c, field.dataType)), F.lit(""))
        out.append(c.alias(new))
    return df.select(*out), mapping
