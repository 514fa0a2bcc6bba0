"""Text cleaning and localized-value picking for catalogue metadata.

Catalogue texts arrive with HTML markup, character references and all kinds of
Unicode spaces. Tags and whitespace are handled by JVM regular expressions;
only character references need Python (``html.unescape`` knows every named
HTML5 entity), through an Arrow-batched pandas UDF. Values without ``&`` stay in
the JVM, so a batch holds little text.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from opendata_spark.functions.columns import col_of

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
TAG = r"<[^>]+>"
DEFAULT_LANGUAGES = ("en", "de", "fr", "it")


def _unescape(value):
    if isinstance(value, str) and "&" in value:
        return html.unescape(value)
    return value


@pandas_udf(StringType())
def unescape_html(values: pd.Series) -> pd.Series:
    """Decode HTML character references (named HTML5 and numeric)."""
    return values.map(_unescape)


@pandas_udf(ArrayType(StringType()))
def unescape_html_array(values: pd.Series) -> pd.Series:
    """``unescape_html`` applied to every element of an array of strings."""
    return values.map(lambda arr: None if arr is None else [_unescape(v) for v in arr])


def _tidy(c: Column) -> Column:
    text = F.regexp_replace(c, TAG, " ")
    text = F.regexp_replace(text, WHITESPACE_RUN, " ")
    return F.nullif(F.trim(text), F.lit(""))


def clean_text(c: str | Column) -> Column:
    """Decode entities, tags to one space, whitespace runs to one space, trim, empty to NULL."""
    c = col_of(c)
    return _tidy(F.coalesce(unescape_html(F.when(c.contains("&"), c)), c))


def clean_text_array(c: str | Column) -> Column:
    """``clean_text`` on every element; elements that clean to nothing are dropped."""
    c = col_of(c)
    encoded = F.when(F.exists(c, lambda v: v.contains("&")), c)
    cleaned = F.transform(F.coalesce(unescape_html_array(encoded), c), _tidy)
    return F.filter(cleaned, lambda v: v.isNotNull())


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind (Python ``str.strip``)."""
    return F.regexp_replace(col_of(c), r"^" + WHITESPACE_RUN + r"|" + WHITESPACE_RUN + r"$", "")


def collapse_whitespace(c: str | Column) -> Column:
    """Whitespace runs to one space, outer ones removed, empty to NULL."""
    return F.nullif(F.btrim(F.regexp_replace(col_of(c), WHITESPACE_RUN, " ")), F.lit(""))


def language_order(language: str = "en") -> list[str]:
    order = [language] + [k for k in DEFAULT_LANGUAGES if k != language]
    return order


def localized_raw(m: str | Column, language: str = "en") -> Column:
    """The raw text a localized map offers: the first non-empty value for the
    preferred language, then en, de, fr, it, then any other non-empty value in
    map order. Keys are looked up with ``try_element_at`` so a missing key is NULL.
    """
    m = col_of(m)
    picks = [F.nullif(F.try_element_at(m, F.lit(k)), F.lit("")) for k in language_order(language)]
    any_value = F.try_element_at(F.filter(F.map_values(m), lambda v: v != F.lit("")), F.lit(1))
    return F.coalesce(*picks, any_value)


def localized(m: str | Column, language: str = "en") -> Column:
    """``localized_raw`` cleaned with ``clean_text``."""
    return clean_text(localized_raw(m, language))


def truncate(c: str | Column, max_chars: int) -> Column:
    """Cut texts longer than ``max_chars`` to ``max_chars - 1`` characters,
    right-trimmed, followed by ``...``; shorter texts stay as they are."""
    c = col_of(c)
    cut = F.concat(F.rtrim(F.substring(c, 1, max_chars - 1)), F.lit("..."))
    return F.when(F.length(c) > max_chars, cut).otherwise(c)


def label_list(c: str | Column) -> Column:
    """Labels of an array of ``struct<display_name, name>``: display_name, else
    name, cleaned; empty labels dropped, order kept."""
    c = col_of(c)
    raw = F.transform(
        c,
        lambda x: F.coalesce(
            F.nullif(x.getField("display_name"), F.lit("")), F.nullif(x.getField("name"), F.lit(""))
        ),
    )
    return clean_text_array(F.filter(raw, lambda v: v.isNotNull()))


def first_present(*cols: str | Column) -> Column:
    """The first argument that is neither NULL nor empty text."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])
