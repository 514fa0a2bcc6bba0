"""The Swiss canton code list and two ways of matching raw canton text to it.

Matching is a map lookup compiled into the projection: no join, no shuffle, and
the same cost per row whatever the size of the table.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of
from opendata_spark.functions.text import strip_whitespace

# The 26 cantons: official number, abbreviation, name (as used in labels).
CANTONS = [
    (1, "ZH", "Zurich"),
    (2, "BE", "Bern"),
    (3, "LU", "Luzern"),
    (4, "UR", "Uri"),
    (5, "SZ", "Schwyz"),
    (6, "OW", "Obwalden"),
    (7, "NW", "Nidwalden"),
    (8, "GL", "Glarus"),
    (9, "ZG", "Zug"),
    (10, "FR", "Fribourg"),
    (11, "SO", "Solothurn"),
    (12, "BS", "Basel-Stadt"),
    (13, "BL", "Basel-Landschaft"),
    (14, "SH", "Schaffhausen"),
    (15, "AR", "Appenzell Ausserrhoden"),
    (16, "AI", "Appenzell Innerrhoden"),
    (17, "SG", "St. Gallen"),
    (18, "GR", "Graubunden"),
    (19, "AG", "Aargau"),
    (20, "TG", "Thurgau"),
    (21, "TI", "Ticino"),
    (22, "VD", "Vaud"),
    (23, "VS", "Valais"),
    (24, "NE", "Neuchatel"),
    (25, "GE", "Geneva"),
    (26, "JU", "Jura"),
]

COUNTRY = ("CH", "CH", "Switzerland")
# Country words the strict matcher accepts, upper-cased.
COUNTRY_WORDS = ["CH", "SWITZERLAND", "SCHWEIZ", "SUISSE", "SVIZZERA"]
# Further names the tolerant matcher accepts, folded, with their abbreviation.
EXTRA_NAMES = {
    "zurich": "ZH",
    "zuerich": "ZH",
    "bern": "BE",
    "lucerne": "LU",
    "freiburg": "FR",
    "grisons": "GR",
    "graubuenden": "GR",
    "tessin": "TI",
    "waadt": "VD",
    "wallis": "VS",
    "geneve": "GE",
}

OUTPUT_COLUMNS = ("normalized_code", "normalized_abbreviation", "normalized_name")


def _map(d: dict[str, str]) -> Column:
    return F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in d.items()))


def _by_abbreviation() -> dict[str, tuple[str, str]]:
    out = {abbr: (str(code), name) for code, abbr, name in CANTONS}
    out[COUNTRY[1]] = (COUNTRY[0], COUNTRY[2])
    return out


def strict_aliases() -> dict[str, str]:
    """Upper-cased alias -> abbreviation for the strict rules."""
    aliases: dict[str, str] = {}
    for code, abbr, name in CANTONS:
        aliases[str(code)] = abbr
        aliases[f"{code:02d}"] = abbr
        aliases[abbr] = abbr
        aliases[name.upper()] = abbr
    for word in COUNTRY_WORDS:
        aliases[word] = COUNTRY[1]
    return aliases


def fold_name(c: Column) -> Column:
    """Lower case, umlauts spelled out, acute/grave/circumflex e to e, runs of
    other characters than a-z and 0-9 to '_', '_' trimmed."""
    n = F.lower(c)
    n = F.regexp_replace(n, "ä", "ae")
    n = F.regexp_replace(n, "ö", "oe")
    n = F.regexp_replace(n, "ü", "ue")
    n = F.translate(n, "éèê", "eee")
    n = F.regexp_replace(n, "[^a-z0-9]+", "_")
    return F.regexp_replace(n, "^_+|_+$", "")


def _fold_python(name: str) -> str:
    import re

    n = name.lower().replace("ä", "ae").replace("ö", "oe").replace("ü", "ue")
    n = n.replace("é", "e").replace("è", "e").replace("ê", "e")
    return re.sub("[^a-z0-9]+", "_", n).strip("_")


def extended_names() -> dict[str, str]:
    names = {_fold_python(name): abbr for _, abbr, name in CANTONS}
    names.update(EXTRA_NAMES)
    return names


def strict_abbreviation(c: str | Column) -> Column:
    """Abbreviation by the strict rules: the space-trimmed, upper-cased text equals a
    code, a two-digit code, an abbreviation, an upper-cased name, or a country word."""
    v = F.upper(F.trim(col_of(c).cast("string")))
    return F.try_element_at(_map(strict_aliases()), v)


def extended_abbreviation(c: str | Column) -> Column:
    """Abbreviation by the tolerant rules, tried in order: 'CH'; an abbreviation;
    a code 1-26 with leading zeros ignored; a folded canton name or known
    alternative name. Anything else, blanks and NULL give NULL."""
    t = strip_whitespace(col_of(c).cast("string"))
    up = F.upper(t)
    abbrs = {abbr: abbr for _, abbr, _ in CANTONS}
    codes = {str(code): abbr for code, abbr, _ in CANTONS}
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("string"))
        .when(up == F.lit("CH"), F.lit("CH"))
        .when(up.isin(list(abbrs)), up)
        .otherwise(
            F.coalesce(
                F.try_element_at(_map(codes), F.regexp_replace(up, "^0+", "")),
                F.try_element_at(_map(extended_names()), fold_name(t)),
            )
        )
    )


def describe_abbreviation(abbr: Column) -> list[Column]:
    """Code (as text), abbreviation and name columns for an abbreviation column."""
    table = _by_abbreviation()
    codes = _map({a: v[0] for a, v in table.items()})
    names = _map({a: v[1] for a, v in table.items()})
    return [
        F.try_element_at(codes, abbr).alias(OUTPUT_COLUMNS[0]),
        abbr.alias(OUTPUT_COLUMNS[1]),
        F.try_element_at(names, abbr).alias(OUTPUT_COLUMNS[2]),
    ]
