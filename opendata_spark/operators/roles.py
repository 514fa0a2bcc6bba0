"""Semantic roles of columns, guessed from names and types (no data is read).

The rules are plain substring tests on a normalised name, kept as they are
even where they misfire ("update" holds "date", "remark" holds "ark"); pass
``overrides`` to correct a column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opendata_spark.functions.columns import is_numeric_type

ROLES = (
    "time",
    "canton",
    "municipality",
    "latitude",
    "longitude",
    "easting",
    "northing",
    "identifier",
    "url",
    "source",
    "metric",
    "category",
)
PRIMARY_ROLES = ("time", "canton", "municipality", "latitude", "longitude", "easting", "northing", "metric", "category")

# Name tokens per role.
TIME_TOKENS = ("year", "jahr", "annee", "anno", "date", "datum", "time", "zeit")
CANTON_TOKENS = ("canton", "kanton")
MUNICIPALITY_TOKENS = ("gemeinde", "municipality", "commune", "ortschaft")
LATITUDE_NAMES = ("lat", "y_wgs84")
LONGITUDE_NAMES = ("lon", "lng", "x_wgs84")
EASTING_NAMES = ("coord_e_ch", "easting", "lv95_e")
NORTHING_NAMES = ("coord_n_ch", "northing", "lv95_n")
IDENTIFIER_NAMES = ("id", "uid", "uuid", "identifier")
URL_TOKENS = ("url", "uri", "link")
SOURCE_TOKENS = ("source", "quelle")


def normalise_name(name: str) -> str:
    """Lower case, runs of other characters than letters and digits to '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def _any(n: str, tokens: tuple[str, ...]) -> bool:
    return any(t in n for t in tokens)


def column_roles(name: str, numeric: bool) -> list[str]:
    n = normalise_name(name)
    found = {
        "time": _any(n, TIME_TOKENS),
        "canton": _any(n, CANTON_TOKENS) or n == "kt",
        "municipality": _any(n, MUNICIPALITY_TOKENS),
        "latitude": n in LATITUDE_NAMES or "latitude" in n,
        "longitude": n in LONGITUDE_NAMES or "longitude" in n,
        "easting": n in EASTING_NAMES or "chlv95_e" in n,
        "northing": n in NORTHING_NAMES or "chlv95_n" in n,
        "identifier": n in IDENTIFIER_NAMES or n.endswith("_id") or n.endswith("uid") or "ark" in n,
        "url": _any(n, URL_TOKENS),
        "source": _any(n, SOURCE_TOKENS),
        "metric": numeric,
    }
    found["category"] = not numeric and not found["url"] and not found["identifier"]
    return [r for r in ROLES if found[r]]


def roles(schema: StructType, overrides: dict[str, list[str]] | None = None) -> list[tuple[int, str, list[str]]]:
    """(position, column name, roles) for every column of a schema."""
    out = []
    for i, f in enumerate(schema.fields):
        r = (overrides or {}).get(f.name) or column_roles(f.name, is_numeric_type(f.dataType))
        out.append((i + 1, f.name, r))
    return out


def primary(
    schema: StructType, overrides: dict[str, list[str]] | None = None, exclude_roles: tuple[str, ...] = ()
) -> dict[str, str | None]:
    """First column per role; the metric is the first metric column that is not also
    a time. With ``exclude_roles`` (for example latitude, longitude, identifier) a
    column holding one of them is not taken as the metric."""
    found: dict[str, str | None] = {r: None for r in PRIMARY_ROLES}
    for _, name, rs in roles(schema, overrides):
        for r in rs:
            if r not in found or found[r] is not None:
                continue
            if r == "metric" and ("time" in rs or any(x in rs for x in exclude_roles)):
                continue
            found[r] = name
    return found


def roles_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """schema roles as a DataFrame: position, column_name, roles."""
    return spark.createDataFrame(roles(df.schema), "position int, column_name string, roles array<string>")


def primary_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per primary role: role, column_name, coordinate_pair, projected_pair."""
    p = primary(df.schema)
    coord = p["latitude"] is not None and p["longitude"] is not None
    projected = p["easting"] is not None and p["northing"] is not None
    rows = [(r, p[r], coord, projected) for r in PRIMARY_ROLES]
    return spark.createDataFrame(rows, "role string, column_name string, coordinate_pair boolean, projected_pair boolean")
