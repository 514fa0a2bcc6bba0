"""Batch jobs over a catalogue dump of dataset packages.

Harvests repeat packages; ``latest_rows`` merges them into one current row per
key with ``max_by`` (partially aggregated before the shuffle, so a package
harvested a million times costs one row per partition). Everything after that
is narrow: localized picks, resource explode, scoring, URL checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opendata_spark.functions import text as T
from opendata_spark.functions import urls as U
from opendata_spark.functions.columns import col_of
from opendata_spark.operators.scalars import attach
from opendata_spark.session import materialize

TITLE_MAX = 300
DESCRIPTION_MAX = 1200


def latest_rows(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], count_name: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    With ``count_name`` the number of rows per key is added. Rows tied on the
    whole order should be identical for a deterministic result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [col_of(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols)  # never null itself, so a key whose rows all lack an order value keeps one
    aggs = [F.max_by(F.struct(*[col_of(c) for c in df.columns]), ordering).alias("_row")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = df.groupBy(*[col_of(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(*aggs)
    out = grouped.select("_row.*", *([count_name] if count_name else []))
    return out


def upsert_latest(
    current: DataFrame | None,
    changes: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    count_name: str | None = None,
) -> DataFrame:
    """Merge new rows into a current table keyed by ``key``: a row replaces the
    current one only when it is later in ``order``. With ``count_name`` the
    current table counts the rows ever merged per key (new rows count one each)."""
    if count_name:
        changes = changes.withColumn(count_name, F.lit(1).cast("long"))
    merged = changes if current is None else current.unionByName(changes)
    if not count_name:
        return latest_rows(merged, key, order)
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in merged.columns if c != count_name]
    order_cols = [col_of(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols)
    best = merged.groupBy(*[col_of(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.max_by(F.struct(*[col_of(c) for c in values]), ordering).alias("_row"),
        F.sum(count_name).cast("long").alias(count_name),
    )
    return best.select("_row.*", count_name)


def latest_packages(packages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current row per package id (greatest metadata_modified) with ``harvests``,
    merged into an existing current catalogue when one is given."""
    return upsert_latest(current, packages, "id", ["metadata_modified"], count_name="harvests")


def normalize_packages(current: DataFrame, language: str = "en") -> DataFrame:
    """Flat record per package: localized title, description and organisation,
    licence, keyword/tag/language lists."""
    title = T.truncate(F.coalesce(T.localized("title", language), F.col("name")), TITLE_MAX)
    description = T.truncate(T.localized("description", language), DESCRIPTION_MAX)
    organization = F.coalesce(
        T.localized(F.col("organization").getField("title"), language), F.col("organization").getField("name")
    )
    return current.select(
        "id",
        "name",
        title.alias("title"),
        description.alias("description"),
        organization.alias("organization"),
        F.nullif(F.col("url"), F.lit("")).alias("url"),
        T.collapse_whitespace("license_id").alias("license"),
        T.clean_text_array("language").alias("language"),
        T.label_list("keywords").alias("keywords"),
        T.label_list("tags").alias("tags"),
        F.size("resources").alias("n_resources"),
        "score",
    )


def package_resources(current: DataFrame, language: str = "en") -> DataFrame:
    """One row per resource of each package (0-based ``resource_index``) with its
    localized name, format, media type, URLs and the best access URL."""
    exploded = current.select(F.col("id").alias("package_id"), F.posexplode("resources").alias("resource_index", "r"))
    r = F.col("r")
    return exploded.select(
        "package_id",
        F.col("resource_index").cast("int").alias("resource_index"),
        r.getField("id").alias("resource_id"),
        T.localized(r.getField("name"), language).alias("name"),
        r.getField("format").alias("format"),
        r.getField("mimetype").alias("media_type"),
        r.getField("download_url").alias("download_url"),
        r.getField("access_url").alias("access_url"),
        r.getField("url").alias("url"),
        U.best_url(r).alias("best_url"),
        r.getField("issued").alias("issued"),
        r.getField("modified").alias("modified"),
    )


def rank_resources(resources: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Score and reasons per resource (format and URL rules)."""
    score, reasons = U.resource_score("format", "best_url")
    return resources.select(
        "package_id",
        "resource_index",
        "resource_id",
        "format",
        "best_url",
        score.alias("score"),
        reasons.alias("reasons"),
        *extra,
    )


def best_resource(ranked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Highest-scoring resource per package; ties go to the lowest index."""
    fields = ["resource_index", "resource_id", "format", "best_url", "score", *extra]
    best = ranked.groupBy("package_id").agg(
        F.max_by(F.struct(*fields), F.struct(F.col("score"), -F.col("resource_index"))).alias("_b")
    )
    return best.select("package_id", *[F.col("_b").getField(f).alias(f) for f in fields])


def loadable_hints(resources: DataFrame) -> DataFrame:
    """package_id, resource_index, best_url and whether the loader can likely read it."""
    return resources.select(
        "package_id", "resource_index", "best_url", U.loadable_hint("best_url", "format", "media_type").alias("hint")
    )


def screen_urls(resources: DataFrame) -> DataFrame:
    """One row per distinct non-null best URL: allowed and the reason. URLs are
    de-duplicated first, so the Python check runs once per URL."""
    urls = resources.select(F.col("best_url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    reason = U.screen_url(F.col("url"))
    return urls.select("url", reason.alias("reason")).select(
        "url", (F.col("reason") == F.lit("ok")).alias("allowed"), "reason"
    )


def search_text(current: DataFrame) -> Column:
    """Lower-cased join of all title and description values and all keyword labels."""
    parts = F.concat(
        F.coalesce(F.map_values("title"), F.array().cast("array<string>")),
        F.coalesce(F.map_values("description"), F.array().cast("array<string>")),
        F.coalesce(F.transform("keywords", lambda k: k.getField("display_name")), F.array().cast("array<string>")),
        F.coalesce(F.transform("keywords", lambda k: k.getField("name")), F.array().cast("array<string>")),
    )
    return F.lower(F.array_join(parts, " "))


def _qualifying_resources(fmt: str) -> Column:
    """Number of resources whose format or best URL contains ``fmt`` (case-insensitive)."""
    token = fmt.lower()

    def qualifies(r: Column) -> Column:
        fmt_text = F.lower(F.coalesce(r.getField("format"), F.lit("")))
        url_text = F.lower(F.coalesce(U.best_url(r), F.lit("")))
        return fmt_text.contains(token) | url_text.contains(token)

    return F.size(F.filter("resources", qualifies))


def search(
    current: DataFrame,
    query: str = "",
    organization: str | None = None,
    language: str | None = None,
    groups: str | None = None,
    required_format: str | None = None,
    license_keyword: str | None = None,
) -> DataFrame:
    """Packages whose text contains every query word (case-insensitive), with the
    organisation, language and group facets and optionally a required resource
    format and a licence keyword; ``id, name, count`` ordered by name. Page the
    result with ``filters.page``."""
    words = [w for w in query.lower().split() if w]
    text = search_text(current)
    cond = F.lit(True)
    for w in words:
        cond = cond & text.contains(w)
    if organization is not None:
        cond = cond & (F.col("organization").getField("name") == F.lit(organization))
    if language is not None:
        cond = cond & F.array_contains("language", language)
    if groups is not None:
        cond = cond & F.array_contains("groups", groups)
    if required_format is not None:
        cond = cond & (_qualifying_resources(required_format) > 0)
    if license_keyword is not None:
        cond = cond & F.coalesce(F.lower(F.col("license_id")).contains(license_keyword.lower()), F.lit(False))
    matches = materialize(current.filter(cond).select("id", "name"))  # read twice: as rows and for their number
    total = matches.agg(F.count(F.lit(1)).alias("count"))
    return attach(matches, total).orderBy("name", "id")


def filter_by_format_licence(current: DataFrame, fmt: str, licence_keyword: str) -> DataFrame:
    """Packages with at least one resource whose format or best URL contains
    ``fmt`` and a licence containing ``licence_keyword`` (case-insensitive)."""
    keyword = licence_keyword.lower()
    return (
        current.filter(F.lower(F.col("license_id")).contains(keyword))
        .select("id", "name", "license_id", _qualifying_resources(fmt).cast("int").alias("matching_resources"))
        .filter(F.col("matching_resources") > 0)
    )
